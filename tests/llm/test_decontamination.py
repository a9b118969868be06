"""Tests for benchmark containment search, checked against a brute-force pairwise comparison."""

import random
import re

import pytest

from carelake.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    with_contamination,
)
from carelake.llm.queries import find_benchmark_leaks
from carelake.session import create_local_dataframe
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    benchmark,
    collect_by_id,
    documents,
    generate_text,
    run_sql_file,
)


def shingle_set(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_matches_regardless_of_text_length(spark, join_strategy, threshold):
    rng = random.Random(5)
    items = [
        generate_text(f"item {i}", rng.choice([5, 6, 9, 14, 30, 70, 300]))
        for i in range(40)
    ]

    def make_text_with_excerpt(seed):
        words = rng.choice(items).split()
        words = words[: max(5, round(len(words) * rng.uniform(0.5, 1.2)))]
        if seed % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        return f"{generate_text(seed, rng.choice([0, 0, 20, 3000]))} {' '.join(words)}"

    texts = [
        *map(make_text_with_excerpt, range(250)),
        f"{generate_text('long', 50_000)} {' '.join(items)}",
    ]
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingle_set, texts))
        for item_id, item_shingles in enumerate(map(shingle_set, items))
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items), 5, threshold
    )
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "containment") == expected
    )
    assert any(containment == threshold for *_, containment in expected)
    assert not any(
        keyword in physical_plan(matches_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )


def test_matching_ignores_case_and_punctuation(spark):
    item = generate_text("item", 20)
    docs_df = documents(
        spark,
        [f"Q: {item.upper().replace(' ', ',\n')}?", generate_text("clean", 50), None],
    )
    assert set(
        collect_by_id(drop_contaminated(docs_df, benchmark(spark, [item])), "text")
    ) == {1, 2}


def test_shared_template_matches_only_when_most_of_item_is_contained(spark):
    template = generate_text("template", 20)
    items = [
        *(f"{template} {generate_text(i, 20)}" for i in range(50)),
        f"{template} only",
    ]
    matches_df = find_benchmark_matches(
        documents(spark, [template, items[7]]), benchmark(spark, items)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (0, 50),
        (1, 7),
        (1, 50),
    ]


def test_handles_duplicate_null_and_short_items(spark):
    item = generate_text("item", 12)
    rows = [(7, item), (7, item), (3, item), (1, None), (2, "?!"), (None, "Yes, sir")]
    items_df = create_local_dataframe(spark, rows, "item_id bigint, text string")
    result_df = with_contamination(
        documents(spark, [item, "yes sir", "yes sir I do", "", None]), items_df
    )
    assert collect_sorted_rows(result_df.drop("text")) == [
        (0, True, 2, 3, 1.0),
        (1, True, 1, None, 1.0),
        *[(doc_id, False, 0, None, None) for doc_id in (2, 3, 4)],
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b c d e f"]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = collect_sorted_rows(find_benchmark_leaks(spark, sample_dir))
    assert actual == run_sql_file("benchmark_containment.sql", sample_dir)
    assert any(contaminated for _, contaminated, *_ in actual)
