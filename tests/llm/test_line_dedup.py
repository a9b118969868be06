"""Tests for deduplicating blocks of lines across documents."""

import itertools
import random

import pytest

from carelake.llm.line_dedup import drop_repeated_blocks, strip_repeated_blocks
from carelake.llm.queries import dedup_lines
from carelake.llm.tables import read_documents
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import collect_by_id, make_documents_df, documents, generate_text


def text(letters):
    """Build one line per character: eight words if uppercase, blank if a space, else one word."""
    return "\n".join(
        generate_text(char, 8) if char.isupper() else char.strip() for char in letters
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        pytest.param(["ABC", "XABY"], ["ABC", "XY"], id="a shared block"),
        pytest.param(["AB", "AB", "AB"], ["AB", "", ""], id="copies"),
        pytest.param(["ABCD", "CDXAB"], ["ABCD", "X"], id="moved blocks"),
        pytest.param(["AXA", "AYAZA"], ["AXA", "YZ"], id="a line that is not unique"),
        pytest.param(["AbC", "XbY"], ["AbC", "XbY"], id="a short line alone"),
        pytest.param(
            ["Zb", "Ab C", "XAb CY"], ["Zb", "Ab C", "XY"], id="short lines in a block"
        ),
        pytest.param(
            ["Xabcde", "abcdeY"], ["Xabcde", "Y"], id="a block of short lines"
        ),
        pytest.param(
            ["A", "B", "AXB", "XY"], ["A", "B", "X", "Y"], id="several sources"
        ),
        pytest.param(
            ["ab", "cde", "abcde", "XabcdeY"],
            ["ab", "cde", "abcde", "XY"],
            id="short lines that each stood elsewhere first",
        ),
        pytest.param(
            ["b", "A", "Ab", "XAb"], ["b", "A", "b", "X"], id="a short end of a block"
        ),
    ],
)
@pytest.mark.parametrize("max_rare_count", [1, 100])
def test_removes_duplicate_blocks_from_later_documents(
    spark, before, after, max_rare_count
):
    result_df = strip_repeated_blocks(
        documents(spark, map(text, before)), 5, max_rare_count
    )
    assert collect_by_id(result_df, "text") == dict(enumerate(map(text, after)))


def find_duplicate_lines(texts, min_block_words):
    """Yield the indices of each text's non-blank duplicate lines, found by brute force.

    A line is a duplicate if it is part of a block of at least ``min_block_words`` words that
    also appears in an earlier text.
    """
    seen = set()
    for lines in (tuple(text.split("\n")) for text in texts):
        spans = list(itertools.combinations(range(len(lines) + 1), 2))
        yield {
            line_index
            for start, stop in spans
            if lines[start:stop] in seen
            and len(" ".join(lines[start:stop]).split()) >= min_block_words
            for line_index in range(start, stop)
            if lines[line_index]
        }
        seen.update(lines[start:stop] for start, stop in spans)


@pytest.mark.parametrize(
    ("min_block_words", "max_rare_count"), [(5, 100), (3, 1), (10, 10_000)]
)
def test_deleted_lines_match_brute_force_search(spark, min_block_words, max_rare_count):
    rng = random.Random(min_block_words)
    texts = [
        text(rng.choices("aaabbbccd AB", k=rng.randrange(1, 25))) for _ in range(300)
    ]
    result_df = strip_repeated_blocks(
        documents(spark, texts), min_block_words, max_rare_count
    )
    deleted_lines = collect_by_id(result_df, "deleted_lines")
    for doc_id, expected in enumerate(find_duplicate_lines(texts, min_block_words)):
        lines = texts[doc_id].split("\n")
        assert {
            line_index for line_index in deleted_lines[doc_id] if lines[line_index]
        } == expected


def test_keeps_repeated_passage_only_in_first_document(spark, join_strategy):
    passage = "\n".join(generate_text(f"verse {i}", 3) for i in range(20))
    texts = {
        i: f"{generate_text(i, 9)}\n{passage}\n{generate_text(-i, 9)}"
        for i in range(1, 400)
    }
    actual = collect_by_id(strip_repeated_blocks(documents(spark, texts)), "text")
    assert actual == {
        i: f"{generate_text(i, 9)}\n{generate_text(-i, 9)}" for i in texts
    } | {1: texts[1]}


def test_deduplicates_long_document_against_all_sources(spark):
    lines = [generate_text(i, 6) for i in range(20_000)]
    texts = [*lines[:2000], "\n".join(lines), "\n".join(["new", *reversed(lines)])]
    actual = collect_by_id(strip_repeated_blocks(documents(spark, texts)), "text")
    assert actual == dict(enumerate([*lines[:2000], "\n".join(lines[2000:]), "new"]))


def test_surrounding_whitespace_is_ignored_in_matching_and_preserved_in_output(spark):
    line = generate_text("shared", 8)
    result_df = strip_repeated_blocks(
        documents(spark, [line, f" own \r\n\t{line} \r\n\nend\n", None])
    )
    assert collect_sorted_rows(result_df) == [
        (0, line, []),
        (1, " own \r\n\nend\n", [1]),
        (2, None, []),
    ]


def test_drops_only_rows_emptied_by_deduplication(spark):
    rows = [
        (1, text("A")),
        (1, text("A")),
        (2, text("A ")),
        (None, text("AB")),
        (3, ""),
        (4, None),
    ]
    actual = collect_sorted_rows(drop_repeated_blocks(make_documents_df(spark, rows)))
    assert actual == [
        (None, text("B")),
        (1, text("A")),
        (1, text("A")),
        (3, ""),
        (4, None),
    ]


def test_query_removes_long_duplicate_lines_and_keeps_unseen_lines(spark, sample_dir):
    results = {row.doc_id: row for row in dedup_lines(spark, sample_dir).collect()}
    seen = set()
    for doc_id, original in sorted(
        collect_by_id(read_documents(spark, sample_dir), "text").items()
    ):
        lines, remaining_lines = original.split("\n"), results[doc_id].text.split("\n")
        unseen_lines = [
            line for line in lines if line.strip() and line.strip() not in seen
        ]
        assert [
            line
            for line in remaining_lines
            if line.strip() and line.strip() not in seen
        ] == unseen_lines
        assert all(
            len(line.split()) < 5 for line in remaining_lines if line.strip() in seen
        )
        assert results[doc_id].n_deleted_chars == len(original) - len(
            results[doc_id].text
        )
        seen.update(line.strip() for line in lines)
