"""Edge-case tests for all operators: null IDs, duplicates, column name conflicts, empty input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carelake.llm import quality_rules, warc
from carelake.llm.capture_index import build_capture_index
from carelake.llm.decontamination import with_contamination
from carelake.llm.html_extraction import extract_main_text
from carelake.llm.licenses import with_licenses
from carelake.llm.line_dedup import strip_repeated_blocks
from carelake.llm.lm_scoring import score_texts
from carelake.llm.queries import URL_RULES, compute_token_digests
from carelake.llm.simhash import find_near_duplicate_groups
from carelake.llm.url_filter import RULE_SCHEMA, with_url_verdict
from carelake.session import create_local_dataframe, new_scratch_path
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    benchmark,
    generate_text,
    with_conflicting_columns,
)

TEXT = generate_text("shared", 30)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, TEXT),
    (20, TEXT),
    (20, "same id"),
    (None, TEXT),
    (None, None),
]


def archive(spark, pages):
    archives = warc.write_archives(
        pages, new_scratch_path(spark), lit(None).cast("timestamp")
    )
    return build_capture_index(warc.read_captures(archives)).select(
        "page_id", "record_type", "url_key"
    )


OPERATORS = {
    "bpe": lambda spark, df: compute_token_digests(df),
    "decontamination": lambda spark, df: with_contamination(
        df, benchmark(spark, [TEXT])
    ),
    "measures": lambda spark, df: quality_rules.with_text_metrics(df),
    "quality": lambda spark, df: quality_rules.with_verdict(
        df, quality_rules.BASE_RULES
    ),
    "html": lambda spark, df: extract_main_text(df),
    "warc": archive,
    "simhash": lambda spark, df: find_near_duplicate_groups(df),
    "licenses": lambda spark, df: with_licenses(df),
    "urls": lambda spark, df: with_url_verdict(
        df, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ),
    "scoring": lambda spark, df: score_texts(df, col("doc_id") == 3).select(
        "doc_id", "n_known", F.round("score", 6).alias("score")
    ),
    "lines": lambda spark, df: strip_repeated_blocks(df),
}


def table(spark, rows):
    """Build a DataFrame with both document and page columns."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).withColumns(
        {
            "page_id": col("doc_id"),
            "url": expr("'http://a.net/' || text"),
            "html": col("text"),
        }
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_unaffected_by_conflicting_columns(spark, name):
    baseline_df = OPERATORS[name](spark, table(spark, ROWS))
    with_conflicts_df = OPERATORS[name](
        spark, with_conflicting_columns(table(spark, ROWS)).repartition(3)
    )
    baseline_rows = collect_sorted_rows(baseline_df)
    assert [row[:1] for row in baseline_rows] == sort_rows(row[:1] for row in ROWS)
    assert collect_sorted_rows(with_conflicts_df, *baseline_df.columns) == baseline_rows


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](spark, table(spark, [])).collect() == []
