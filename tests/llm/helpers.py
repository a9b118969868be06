"""Helpers for building small test corpora. All texts are synthetic, some deliberately malformed."""

import random
from collections.abc import Iterable, Mapping
from importlib import resources

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.session import create_local_dataframe
from tests.helpers import sort_rows

SYLLABLES = "ba de ki lo mu na pe ri so tu ve wi za gé öl ün".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "a b c d",
    "it's they'll  we've\n\n  indented\t\ttabs   \r\nend ",
    "ÀÉ İstanbul \u212a ß 中文字符 😀😀 عربى e\u0301 ٣٤ ½",
    "no\u00a0break\u2003em\u2028line\u0085next\x1cfile\x00nul",
    "<|endoftext|> #*$%&|<> 1234567890",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key row first count hash words lines block value bucket item item_id size
    fingerprint component_id contaminated n_words score labels host path rule verdict held_out
    token_ids decoded digest payload template rejected_by deleted_lines col pos a.b""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable | Mapping, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or from an ID-to-text mapping."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_df(spark, rows).repartition(num_partitions)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def benchmark(spark: SparkSession, texts: Iterable) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def collect_by_id(df: DataFrame, column: str) -> dict:
    """Collect a column into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], column).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def run_sql_file(name: str, data_dir: str) -> list[tuple]:
    """Run a SQL file from ``carelake.llm`` in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(conn.sql(resources.read_text("carelake.llm", name)).fetchall())
