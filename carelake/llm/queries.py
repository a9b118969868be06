"""Queries that run each operator on its full table in a data directory with production settings."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from carelake.llm import bpe, quality_rules
from carelake.llm.capture_index import build_capture_index
from carelake.llm.decontamination import with_contamination
from carelake.llm.html_extraction import extract_main_text
from carelake.llm.licenses import with_licenses
from carelake.llm.line_dedup import strip_repeated_blocks
from carelake.llm.lm_scoring import score_texts
from carelake.llm.simhash import find_near_duplicate_groups
from carelake.llm.tables import read_benchmark, read_documents, read_pages
from carelake.llm.url_filter import RULE_SCHEMA, with_url_verdict
from carelake.llm.warc import read_captures, write_archives
from carelake.session import create_local_dataframe, new_scratch_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FOLDS = 10


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and decoded bytes."""
    return compute_token_digests(read_documents(spark, data_dir)).drop("token_ids")


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, token count and digests for verification by a loader."""

    @arrow_udf("string")
    def hash_token_ids(token_id_lists: pa.Array) -> pa.Array:
        packed = (np.asarray(ids.values, "<u4") for ids in token_id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the best-matching item."""
    flagged_df = with_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's metrics, whether it fails a base rule, and whether it passes all rules.

    The base rules are derived from the metrics, so the cascade contains only the style rules.
    """
    docs = read_documents(spark, data_dir)
    metrics_df = quality_rules.with_text_metrics(docs)
    cascade = quality_rules.build_rule_cascade(docs, quality_rules.STYLE_RULES)
    n_words = col("n_words")
    is_repetitive = quality_rules.is_repetitive(col("n_repeat_words"), n_words)
    base_failed = (n_words < quality_rules.MIN_WORDS) | is_repetitive
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & cascade.isNull()).alias("kept"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_pages(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back, and list the captures in index order.

    The table has no fetch timestamps, so every record gets the placeholder for an unknown date.
    """
    null_timestamp = lit(None).cast("timestamp")
    archives = write_archives(
        read_pages(spark, data_dir), new_scratch_path(spark), null_timestamp
    )
    return build_capture_index(read_captures(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
        "capture_no",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the detected license statements, one row per document."""
    return with_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL, without normalizing the host."""
    rules_df = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    verdicts_df = with_url_verdict(
        read_pages(spark, data_dir), rules_df, bare_hosts=False
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language model scores for all documents, holding out 10% by a hash of the id."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    return score_texts(read_documents(spark, data_dir), held_out)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks that occur in earlier documents, and count the deleted lines and characters."""
    docs = read_documents(spark, data_dir).withColumn("n_chars", length("text"))
    return strip_repeated_blocks(docs).select(
        "doc_id",
        "text",
        size("deleted_lines").cast("bigint").alias("n_deleted_lines"),
        zeroifnull(col("n_chars") - length("text"))
        .cast("bigint")
        .alias("n_deleted_chars"),
    )
