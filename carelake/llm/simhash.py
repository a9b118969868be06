"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import itertools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json, udf

from carelake.llm.components import connected_components
from carelake.llm.expressions import null_to_empty
from carelake.llm.gray_index import find_spanning_edges
from carelake.llm.rows import document_key, temp_column_name
from carelake.operators.joins import broadcast_if_small
from carelake.operators.ranking import deduplicate_by_key
from carelake.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` for each row.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest ID in the connected component, and is null only if all of its IDs are null. Null
    and blank texts have fingerprint zero and are clustered normally. Other columns are dropped.
    """
    return _cluster_by_fingerprint(docs, shingle_words, max_distance).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ID, preserving its columns."""
    clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    key_col = temp_column_name()
    counts = clusters.groupBy(
        "key", (col("key") == col("first")).alias("is_first")
    ).count()
    # Most rows have a unique key and are retained, so join against the smaller set of duplicates.
    duplicate_keys = broadcast_if_small(
        counts.filter(~col("is_first") | (col("count") > 1))
    )
    join_key = col("key").alias(key_col)
    join_condition = document_key() == col(key_col)
    unique_docs = docs.join(
        duplicate_keys.select(join_key), join_condition, "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_first").select(join_key)
    if tied_keys.isEmpty():
        return unique_docs
    ties = docs.join(tied_keys, join_condition, "left_semi")
    ties = ties.select(document_key().alias("key"), struct("*").alias("row"))
    return unique_docs.union(
        deduplicate_by_key(ties, ["key"], [to_json("row")]).select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of ``text`` as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. Tokenization splits on ASCII
    whitespace and lowercases only A-Z. Every occurrence of a shingle counts, and a text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[i:] for i in range(min(shingle_words, len(words)))], strict=False
    )
    hash_iter = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its cluster's minimum key as ``first``.

    Fingerprints are deduplicated before the search, so exact duplicates share one index entry.
    """
    simhash_udf = udf(
        lambda text: fingerprint(text, shingle_words), "bigint", useArrow=True
    )
    simhash = simhash_udf(null_to_empty("text").cast("binary"))
    hashed_df = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    nodes = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(find_spanning_edges(nodes, max_distance))
    members = materialize(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    min_keys = materialize(members.groupBy("root").agg(F.min("first").alias("first")))
    return hashed_df.join(members.drop("first").join(min_keys, "root"), "fingerprint")
