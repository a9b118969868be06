"""Detect benchmark items in documents using MinHash containment search in pure Spark SQL.

A short item in a long document has a Jaccard similarity near zero, so fixed-length signatures would
miss it. Items and documents are therefore partitioned by shingle count, and each partition has its
own bottom-k MinHash sketch length:

- An item's sketch is longer than the number of missing shingles allowed for any item in its
  partition, so a document that contains the item must overlap the sketch.
- A document's sketch includes every hash up to the largest sketch hash among the item partitions
  that a document of its size could contain.

The search therefore has no false negatives, and candidates are verified against the exact shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carelake.llm.expressions import (
    let,
    matches,
    null_to_empty,
    shingle_hashes,
    shingles,
)
from carelake.llm.rows import document_key, temp_column_name, with_lookup_columns
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import count_by
from carelake.session import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Hashes added beyond the minimum sketch length; each one reduces false-positive candidates.
EXTRA_SKETCH_HASHES = 2
# Shingles in more items than this, such as "which of the following is", are added to sketches last.
# Otherwise every document with a benchmark's template would be a candidate for all of its items.
TEMPLATE_ITEMS = 8


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Flag documents that contain items from ``benchmark`` (``item_id``, ``text``).

    A document contains an item if it has at least ``min_containment`` of the item's distinct
    shingles, ignoring case and punctuation. Adds ``contaminated``, ``n_items``, and the best
    match's ``item_id`` and ``containment`` (both null if there is no match). Ties are broken by the
    smallest ``item_id``.

    A text shorter than ``shingle_words`` forms a single shingle, so such an item only matches a
    document with the same words. Null or wordless texts never match. Duplicate items count once.
    """
    item_matches = find_benchmark_matches(
        docs, benchmark, shingle_words, min_containment
    )
    best = F.min(struct((-col("containment")).alias("lack"), "item_id", "containment"))
    summary = item_matches.groupBy("key").agg(
        count("*").alias("n_items"), best.alias("best")
    )
    return with_lookup_columns(
        docs,
        document_key(),
        broadcast_if_small(summary),
        lambda match: {
            "contaminated": match.isNotNull(),
            "n_items": zeroifnull(match["n_items"]),
            "item_id": match["best"]["item_id"],
            "containment": match["best"]["containment"],
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the columns unchanged."""
    item_matches = find_benchmark_matches(
        docs, benchmark, shingle_words, min_containment
    )
    key_column = temp_column_name()
    contaminated = broadcast_if_small(
        item_matches.select(col("key").alias(key_column)).distinct()
    )
    return docs.join(contaminated, document_key() == col(key_column), "left_anti")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the document ``key``, ``doc_id``, ``item_id`` and ``containment`` of every match."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    words = matches(lower(null_to_empty("text")), WORD_PATTERN)
    hashes = shingle_hashes(words, shingle_words)
    shingle_texts = shingles(words, shingle_words)
    keyed = docs.select(document_key().alias("key"), "text")
    items = _sketch_items(benchmark, hashes, shingle_texts, min_containment)
    candidates = materialize(_find_candidate_pairs(keyed, hashes, items))

    # Build shingle strings only for candidate documents, and shuffle only those found in an item.
    item_shingles = items.select(
        "item", "item_id", "size", "needed", explode("shingles").alias("shingle")
    )
    item_shingles = broadcast_if_small(item_shingles)
    shared_shingles = (
        keyed.join(
            broadcast_if_small(candidates.select("key").distinct()), "key", "left_semi"
        )
        .select("key", explode(shingle_texts).alias("shingle"))
        .join(item_shingles.select("shingle"), "shingle", "left_semi")
    )
    return (
        candidates.join(item_shingles, "item")
        .join(shared_shingles.distinct(), ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_id", "size", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select(
            "key",
            col("key.id").alias("doc_id"),
            "item_id",
            (col("count") / col("size")).alias("containment"),
        )
    )


def _partition_bound(size: Column) -> Column:
    """Return the power-of-two upper bound that identifies a set's size partition."""
    return F.pow(lit(2), length(F.bin(size))).cast("bigint")


def _sketch_items(
    benchmark: DataFrame, hashes: Column, shingle_texts: Column, min_containment: float
) -> DataFrame:
    def min_overlap(size: Column) -> Column:
        return greatest(ceil(F.round(size * min_containment, 6)), lit(1))

    bound = _partition_bound(col("size"))
    sketch_length = (bound - min_overlap(bound) + 1 + EXTRA_SKETCH_HASHES).cast("int")
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        array_distinct(shingle_texts).alias("shingles"),
        array_distinct(hashes).alias("hashes"),
    )
    items = materialize(items).withColumn("size", F.size("shingles"))

    item_hashes = items.select("item", explode("hashes").alias("hash"))
    template_hashes = broadcast_if_small(
        count_by(item_hashes, "hash").filter(col("n") > TEMPLATE_ITEMS)
    )
    hash_order = sort_array(collect_list(struct(zeroifnull("n"), "hash")))["hash"]
    ranked_hashes = (
        item_hashes.join(template_hashes, "hash", "left")
        .groupBy("item")
        .agg(hash_order.alias("order"))
    )
    sketches = items.join(ranked_hashes, "item").withColumns(
        {
            "needed": min_overlap(col("size")),
            "bound": bound,
            "sketch": F.slice("order", 1, sketch_length),
        }
    )
    return materialize(sketches.drop("hashes", "order"))


def _find_candidate_pairs(
    docs: DataFrame, hashes: Column, items: DataFrame
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose sketches overlap enough to be a possible match."""
    # Collects only one row per power of two.
    partition_stats = (
        items.groupBy("bound")
        .agg(F.min("needed"), F.max(array_max("sketch")))
        .collect()
    )

    def build_sketch(hashes: Column) -> Column:
        bound = _partition_bound(F.size(hashes))
        null_hash = lit(None).cast("bigint")
        thresholds = [
            when(bound >= min_overlap, max_hash)
            for _, min_overlap, max_hash in partition_stats
        ]
        threshold = array_max(array(null_hash, *thresholds))
        return let(
            threshold,
            lambda threshold: F.filter(hashes, lambda value: value <= threshold),
        )

    min_shared = F.size("sketch") - (col("size") - col("needed"))
    index = items.select(
        "item", min_shared.alias("min_shared"), explode("sketch").alias("hash")
    )
    return (
        docs.select("key", explode(let(hashes, build_sketch)).alias("hash"))
        .join(broadcast_if_small(index), "hash")
        .groupBy("key", "item", "min_shared")
        .count()
        .filter(col("count") >= col("min_shared"))
        .select("key", "item")
    )
