"""Deduplicate blocks of lines across documents using pairwise alignment.

Each document containing a shared rare line is paired with the first document that contains it, so
the pair count scales with the number of lines, not quadratically with duplicate group size. Each
pair's line hashes are aligned by patience diff, and common blocks are removed from the later
document. The search does not use the raw text.
"""

import bisect
import itertools
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    md5,
    size,
    sort_array,
    split,
    struct,
    transform,
    udf,
    unhex,
    when,
)

from carelake.llm.alignment import find_common_blocks
from carelake.llm.expressions import WHITESPACE, indexes, let, null_to_empty
from carelake.llm.rows import document_key, temp_column_name, with_lookup_columns
from carelake.operators.joins import broadcast_if_small
from carelake.session import materialize

MAX_RARE_COUNT = 100
MIN_BLOCK_WORDS = 5


def strip_repeated_blocks(
    docs: DataFrame,
    min_block_words: int = MIN_BLOCK_WORDS,
    max_rare_count: int = MAX_RARE_COUNT,
) -> DataFrame:
    """Remove repeated blocks from ``text`` and add their 0-based line numbers as ``deleted_lines``.

    Lines are split on line feeds and trimmed before comparison. Common blocks with fewer than
    ``min_block_words`` words are treated as coincidental and kept. Repeats within the first
    document that contains a line are also kept.

    A line is rare if it occurs at most ``max_rare_count`` times in the corpus, and one shared rare
    line produces a candidate pair. More frequent lines, such as a closing brace, do not indicate
    overlap by themselves. They produce a pair once they reach ``min_block_words`` words, alone or
    hashed with adjacent lines. No block is therefore missed, regardless of how many documents
    contain it or where its individual lines first occur. Blank lines are removed only as part of
    an aligned block.

    Every row is returned, even if all its text is removed. Null text stays null. Rows with the
    same id and text are treated as one document and get the same result.
    """
    return with_lookup_columns(
        docs,
        document_key(),
        _find_lines_to_delete(docs, min_block_words, max_rare_count),
        lambda match: {
            "text": _remove_lines(match["lines"]),
            "deleted_lines": coalesce(match["lines"], array()),
        },
    )


def drop_repeated_blocks(
    docs: DataFrame,
    min_block_words: int = MIN_BLOCK_WORDS,
    max_rare_count: int = MAX_RARE_COUNT,
) -> DataFrame:
    """Like ``strip_repeated_blocks``, but add no column and drop rows that become blank."""
    unchanged_col = temp_column_name()
    deduped_df = with_lookup_columns(
        docs,
        document_key(),
        _find_lines_to_delete(docs, min_block_words, max_rare_count),
        lambda match: {
            "text": _remove_lines(match["lines"]),
            unchanged_col: match.isNull(),
        },
    )
    return deduped_df.filter(col(unchanged_col) | col("text").rlike(r"\S")).drop(
        unchanged_col
    )


def _find_lines_to_delete(
    docs: DataFrame, min_block_words: int, max_rare_count: int
) -> DataFrame:
    """Return the ``key`` and the ``lines`` to delete for each document with duplicate blocks."""

    @udf("array<int>", useArrow=True)
    def align_lines(
        later_hashes: list[bytes], word_counts: list[int], earlier_hashes: list[bytes]
    ) -> list[int]:
        return _find_common_lines(
            later_hashes, word_counts, earlier_hashes, min_block_words
        )

    def slice_around_shared_lines(
        column: str, side: str, other_side: str
    ) -> tuple[Column, Column]:
        """Return the start offset and array slice around the shared lines.

        A common block cannot be longer than the other document, so the UDF does not need the rest.
        """
        start = greatest(col(f"{side}_from") - col(f"{other_side}_size"), lit(0))
        length = col(f"{side}_to") + col(f"{other_side}_size") - start
        return start, F.slice(column, start + 1, length)

    signatures_df = materialize(_build_line_signatures(docs, min_block_words))
    start, later_hashes = slice_around_shared_lines("hashes", "later", "earlier")
    _, word_counts = slice_around_shared_lines("words", "later", "earlier")
    _, earlier_hashes = slice_around_shared_lines("hashes", "earlier", "later")
    duplicate_lines_df = (
        _find_candidate_pairs(signatures_df, min_block_words, max_rare_count)
        .join(
            signatures_df.select(col("key").alias("earlier_key"), "hashes"),
            "earlier_key",
        )
        .withColumn("earlier", earlier_hashes)
        .drop("hashes")
        .join(signatures_df, "key")
        .select(
            "key",
            start.alias("start"),
            explode(align_lines(later_hashes, word_counts, "earlier")),
        )
    )
    line_numbers = sort_array(collect_set(col("start") + col("col")))
    return broadcast_if_small(
        duplicate_lines_df.groupBy("key").agg(line_numbers.alias("lines"))
    )


def _find_common_lines(
    later_hashes: list[bytes],
    word_counts: list[int],
    earlier_hashes: list[bytes],
    min_block_words: int,
) -> list[int]:
    """Return the ``later_hashes`` indices in common blocks of ``min_block_words`` or more words."""
    common_lines = {
        line_number
        for block in find_common_blocks(later_hashes, earlier_hashes)
        if sum(word_counts[block.start : block.stop]) >= min_block_words
        for line_number in block
    }
    # The diff can align a short line with the wrong occurrence, which splits a block.
    word_counts_by_hash = dict(zip(later_hashes, word_counts, strict=True))
    line_numbers = range(len(later_hashes))
    earlier_word_counts = [
        word_counts_by_hash.get(line_hash, min_block_words)
        for line_hash in earlier_hashes
    ]
    earlier_blocks = {
        b"".join(earlier_hashes[block])
        for block in _find_minimal_blocks(earlier_word_counts, min_block_words)
    }
    for block in _find_minimal_blocks(word_counts, min_block_words):
        if b"".join(later_hashes[block]) in earlier_blocks:
            common_lines.update(line_numbers[block])
    return sorted(common_lines)


def _find_minimal_blocks(
    word_counts: Sequence[int], min_block_words: int
) -> set[slice]:
    """Return the shortest blocks that start or end at a line too short to be a block by itself."""
    prefix_sums, blocks = [0, *itertools.accumulate(word_counts)], set()
    for line_number, count in enumerate(word_counts):
        if 0 < count < min_block_words:
            stop = bisect.bisect_left(
                prefix_sums, prefix_sums[line_number] + min_block_words
            )
            start = (
                bisect.bisect_right(
                    prefix_sums, prefix_sums[line_number + 1] - min_block_words
                )
                - 1
            )
            blocks |= {slice(line_number, stop), slice(start, line_number + 1)}
    return {
        block for block in blocks if block.start >= 0 and block.stop <= len(word_counts)
    }


def _build_line_signatures(docs: DataFrame, min_block_words: int) -> DataFrame:
    """Compute each document's 128-bit line hashes and word counts, capped at ``min_block_words``.

    ``runs`` holds the start and hash of each block from ``_find_minimal_blocks``.
    """

    @udf("array<struct<pos: int, hash: binary>>", useArrow=True)
    def hash_minimal_blocks(
        hashes: list[bytes], word_counts: list[int]
    ) -> list[tuple[int, bytes]]:
        blocks = _find_minimal_blocks(word_counts, min_block_words)
        return [
            (block.start, xxhash.xxh3_128_digest(b"".join(hashes[block])))
            for block in blocks
        ]

    def count_words(line: Column) -> Column:
        return when(line == "", 0).otherwise(size(split(line, r"\s+", min_block_words)))

    trimmed_lines = transform(
        split(null_to_empty("text"), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    signatures_df = docs.select(
        document_key().alias("key"), trimmed_lines.alias("lines")
    ).select(
        "key",
        transform("lines", lambda line: unhex(md5(line))).alias("hashes"),
        transform("lines", count_words).alias("words"),
    )
    return signatures_df.dropDuplicates(["key"]).withColumn(
        "runs", hash_minimal_blocks("hashes", "words")
    )


def _find_candidate_pairs(
    signatures_df: DataFrame, min_block_words: int, max_rare_count: int
) -> DataFrame:
    """Return overlapping document pairs with their line counts and the spans of matching lines."""

    def build_signature(pos: Column, hash_value: Column, word_count: Column) -> Column:
        return struct(
            pos.alias("pos"), hash_value.alias("hash"), word_count.alias("words")
        )

    line_signatures = transform(
        "hashes",
        lambda line_hash, pos: build_signature(pos, line_hash, col("words")[pos]),
    )
    block_signatures = transform(
        "runs",
        lambda block: build_signature(
            block["pos"], block["hash"], lit(min_block_words)
        ),
    )
    occurrences_df = signatures_df.select(
        "key",
        size("hashes").alias("size"),
        inline(concat(line_signatures, block_signatures)),
    )
    occurrences_df = occurrences_df.filter(col("words") > 0)
    hash_counts_df = occurrences_df.groupBy("hash", "words").agg(
        F.min(struct("key", "size", "pos")).alias("first"), F.count("*").alias("count")
    )
    is_rare_or_long = (col("count") <= max_rare_count) | (
        col("words") >= min_block_words
    )
    shared_hashes_df = hash_counts_df.filter(
        (col("count") > 1) & is_rare_or_long
    ).select("hash", "first")
    return (
        occurrences_df.join(broadcast_if_small(shared_hashes_df), "hash")
        .filter(col("key") != col("first.key"))
        .groupBy("key", col("first.key").alias("earlier_key"))
        .agg(
            F.min("pos").alias("later_from"),
            F.max("pos").alias("later_to"),
            F.max("size").alias("later_size"),
            F.min("first.pos").alias("earlier_from"),
            F.max("first.pos").alias("earlier_to"),
            F.max("first.size").alias("earlier_size"),
        )
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indexes(size(lines)), line_numbers)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
