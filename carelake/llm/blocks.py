"""Join per-word results onto a corpus without shuffling individual word occurrences.

Documents are grouped into *blocks* of several megabytes. Each block is dictionary-encoded: it stores
its distinct words once, plus a dictionary index (*slot*) for every position. Only the dictionaries
are shuffled: they are hash-partitioned into *buckets*, and each bucket's results are joined back to
the blocks, which are never shuffled. This prevents frequent words from skewing the shuffle.
"""

import itertools
import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carelake.session import new_scratch_path, shuffle_partitions

BLOCK_BYTES = 16 * 2**20
BYTES_PER_ROW = 64
VALUES_PER_BUCKET = 500_000
LOOKUP_RESULT_SCHEMA = "bucket int, block bigint, answers binary"
# Each block is a large row, so Parquet must check the row group size after every row.
BLOCK_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(BLOCK_BYTES),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

Fields = dict[str, pa.Array | bytes | int]


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words sorted by hash, and the dictionary index of each input word."""
    encoded = words.dictionary_encode()
    order = argsort_by_hash(encoded.dictionary)
    return (
        encoded.dictionary.take(order),
        _invert_permutation(order)[encoded.indices.to_numpy()],
    )


def argsort_by_hash(values: pa.Array) -> np.ndarray:
    """Return the indices that sort values by hash, which makes each bucket's values contiguous."""
    return np.argsort(_hash_values(values), kind="stable")


def compress_indices(indices: np.ndarray) -> bytes:
    """Compress dictionary indices after remapping them by frequency rank and splitting byte planes."""
    counts = np.bincount(indices)
    ranks = _invert_permutation(np.argsort(-counts, kind="stable"))[indices]
    payload = np.concatenate(
        [[len(counts)], counts, ranks], dtype="<i4", casting="unsafe"
    )
    return zstandard.compress(payload.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def decompress_indices(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    payload = np.stack(byte_planes, axis=1).view("<i4").ravel()
    counts, ranks = np.split(payload[1:], [payload[0]])
    return np.argsort(-counts, kind="stable").astype(np.int32)[ranks]


def lengths_to_offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Blocks:
    """A table with one row per block, bucketed by ``block`` so that joins do not shuffle it."""

    rows: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        encode_block: Callable[[pa.Table], Fields],
        schema: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Blocks":
        """Group rows into blocks by ``text`` size and write the ``encode_block`` output for each.

        Block boundaries depend on row order. Materializing the blocks ensures that downstream
        stages and retried tasks all see the same boundaries.
        """

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = itertools.count(TaskContext.get().partitionId() << 32)
            for rows in _split_into_blocks(batches, block_bytes):
                fields = {"block": next(block_ids), **encode_block(rows)}
                pa.default_memory_pool().release_unused()
                yield pa.record_batch(
                    {
                        name: _to_single_row_array(value)
                        for name, value in fields.items()
                    }
                )

        spark = texts.sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_partitions = min(shuffle_partitions(spark), max_buckets)
        table_name = f"carelake_blocks_{uuid.uuid4().hex}"
        writer = texts.mapInArrow(encode_partition, f"block bigint, {schema}").write
        writer.bucketBy(num_partitions, "block").saveAsTable(
            table_name,
            format="parquet",
            path=new_scratch_path(spark),
            **BLOCK_FILE_OPTIONS,
        )
        blocks_df = spark.table(table_name)
        # The catalog entry was only needed for bucketing. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")
        return cls(blocks_df, num_partitions)

    def deal(self, values_col: str, counts_col: str | None = None) -> "Parcels":
        """Prepare the array column ``values_col`` and its optional counts for hash partitioning."""
        exploded_df = self.rows.select(explode(values_col).alias("value"))
        distinct_count = exploded_df.agg(approx_count_distinct("value")).first()[0]
        num_buckets = max(
            self.partitions, math.ceil(distinct_count / VALUES_PER_BUCKET)
        )
        columns_by_alias = {"values": values_col} | (
            {"counts": counts_col} if counts_col else {}
        )
        columns = [col(column).alias(name) for name, column in columns_by_alias.items()]
        return Parcels(
            self.rows.select("block", *columns),
            exploded_df.schema[0].dataType,
            num_buckets,
        )

    def reassemble(
        self,
        columns: list[str],
        results: dict[str, "Answers"],
        build_output: Callable[[Fields], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Join results to their blocks as arrays in dictionary order, then apply ``build_output``."""
        joined_df = self.rows.select("block", *columns)
        for name, (segments, _) in results.items():
            sorted_results = sort_array(collect_list(struct("bucket", "answers")))[
                "answers"
            ]
            by_block = segments.repartition(self.partitions, "block").groupBy("block")
            joined_df = joined_df.join(
                by_block.agg(sorted_results.alias(name)).hint("merge"), "block", "left"
            )
            joined_df = joined_df.withColumn(name, coalesce(name, array()))
        result_types = {name: result_type for name, (_, result_type) in results.items()}

        def build_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                yield from build_output(
                    row
                    | {
                        name: _decompress_segments(row[name], result_types[name])[0]
                        for name in result_types
                    }
                )

        return joined_df.mapInArrow(build_partition, schema)


class Answers(NamedTuple):
    """Compressed segments holding one result per value, ready to be joined back to their blocks."""

    parcels: DataFrame
    answer_type: pa.DataType


@dataclass(frozen=True)
class Parcels:
    """Block dictionaries, split into one compressed segment per block and bucket.

    Each task streams the segments of one bucket and keeps only its distinct values in memory. The
    bucket count scales with the estimated cardinality, which bounds memory use per task.
    """

    lists: DataFrame
    value_type: DataType
    buckets: int

    def totals(self) -> DataFrame:
        """Return each distinct ``value`` in the corpus with its total ``count`` and ``bucket``."""
        value_type = to_arrow_type(self.value_type)
        num_buckets = self.buckets

        def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = pa.schema({"value": value_type, "count": pa.int64()}).empty_table()
            for segments in batches:
                values, _ = _decompress_segments(segments["values"], value_type)
                counts, _ = _decompress_segments(segments["counts"], pa.int64())
                combined = pa.concat_tables(
                    [totals, pa.table([values, counts], schema=totals.schema)]
                )
                aggregated = combined.group_by("value", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                totals = aggregated.rename_columns({"count_sum": "count"})
            for batch in totals.to_batches():
                yield batch.append_column(
                    "bucket", pa.array(_assign_buckets(batch["value"], num_buckets))
                )

        schema = f"value {self.value_type.simpleString()}, count bigint, bucket int"
        return self._in_buckets(self._cut(self.lists)).mapInArrow(sum_counts, schema)

    def compute_once(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ) -> Answers:
        """Apply ``compute`` once per distinct value in the corpus and return the results by segment."""
        value_type = to_arrow_type(self.value_type)

        def compute_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cached_values = pa.array([], value_type)
            cached_results = pa.array([], result_type)
            for segments in batches:
                values, offsets = _decompress_segments(segments["values"], value_type)
                new_values = values.filter(
                    pc.invert(pc.is_in(values, cached_values))
                ).unique()
                cached_values, cached_results = map(
                    pa.concat_arrays,
                    (
                        [cached_values, new_values],
                        [cached_results, compute(new_values)],
                    ),
                )
                yield _build_result_batch(
                    segments,
                    cached_results.take(pc.index_in(values, cached_values)),
                    offsets,
                )

        segments_df = self._in_buckets(self._cut(self.lists.drop("counts")))
        return Answers(
            segments_df.mapInArrow(compute_partition, LOOKUP_RESULT_SCHEMA), result_type
        )

    def look_up(self, lookup_df: DataFrame, column: str) -> Answers:
        """Look up ``column`` for each value, keyed by the ``bucket`` and ``value`` from ``totals``."""
        value_type = to_arrow_type(self.value_type)

        def look_up_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = []
            for batch in batches:
                entries.append(
                    batch.filter(batch["block"].is_null()).select(["value", column])
                )
                if segments := batch.filter(batch["block"].is_valid()):
                    entries = [lookup := pa.concat_batches(entries)]
                    values, offsets = _decompress_segments(
                        segments["values"], value_type
                    )
                    indices = pc.index_in(values, lookup["value"])
                    yield _build_result_batch(
                        segments, lookup[column].take(indices), offsets
                    )

        entries_df = lookup_df.select("bucket", "value", column)
        combined_df = entries_df.unionByName(
            self._cut(self.lists.drop("counts")), allowMissingColumns=True
        )
        entries_first_df = self._in_buckets(combined_df).sortWithinPartitions(
            isnotnull("block")
        )
        result_type = to_arrow_type(lookup_df.schema[column].dataType)
        return Answers(
            entries_first_df.mapInArrow(look_up_partition, LOOKUP_RESULT_SCHEMA),
            result_type,
        )

    def _cut(self, dictionaries: DataFrame) -> DataFrame:
        num_buckets = self.buckets
        array_columns = dictionaries.drop("block").columns

        def split_by_bucket(row: Fields) -> pa.RecordBatch:
            bucket_ids, sizes = np.unique(
                _assign_buckets(row["values"], num_buckets), return_counts=True
            )
            keys = {
                "bucket": bucket_ids,
                "block": np.full(len(bucket_ids), row["block"]),
            }
            return pa.record_batch(
                keys
                | {
                    name: _compress_segments(row[name], lengths_to_offsets(sizes))
                    for name in array_columns
                }
            )

        schema = ", ".join(
            [
                "bucket int, block bigint",
                *(f"`{name}` binary" for name in array_columns),
            ]
        )
        return dictionaries.mapInArrow(
            lambda batches: map(split_by_bucket, _iter_rows(batches)), schema
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.buckets, "bucket")


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, flushing each once its size reaches or exceeds ``block_bytes``."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + BYTES_PER_ROW
            )
            num_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_single_row_array(value: pa.Array | bytes | int) -> pa.Array:
    if isinstance(value, pa.Array):
        return pa.ListArray.from_arrays([0, len(value)], value)
    return pa.array([value])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Fields]:
    for batch in batches:
        for cells in zip(*batch.columns, strict=True):
            yield {
                name: cell.values if isinstance(cell, pa.ListScalar) else cell.as_py()
                for name, cell in zip(batch.column_names, cells, strict=True)
            }


def _compress_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` and compress each segment."""
    segments = (
        pa.record_batch([values[start:stop]], [""])
        for start, stop in itertools.pairwise(offsets)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(batch.serialize()) for batch in segments], pa.binary()
    )


def _decompress_segments(
    compressed: pa.Array, value_type: pa.DataType
) -> tuple[pa.Array, np.ndarray]:
    """Invert ``_compress_segments``, returning the original values and offsets."""
    schema = pa.schema({"": value_type})
    decompressor = zstandard.ZstdDecompressor()
    buffers = (
        pa.py_buffer(decompressor.decompress(data)) for data in compressed.to_pylist()
    )
    segments = [pa.ipc.read_record_batch(buffer, schema)[0] for buffer in buffers]
    values = pa.chunked_array(segments, value_type).combine_chunks()
    return values, lengths_to_offsets(np.array([len(segment) for segment in segments]))


def _build_result_batch(
    segments: pa.RecordBatch, results: pa.Array, offsets: np.ndarray
) -> pa.RecordBatch:
    return segments.select(["bucket", "block"]).append_column(
        "answers", _compress_segments(results, offsets)
    )


def _assign_buckets(values: pa.Array, num_buckets: int) -> np.ndarray:
    return (_hash_values(values) * num_buckets >> 32).astype(np.int32)


def _hash_values(values: pa.Array) -> np.ndarray:
    """Compute 32-bit hashes of integers or byte strings."""
    np_values = values.to_numpy(zero_copy_only=False)
    if pa.types.is_integer(values.type):
        return np_values.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> 32
    return np.fromiter(map(zlib.crc32, np_values), np.uint64, len(np_values))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
