"""Exact nearest-neighbour search without materializing a cross join.

Queries are rows of ``(query_id, vector)`` and items rows of ``(item_id, vector)``. Each task
computes a distance matrix between a block of queries and a batch of items and emits the local top-k
per query; Spark then merges those candidates. The metric determines the vector representation.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from carelake.functions.distances import Metric, index_in
from carelake.operators.joins import fits_broadcast
from carelake.operators.ranking import top_k_per_key
from carelake.session import materialize_with_metrics

QUERIES_PER_BLOCK = 256
QUERIES_PER_TILE = 20_000
ITEMS_PER_TILE = 20_000
DISTANCE_DECIMALS = 6


def exact_nearest(
    queries: DataFrame,
    items: DataFrame,
    metric: Metric,
    k: int,
    filters: Sequence[str] = (),
    places: int | None = DISTANCE_DECIMALS,
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``(query_id, position, item_id, distance)``.

    Distances are rounded to ``places`` decimals and ties are broken by the smaller id, so the
    result does not depend on partitioning. ``filters`` names columns present on both sides: an
    item must match the query on each one where the query's value is not null.

    Queries are broadcast when small enough, so the items are scanned once and never shuffled.
    Otherwise both sides are partitioned into tiles of bounded size.
    """
    queries = queries.select("query_id", "vector", *filters)
    queries, stats = materialize_with_metrics(queries, is_small=fits_broadcast(queries))
    items = items.select("item_id", "vector", *filters)
    schema = (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("item_id", items.schema["item_id"].dataType)
        .add("distance", DoubleType())
    )

    def rounded_metric(query_vectors: pa.Array, item_vectors: pa.Array) -> np.ndarray:
        distances = metric(query_vectors, item_vectors)
        return (
            distances
            if places is None
            else np.floor(distances * 10**places + 0.5) / 10**places
        )

    def find_candidates(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        candidate_batches = _search_tile(
            query_table, item_table, rounded_metric, k, filters
        )
        return pa.Table.from_batches(candidate_batches, to_arrow_schema(schema))

    if stats["is_small"]:
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_candidates(
                    broadcast_queries.value, pa.table(batch)
                ).to_batches()

        candidates = items.mapInArrow(search_partition, schema)
    else:
        query_tiles, item_tiles = _replicate_to_tiles(queries, items)
        tiles = query_tiles.groupBy("tile").cogroup(item_tiles.groupBy("tile"))
        candidates = tiles.applyInArrow(find_candidates, schema)
    nearest = top_k_per_key(candidates, ["query_id"], ["distance", "item_id"], k)
    return nearest.select("query_id", "position", "item_id", "distance")


def pop_k_smallest_per_row(
    distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's ``k`` smallest finite entries.

    Ties go to the lowest column index. Mutates ``distances``: selected entries are set to infinity.
    """
    row_indices = np.arange(len(distances))
    selected = []
    for _ in range(min(k, distances.shape[1])):
        col_indices = distances.argmin(axis=1)
        values = distances[row_indices, col_indices]
        distances[row_indices, col_indices] = np.inf
        is_finite = np.isfinite(values)
        selected.append(
            (row_indices[is_finite], col_indices[is_finite], values[is_finite])
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*selected, strict=True))


def _search_tile(
    queries: pa.Table, items: pa.Table, metric: Metric, k: int, filters: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    if not items.num_rows:
        return
    items = items.sort_by("item_id")
    item_ids = items["item_id"].combine_chunks()
    item_vectors = items["vector"].combine_chunks()
    for block in queries.combine_chunks().to_batches(QUERIES_PER_BLOCK):
        if not block.num_rows:
            continue
        distances = metric(block["vector"], item_vectors)
        for filter_col in filters:
            distances[_filter_mismatch_mask(block[filter_col], items[filter_col])] = (
                np.inf
            )
        query_indices, item_indices, top_distances = pop_k_smallest_per_row(
            distances, k
        )
        yield pa.record_batch(
            {
                "query_id": block["query_id"].take(query_indices),
                "item_id": item_ids.take(item_indices),
                "distance": top_distances,
            }
        )


def _filter_mismatch_mask(
    query_values: pa.Array, item_values: pa.ChunkedArray
) -> np.ndarray:
    """Return a query-by-item mask, true where a non-null query value differs from the item's."""
    values = pc.unique(query_values).drop_null()
    query_codes = index_in(query_values, values)[:, None]
    item_codes = index_in(item_values, values)
    return (query_codes >= 0) & (query_codes != item_codes)


def _replicate_to_tiles(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Hash-bucket and replicate both sides so each query/item bucket pair shares one ``tile``."""
    items, stats = materialize_with_metrics(items, count=count("*"))
    num_query_buckets = max(1, math.ceil(queries.count() / QUERIES_PER_TILE))
    num_item_buckets = max(1, math.ceil(stats["count"] / ITEMS_PER_TILE))

    def replicate(
        df: DataFrame, key: str, num_buckets: int, num_replicas: int
    ) -> DataFrame:
        return df.withColumn("own", pmod(xxhash64(key), lit(num_buckets))).withColumn(
            "other", explode(sequence(lit(0).cast("bigint"), lit(num_replicas - 1)))
        )

    own_bucket = col("own")
    other_bucket = col("other")
    return (
        replicate(queries, "query_id", num_query_buckets, num_item_buckets).withColumn(
            "tile", own_bucket * num_item_buckets + other_bucket
        ),
        replicate(items, "item_id", num_item_buckets, num_query_buckets).withColumn(
            "tile", other_bucket * num_item_buckets + own_bucket
        ),
    )
