"""Approximate nearest neighbour search for every vector in a table, in near-linear time.

Vectors are deduplicated first. Each pass assigns every vector to its nearest *regions*, then to
its nearest *cells* within each region, and searches only within cells. Region and cell centres are
sampled from the data. Passes repeat with new centres and larger cells until the results are within
tolerance of an exact search on a small audit sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from carelake.functions.distances import as_lists, as_matrix, squared_distances
from carelake.functions.numeric import seeded_hash, uniform_draw
from carelake.operators.joins import broadcast_if_small
from carelake.operators.nearest import exact_nearest, pop_k_smallest_per_row
from carelake.operators.ranking import top_k_per_key, with_running_total
from carelake.operators.reshape import count_by
from carelake.session import materialize, materialize_with_metrics, shuffle_partitions

PAIR_SCHEMA = "query_id bigint, item_id bigint, distance double"
MATMUL_BLOCK_ROWS = 256
VECTORS_PER_TASK = 100_000
MAX_CELL_SIZE = 32_768
ROUNDING_EPSILON = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for approximate nearest neighbour search.

    ``tolerance`` is the maximum relative error of the mean distance on the audit sample.
    ``cell_size`` is the target cell size for the first pass. ``spill`` is the number of regions,
    and of cells per region, that each vector is assigned to.
    """

    tolerance: float = 0.07
    cell_size: int = 1024
    spill: int = 2
    audit_size: int = 200
    max_passes: int = 16
    seed: int = 42


DEFAULT_SETTINGS = SearchSettings()


class ToleranceNotMetError(RuntimeError):
    """Raised when the search does not meet the tolerance within ``max_passes``."""


def approx_nearest(
    items: DataFrame, k: int, settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``(item_id, vector)`` row.

    Returns ``(query_id, position, item_id, distance)`` with bigint IDs and exact distances.
    Raises ``ToleranceNotMetError`` unless every neighbour list is complete and the audit passes.
    """
    items, metrics = materialize_with_metrics(
        items.select("item_id", "vector"), count=count("*")
    )
    # Among duplicate vectors, only the first k + 1 can be selected as neighbours.
    ids = sort_array(collect_list("item_id"))
    groups = top_k_per_key(items, ["vector"], ["item_id"], k + 1).groupBy("vector")
    distinct_vectors = materialize(
        groups.agg(ids[0].alias("query_id"), ids.alias("ids"))
    )
    neighbour_lists = _search_until_within_tolerance(
        distinct_vectors, min(k + 1, metrics["count"]), settings
    )

    # Join each row to its vector's neighbour list, excluding self-matches.
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["item_id"] != col("own_id")
    )
    return (
        items.withColumnRenamed("item_id", "own_id")
        .join(distinct_vectors.join(neighbour_lists, "query_id"), "vector")
        .select("own_id", posexplode(F.slice(neighbours, 1, k)))
        .selectExpr(
            "own_id AS query_id", "pos + 1 AS position", "col.item_id", "col.distance"
        )
    )


def _search_until_within_tolerance(
    vectors: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return the ``nearest`` list of ``k`` rows per distinct vector, including self-matches."""
    num_vectors = vectors.count()
    best_pairs = vectors.select(
        "query_id", explode("ids").alias("item_id"), lit(0.0).alias("distance")
    )
    # Vectors with enough duplicates already have exact neighbours, so exclude them from the audit.
    audit_candidates = vectors.filter(size("ids") < k)
    shuffled = audit_candidates.orderBy(seeded_hash("audit", settings.seed, "query_id"))
    audit_sample = materialize(shuffled.limit(settings.audit_size))
    if audit_sample.isEmpty():
        return _collect_neighbour_lists(best_pairs)
    items = vectors.select(explode("ids").alias("item_id"), "vector")
    exact_sum = _sum_audit_distances(
        exact_nearest(audit_sample, items, squared_distances, k, places=None),
        audit_sample,
    )

    for attempt in range(settings.max_passes):
        cell_size = min(
            settings.cell_size * 2**attempt, max(settings.cell_size, MAX_CELL_SIZE)
        )
        cells = _assign_cells(
            vectors, num_vectors, cell_size, settings.spill, settings.seed + attempt
        )
        by_cell = cells.repartition(
            shuffle_partitions(cells.sparkSession), "cell"
        ).groupBy("cell")
        pairs = by_cell.applyInArrow(
            lambda cell: _find_cell_neighbours(cell, k), PAIR_SCHEMA
        )
        # Each query has few pairs, so deduplication and top-k can share one shuffle by query.
        pairs = (
            pairs.union(best_pairs)
            .repartition("query_id")
            .dropDuplicates(["query_id", "item_id"])
        )
        best_pairs, metrics = materialize_with_metrics(
            top_k_per_key(pairs, ["query_id"], ["distance", "item_id"], k).drop(
                "position"
            ),
            count=count("*"),
        )
        within_tolerance = _sum_audit_distances(
            best_pairs, audit_sample
        ) <= exact_sum * (1 + settings.tolerance + ROUNDING_EPSILON)
        if within_tolerance and metrics["count"] == num_vectors * k:
            return _collect_neighbour_lists(best_pairs)
    raise ToleranceNotMetError(
        f"{settings.max_passes} passes were too few; allow more, or wider cells"
    )


def _collect_neighbour_lists(pairs: DataFrame) -> DataFrame:
    nearest = sort_array(collect_list(struct("distance", "item_id")))
    return pairs.groupBy("query_id").agg(nearest.alias("nearest"))


def _sum_audit_distances(pairs: DataFrame, audit_sample: DataFrame) -> float:
    """Sum the audit sample's neighbour distances, weighted by each vector's number of copies."""
    weights = broadcast(audit_sample.select("query_id", size("ids").alias("copies")))
    return (
        pairs.join(weights, "query_id").selectExpr("sum(distance * copies)").first()[0]
    )


def _assign_cells(
    vectors: DataFrame, num_vectors: int, cell_size: int, spill: int, seed: int
) -> DataFrame:
    """Return one row per vector and assigned ``cell``, capping cells at twice ``cell_size``."""
    num_regions = math.ceil(math.sqrt(num_vectors * spill / cell_size))
    members = materialize(_with_regions(vectors, num_regions, spill, seed))
    members = members.withColumn("region", explode("region"))

    # Split large regions into shards, and replicate each region's centres to all of its shards.
    shard_counts = count_by(members, "region").select(
        "region", ceil(col("n") / VECTORS_PER_TASK).alias("shards")
    )
    members = members.join(broadcast_if_small(shard_counts), "region")
    is_centre = uniform_draw("cell", seed, "region", "query_id") < spill / cell_size
    shard_ids = explode(expr("sequence(0L, shards - 1)"))
    centres = materialize(members.filter(is_centre).withColumn("shard", shard_ids))
    members = members.withColumn(
        "shard", pmod(seeded_hash("shard", seed, "query_id"), "shards")
    )

    def assign_centres(shard: pa.Table, region_centres: pa.Table) -> pa.Table:
        centre_ids = np.zeros((len(shard), 1), np.int64)
        if len(shard) and len(region_centres):
            region_centres = region_centres.sort_by("query_id")
            centre_ids = region_centres["query_id"].to_numpy()[
                _find_nearest_indices(shard, region_centres, spill)
            ]
        return shard.append_column("centre", as_lists(centre_ids))

    group_cols = ["region", "shard"]
    schema = f"{members.schema.toNullable().toDDL()}, centre array<bigint>"
    cogrouped = members.groupBy(*group_cols).cogroup(centres.groupBy(*group_cols))
    assigned = materialize(cogrouped.applyInArrow(assign_centres, schema))
    assigned = assigned.withColumn("centre", explode("centre"))
    cells = assigned.select(
        *vectors.columns, xxhash64("region", "centre").alias("cell")
    )
    return _split_oversized_cells(cells, 2 * cell_size, seed)


def _with_regions(
    vectors: DataFrame, num_regions: int, spill: int, seed: int
) -> DataFrame:
    """Add a ``region`` array holding each vector's nearest regions.

    The centres can be broadcast, as their count grows only as the square root of the vector count.
    """
    sampled = (
        vectors.orderBy(seeded_hash("region", seed, "query_id"))
        .select("vector")
        .limit(num_regions)
    )
    centres = vectors.sparkSession.sparkContext.broadcast(sampled.toArrow())

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _find_nearest_indices(pa.table(batch), centres.value, spill)
            yield batch.append_column("region", as_lists(nearest))

    return vectors.mapInArrow(
        assign_regions, f"{vectors.schema.toNullable().toDDL()}, region array<bigint>"
    )


def _split_oversized_cells(cells: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Split cells with more than ``max_rows`` rows along a random projection."""
    oversized_cells = broadcast_if_small(
        count_by(cells, "cell").filter(col("n") > max_rows)
    )
    if oversized_cells.isEmpty():
        return cells

    def apply_random_weight(element: Column, index: Column) -> Column:
        return element * (uniform_draw("direction", seed, index) - 0.5)

    projection = aggregate(
        transform("vector", apply_random_weight), lit(0.0), lambda acc, x: acc + x
    )
    projected = cells.join(oversized_cells, "cell").withColumn("height", projection)
    ranked = with_running_total(
        projected, ["height", "query_id"], lit(1), "rank", ["cell"]
    )
    bucket = floor((col("rank") - 1) * ceil(col("n") / max_rows) / col("n"))
    split_cells = ranked.withColumn("cell", xxhash64("cell", bucket)).select(
        *cells.columns
    )
    return cells.join(oversized_cells, "cell", "left_anti").unionByName(split_cells)


def _find_cell_neighbours(cell: pa.Table, k: int) -> pa.Table:
    cell = cell.sort_by("query_id").combine_chunks()
    nearest = _find_nearest_indices(cell, cell, k)
    points = as_matrix(cell["vector"].chunk(0))
    query_indices = np.repeat(np.arange(len(cell)), nearest.shape[1])
    neighbour_indices = nearest.ravel()
    distances = np.square(points[query_indices] - points[neighbour_indices]).sum(axis=1)
    item_ids = cell["ids"].chunk(0).take(neighbour_indices)
    pair_indices = item_ids.value_parent_indices().to_numpy()
    query_ids = cell["query_id"].to_numpy()[query_indices]
    return pa.table(
        {
            "query_id": query_ids[pair_indices],
            "item_id": item_ids.flatten(),
            "distance": distances[pair_indices],
        }
    )


def _find_nearest_indices(
    queries: pa.Table, candidates: pa.Table, k: int
) -> np.ndarray:
    """Return indices of up to ``k`` nearest candidates per query, using blocked matrix products."""
    points, targets = (
        as_matrix(table["vector"].combine_chunks()) for table in (queries, candidates)
    )
    origin = np.median(targets, axis=0)
    k = min(k, len(targets))
    targets = targets - origin
    half_squared_norms = np.square(targets).sum(axis=1) / 2
    blocks = []
    for start in range(0, len(points), MATMUL_BLOCK_ROWS):
        distance_scores = (
            half_squared_norms
            - (points[start : start + MATMUL_BLOCK_ROWS] - origin) @ targets.T
        )
        _, column_indices, _ = pop_k_smallest_per_row(distance_scores, k)
        blocks.append(column_indices.reshape(k, -1).T)
    return np.vstack(blocks)
