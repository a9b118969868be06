"""Nearest-neighbour search over precomputed dense vectors: ``(vec_id, embedding)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

from carelake.functions.distances import squared_distances
from carelake.operators.approx_nearest import (
    DEFAULT_SETTINGS,
    SearchSettings,
    approx_nearest,
)
from carelake.operators.nearest import exact_nearest

DIMENSIONS = 64
NUM_NEIGHBOURS = 5


def filter_valid_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose embedding has the expected dimension and only finite elements."""
    is_finite = forall("embedding", lambda element: F.abs(element) < float("inf"))
    return vectors.filter((size("embedding") == dimensions) & is_finite)


def find_exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours for each ``(query_id, vector)`` row.

    Assumes that ``vectors`` contains only valid embeddings.
    """
    hits = exact_nearest(queries, _as_items(vectors), squared_distances, k)
    return hits.withColumnRenamed("item_id", "vec_id")


def find_approx_neighbours(
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each vector.

    Use this when the table is too large for exact search. Assumes that ``vectors`` contains only
    valid embeddings.
    """
    hits = approx_nearest(_as_items(vectors), k, settings)
    return hits.toDF("vec_id", "position", "neighbour_id", "distance")


def _as_items(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("vec_id AS item_id", "embedding AS vector")
