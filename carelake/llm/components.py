"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, greatest, inline, least, struct

from carelake.operators.joins import broadcast_if_small, fits_broadcast
from carelake.session import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Iterates until every component is a star, which takes a logarithmic number of steps. Neighbours
    are only aggregated and joined, never collected, so there is no limit on node degree.
    """
    edges = _normalize_edges(input_edges.select("a", "b"))
    while True:
        node_stats = (
            edges.select(_explode_pairs(("high", "low"), ("low", "high")))
            .groupBy(col("a").alias("node"))
            .agg(F.min(least("a", "b")).alias("root"), F.max("b").alias("highest"))
        )
        is_unconverged = (col("root") < col("node")) & (col("highest") != col("root"))
        node_stats, metrics = materialize_with_metrics(
            node_stats,
            unsettled=count_if(is_unconverged),
            is_small=fits_broadcast(node_stats),
        )
        roots = node_stats.select("node", "root")
        if not metrics["unsettled"]:
            return roots
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        root_lookup = roots.toDF("low", "root").hint(
            "broadcast" if metrics["is_small"] else "merge"
        )
        large_star = edges.join(root_lookup, "low").select("high", "root")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        targets = broadcast_if_small(
            large_star.groupBy("high").agg(F.min("root").alias("target"))
        )
        edges = _normalize_edges(
            large_star.join(targets, "high").select(
                _explode_pairs(("high", "target"), ("root", "target"))
            )
        )


def _explode_pairs(*column_pairs: tuple[str, str]) -> Column:
    return inline(
        array(*[struct(col(a).alias("a"), col(b).alias("b")) for a, b in column_pairs])
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    return materialize(oriented.filter(col("high") != col("low")).distinct())
