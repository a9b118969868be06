"""Distributed exact quantiles that, unlike ``percentile``, never collect all values in one task."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from carelake.operators.ranking import with_running_total
from carelake.session import materialize_with_metrics


def exact_quantile(
    df: DataFrame,
    value_col: str,
    probability: Fraction,
    frequency: Column | None = None,
) -> Fraction | None:
    """Return the linearly interpolated quantile of the non-null values, or None if there are none.

    Each row counts ``frequency`` times, once by default. Value counts are aggregated before the
    shuffle, cumulative counts are computed in parallel, and only the two values on either side of
    the quantile are collected.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(col(value_col).alias("value"))
        .agg(F.sum(lit(1) if frequency is None else frequency).alias("copies"))
    )
    histogram, stats = materialize_with_metrics(value_counts, total=F.sum("copies"))
    if not stats["total"]:
        return None
    rank = probability * (stats["total"] - 1)
    cumulative = with_running_total(
        histogram, ["value"], col("copies"), "copies_so_far"
    )
    bounds = [
        F.min(when(col("copies_so_far") > index, col("value")))
        for index in (math.floor(rank), math.ceil(rank))
    ]
    lower, upper = map(Fraction, cumulative.select(*bounds).first())
    return lower + (upper - lower) * (rank % 1)
