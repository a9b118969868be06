"""Measure feature drift between the training data and scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide

from carelake.ml.features import FEATURES, with_ratio
from carelake.operators.ranking import with_running_total
from carelake.operators.reshape import union_with_source_tag
from carelake.session import create_local_dataframe, materialize

SIDES = ("stored", "request")


def training_serving_skew(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the count and mean of each dataset's finite values, plus ``max_gap``, per feature.

    ``max_gap`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two empirical CDFs. It is null if either dataset has no values. ``requests`` must already be
    deduplicated.
    """

    def unpivot_features(df: DataFrame) -> DataFrame:
        numeric_df = df.select(*[col(name).cast("double") for name in FEATURES])
        return numeric_df.unpivot([], list(FEATURES), "feature", "value")

    values = union_with_source_tag(
        {
            "stored": unpivot_features(features),
            "request": unpivot_features(with_ratio(requests)),
        },
        "side",
    )
    value_counts = materialize(
        values.filter(F.abs("value") < float("inf"))
        .groupBy("feature", "value")
        .agg(*[count_if(col("side") == side).alias(side) for side in SIDES])
    )
    totals = value_counts.groupBy("feature").agg(
        *[F.sum(side).alias(f"{side}_count") for side in SIDES]
    )
    # The totals have one row per feature, so they are safe to broadcast.
    counts_with_totals = value_counts.join(broadcast(materialize(totals)), "feature")
    # Use integer numerators over a common denominator so identical distributions give exactly 0.
    stored_freq, request_freq = (col(side).cast("decimal(18, 0)") for side in SIDES)
    scaled_diff = stored_freq * col("request_count") - request_freq * col(
        "stored_count"
    )
    weights = {side: try_divide(side, f"{side}_count") for side in SIDES}
    denominator = col("stored_count").cast("double") * col("request_count")
    drift_stats = (
        with_running_total(
            counts_with_totals, ["value"], scaled_diff, "lead", ["feature"]
        )
        .groupBy("feature", "stored_count", "request_count")
        .agg(
            *[
                F.sum(col("value") * weights[side]).alias(f"{side}_mean")
                for side in SIDES
            ],
            try_divide(F.max(F.abs("lead")).cast("double"), denominator).alias(
                "max_gap"
            ),
        )
    )
    feature_names = create_local_dataframe(
        features.sparkSession, [[name] for name in FEATURES], "feature string"
    )
    return feature_names.join(drift_stats, "feature", "left").fillna(
        0, ["stored_count", "request_count"]
    )
