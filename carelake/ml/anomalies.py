"""Flag anomalous payments for audit. A flagged payment is an outlier, not necessarily improper."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from carelake.functions.numeric import indicator
from carelake.ml.isolation_forest import ForestSettings, IsolationForest
from carelake.ml.tracking import (
    RunLog,
    validate_input_schema,
    load_model_metadata,
    save_model_metadata,
)
from carelake.operators.quantiles import exact_quantile
from carelake.operators.ranking import top_k_rows
from carelake.operators.reshape import count_by
from carelake.session import materialize_with_metrics, observe_metrics
from carelake.storage.lake import Lake

log = logging.getLogger(__name__)

EXPERIMENT = "payment_anomaly"
FEATURES = (
    "payment_amount_usd",
    "payment_count",
    "payment_quarter",
    "is_foreign_recipient",
)
FLAGGED_FRACTION = 0.05
DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest with its input schema and the cutoff below which payments are flagged.

    If the training data has no complete rows, ``forest`` and ``cutoff`` are None and all scores are
    null.
    """

    input_schema: dict[str, str]
    forest: IsolationForest | None
    cutoff: float | None

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        flagged_share: float = FLAGGED_FRACTION,
        settings: ForestSettings = DEFAULT_SETTINGS,
    ) -> "AnomalyModel":
        """Fit the model on payments with no missing features.

        The input is scanned once and aggregated into a much smaller set of distinct feature
        vectors with counts, which is used both for sampling and to compute the exact cutoff.
        """
        features = payments.select(*FEATURES)
        vector_counts = count_by(features.dropna(), *FEATURES, name="copies")
        points, metrics = materialize_with_metrics(vector_counts, total=F.sum("copies"))
        if not metrics["total"]:
            return cls(dict(features.dtypes), None, None)
        forest = IsolationForest.fit(points, FEATURES, metrics["total"], settings)
        scored_df = points.withColumn("normality", -forest.isolation_score(FEATURES))
        cutoff = exact_quantile(
            scored_df, "normality", Fraction(str(flagged_share)), col("copies")
        )
        return cls(dict(features.dtypes), forest, float(cutoff))

    def score(
        self, payments: DataFrame, keep: Sequence[str] = ("payment_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, the features, ``anomaly_score`` and ``anomaly_flag``.

        Lower scores are more anomalous, and negative scores are flagged. The score and flag are
        null if any feature is null.
        """
        validate_input_schema(payments, self.input_schema)
        score = lit(None).cast("double")
        if self.forest is not None:
            score = -self.forest.isolation_score(FEATURES) - self.cutoff
        scored_df = payments.select(*keep, *FEATURES, score.alias("anomaly_score"))
        return scored_df.withColumn(
            "anomaly_flag", (col("anomaly_score") < 0).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest, cutoff and input schema to a new directory."""
        if self.forest is not None:
            self.forest.save(spark, f"{path}/trees")
        save_model_metadata(
            spark, path, {"input_schema": self.input_schema, "cutoff": self.cutoff}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        metadata = load_model_metadata(spark, path)
        has_forest = metadata["cutoff"] is not None
        forest = IsolationForest.load(spark, f"{path}/trees") if has_forest else None
        return cls(forest=forest, **metadata)


@dataclass(frozen=True)
class DetectionResult:
    """The stored scores for all payments, with a summary and the top anomalies for audit."""

    scored: DataFrame
    summary: DataFrame
    most_unusual: DataFrame


def detect_payment_anomalies(
    lake: Lake,
    payments: DataFrame,
    flagged_share: float = FLAGGED_FRACTION,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DetectionResult:
    """Fit and save a model, store all scores in ``ml/payment_scores``, and log the run."""
    model = AnomalyModel.fit(payments, flagged_share, settings)
    run_log = RunLog(lake)
    model_path = run_log.new_model_path(EXPERIMENT)
    model.save(lake.spark, model_path)

    null_counts = {f"null_{name}": count_if(isnull(name)) for name in FEATURES}
    observed_df, observation = observe_metrics(
        model.score(payments), **_summary_metrics(), **null_counts
    )
    table = lake.table("ml", "payment_scores")
    table.replace(observed_df)

    parameters = asdict(settings) | {
        "flagged_share": flagged_share,
        "features": FEATURES,
    }
    run_log.log_run(EXPERIMENT, parameters, observation.get, model_path)
    scored_df = table.read()
    log.info("Scored the payments: %s", observation.get)
    return DetectionResult(
        scored_df, anomaly_summary(scored_df), most_unusual(scored_df)
    )


def load_current_model(lake: Lake) -> AnomalyModel:
    """Load the model from the lake's latest anomaly detection run."""
    return AnomalyModel.load(lake.spark, RunLog(lake).newest_run(EXPERIMENT).model_path)


def anomaly_summary(scored_df: DataFrame) -> DataFrame:
    """Return a one-row summary of scored and flagged payment counts and score statistics."""
    return scored_df.agg(
        *[metric.alias(name) for name, metric in _summary_metrics().items()]
    )


def flag_rates(scored_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the count, rate and USD total of flagged payments per group.

    A rate near 1 indicates that the whole category is rare, such as research grants, so its flags
    say little about individual payments.
    """
    is_flagged = col("anomaly_flag") == 1
    flagged_usd = F.sum(when(is_flagged, col("payment_amount_usd")).otherwise(0))
    return scored_df.groupBy(*group_columns).agg(
        count("anomaly_flag").alias("scored_rows"),
        count_if(is_flagged).alias("flagged_rows"),
        avg("anomaly_flag").alias("flagged_rate"),
        flagged_usd.cast("decimal(38, 2)").alias("flagged_usd"),
    )


def most_unusual(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` lowest-scoring payments, which have the highest audit priority."""
    candidates = scored_df.filter(col("anomaly_score").isNotNull()).drop("anomaly_flag")
    return top_k_rows(candidates, ["anomaly_score", "payment_id", *FEATURES], k)


def flag_by_amount(
    payments: DataFrame, flagged_share: float = FLAGGED_FRACTION
) -> DataFrame:
    """Flag amounts above the exact ``1 - flagged_share`` quantile, as a rule-based baseline."""
    amounts = payments.select("payment_id", "payment_amount_usd")
    cutoff = (
        exact_quantile(amounts, "payment_amount_usd", 1 - Fraction(str(flagged_share)))
        or 0
    )
    cutoff_usd = lit(Decimal(cutoff.numerator) / cutoff.denominator).cast(
        "decimal(22, 4)"
    )
    margin_usd = (cutoff_usd - col("payment_amount_usd")).cast("decimal(22, 4)")
    margins = amounts.withColumns({"cutoff_usd": cutoff_usd, "margin_usd": margin_usd})
    return margins.withColumn("anomaly_flag", indicator(col("margin_usd") < 0))


def _summary_metrics() -> dict[str, Column]:
    n_scored = count("anomaly_score")
    n_flagged = count_if(col("anomaly_flag") == 1)
    return {
        "payment_rows": count("*"),
        "null_count_rows": count_if(isnull("payment_count")),
        "null_foreign_rows": count_if(isnull("is_foreign_recipient")),
        "scored_rows": n_scored,
        "anomalies_detected": n_flagged,
        "anomaly_rate": try_divide(n_flagged, n_scored),
        "mean_anomaly_score": avg("anomaly_score"),
        "min_anomaly_score": F.min("anomaly_score"),
    }
