"""Training job for the readmission classifier: fit, evaluate, save and log a model."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log1p, when

from carelake.ml.features import KEY, FeatureTable
from carelake.ml.labels import (
    LABEL,
    label_balance_aggregates,
    filter_valid_labels,
    filter_complete_examples,
)
from carelake.ml.metrics import (
    THRESHOLDS,
    grouped_roc_auc,
    threshold_metrics,
    threshold_suffix,
)
from carelake.ml.readmission_model import (
    DEFAULT_SETTINGS,
    ReadmissionModel,
    TrainingSettings,
    class_weight,
)
from carelake.ml.tracking import RunLog
from carelake.operators.sampling import stratified_split
from carelake.session import materialize, materialize_with_metrics
from carelake.storage.lake import Lake

log = logging.getLogger(__name__)

EXPERIMENT = "readmission_risk"
THRESHOLD_METRICS = ("precision", "recall", "f1")


@dataclass(frozen=True)
class TrainingRun:
    """The fitted model, the examples with their ``split`` column, and the logged metrics."""

    model: ReadmissionModel
    examples: DataFrame
    metrics: dict[str, float | None]


def train_readmission(
    lake: Lake,
    labels: DataFrame,
    label_type: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Join ``labels`` to the feature table, then split, fit, evaluate, save and log."""
    examples, label_balance = _split_examples(lake, labels, settings)
    log.info("Training on %s", label_balance)

    model = _fit(examples, label_balance, settings)
    metrics = label_balance | evaluate(model.predict(examples.filter("split = 'test'")))

    run_log = RunLog(lake)
    model_path = run_log.new_model_path(EXPERIMENT)
    model.save(lake.spark, model_path)
    run_log.log_run(
        EXPERIMENT, asdict(settings) | {"label_type": label_type}, metrics, model_path
    )
    latest_run = run_log.newest_run(EXPERIMENT)
    log.info(
        "Run %d has a test AUC of %s",
        latest_run.run_count,
        latest_run.metrics["auc_roc"],
    )
    return TrainingRun(model, examples, latest_run.metrics)


def load_current_model(lake: Lake) -> ReadmissionModel:
    """Load the model from the latest readmission training run."""
    return ReadmissionModel.load(
        lake.spark, RunLog(lake).newest_run(EXPERIMENT).model_path
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute AUC and per-threshold precision, recall and F1 on held-out rows."""
    scored = materialize(scored.select(LABEL, "probability"))
    metrics = {"auc_roc": grouped_roc_auc(scored, [], "probability", LABEL).first().auc}
    for row in threshold_metrics(scored, "probability", LABEL).collect():
        suffix = threshold_suffix(row.threshold)
        metrics |= {f"{name}_{suffix}": row[name] for name in THRESHOLD_METRICS}
    return metrics


def with_predictions(
    scored: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Add a column per threshold, e.g. ``predicted_t35``, that is 1 if probability >= threshold."""
    probability = col("probability")
    return scored.withColumns(
        {
            f"predicted_{threshold_suffix(threshold)}": (probability >= threshold).cast(
                "int"
            )
            for threshold in thresholds
        }
    )


def get_latest_run_summary(lake: Lake) -> DataFrame:
    """Return the readmission run count and the latest run's parameters and metrics as columns."""
    parameter_types = {
        "n_estimators": "int",
        "max_depth": "int",
        "learning_rate": "double",
        "test_size": "double",
    }
    metric_types = {"train_rows": "bigint", "test_rows": "bigint", "auc_roc": "double"}
    for threshold in THRESHOLDS:
        metric_types |= {
            f"{name}_{threshold_suffix(threshold)}": "double"
            for name in THRESHOLD_METRICS
        }
    latest_run = RunLog(lake).newest_runs().filter(col("experiment") == EXPERIMENT)
    return latest_run.select(
        "experiment",
        "run_count",
        *[
            col("parameters")[name].cast(dtype).alias(name)
            for name, dtype in parameter_types.items()
        ],
        *[
            col("metrics")[name].cast(dtype).alias(name)
            for name, dtype in metric_types.items()
        ],
    )


def compute_boosting_curve(
    lake: Lake,
    labels: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    step: int = 10,
) -> DataFrame:
    """Compute loss and AUC after every ``step`` trees of one model, to show where they plateau."""
    examples, label_balance = _split_examples(lake, labels, settings)
    is_train = col("split") == "train"
    curve = lake.spark.range(
        step, settings.n_estimators + 1, step, numPartitions=1
    ).select(
        col("id").cast("int").alias("trees"),
        *[
            lit(label_balance[name]).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows")
        ],
    )
    model = _fit(examples, label_balance, settings)
    if model.trees is None:
        null_metric = lit(None).cast("double")
        return curve.withColumns(
            dict.fromkeys(["train_loss", "train_auc", "test_auc"], null_metric)
        )

    staged_scores = model.staged_log_odds(examples, step).select(
        "trees", "split", LABEL, "log_odds"
    )
    staged_scores = materialize(staged_scores)
    weight = class_weight(model.positive_weight)
    log_loss = log1p(exp((1 - 2 * col(LABEL)) * col("log_odds")))
    mean_loss = (F.sum(weight * log_loss) / F.sum(weight)).alias("train_loss")
    loss_df = staged_scores.filter(is_train).groupBy("trees").agg(mean_loss)
    auc_df = (
        grouped_roc_auc(staged_scores, ["trees", "split"], "log_odds", LABEL)
        .groupBy("trees")
        .agg(
            F.max(when(is_train, col("auc"))).alias("train_auc"),
            F.max(when(~is_train, col("auc"))).alias("test_auc"),
        )
    )
    return curve.join(loss_df, "trees").join(auc_df, "trees").orderBy("trees")


def _fit(
    examples: DataFrame, label_balance: dict, settings: TrainingSettings
) -> ReadmissionModel:
    class_counts = label_balance["train_positives"], label_balance["train_negatives"]
    return ReadmissionModel.fit(
        examples.filter("split = 'train'"), *class_counts, settings
    )


def _split_examples(
    lake: Lake, labels: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return complete examples with their features and ``split``, plus label balance metrics."""
    training_set = FeatureTable(lake).training_set(
        filter_valid_labels(labels).select(KEY, LABEL)
    )
    labelled_df, metrics = materialize_with_metrics(training_set, count=count("*"))
    complete_df = filter_complete_examples(labelled_df)
    examples, label_balance = materialize_with_metrics(
        stratified_split(complete_df, LABEL, KEY, settings.test_size, settings.seed),
        **label_balance_aggregates(settings.test_size),
    )
    label_balance["train_rows"] = (
        label_balance["patient_count"] - label_balance["test_rows"]
    )
    label_balance["left_out_for_missing_features"] = (
        metrics["count"] - label_balance["patient_count"]
    )
    return examples, label_balance
