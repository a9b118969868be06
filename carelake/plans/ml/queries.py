"""Feature engineering, training and scoring queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.ingest.lineage import loaded_since
from carelake.ml import anomalies, drift, fairness, labels, metrics, scoring, training
from carelake.ml.features import FEATURES, KEY, FeatureTable, patient_features
from carelake.ml.labels import LABEL
from carelake.ml.readmission_model import DEFAULT_SETTINGS, TrainingSettings
from carelake.operators import sampling
from carelake.plans.ml.setup import (
    create_lake_with_features,
    outcomes,
    train_on_outcomes,
)
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake
from carelake.warehouse import marts
from carelake.warehouse.models import Models

NEW_CONDITIONS_FROM = datetime(2024, 12, 1)
NEW_PAYMENTS_FROM = datetime(2024, 10, 1)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight readmission features for each patient, and return the feature table."""
    return FeatureTable(create_lake_with_features(spark, data_dir)).read()


def refresh_patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of November 2024, then refresh patients with newly loaded conditions."""
    models = Models.in_folder(spark, data_dir)
    features = FeatureTable(Lake.scratch(spark))
    patients = models.stg_patients
    conditions = models.stg_conditions
    is_new = loaded_since(NEW_CONDITIONS_FROM)
    initial_counts = marts.count_conditions_by_patient_and_code(
        conditions.filter(~is_new)
    )
    features.build(marts.mart_patient_risk(patients, initial_counts))
    features.refresh(patients, conditions, conditions.filter(is_new))
    return features.table.read()


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature skew between the scoring requests and the feature table."""
    requests = scoring.deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    return drift.training_serving_skew(build_feature_table(spark, data_dir), requests)


def proxy_readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's proxy readmission probability and the label sampled from it."""
    return labels.generate_proxy_labels(_features(spark, data_dir))


def training_set_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recorded outcome to the patient's stored features."""
    features = FeatureTable(create_lake_with_features(spark, data_dir))
    return features.training_set(outcomes(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients with a known outcome 80/20 into train and test, stratified by label."""
    return sampling.stratified_split(
        labels.filter_valid_labels(outcomes(spark, data_dir)), LABEL, KEY
    )


def label_balance_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's class balance and the weight that corrects the imbalance."""
    return labels.compute_label_balance(
        labels.filter_complete_examples(_load_labelled_features(spark, data_dir))
    )


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC for readmission, as a baseline for the model."""
    examples = _load_labelled_features(spark, data_dir)
    return metrics.roc_auc(examples, FEATURES, LABEL).withColumnRenamed(
        "score", "feature"
    )


def train_readmission_model(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on proxy labels, and return each example with its split and predictions."""
    lake = create_lake_with_features(spark, data_dir)
    proxy_labels = labels.generate_proxy_labels(FeatureTable(lake).read())
    run = training.train_readmission(lake, proxy_labels, "proxy", settings)
    scored = run.model.predict(run.examples).select(KEY, LABEL, "split", "probability")
    return training.with_predictions(scored)


def predict_patient_readmission(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on recorded outcomes, then reload the saved model and score every patient."""
    lake, run = train_on_outcomes(spark, data_dir, settings)
    scored = training.load_current_model(lake).predict(FeatureTable(lake).read())
    with_split = scored.join(run.examples.select(KEY, LABEL, "split"), KEY, "left")
    return training.with_predictions(
        with_split.select(KEY, LABEL, "split", "probability")
    )


def readmission_run_log(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on recorded outcomes, and return the run's logged parameters and metrics."""
    lake, _ = train_on_outcomes(spark, data_dir, settings)
    return training.get_latest_run_summary(lake)


def readmission_boosting_curve(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the readmission model's loss and AUC after every ten trees."""
    lake = create_lake_with_features(spark, data_dir)
    return training.compute_boosting_curve(lake, outcomes(spark, data_dir), settings)


def readmission_subgroup_metrics(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate the readmission model on the test set by gender, race and income."""
    _, run = train_on_outcomes(spark, data_dir, settings)
    test_scores = run.model.predict(run.examples.filter("split = 'test'"))
    return fairness.subgroup_metrics(
        test_scores, Models.in_folder(spark, data_dir).mart_patient_risk
    )


def check_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each input is missing from the scoring requests."""
    return scoring.count_missing_inputs(_read_scoring_requests(spark, data_dir))


def score_requests(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on recorded outcomes, then score or reject each scoring request."""
    lake, _ = train_on_outcomes(spark, data_dir, settings)
    return scoring.score_requests(
        training.load_current_model(lake), _read_scoring_requests(spark, data_dir)
    )


def detect_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment with an isolation forest and flag the most anomalous 5%."""
    return _run_anomaly_detection(spark, data_dir).scored


def payment_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flagged payments and the anomaly score distribution."""
    return _run_anomaly_detection(spark, data_dir).summary


def top_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most anomalous payments."""
    return _run_anomaly_detection(spark, data_dir).most_unusual


def anomaly_rate_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of payments flagged by the isolation forest, by nature of payment."""
    payments = Models.in_folder(spark, data_dir).fct_provider_payments
    scored = anomalies.AnomalyModel.fit(payments).score(
        payments, keep=["payment_nature"]
    )
    return anomalies.flag_rates(scored, "payment_nature")


def score_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on payments loaded before October 2024, and score later ones with the saved model."""
    payments = Models.in_folder(spark, data_dir).fct_provider_payments
    is_new = loaded_since(NEW_PAYMENTS_FROM)
    model_path = Lake.scratch(spark).path("payment_anomaly_model")
    anomalies.AnomalyModel.fit(payments.filter(~is_new)).save(spark, model_path)
    return anomalies.AnomalyModel.load(spark, model_path).score(payments.filter(is_new))


def flag_payments_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, flagging amounts above the exact 95th percentile."""
    return anomalies.flag_by_amount(
        Models.in_folder(spark, data_dir).fct_provider_payments
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_features(Models.in_folder(spark, data_dir).mart_patient_risk)


def _load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.filter_valid_labels(outcomes(spark, data_dir)).join(
        _features(spark, data_dir), KEY
    )


def _run_anomaly_detection(
    spark: SparkSession, data_dir: str
) -> anomalies.DetectionResult:
    payments = Models.in_folder(spark, data_dir).fct_provider_payments
    return anomalies.detect_payment_anomalies(Lake.scratch(spark), payments)


def _read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.deduplicate_requests(read_table(spark, data_dir, "scoring_requests"))
