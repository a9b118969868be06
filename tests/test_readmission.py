"""Tests for readmission model features, labels, metrics, training and scoring."""

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, struct, to_json, year

from carelake.ml import descriptions, fairness, labels, metrics, scoring, training
from carelake.ml.features import FEATURES, INPUT_TYPES, KEY, FeatureTable, with_ratio
from carelake.ml.labels import LABEL
from carelake.ml.readmission_model import ReadmissionModel, TrainingSettings
from carelake.ml.tracking import RunLog
from carelake.plans.ml.setup import (
    create_lake_with_features,
    outcomes,
    train_on_outcomes,
)
from carelake.session import create_local_dataframe
from carelake.warehouse import marts
from carelake.warehouse.models import Models
from tests.helpers import make_input_df, collect_sorted_rows, stopped_before_publishing

HIGH_RISK_INPUTS = dict(
    zip(INPUT_TYPES, (81, 9, 20, 14, 1, 12_000.0, 90_000.0), strict=True)
)
LOW_RISK_INPUTS = dict(
    zip(INPUT_TYPES, (25, 0, 2, 2, 0, 150_000.0, 3_000.0), strict=True)
)


def pairwise_auc(scores, y_true):
    scores = np.asarray(scores, dtype=float)
    y_true = np.asarray(y_true)
    score_diffs = scores[y_true == 1][:, None] - scores[y_true == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def make_scoring_requests(spark, *inputs):
    records = [
        {"request_id": request_id, **values} for request_id, values in enumerate(inputs)
    ]
    return scoring.deduplicate_requests(
        make_input_df(spark, "scoring_requests", *records, *records)
    )


@pytest.fixture(scope="module")
def trained(spark, data_root):
    """Train the full model on the largest dataset and return the lake and training run."""
    return train_on_outcomes(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def model(trained):
    return training.load_current_model(trained[0])


@pytest.mark.parametrize("bad_key", ["same", None])
def test_feature_build_rejects_duplicate_or_null_keys(spark, lake, odd_dir, bad_key):
    risk_df = Models.in_folder(spark, odd_dir).mart_patient_risk.limit(
        2 if bad_key else 1
    )
    features = FeatureTable(lake)
    with pytest.raises(ValueError, match="set and unique"):
        features.build(risk_df.withColumn(KEY, lit(bad_key).cast("string")))
    assert features.table.latest() is None


def test_feature_refresh_is_idempotent_and_matches_full_build(spark, lake, odd_dir):
    models = Models.in_folder(spark, odd_dir)
    features = FeatureTable(lake)
    patients = models.stg_patients
    conditions = models.stg_conditions
    is_new = year("_loaded_at") == 2023
    initial_counts = marts.count_conditions_by_patient_and_code(
        conditions.where(~is_new)
    )
    features.build(marts.mart_patient_risk(patients, initial_counts))
    before = collect_sorted_rows(features.read())

    with stopped_before_publishing("patient_risk_features"):
        features.refresh(patients, conditions, conditions.where(is_new))
    assert collect_sorted_rows(features.read()) == before
    for _ in range(2):
        features.refresh(patients, conditions, conditions.where(is_new))
    rebuilt = FeatureTable(create_lake_with_features(spark, odd_dir))
    assert (
        collect_sorted_rows(features.read())
        == collect_sorted_rows(rebuilt.read())
        != before
    )
    assert rebuilt.training_set(outcomes(spark, odd_dir), [KEY]).columns == [
        LABEL,
        *FEATURES,
    ]


def test_feature_refresh_preserves_study_date(spark, lake, odd_dir):
    study_date = date(2030, 1, 1)
    models = Models(Models.in_folder(spark, odd_dir).raw, study_date)
    features = FeatureTable(lake)
    features.build(models.mart_patient_risk, study_date)
    before = collect_sorted_rows(features.read())
    features.table.compact()
    features.refresh(models.stg_patients, models.stg_conditions, models.stg_conditions)
    assert collect_sorted_rows(features.read()) == before


def test_full_model_fits_training_set_and_logs_min_leaf_weight(trained):
    lake, run = trained
    train = run.model.predict(run.examples.where("split = 'train'")).toPandas()
    assert pairwise_auc(train["probability"], train[LABEL]) >= 0.8
    assert (
        RunLog(lake).newest_run(training.EXPERIMENT).parameters["min_leaf_weight"]
        == "0.02"
    )


def test_boosting_curve_on_proxy_labels_improves_over_ten_steps(spark, sample_dir):
    lake = create_lake_with_features(spark, sample_dir)
    curve = training.compute_boosting_curve(
        lake, labels.generate_proxy_labels(FeatureTable(lake).read())
    ).collect()
    assert [row.trees for row in curve] == list(range(10, 101, 10))
    assert 0 < curve[-1].train_loss < curve[0].train_loss
    assert curve[-1].train_auc >= 0.6


def test_proxy_label_rates_match_probabilities(spark):
    profiles = [
        (None, None, None, None),
        (4, 64, 2.0, 0),
        (0, 65, 2.01, 0),
        (5, 65, 2.01, 1),
    ]
    risk_factors_df = create_local_dataframe(
        spark,
        profiles,
        "comorbidity_score int, age_at_study_end int, expense_to_income_ratio double, "
        "polypharmacy_flag int",
    )
    replicated_df = risk_factors_df.withColumn(
        "copy", explode(sequence(lit(1), lit(5000)))
    )
    labels_df = labels.generate_proxy_labels(
        replicated_df.withColumn(KEY, to_json(struct("*")))
    )
    groups = collect_sorted_rows(
        labels_df.groupBy("probability").agg(F.count("*"), F.sum(LABEL))
    )
    assert [group[:2] for group in groups] == [
        (0.05, 10_000),
        (0.14, 5000),
        (0.25, 5000),
    ]
    for prob, count, positives in groups:
        assert abs(positives - count * prob) < 4 * math.sqrt(count * prob * (1 - prob))


def test_roc_auc_matches_pairwise_auc(spark):
    rng = Random(9)
    y_true = [rng.randrange(2) for _ in range(300)]
    rows = [(y, rng.randrange(6) + y, rng.random() - y / 4, 1, None) for y in y_true]
    df = create_local_dataframe(
        spark, rows, "y int, tied int, inverse double, flat int, absent int"
    )
    auc_by_score = dict(
        collect_sorted_rows(metrics.roc_auc(df, df.columns[1:], "y"), "score", "auc")
    )
    _, tied, inverse, _, _ = zip(*rows, strict=True)
    assert auc_by_score == {
        "tied": pytest.approx(pairwise_auc(tied, y_true)),
        "inverse": pytest.approx(pairwise_auc(inverse, y_true)),
        "flat": 0.5,
        "absent": None,
    }


def test_threshold_is_inclusive_and_undefined_metrics_are_zero(spark):
    df = create_local_dataframe(
        spark, [(0.35, 1), (0.4, 0), (0.1, 1), (0.2, 1)], "score double, y int"
    )
    metric_rows = (
        metrics.threshold_metrics(df, "score", "y").drop("threshold").collect()
    )
    assert metric_rows == [(1, 1, 2, 0, 0.5, 1 / 3, 0.4), (0, 0, 3, 1, 0.0, 0.0, 0.0)]


def test_logged_metrics_are_computed_on_test_split(trained):
    lake, run = trained
    predictions = run.model.predict(run.examples).toPandas()
    test, train = (
        predictions[predictions["split"] == name] for name in ("test", "train")
    )
    summary = training.get_latest_run_summary(lake).first()

    assert len(test) == sum(
        math.ceil(count / 5) for count in predictions[LABEL].value_counts()
    )
    assert summary[:8] == (
        "readmission_risk",
        1,
        100,
        4,
        0.1,
        0.2,
        len(train),
        len(test),
    )
    assert summary.auc_roc == pytest.approx(
        pairwise_auc(test["probability"], test[LABEL])
    )
    assert summary.auc_roc > 0.78
    readmitted = test[test[LABEL] == 1]
    assert summary.recall_t35 == pytest.approx(
        (readmitted["probability"] >= 0.35).mean()
    )
    assert run.model.positive_weight == pytest.approx(1 / train[LABEL].mean() - 1)


def test_loaded_model_predictions_match_original(trained, model):
    _, run = trained
    assert collect_sorted_rows(model.predict(run.examples)) == collect_sorted_rows(
        run.model.predict(run.examples)
    )


def test_scoring_rejects_invalid_requests_and_adds_disclaimer(spark, model):
    requests = make_scoring_requests(
        spark,
        HIGH_RISK_INPUTS,
        LOW_RISK_INPUTS,
        HIGH_RISK_INPUTS | {"age_at_study_end": None, "income_usd": math.nan},
        HIGH_RISK_INPUTS | {"income_usd": -1.0},
    )
    results = sorted(scoring.score_requests(model, requests).collect())
    assert [(r.status, r.missing_fields, r.risk, r.notice) for r in results] == [
        ("scored", "", "HIGH", scoring.DISCLAIMER),
        ("scored", "", "LOW", scoring.DISCLAIMER),
        ("refused", "age_at_study_end, income_usd", None, None),
        ("refused", "", None, None),
    ]
    assert [(r.expense_to_income_ratio, r.probability) for r in results[2:]] == [
        (None, None)
    ] * 2


def test_scoring_validates_requests_against_model_schema(spark, model):
    requests = make_scoring_requests(spark, HIGH_RISK_INPUTS).drop("income_usd")
    with pytest.raises(
        ValueError, match="polypharmacy_flag must be int.*income_usd.*absent"
    ):
        scoring.score_requests(
            model, requests.withColumn("polypharmacy_flag", lit(True))
        )


def test_description_scores_match_structured_requests(spark, model):
    # Synthetic patient descriptions.
    texts = [
        "An 81-year-old with 9 active conditions out of 20 total, 14 distinct condition types, "
        "on multiple medications, income $12,000, healthcare expenses $90,000.",
        "An elderly patient with several conditions.",
    ]
    descriptions_df = create_local_dataframe(
        spark, enumerate(texts), "request_id int, description string"
    )
    complete, incomplete = sorted(
        descriptions.score_descriptions(model, descriptions_df).collect()
    )
    expected = scoring.score_requests(
        model, make_scoring_requests(spark, HIGH_RISK_INPUTS)
    ).first()
    assert (complete.inputs.asDict(), complete.probability) == (
        HIGH_RISK_INPUTS,
        expected.probability,
    )
    assert (incomplete.status, incomplete.missing_fields) == (
        "refused",
        ", ".join(INPUT_TYPES),
    )


@pytest.mark.parametrize(
    ("description", "stated"),
    [
        (
            "Aged 40, not on several drugs",
            {"age_at_study_end": 40, "polypharmacy_flag": 0},
        ),
        ("isn't taking many medications", {"polypharmacy_flag": 0}),
        ("no longer on multiple medications", {"polypharmacy_flag": 0}),
        (
            "income: -1; expenses of $1.2E7",
            {"income_usd": -1, "healthcare_expenses_usd": 1.2e7},
        ),
        ("age 70-80, income $35k, over 5 active conditions, expenses 2 million", {}),
        ("a 40-year-old whose partner is aged 45", {}),
        ("not currently on multiple medications", {"polypharmacy_flag": 0}),
        ("she denies taking multiple medications", {"polypharmacy_flag": 0}),
        ("unknown whether on multiple medications", {}),
        ("told to avoid taking multiple medications", {}),
        ("No allergies. He is on many medications.", {"polypharmacy_flag": 1}),
        ("does not have 6 active conditions", {}),
        ("expenses $12,000 in total", {"healthcare_expenses_usd": 12_000}),
        ("3 hospital stays, 12 total", {}),
        ("lives with her 90-year-old mother", {}),
        ("Aged 61. Her mother, aged 90, earns $9,000", {"age_at_study_end": 61}),
        ("aged 6 months", {}),
        ("diagnosed at age 45; has a 12-year-old pacemaker", {}),
        ("income $4,000 per month", {}),
        ("monthly income $4,000, travel expenses $300", {}),
        ("earns $48,000 a year", {"income_usd": 48_000}),
        (None, {}),
    ],
)
def test_extracts_only_explicitly_stated_inputs(spark, description, stated):
    descriptions_df = create_local_dataframe(
        spark, [[description]], "description string"
    )
    inputs = (
        descriptions.extract_inputs(descriptions_df)
        .drop("description")
        .first()
        .asDict()
    )
    assert inputs == dict.fromkeys(INPUT_TYPES) | stated


def test_subgroup_metrics_match_pandas_reference(spark, data_root, trained):
    _, run = trained
    holdout_df = run.model.predict(run.examples.where("split = 'test'"))
    risk_df = Models.in_folder(spark, str(data_root / "sf0.1")).mart_patient_risk
    subgroups = fairness.subgroup_metrics(holdout_df, risk_df).toPandas()

    sizes = (
        (subgroups["positives"] + subgroups["negatives"])
        .groupby(subgroups["attribute"])
        .sum()
    )
    assert list(sizes) == [run.metrics["test_rows"]] * 3
    women = holdout_df.join(risk_df.where("gender = 'F'"), KEY, "left_semi").toPandas()
    row = subgroups.set_index(fairness.SUBGROUP_COLUMNS).loc["gender", "F"]
    positive_rates = (women["probability"] >= 0.5).groupby(women[LABEL]).mean()
    assert row["auc"] == pytest.approx(pairwise_auc(women["probability"], women[LABEL]))
    assert (row["false_alarm_rate"], row["recall"]) == pytest.approx(
        tuple(positive_rates)
    )


def test_final_boosting_curve_point_matches_full_model_metrics(spark, sample_dir):
    lake = create_lake_with_features(spark, sample_dir)
    settings = TrainingSettings(n_estimators=6)
    curve = training.compute_boosting_curve(
        lake, outcomes(spark, sample_dir), settings, step=2
    ).collect()
    run = training.train_readmission(
        lake, outcomes(spark, sample_dir).repartition(5), "", settings
    )

    train = run.model.predict(run.examples.where("split = 'train'")).toPandas()
    true_class_prob = np.where(
        train[LABEL] == 1, train["probability"], 1 - train["probability"]
    )
    weights = np.where(train[LABEL] == 1, run.model.positive_weight, 1)
    assert [row.trees for row in curve] == [2, 4, 6]
    assert curve[0].train_loss > curve[-1].train_loss
    assert curve[-1].train_loss == pytest.approx(
        np.average(-np.log(true_class_prob), 0, weights)
    )
    assert curve[-1].test_auc == pytest.approx(run.metrics["auc_roc"])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_constant_probability(spark, tmp_path, label):
    examples = with_ratio(
        make_scoring_requests(spark, HIGH_RISK_INPUTS, LOW_RISK_INPUTS)
    ).withColumn(LABEL, lit(label))
    model = ReadmissionModel.fit(examples, 2 * label, 2 - 2 * label, TrainingSettings())
    model.save(spark, str(tmp_path))
    predictions = ReadmissionModel.load(spark, str(tmp_path)).predict(examples)
    assert collect_sorted_rows(predictions, "probability") == [(label,)] * 2


def test_run_log_retains_history_and_returns_latest_run(lake):
    run_log = RunLog(lake)
    for experiment, auc in [("a", 0.6), ("b", None), ("a", 0.5)]:
        run_log.log_run(
            experiment, {"started": datetime(2025, 1, 1)}, {"auc": auc}, "somewhere"
        )
    latest_runs = collect_sorted_rows(
        run_log.newest_runs(), "experiment", "run_count", "metrics.auc"
    )
    assert latest_runs == [("a", 2, 0.5), ("b", 1, None)]
    with pytest.raises(FileNotFoundError, match="for c"):
        run_log.newest_run("c")
