"""Tests for isolation forest scoring and payment anomaly flags."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from carelake.ml import anomalies
from carelake.ml.anomalies import FEATURES, AnomalyModel
from carelake.ml.isolation_forest import expected_path_length
from carelake.ml.tracking import RunLog
from carelake.plans.ml import queries
from carelake.session import create_local_dataframe, materialize
from carelake.storage.lake import Lake
from carelake.warehouse.models import Models
from tests.helpers import collect_sorted_rows

PAYMENT_SCHEMA = (
    "payment_id string, payment_amount_usd decimal(18, 2), payment_count int, "
    "payment_quarter int, is_foreign_recipient boolean"
)
INJECTED_ANOMALIES = [
    ("huge", Decimal(900_000), 40, 1, True),
    ("unknown", Decimal(5), None, 1, False),
]


@pytest.fixture(scope="module")
def payments(spark, sample_dir):
    injected_df = create_local_dataframe(spark, INJECTED_ANOMALIES, PAYMENT_SCHEMA)
    facts_df = Models.in_folder(spark, sample_dir).fct_provider_payments
    return materialize(facts_df.unionByName(injected_df, allowMissingColumns=True))


@pytest.fixture(scope="module")
def audit_lake(spark, tmp_path_factory):
    return Lake(spark, str(tmp_path_factory.mktemp("audit")))


@pytest.fixture(scope="module")
def detection(audit_lake, payments):
    return anomalies.detect_payment_anomalies(audit_lake, payments)


def test_flags_about_five_percent_and_no_typical_payments(detection, payments):
    scored = detection.scored.toPandas().astype({"payment_amount_usd": float})
    assert len(scored) == payments.count()
    complete_rows = scored.dropna(subset=list(FEATURES))
    assert list(scored["anomaly_score"].dropna().index) == list(complete_rows.index)
    assert complete_rows["anomaly_score"].quantile(0.05) == pytest.approx(0, abs=1e-12)
    assert 0.045 < complete_rows["anomaly_flag"].mean() < 0.051
    assert complete_rows.groupby(list(FEATURES))["anomaly_score"].nunique().max() == 1

    large_payments = complete_rows.query(
        "payment_amount_usd >= 30000 and payment_count >= 4"
    )
    small_payments = complete_rows.query(
        "0 <= payment_amount_usd <= 50 and payment_count == 1"
    )
    assert large_payments["anomaly_flag"].all()
    assert not small_payments.query("is_foreign_recipient == False")[
        "anomaly_flag"
    ].any()


def test_injected_outlier_ranks_first(detection):
    top_anomalies = detection.most_unusual.collect()
    lowest_scores = collect_sorted_rows(detection.scored.dropna(), "anomaly_score")[:5]
    assert [(row.position, row.anomaly_score) for row in top_anomalies] == [
        (position, score) for position, (score,) in enumerate(lowest_scores, start=1)
    ]
    assert top_anomalies[0].payment_id == "huge"


def test_logged_run_metrics_match_summary(audit_lake, detection):
    summary = detection.summary.first().asDict()
    run = RunLog(audit_lake).newest_run(anomalies.EXPERIMENT)
    assert {name: run.metrics[name] for name in summary} == pytest.approx(summary)
    assert run.metrics["null_payment_count"] == summary["null_count_rows"] > 0
    assert 0.1 < summary["mean_anomaly_score"] < 0.3
    assert -0.5 < summary["min_anomaly_score"] < -0.1


def test_scores_are_unchanged_by_model_reload_or_repartitioning(
    audit_lake, detection, payments
):
    expected = collect_sorted_rows(detection.scored)
    assert (
        collect_sorted_rows(anomalies.load_current_model(audit_lake).score(payments))
        == expected
    )
    repartitioned_df = payments.repartition(5, "payment_date")
    assert (
        collect_sorted_rows(AnomalyModel.fit(repartitioned_df).score(repartitioned_df))
        == expected
    )


def test_batch_scores_match_reference_tree_traversal(audit_lake, detection):
    forest = anomalies.load_current_model(audit_lake).forest

    def compute_path_length(tree, point):
        node = 0
        n_internal_nodes = forest.feature.shape[1]
        while node < n_internal_nodes:
            goes_right = (
                point[forest.feature[tree, node]] > forest.threshold[tree, node]
            )
            node = 2 * node + (2 if goes_right else 1)
        return forest.path_length[tree, node - n_internal_nodes]

    points = (
        np.random.default_rng(10).integers([-5, 1, 1, 0], [60, 3, 5, 2], (200, 4)) * 1.0
    )
    expected = [
        2 ** -np.mean([compute_path_length(tree, p) for tree in range(100)])
        for p in points
    ]
    assert forest.score_points(points) == pytest.approx(expected)
    assert list(map(expected_path_length, [1, 2, 256])) == pytest.approx(
        [0, 1, 10.2448], abs=1e-4
    )


@pytest.mark.parametrize(("copies", "score"), [(0, None), (1, 0.0), (1000, 0.0)])
def test_identical_payments_are_not_anomalous(spark, copies, score):
    payment = ("same", Decimal(5), 1, 1, False)
    model = AnomalyModel.fit(
        create_local_dataframe(
            spark, [payment] * copies + INJECTED_ANOMALIES[1:], PAYMENT_SCHEMA
        )
    )
    assert (
        model.score(create_local_dataframe(spark, [payment], PAYMENT_SCHEMA))
        .first()
        .anomaly_score
        == score
    )


def test_new_payments_are_flagged_at_a_similar_rate(spark, sample_dir, payments):
    scored = queries.score_new_payments(spark, sample_dir)
    count, rate = scored.select(F.count("*"), avg("anomaly_flag")).first()
    assert count == payments.where("_loaded_at >= '2024-10-01'").count()
    assert 0.02 < rate < 0.15


def test_flag_rate_is_about_five_percent_overall_and_lower_for_most_common_nature(
    spark, sample_dir
):
    rates = queries.anomaly_rate_by_nature(spark, sample_dir).toPandas()
    assert 0.045 < rates["flagged_rows"].sum() / rates["scored_rows"].sum() < 0.051
    assert rates.loc[rates["scored_rows"].idxmax(), "flagged_rate"] < 0.05


def test_amount_equal_to_threshold_is_not_flagged(spark):
    rows = [("p", Decimal(amount), 1, 1, False) for amount in (-1, 0, 7, 7, 9)]
    flagged = anomalies.flag_by_amount(
        create_local_dataframe(spark, rows, PAYMENT_SCHEMA), flagged_share=0.5
    )
    margins = collect_sorted_rows(flagged, "margin_usd", "anomaly_flag")
    assert margins == [(-2, 1), (0, 0), (0, 0), (7, 0), (8, 0)]
