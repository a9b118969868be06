"""Tests for the rows and values that model-training queries return on edge-case data.

A few trees are enough for these checks. Full-model accuracy is covered by the model's own tests.
"""

import math
from functools import partial

import pytest

from carelake.ml.features import KEY
from carelake.ml.labels import LABEL
from carelake.ml.readmission_model import TrainingSettings
from carelake.plans.ml import queries
from carelake.plans.streams.queries import stream_score_requests
from carelake.session import run_concurrently
from carelake.sources.tables import read_table
from tests.helpers import collect_sorted_rows

FAST_TRAINING_SETTINGS = TrainingSettings(n_estimators=3)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    queries_by_name = {
        "features": queries.build_feature_table,
        "drawn": queries.proxy_readmission_labels,
        "split": queries.stratified_split,
        "on_proxy": partial(
            queries.train_readmission_model, settings=FAST_TRAINING_SETTINGS
        ),
        "on_outcomes": partial(
            queries.predict_patient_readmission, settings=FAST_TRAINING_SETTINGS
        ),
        "answers": partial(queries.score_requests, settings=FAST_TRAINING_SETTINGS),
        "streamed": partial(stream_score_requests, settings=FAST_TRAINING_SETTINGS),
    }
    result_dfs = run_concurrently(
        spark, lambda query: query(spark, odd_dir), queries_by_name.values()
    )
    return dict(zip(queries_by_name, result_dfs, strict=True))


@pytest.fixture(scope="module")
def complete_patients(results):
    return {row[KEY] for row in results["features"].collect() if None not in tuple(row)}


@pytest.fixture(scope="module")
def known_outcomes(spark, odd_dir):
    label_rows = read_table(spark, odd_dir, "readmission_labels").collect()
    return {patient_id: label for patient_id, label in label_rows if label in (0, 1)}


def test_split_includes_all_valid_labels_even_for_unknown_patients(
    results, known_outcomes
):
    assert collect_sorted_rows(results["split"], KEY, LABEL) == sorted(
        known_outcomes.items()
    )


def test_proxy_training_includes_all_patients_with_complete_features(
    results, complete_patients
):
    proxy_labels = collect_sorted_rows(results["drawn"], KEY, LABEL)
    expected = [row for row in proxy_labels if row[0] in complete_patients]
    assert (
        collect_sorted_rows(results["on_proxy"], KEY, LABEL) == expected != proxy_labels
    )


def test_returns_all_patients_but_scores_only_those_with_complete_features(
    results, complete_patients, known_outcomes
):
    assert collect_sorted_rows(results["on_outcomes"], KEY) == collect_sorted_rows(
        results["features"], KEY
    )
    for row in results["on_outcomes"].collect():
        if row[KEY] in complete_patients:
            assert row[LABEL] == known_outcomes.get(row[KEY])
            assert (row.split is None) == (row[LABEL] is None)
            assert row[-2:] == (row.probability >= 0.35, row.probability >= 0.5)
        else:
            assert set(row[1:]) == {None}


@pytest.mark.parametrize("result", ["split", "on_proxy", "on_outcomes"])
def test_holds_out_20_percent_of_each_label(results, result):
    rows = collect_sorted_rows(results[result], LABEL, "split")
    for label in (0, 1):
        test_count = rows.count((label, "test"))
        train_count = rows.count((label, "train"))
        assert test_count == math.ceil((test_count + train_count) / 5)


def test_streaming_scores_match_batch_scores(spark, odd_dir, results):
    request_ids = collect_sorted_rows(
        read_table(spark, odd_dir, "scoring_requests"), "request_id"
    )
    assert collect_sorted_rows(results["answers"], "request_id") == sorted(
        set(request_ids)
    )
    assert collect_sorted_rows(
        results["streamed"].drop("requested_at")
    ) == collect_sorted_rows(results["answers"])
