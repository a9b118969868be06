"""Tests that data quality checks detect injected errors and profile estimates stay within bounds."""

from decimal import Decimal
from pathlib import Path

import pytest

from carelake.quality import data_tests, profile
from carelake.quality.value_losses import count_value_losses
from carelake.session import create_local_dataframe
from carelake.sources.tables import RawTables
from carelake.warehouse.staging import stg_reports
from tests.helpers import make_input_df, make_payment, collect_sorted_rows, run_sql

CUSTOM_DATA_TESTS = [
    *data_tests.primary_key_tests("visits", "id"),
    data_tests.accepted_values("visits", "kind", ["in", "out"]),
    data_tests.relationships("visits", "ward", "wards", "number"),
]


def make_models(spark, *visits):
    return {
        "visits": create_local_dataframe(
            spark, visits, "id string, kind string, ward int"
        ),
        "wards": create_local_dataframe(spark, [[1], [1], [None]], "number int"),
    }


def test_nulls_pass_all_data_tests_except_not_null(spark):
    models = make_models(spark, ("a", None, None), ("A", "in", 1))
    result = data_tests.run_data_tests(models, CUSTOM_DATA_TESTS)
    assert result.passed
    assert collect_sorted_rows(result.report, "failures", "passed") == [(0, True)] * 4


def test_each_data_test_type_detects_violations(spark):
    models = make_models(spark, *[("", "IN", 2)] * 3, (None, "in", 1), (None, "out", 3))
    result = data_tests.run_data_tests(models, CUSTOM_DATA_TESTS)
    assert not result.passed
    assert dict(collect_sorted_rows(result.report, "test", "failures")) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 1,
        "relationships": 4,
    }
    failures_df = data_tests.find_data_test_failures(models, CUSTOM_DATA_TESTS)
    assert collect_sorted_rows(failures_df, "test", "value", "row_count") == [
        ("accepted_values", "IN", 3),
        ("not_null", None, 2),
        ("relationships", "2", 3),
        ("relationships", "3", 1),
        ("unique", "", 3),
    ]


def test_unknown_codes_are_reported_as_value_losses(spark):
    reports = [{"age": age, "age_cod": "YR"} for age in ("40", "50", "", None)]
    losses_df = count_value_losses(
        make_input_df(spark, "raw_reports", *reports), stg_reports
    )
    assert collect_sorted_rows(losses_df.filter("raw_filled > 0")) == [
        ("patient_age_raw", 2, 0, 0.0),
        ("patient_age_years", 2, 2, 1.0),
    ]


def test_raw_totals_are_rounded_only_once(spark):
    amounts = {
        "small": ["0.004", "0.001", "-1e-20"],
        "half": ["0.004", "0.001"],
        "huge": ["9999999999999999.999"] * 3 + ["1e16"],
        "junk": ["NaN", None],
    }
    records = [
        make_payment("1", amount, payment_nature=nature)
        for nature in amounts
        for amount in amounts[nature]
    ]
    totals_df = profile.payments_by_nature(
        make_input_df(spark, "raw_payments", *records)
    )
    assert totals_df.collect() == [
        ("huge", 4, Decimal("3e16")),
        ("half", 2, Decimal("0.01")),
        ("small", 3, 0),
        ("junk", 2, None),
    ]


def test_null_metric_is_none_for_empty_table(spark):
    metrics_df = profile.profile_nulls(
        make_input_df(spark, "raw_payments"), ["record_id"]
    )
    assert dict(metrics_df.collect()) == {"row_count": 0, "null_record_id": None}


def test_validation_writes_all_profile_results(spark, lake, odd_dir):
    results = profile.validate_raw_tables(RawTables.in_folder(spark, odd_dir), lake)
    assert {folder.name for folder in Path(lake.path("profile")).iterdir()} == set(
        results
    )
    assert len(results) == 8
    assert not any(df.isEmpty() for df in results.values())


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_key_counts_are_within_tolerance_of_exact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = profile.approx_key_counts(
        RawTables.in_folder(spark, data_dir)
    ).collect()
    assert len(estimates) == 7
    for table, column, non_null_count, approx_distinct in estimates:
        sql = f"SELECT count({column}) AS filled, count(DISTINCT {column}) AS exact FROM {table}"
        [counts] = run_sql(data_dir, sql).to_pylist()
        assert non_null_count == counts["filled"] >= approx_distinct
        assert approx_distinct == pytest.approx(counts["exact"], rel=0.02)
