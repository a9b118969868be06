"""Tests for pagination, approximate quantiles, escalating payments and analyst SQL validation."""

from collections import defaultdict
from decimal import Decimal

import pytest

from carelake.functions.calendar import Quarter
from carelake.reporting import adverse_events, payments
from carelake.reporting.analyst_sql import (
    QueryRejectedError,
    register_reporting_views,
    run_analyst_query,
)
from carelake.session import create_local_dataframe, materialize
from carelake.warehouse.models import MARTS, Models
from tests.helpers import collect_sorted_rows

# Synthetic attempts to bypass SQL validation.
REJECTED_SQL = [
    "",
    "DROP VIEW rpt_patient_risk",
    "SELECT 1; DROP VIEW rpt_patient_risk",
    "WITH x AS (SELECT 1) INSERT INTO secrets SELECT * FROM x",
    "FROM rpt_patient_risk INSERT OVERWRITE DIRECTORY 'out' USING csv SELECT *",
    "SET spark.sql.ansi.enabled = false",
    "EXECUTE IMMEDIATE 'SELECT * FROM secrets'",
    "SELECT * FROM secrets",
    "TABLE secrets",
    "SELECT * FROM other.rpt_patient_risk",
    "SELECT * FROM parquet.`/data/secrets`",
    "SELECT * FROM range(10)",
    "SELECT * FROM IDENTIFIER('sec' || 'rets')",
    "SELECT 1 UNION SELECT id FROM secrets",
    "SELECT (SELECT max(id) FROM secrets)",
    "SELECT * FROM VALUES ((SELECT max(id) FROM secrets))",
    "SELECT 1 FROM rpt_patient_risk WHERE EXISTS (SELECT 1 FROM secrets)",
    "SELECT 1 FROM rpt_patient_risk WHERE 1 IN (SELECT id FROM secrets)",
    "SELECT * FROM rpt_patient_risk, LATERAL (SELECT * FROM secrets)",
    "SELECT count(*) OVER w FROM rpt_patient_risk WINDOW w AS (ORDER BY (TABLE secrets))",
    "WITH secrets AS (SELECT * FROM secrets) SELECT * FROM secrets",
    "SELECT * FROM (WITH secrets AS (SELECT 1) SELECT 1), secrets",
    "SELECT java_method('java.lang.System', 'getProperty', 'user.home')",
    "SELECT `Reflect`('java.lang.System', 'getProperty', 'user.home')",
    "SELECT CASE WHEN true THEN reflect('java.lang.System', 'nanoTime') END",
    "SELECT * FROM VALUES (reflect('java.lang.System', 'nanoTime'))",
    "WITH x AS (SELECT reflect('java.lang.System', 'nanoTime')) SELECT * FROM x",
    "WITH x AS (SELECT TRANSFORM(zip) USING 'cat' FROM rpt_patient_risk) SELECT * FROM x",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime')",
    "SELECT TRANSFORM(zip) USING 'cat' FROM rpt_patient_risk",
    "SELECT ssn FROM rpt_patient_risk",
]
ROW_COUNT_BY_ACCEPTED_SQL = {
    "SELECT * FROM rpt_adverse_events;": 100,
    "select * from RPT_ADVERSE_EVENTS limit 50 * 10": 100,
    "SELECT * FROM rpt_adverse_events LIMIT 7 -- DROP TABLE": 7,
    "WITH a AS (TABLE rpt_patient_risk), b AS (TABLE a) SELECT DISTINCT risk_tier FROM b": 3,
    "SELECT report_id FROM rpt_adverse_events UNION ALL SELECT zip FROM rpt_patient_risk": 100,
    "SELECT 'reflect; DELETE', (SELECT count(*) FROM rpt_provider_payments)": 1,
    "SELECT rank() OVER (PARTITION BY state ORDER BY zip) FROM rpt_patient_risk": 100,
}


@pytest.fixture(scope="module")
def marts(spark, sample_dir):
    models = Models.in_folder(spark, sample_dir)
    materialized_marts = {name: materialize(models[name]) for name in MARTS}
    register_reporting_views(materialized_marts)
    spark.range(1).createOrReplaceTempView("secrets")
    return materialized_marts


def test_fetch_page_returns_slice_ordered_by_report_id(marts):
    events = marts["fct_adverse_events"]
    quarter = Quarter(2024, 3)
    quarter_events = events.filter(
        "fda_receive_date BETWEEN '2024-07-01' AND '2024-09-30'"
    )
    page_rows = adverse_events.fetch_page(
        events, quarter, skip=14, page_size=7
    ).collect()
    assert [(row.report_id,) for row in page_rows] == collect_sorted_rows(
        quarter_events, "report_id"
    )[14:21]
    assert {row.page_no for row in page_rows} == {3}


def test_country_patterns_filters_to_requested_countries(marts):
    patterns = adverse_events.country_patterns(
        marts["fct_adverse_events"], ["US", "nowhere"]
    )
    assert collect_sorted_rows(patterns, "reporter_country") == [("US",)]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_cutoffs_are_observed_amounts_within_rank_tolerance(
    spark, request, data
):
    payments_df = Models.in_folder(
        spark, request.getfixturevalue(data)
    ).fct_provider_payments
    amounts = defaultdict(list)
    for row in payments_df.select(
        "payment_year", "payment_quarter", "payment_amount_usd"
    ).collect():
        amounts[row[:2]].append(row.payment_amount_usd)
    estimates = payments.approx_quarter_cutoffs(payments_df).collect()
    assert {row[:2]: row.payment_rows for row in estimates} == {
        q: len(amounts[q]) for q in amounts
    }
    for row in estimates:
        for name, quantile in payments.AUDIT_QUANTILES.items():
            quarter_amounts, rank = amounts[row[:2]], quantile * row.payment_rows
            assert row[name] in quarter_amounts
            assert sum(amount < row[name] for amount in quarter_amounts) <= rank + 1
            assert sum(amount <= row[name] for amount in quarter_amounts) >= rank - 1


@pytest.mark.parametrize("sql", REJECTED_SQL)
def test_rejects_invalid_or_disallowed_sql(spark, marts, sql):
    with pytest.raises(QueryRejectedError):
        run_analyst_query(spark, sql)


@pytest.mark.parametrize(("sql", "row_count"), ROW_COUNT_BY_ACCEPTED_SQL.items())
def test_allowed_query_runs_with_row_limit(spark, marts, sql, row_count):
    assert len(run_analyst_query(spark, sql).collect()) == row_count


def test_row_limit_applies_to_result_not_input(spark, marts):
    count_df = run_analyst_query(
        spark, "SELECT count(*) FROM rpt_patient_risk", max_rows=1
    )
    assert count_df.first()[0] == marts["mart_patient_risk"].count() > 100


def test_large_cutoffs_preserve_decimal_precision(spark):
    amounts = [Decimal(f"{digit}234567890123456.78") for digit in "123"]
    schema = "payment_year int, payment_quarter int, payment_amount_usd decimal(18, 2)"
    payments_df = create_local_dataframe(
        spark, [(2024, 1, amount) for amount in amounts], schema
    )
    assert collect_sorted_rows(payments.approx_quarter_cutoffs(payments_df)) == [
        (2024, 1, 3, *amounts[1:], amounts[2])
    ]


def test_missing_or_flat_quarter_ends_escalating_payment_streak(spark):
    totals = [-5, 1, 2, 2, 3, 4, 5, None, 6, 7]
    rows = [
        ("m", "r", 2023 + (n + 2) // 4, (n + 2) % 4 + 1, t)
        for n, t in enumerate(totals)
        if t
    ]
    payments_df = create_local_dataframe(
        spark,
        rows,
        "paying_manufacturer string, recipient_npi string, payment_year int, payment_quarter int, "
        "payment_amount_usd int",
    )
    streaks = [
        row[2:]
        for row in collect_sorted_rows(payments.escalating_payments(payments_df))
    ]
    assert streaks == [(2023, 3, 3, -5, 2, -2), (2024, 2, 4, 2, 5, 14)]
