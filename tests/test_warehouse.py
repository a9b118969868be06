"""Tests for staging models, marts, the published warehouse and their query plans."""

import re
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from carelake.quality.data_tests import run_data_tests
from carelake.reporting.payments import top_states_by_mean_payment
from carelake.schemas import RAW_PAYMENTS
from carelake.sources.tables import RawTables
from carelake.warehouse import marts, repeats, staging
from carelake.warehouse.build import Warehouse
from carelake.warehouse.models import MODEL_NAMES, Models
from tests.helpers import (
    append_input_file,
    make_input_df,
    make_payment,
    physical_plan,
    collect_sorted_rows,
    stopped_before_publishing,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)


def build_payment_facts(spark, *records):
    staged_df = staging.stg_payments(make_input_df(spark, "raw_payments", *records))
    return marts.fct_provider_payments(staged_df)


@pytest.fixture
def warehouse(lake):
    return Warehouse(lake, prefix=f"test_{uuid.uuid4().hex}_")


def test_payment_facts_require_id_amount_and_date(spark):
    facts_df = build_payment_facts(
        spark,
        make_payment("", "-1.005", recipient_country="united states"),
        make_payment(
            "a", "0", recipient_country="United States", date_of_payment="12/31/2023"
        ),
        make_payment("b", recipient_country=""),
        make_payment(None),
        make_payment("junk amount", "$5"),
        make_payment("iso date", date_of_payment="2024-01-05"),
    )
    columns = [
        "payment_id",
        "payment_amount_usd",
        "is_foreign_recipient",
        "payment_quarter",
    ]
    assert collect_sorted_rows(facts_df, *columns) == [
        ("", Decimal("-1.01"), True, 1),
        ("a", 0, False, 4),
        ("b", 10, None, 1),
    ]


def test_report_dedup_keeps_earliest_loaded_row_regardless_of_version(spark):
    raw_df = make_input_df(
        spark,
        "raw_reports",
        {"primaryid": "a", "caseversion": "1", "_loaded_at": LATE, "_row_hash": "0"},
        {"primaryid": "a", "caseversion": "2", "_loaded_at": EARLY, "_row_hash": "9"},
        {"primaryid": "b", "caseversion": "1"},
        {"primaryid": "b", "caseversion": "3", "_row_hash": "9"},
        {"primaryid": "c"},
        {"primaryid": "c", "caseversion": "4"},
        {"primaryid": None, "caseversion": "1"},
        {"primaryid": "", "caseversion": "5"},
    )
    staged_df = staging.stg_reports(raw_df)
    expected = [("a", "2"), ("b", "3"), ("c", "4")]
    assert collect_sorted_rows(staged_df, "report_id", "case_version") == [
        (None, "5"),
        *expected,
    ]
    assert (
        collect_sorted_rows(
            marts.fct_adverse_events(staged_df), "report_id", "case_version"
        )
        == expected
    )


def test_patient_risk_counts_duplicates_and_ignores_unmatched_conditions(spark):
    patients_df = make_input_df(
        spark, "raw_patients", {"id": "a", "birthdate": "1950-12-31"}, {"id": ""}
    )
    conditions_df = make_input_df(
        spark,
        "raw_conditions",
        *[{"patient": "a", "code": "1"}] * 5,
        {"patient": "a", "code": "2", "stop_dt": ""},
        {"patient": "a", "code": "", "stop_dt": "junk"},
        {"patient": "A"},
        {"patient": ""},
    )
    counts_df = marts.count_conditions_by_patient_and_code(
        staging.stg_conditions(conditions_df)
    )
    risk_df = marts.mart_patient_risk(
        staging.stg_patients(patients_df), counts_df, date(2030, 1, 1)
    )
    assert collect_sorted_rows(
        risk_df, "patient_id", "age_at_study_end", *marts.RISK_COLUMNS
    ) == [
        ("", None, 0, 0, 0, False, "low"),
        ("a", 80, 5, 7, 2, True, "high"),
    ]
    assert not {"ssn", "drivers_license", "passport_number", "address"} & set(
        risk_df.columns
    )


def test_duplicates_are_identified_by_content_not_row_hash(spark):
    raw_df = make_input_df(
        spark,
        "raw_payments",
        make_payment("a", _loaded_at=LATE, _source_file="1"),
        make_payment("a", _loaded_at=EARLY),
        make_payment("a", _loaded_at=EARLY, _source_file="2", _row_hash="h"),
        make_payment("a", recipient_state="", _source_file="3", _row_hash="h"),
    )
    deduped_df = repeats.dedup_by_content(raw_df, RAW_PAYMENTS)
    assert collect_sorted_rows(deduped_df, "_source_file", "copies") == [
        ("2", 3),
        ("3", 1),
    ]


def test_replayed_or_invalid_record_never_overwrites_current_payment(spark, lake):
    table = repeats.current_payments(lake)
    original_df = build_payment_facts(
        spark, make_payment("a", "99", _loaded_at=EARLY), make_payment("b", "1")
    )
    table.merge(original_df)
    table.merge(
        build_payment_facts(
            spark, make_payment("a", "5", _loaded_at=LATE), make_payment("b", "junk")
        )
    )
    table.merge(original_df)
    with stopped_before_publishing("current_payments"):
        table.merge(build_payment_facts(spark, make_payment("a", "7")))
    assert collect_sorted_rows(table.read(), "payment_id", "payment_amount_usd") == [
        ("a", 5),
        ("b", 1),
    ]


def test_catalog_tables_match_models(spark, warehouse, odd_dir):
    warehouse.build(RawTables.in_folder(spark, odd_dir))
    models = Models.in_folder(spark, odd_dir)
    for name in MODEL_NAMES:
        assert collect_sorted_rows(warehouse[name]) == collect_sorted_rows(models[name])
    assert collect_sorted_rows(warehouse["rpt_patient_risk"]) == collect_sorted_rows(
        warehouse["mart_patient_risk"]
    )


def test_interrupted_build_recovers_on_rerun(spark, warehouse, tmp_path):
    data_dir = tmp_path / "data"
    append_input_file(
        data_dir, "raw_payments", make_payment("1", paying_manufacturer="Acme")
    )
    append_input_file(data_dir, "raw_reports", {"primaryid": "1"})
    append_input_file(data_dir, "raw_patients", {"id": "a"})
    append_input_file(data_dir, "raw_conditions", {"patient": "a"})
    raw_tables = RawTables.in_folder(spark, str(data_dir))
    warehouse.build(raw_tables)

    append_input_file(data_dir, "raw_patients", {"id": "b"})
    with stopped_before_publishing("mart_patient_risk"):
        warehouse.build(raw_tables)
    assert (
        warehouse["stg_patients"].count(),
        warehouse["rpt_patient_risk"].count(),
    ) == (2, 1)

    warehouse.build(raw_tables)
    assert warehouse["rpt_patient_risk"].count() == 2
    assert run_data_tests(warehouse).passed


def test_payment_report_scans_and_parses_only_required_columns(spark, sample_dir):
    report_df = top_states_by_mean_payment(
        Models.in_folder(spark, sample_dir).fct_provider_payments
    )
    plan = physical_plan(report_df)
    [scanned_columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == 4
    assert "PushedFilters: [IsNotNull(record_id)" in plan
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (2, 1)


def test_skewed_report_and_patient_keys_are_reduced_before_first_shuffle(
    spark, sample_dir
):
    models = Models.in_folder(spark, sample_dir)
    summary_df = marts.summarize_conditions(
        marts.count_conditions_by_patient_and_code(models.stg_conditions)
    )
    assert (
        "WindowGroupLimit"
        in physical_plan(models.fct_adverse_events).split("Exchange")[-1]
    )
    assert "partial_count" in physical_plan(summary_df).split("Exchange")[-1]
