"""Tests that streaming results match batch results despite out-of-order data and restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelake.ingest.full_loads import replace_raw_table
from carelake.ml.features import INPUT_TYPES, RATIO_FEATURE
from carelake.ml.readmission_model import ReadmissionModel
from carelake.reporting.adverse_events import quarter_counts
from carelake.schemas import RAW_PAYMENTS
from carelake.session import materialize
from carelake.sources.csv_records import records_by_position
from carelake.sources.files import decoded, select_page_files, stream_folder
from carelake.sources.tables import read_table, stream_table
from carelake.streaming import patients, payments, reports
from carelake.warehouse.marts import RISK_COLUMNS, combined_tallies
from carelake.warehouse.models import Models
from tests.helpers import (
    append_input_file,
    files,
    page,
    make_payment,
    make_payment_csv,
    collect_sorted_rows,
    count_scanned_rows,
    session_settings,
    stopped_before_publishing,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1, 23, 30)
# Limit rows per page so a small test table spans as many Parquet pages as a large table.
SMALL_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def split_latest_first(data_dir, table_name):
    """Sort a table's rows by load time, newest first, and split them into two halves."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by(
        [("_loaded_at", "descending")]
    )
    records = table.to_pylist()
    return records[: len(records) // 2], records[len(records) // 2 :]


@pytest.mark.parametrize("stop_at", ["raw_payments", "fct_provider_payments"])
def test_each_payment_file_is_loaded_exactly_once(spark, lake, inbox, stop_at):
    def run_stream():
        return payments.load_payment_files(
            lake, decoded(stream_folder(spark, str(inbox)))
        )

    (inbox / "1.csv").write_text(
        make_payment_csv(make_payment("a"), make_payment("a"), "too,short")
    )
    with stopped_before_publishing(stop_at):
        run_stream()
    (inbox / "2.csv").write_text(
        make_payment_csv(make_payment("b"), make_payment("invalid", "junk"))
    )

    for _ in range(2):
        assert collect_sorted_rows(run_stream(), "payment_id") == [
            ("a",),
            ("a",),
            ("b",),
        ]
    assert lake.raw_table(RAW_PAYMENTS).read().count() == 4
    assert len(list(inbox.iterdir())) == 2


def test_facts_stay_in_sync_after_raw_table_is_replaced(spark, lake, inbox):
    for day in "12":
        full_load_df = files(spark, {"full": make_payment_csv(make_payment("full"))})
        replace_raw_table(
            lake, RAW_PAYMENTS, records_by_position(full_load_df, RAW_PAYMENTS)
        )
        (inbox / f"{day}.csv").write_text(make_payment_csv(make_payment(day)))
        facts_df = payments.load_payment_files(
            lake, decoded(stream_folder(spark, str(inbox)))
        )
        assert collect_sorted_rows(facts_df, "payment_id") == [(day,), ("full",)]


def test_late_payment_is_counted_under_its_load_date(spark, lake, inbox):
    def run_stream():
        return payments.monitor_payment_loads(
            lake, stream_table(spark, str(inbox), "raw_payments")
        )

    append_input_file(
        inbox,
        "raw_payments",
        make_payment("a", _loaded_at=LATE),
        make_payment("", _loaded_at=EARLY),
    )
    with stopped_before_publishing("payment_load_days"):
        run_stream()
    append_input_file(
        inbox,
        "raw_payments",
        make_payment(None, "junk", _loaded_at=EARLY, _row_hash="h"),
    )

    expected = [
        (date(2024, 1, 1), 2, 1, 1, 0, 1, 1),
        (date(2024, 6, 1), 1, 0, 0, 0, 0, 1),
    ]
    for _ in range(2):
        assert collect_sorted_rows(run_stream()) == expected


def test_earliest_fetched_page_takes_precedence_regardless_of_arrival_order(
    spark, lake, inbox
):
    def append_page(path, fetched_at, *report_versions):
        body = page(
            *(
                {"safetyreportid": i, "safetyreportversion": v}
                for i, v in report_versions
            )
        )
        append_input_file(
            inbox,
            "report_pages",
            {"page_path": path, "fetched_at": fetched_at, "body": body},
        )

    def run_stream():
        pages_df = select_page_files(
            stream_table(spark, str(inbox), "report_pages", maxBytesPerTrigger=1)
        )
        return collect_sorted_rows(
            reports.collect_report_pages(lake, pages_df), "primaryid", "caseversion"
        )

    append_page("a", LATE, ("1", "late"), ("2", "only"))
    with stopped_before_publishing("reports"):
        run_stream()
    append_page("c", EARLY, ("1", "larger path"))
    append_page("b", EARLY, ("1", "first"), ("1", "again"), ("", "no id"))

    assert run_stream() == run_stream() == [("1", "first"), ("2", "only")]


@pytest.mark.parametrize("stop_at", ["live/reports_by_quarter", "deliveries"])
def test_streaming_report_counts_match_batch_counts(
    spark, lake, inbox, odd_dir, stop_at
):
    def run_stream():
        stream_df = stream_table(spark, str(inbox), "raw_reports")
        return collect_sorted_rows(reports.count_reports_by_quarter(lake, stream_df))

    newer_rows, older_rows = split_latest_first(odd_dir, "raw_reports")
    append_input_file(inbox, "raw_reports", *newer_rows)
    partial_counts = run_stream()
    append_input_file(inbox, "raw_reports", *older_rows)
    with stopped_before_publishing(stop_at):
        run_stream()

    expected = collect_sorted_rows(
        quarter_counts(Models.in_folder(spark, odd_dir).fct_adverse_events)
    )
    assert run_stream() == run_stream() == expected != partial_counts


def test_quarter_is_removed_when_report_count_drops_to_zero(spark, lake, inbox):
    for loaded_at, report_date, quarter in [
        (LATE, "20241001", 4),
        (EARLY, "20240101", 1),
    ]:
        append_input_file(
            inbox,
            "raw_reports",
            {"primaryid": "1", "rept_dt": report_date, "_loaded_at": loaded_at},
        )
        stream_df = stream_table(spark, str(inbox), "raw_reports")
        assert collect_sorted_rows(
            reports.count_reports_by_quarter(lake, stream_df)
        ) == [(2024, quarter, 1)]


def test_late_report_avoids_full_scan_of_history(spark, lake, inbox, monkeypatch):
    def ingest_reports(ids, report_date, loaded_at):
        rows = [
            {"primaryid": str(n), "rept_dt": report_date, "_loaded_at": loaded_at}
            for n in ids
        ]
        append_input_file(inbox, "raw_reports", *rows)
        stream_df = stream_table(spark, str(inbox), "raw_reports")
        return collect_sorted_rows(reports.count_reports_by_quarter(lake, stream_df))

    def materialize_and_record_scan(df):
        materialized_df = materialize(df)
        scanned_row_counts.append(count_scanned_rows(df))
        return materialized_df

    with session_settings(spark, SMALL_PARQUET_PAGE_OPTIONS):
        ingest_reports(range(20_000), "20241001", LATE)
    scanned_row_counts = []
    monkeypatch.setattr(reports, "materialize", materialize_and_record_scan)

    assert ingest_reports([7000], "20240101", EARLY) == [
        (2024, 1, 1),
        (2024, 4, 19_999),
    ]
    assert 0 < sum(scanned_row_counts) < 4000


def test_streaming_patient_risk_matches_batch_mart(
    spark, lake, inbox, odd_dir, join_strategy, monkeypatch
):
    monkeypatch.setattr(patients, "MAX_TALLY_BATCHES", 2)

    def run_stream(patients_df):
        stream_df = stream_table(spark, str(inbox), "raw_conditions")
        return collect_sorted_rows(
            patients.track_patient_risk(lake, patients_df, stream_df)
        )

    all_patients_df = read_table(spark, odd_dir, "raw_patients")
    initial_patients_df = all_patients_df.filter("id != 'p3'")
    newer_rows, older_rows = split_latest_first(odd_dir, "raw_conditions")
    for batch in (newer_rows[::2], newer_rows[1::2]):
        append_input_file(inbox, "raw_conditions", *batch)
        run_stream(initial_patients_df)
    append_input_file(inbox, "raw_conditions", *older_rows)
    with stopped_before_publishing("live/patient_risk"):
        run_stream(initial_patients_df)

    mart_df = Models.in_folder(spark, odd_dir).mart_patient_risk
    assert (
        run_stream(all_patients_df)
        == run_stream(all_patients_df)
        == collect_sorted_rows(mart_df, "patient_id", *RISK_COLUMNS)
    )


def test_late_diagnosis_avoids_full_scan_of_condition_counts(
    spark, lake, inbox, monkeypatch
):
    def ingest_conditions(ids, code):
        append_input_file(
            inbox, "raw_conditions", *({"patient": f"p{n}", "code": code} for n in ids)
        )
        patients_df = read_table(spark, str(inbox), "raw_patients")
        stream_df = stream_table(spark, str(inbox), "raw_conditions")
        return patients.track_patient_risk(lake, patients_df, stream_df)

    def combine_and_record_scan(tallies):
        tallies.collect()
        scanned_row_counts.append(count_scanned_rows(tallies))
        return combined_tallies(tallies)

    append_input_file(inbox, "raw_patients", *({"id": f"p{n}"} for n in range(20_000)))
    with session_settings(spark, SMALL_PARQUET_PAGE_OPTIONS):
        ingest_conditions(range(20_000), "1")
    scanned_row_counts = []
    monkeypatch.setattr(patients.marts, "combined_tallies", combine_and_record_scan)

    changed_df = ingest_conditions([7000], "2").filter("total_condition_count != 1")
    assert collect_sorted_rows(changed_df, "patient_id", "total_condition_count") == [
        ("p7000", 2)
    ]
    assert 0 < sum(scanned_row_counts) < 4000


def test_scoring_requests_are_deduplicated_across_late_retries(spark, lake, inbox):
    def run_stream(probability):
        model = ReadmissionModel(
            INPUT_TYPES | {RATIO_FEATURE: "double"}, None, constant=probability
        )
        requests_df = stream_table(spark, str(inbox), "scoring_requests")
        responses_df = patients.score_request_stream(lake, model, requests_df)
        return collect_sorted_rows(responses_df, "request_id", "status", "probability")

    first_request, second_request = (
        {"request_id": n, **dict.fromkeys(INPUT_TYPES, 1)} for n in (1, 2)
    )
    append_input_file(
        inbox, "scoring_requests", first_request, first_request, {"request_id": 3}
    )
    run_stream(0.0)
    append_input_file(
        inbox, "scoring_requests", first_request, second_request, {"request_id": 3}
    )
    with stopped_before_publishing("readmission_answers"):
        run_stream(1.0)

    assert (
        run_stream(1.0)
        == run_stream(0.0)
        == [(1, "scored", 0.0), (2, "scored", 1.0), (3, "refused", None)]
    )
