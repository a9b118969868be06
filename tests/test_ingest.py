"""Tests for raw loads and the landing zone: idempotency, retries and malformed input."""

import hashlib
import json
from datetime import date, datetime
from itertools import product

import pytest

from carelake.ingest import bulk_loads, full_loads, landing
from carelake.ingest.lineage import row_hash
from carelake.ingest.raw_tables import LoadSummary, RawTableLoader
from carelake.ingest.reactions import add_serious_flag, load_reactions, rename_reaction
from carelake.schemas import RAW_PATIENTS, RAW_PAYMENTS, RAW_REPORTS, RawLayout
from carelake.session import create_local_dataframe
from carelake.sources.files import select_export_files, read_folder
from carelake.sources.large_csv import LargeCsv
from tests.helpers import (
    FILE_SCHEMA,
    files,
    sort_rows,
    make_input_df,
    page,
    make_payment,
    make_payment_csv,
    physical_plan,
    collect_sorted_rows,
    measure_rows_read,
    session_settings,
    stopped_before_publishing,
)

LOAD_RESULT_COLUMNS = ("path", "status", "rows_loaded", "errors_seen")


@pytest.fixture
def deliveries(spark):
    first_ts = datetime(2024, 5, 1, 23, 59)
    second_ts = datetime(2024, 5, 2)
    rows = [
        (
            "p1",
            first_ts,
            make_payment_csv(make_payment("1"), "too,short", make_payment("2")),
            "payments",
        ),
        ("p0", second_ts, make_payment_csv(make_payment("3")), "payments"),
        ("p2", second_ts, make_payment_csv("too,short"), "payments"),
        ("r1", first_ts, "", "reports"),
        ("r2", second_ts, "PRIMARYID\n9", "reports"),
        ("other", first_ts, "id\np1", "patients"),
    ]
    return create_local_dataframe(spark, rows, f"{FILE_SCHEMA}, folder string")


def test_row_hash_uses_null_token_for_nulls(spark):
    df = create_local_dataframe(
        spark, [("1", None, "é", "")], "a string, b string, c string, d string"
    )
    digest = df.select(
        row_hash(RawLayout("t", tuple("abcd"), null_token="None"))
    ).first()[0]
    assert digest == hashlib.md5("1|None|é|".encode()).hexdigest()


def test_full_load_is_idempotent_and_reports_skipped_input(spark, lake):
    def make_dataset(dataset_id, url):
        entry = {"mediaType": "text/csv", "downloadURL": url}
        return {
            "dataset_id": dataset_id,
            "record_json": json.dumps({"distribution": [entry]}),
        }

    catalog_df = make_input_df(
        spark,
        "dataset_catalog",
        make_dataset("a", "u"),
        make_dataset("b", "u"),
        make_dataset("c", "gone"),
    )
    export = {
        "download_url": "u",
        "content": make_payment_csv(make_payment("é"), "bad").encode("latin-1"),
    }
    exports_df = select_export_files(make_input_df(spark, "payment_exports", export))

    for _ in range(2):
        summary = full_loads.load_payments(lake, catalog_df, exports_df)

    assert (summary.rows_loaded, summary.errors_seen) == (2, 2)
    assert collect_sorted_rows(summary.datasets_without_file) == [("c", "gone")]
    stored_df = lake.raw_table(RAW_PAYMENTS).read()
    assert collect_sorted_rows(stored_df, "record_id", "_source_file") == [
        ("é", "a"),
        ("é", "b"),
    ]


def test_loading_quarter_without_reports_empties_table(spark, lake):
    pages_df = files(spark, {"good": page({"receivedate": "20240331"}), "cut off": "{"})
    assert full_loads.load_reports(lake, pages_df, "24Q1") == LoadSummary(1, 1)
    assert full_loads.load_reports(lake, pages_df, "2024q2") == LoadSummary(0, 1)
    assert lake.raw_table(RAW_REPORTS).read().isEmpty()


def test_patients_are_not_loaded_when_condition_files_are_missing(spark, lake):
    patient_files_df = files(spark, {"patients.csv": "id\n1"})
    with pytest.raises(FileNotFoundError, match="raw_conditions"):
        full_loads.load_patients_and_conditions(
            lake, patient_files_df, files(spark, {})
        )
    assert lake.raw_table(RAW_PATIENTS).latest() is None


def test_daily_ingest_loads_each_file_exactly_once_across_retries(lake, deliveries):
    first_report_df = bulk_loads.daily_ingest(lake, deliveries, date(2024, 5, 1))
    assert collect_sorted_rows(first_report_df, *LOAD_RESULT_COLUMNS) == [
        ("p1", "PARTIALLY_LOADED", 2, 1),
        ("r1", "LOADED", 0, 0),
    ]

    with stopped_before_publishing("raw_payments"):
        bulk_loads.daily_ingest(lake, deliveries, date(2024, 5, 2))
    retry_report_df = bulk_loads.daily_ingest(lake, deliveries, date(2024, 5, 2))
    assert collect_sorted_rows(retry_report_df, *LOAD_RESULT_COLUMNS) == [
        ("p0", "LOADED", 1, 0),
        ("p1", "LOAD_SKIPPED", 0, 0),
        ("p2", "LOAD_FAILED", 0, 1),
        ("r1", "LOAD_SKIPPED", 0, 0),
        ("r2", "LOADED", 1, 0),
    ]

    noop_report_df = bulk_loads.daily_ingest(lake, deliveries, date(2024, 5, 3))
    assert collect_sorted_rows(noop_report_df, "status") == [("LOAD_SKIPPED",)] * 5
    assert collect_sorted_rows(lake.raw_table(RAW_PAYMENTS).read(), "record_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_rows(lake.raw_table(RAW_REPORTS).read(), "primaryid") == [
        ("9",)
    ]
    assert lake.table("landing", "payments").read().count() == 3
    assert lake.table("ingest", "load_report").read().count() == 12
    rejected_df = RawTableLoader(lake, RAW_PAYMENTS).rejected_records()
    assert collect_sorted_rows(rejected_df, "path", "record_no") == [
        ("p1", 2),
        ("p2", 1),
    ]


def test_new_files_are_detected_with_aqe_disabled(spark, lake, deliveries):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for day in (1, 2):
            bulk_loads.daily_ingest(lake, deliveries, date(2024, 5, day))
    assert lake.raw_table(RAW_PAYMENTS).read().count() == 3


def test_previously_loaded_pages_are_skipped(spark, lake, join_strategy):
    pages = {"a": page({"safetyreportid": "1"}), "b": "not json"}
    bulk_loads.append_report_pages(lake, files(spark, pages))
    report_df = bulk_loads.append_report_pages(
        lake, files(spark, pages | {"c": pages["a"]})
    )
    assert collect_sorted_rows(report_df, "status") == [
        ("LOADED",),
        ("LOAD_SKIPPED",),
        ("LOAD_SKIPPED",),
    ]
    assert collect_sorted_rows(lake.raw_table(RAW_REPORTS).read(), "_source_file") == [
        ("a",),
        ("c",),
    ]


def test_records_are_split_into_valid_and_quarantined(lake, deliveries):
    result = bulk_loads.quarantine_bad_records(lake, deliveries)
    expected_valid = [("other", 1), ("p0", 1), ("p1", 1), ("p1", 3), ("r2", 1)]
    assert collect_sorted_rows(result.good, "path", "record_no") == expected_valid
    assert collect_sorted_rows(result.quarantined, "path", "record_no") == [
        ("p1", 2),
        ("p2", 1),
    ]


def test_list_source_files_raises_with_missing_file_name(spark):
    sources = {"payments": files(spark, {"here.csv": "é"})}
    assert collect_sorted_rows(
        landing.list_source_files(sources, sources["payments"]), "size_bytes"
    ) == [(2,)]
    with pytest.raises(FileNotFoundError, match="late.csv"):
        landing.list_source_files(
            sources, files(spark, {"here.csv": "", "late.csv": ""})
        )


def test_list_source_files_does_not_read_file_contents(spark, tmp_path):
    (tmp_path / "delivery.csv").write_bytes(b"a,b")
    listing_df = landing.list_source_files({"inbox": read_folder(spark, str(tmp_path))})
    assert "content" not in physical_plan(listing_df)
    assert collect_sorted_rows(listing_df, "size_bytes", "is_empty") == [(3, False)]


def test_large_file_loads_in_parallel_and_stores_rejected_records(
    spark, lake, tmp_path
):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        make_payment_csv(
            *(make_payment(str(number)) for number in range(500)), "too,short"
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        reader = LargeCsv(spark, str(export_path), has_quoted_line_breaks=False)
        records_df = reader.records_by_name(RAW_PAYMENTS)
        summary = full_loads.replace_raw_table(lake, RAW_PAYMENTS, records_df)

    loader = RawTableLoader(lake, RAW_PAYMENTS)
    assert summary == LoadSummary(rows_loaded=500, errors_seen=1)
    assert len(loader.table.read().inputFiles()) > 1
    assert collect_sorted_rows(loader.rejected_records(), "record_text") == [
        ("too,short",)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_landing_overwrites_only_matching_date_partition(spark, lake, file_format):
    first_date = date(2024, 5, 1)
    second_date = date(2024, 5, 2)
    special_chars = '",\\\r\n #\0\U0001f600'
    special_values = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    unchanged_rows = [(value, value, first_date) for value in [*special_values, None]]

    def write_rows(*rows):
        extracts.land(
            create_local_dataframe(spark, rows, "a string, b string, run_date date")
        )

    extracts = landing.DailyExtracts(
        lake, "letters", RawLayout("t", ("a", "b")), file_format
    )
    write_rows(*unchanged_rows, ("old", "old", second_date))
    write_rows(("new", "new", second_date))
    failing_df = spark.range(1).selectExpr(
        "'lost' a", "string(raise_error('stop')) b", f"DATE '{first_date}' run_date"
    )
    with pytest.raises(Exception, match="stop"):
        extracts.land(failing_df)

    assert collect_sorted_rows(extracts.read()) == sort_rows(
        [*unchanged_rows, ("new", "new", second_date)]
    )
    partition_df = spark.read.load(
        f"{extracts.path}/run_date={second_date}", file_format, header=True
    )
    assert collect_sorted_rows(partition_df) == [("new", "new")]


@pytest.mark.parametrize("days", [[1, 2, 2, None], [None], []])
def test_landing_scans_input_once_and_returns_latest_date(spark, lake, tmp_path, days):
    rows = [("x", None, day and date(2024, 5, day)) for day in days]
    source_path = str(tmp_path / "source")
    create_local_dataframe(
        spark, rows, "a string, b string, run_date date"
    ).write.parquet(source_path)
    extracts = landing.DailyExtracts(lake, "letters", RawLayout("t", ("a", "b")), "csv")

    latest_date, rows_read = measure_rows_read(
        spark, lambda: extracts.land(spark.read.parquet(source_path))
    )

    assert rows_read == len(rows)
    assert latest_date == max((day for *_, day in rows if day), default=None)
    assert collect_sorted_rows(extracts.read()) == sort_rows(rows)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake):
    df = spark.range(8000, numPartitions=8).selectExpr(
        "string(id) a", "md5(string(id)) b", "DATE '2024-05-01' + int(id = 0) run_date"
    )
    extracts = landing.DailyExtracts(lake, "letters", RawLayout("t", ("a", "b")), "csv")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        extracts.land(df)
    assert sum("2024-05-01" in file for file in extracts.read().inputFiles()) >= 4
    assert extracts.read().count() == 8000


def test_reloading_reaction_batches_adds_only_new_versions(spark, lake):
    def make_batch(batch_no):
        values = {"reaction": "rash", "serious_flag": "Y"}
        return {
            "batch_no": batch_no,
            "delivered_at": datetime(2024, batch_no, 1),
            **values,
        }

    schema_changes = {2: add_serious_flag, 3: rename_reaction}
    for batch_numbers in ([1, 3], [1, 3, 4]):
        batches_df = make_input_df(
            spark, "reaction_batches", *map(make_batch, batch_numbers)
        )
        table = load_reactions(lake, batches_df, schema_changes)

    stored_rows = collect_sorted_rows(table.read(), "reaction_term", "serious_flag")
    assert stored_rows == [("rash", None), ("rash", "Y"), ("rash", "Y")]
    assert "reaction" in table.read_as_of_version(1).columns
