"""Tests for file ingestion from local folders and warehouse recovery after failures and reloads."""

import csv
import io
import uuid
from pathlib import Path
from random import Random

import pytest

from carelake.ingest import full_loads
from carelake.ingest.folders import append_exports
from carelake.schemas import RAW_PAYMENTS, RAW_REPORTS, RawLayout
from carelake.sources.csv_records import records_by_position
from carelake.sources.split_csv import MAX_BOUNDARY_BYTES, SplitCsv
from carelake.storage.filesystem import list_files
from carelake.warehouse.build import Warehouse
from carelake.warehouse.refresh import FACT_TABLES, refresh_from_landing
from tests.helpers import (
    files,
    sort_rows,
    page,
    make_payment,
    make_payment_csv,
    collect_sorted_rows,
    measure_rows_read,
    session_settings,
    stopped_before_publishing,
)

LAYOUT = RawLayout("t", ("a", "b"))
LOAD_RESULT_COLUMNS = ("path", "status", "rows_loaded", "errors_seen")


def land(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_can_start_inside_quoted_values(spark, tmp_path, line_end):
    rng, buffer = Random(1), io.StringIO()
    values = [
        "".join(rng.choices('ab é,"\n\n\\', k=rng.randrange(12))) for _ in range(800)
    ]
    records = [*zip(values[::2], values[1::2], strict=True), ("x\r\n" * 900, "end")]
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("B", "\nA"), *records, ("short",), ()]
    )
    land(tmp_path, {"big.csv": line_end + buffer.getvalue(), "other.csv": "a,b\n1,2"})

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))
        actual = reader.records_by_name(LAYOUT).collect()

    expected = [("1", "2"), *((a or None, b or None) for b, a in records)]
    assert sort_rows(
        (row.a, row.b) for row in actual if not row.rejection
    ) == sort_rows(expected)
    assert [row.rejection.record_text for row in actual if row.rejection] == ["short"]


def test_fully_quoted_file_resolves_split_boundaries_without_shuffle(spark, tmp_path):
    rng, buffer = Random(2), io.StringIO()
    values = [
        "".join(rng.choices('aé,""\n', k=rng.randrange(1, 9))) for _ in range(600)
    ]
    records = list(zip(values[::2], values[1::2], strict=True))
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows([LAYOUT.columns, *records])
    land(tmp_path, {"quoted.csv": buffer.getvalue()})
    reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }

    with session_settings(spark, small_split_conf):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        records_df = reader.records_by_position(LAYOUT)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_sorted_rows(records_df, *LAYOUT.columns) == sort_rows(records)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    assert [len(job.stageIds) for job in jobs] == [1]


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
def test_scans_twice_even_when_records_span_splits(spark, tmp_path, split_bytes):
    buffer = io.StringIO()
    records = [
        (f'{number % 7}\n\n"é",', "x\n" * (number % 3) or None) for number in range(200)
    ]
    csv.writer(buffer).writerows([LAYOUT.columns, *records])
    land(tmp_path, {"repeats.csv": buffer.getvalue(), "empty.csv": ""})
    reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual, rows_read = measure_rows_read(
            spark, lambda: reader.records_by_position(LAYOUT).collect()
        )

    assert sort_rows((row.a, row.b) for row in actual) == sort_rows(records)
    assert rows_read == 2 * buffer.getvalue().count("\n")


def test_oversized_boundary_record_triggers_extra_scan(spark, tmp_path):
    long_value = "x\n" * (2 * MAX_BOUNDARY_BYTES)
    text = f'a,b\n"{long_value}",1\n2,3\n'
    land(tmp_path, {"long.csv": text})
    reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(text) // 2 + 1)}
    ):
        actual, rows_read = measure_rows_read(
            spark, lambda: reader.records_by_position(LAYOUT).collect()
        )

    assert sort_rows((row.a, row.b) for row in actual) == [
        ("2", "3"),
        (long_value, "1"),
    ]
    assert rows_read == 3 * text.count("\n")


@pytest.mark.parametrize("split_bytes", ["40", "1m"])
def test_records_and_headers_can_span_arrow_batches(spark, tmp_path, split_bytes):
    long_value = "x\n\n" * 20
    # The last quote is intentionally unclosed.
    land(
        tmp_path,
        {
            "1.csv": f'\n"{long_value}",b\n"{long_value}",1\n\n"open\n,\n',
            "2.csv": "a,b\n2,3",
        },
    )
    reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }

    with session_settings(spark, small_batch_conf):
        actual = reader.records_by_position(LAYOUT).collect()

    valid_rows = sort_rows((row.a, row.b) for row in actual if not row.rejection)
    assert valid_rows == [(None, None), ("2", "3"), (long_value, "1")]
    assert [row.rejection.record_text for row in actual if row.rejection] == ['"open']


def test_header_detection_needs_no_extra_scan(spark, tmp_path):
    contents = {
        "plain.csv": 'a,b\n1,"x\ny"\n1,"x\ny"\n,\n',
        "late.csv": "\r\n" * 9 + '"B\n",a\r\n2,3\r\n',
        "only header.csv": "a,b\n",
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    land(tmp_path, contents)
    reader = SplitCsv(spark, list_files(spark, str(tmp_path), "*.csv"))

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual, rows_read = measure_rows_read(
            spark, lambda: collect_sorted_rows(reader.records_by_name(LAYOUT), "a", "b")
        )

    assert actual == [(None, None), ("1", "x\ny"), ("1", "x\ny"), ("3", "2")]
    assert rows_read == 2 * "".join(contents.values()).count("\n")


def test_header_with_unclosed_quote_is_parsed_as_one_line(spark, tmp_path):
    # The quote is intentionally unclosed.
    land(tmp_path, {"1.csv": 'b,"a\n1,2\n', "2.csv": "a,b\n3,4\n"})
    records_df = SplitCsv(spark, list_files(spark, str(tmp_path), "*")).records_by_name(
        LAYOUT
    )
    assert collect_sorted_rows(records_df, "a", "b") == [("2", "1"), ("3", "4")]


def test_malformed_quotes_do_not_affect_later_records(spark, tmp_path):
    # The quoting is intentionally malformed.
    land(tmp_path, {"f.csv": 'a,b\n5" pipe,1\n"never closed\nlast,2\n'})
    records_df = SplitCsv(
        spark, list_files(spark, str(tmp_path), "*")
    ).records_by_position(LAYOUT)
    assert collect_sorted_rows(records_df.filter("rejection IS NULL"), "a") == [
        ('5" pipe',),
        ("last",),
    ]


def test_each_export_is_appended_once_and_reported(lake, tmp_path):
    inbox = tmp_path / "in box"
    special_filename = "day [2]+100%é.csv"
    land(
        inbox,
        {"1.csv": make_payment_csv(make_payment("a"), "too,short"), "empty.csv": ""},
    )
    first_report_df = append_exports(lake, str(inbox))
    assert collect_sorted_rows(first_report_df, *LOAD_RESULT_COLUMNS) == [
        ("1.csv", "PARTIALLY_LOADED", 1, 1),
        ("empty.csv", "LOADED", 0, 0),
    ]

    land(inbox, {special_filename: make_payment_csv(make_payment("a"))})
    with stopped_before_publishing("raw_payments"):
        append_exports(lake, str(inbox))
    assert collect_sorted_rows(append_exports(lake, str(inbox)), "rows_loaded") == [
        (0,),
        (0,),
        (1,),
    ]
    stored_df = lake.raw_table(RAW_PAYMENTS).read()
    assert collect_sorted_rows(stored_df, "record_id", "_source_file") == [
        ("a", "1.csv"),
        ("a", special_filename),
    ]
    assert len(list(inbox.iterdir())) == 3


def test_warehouse_handles_incremental_refresh_retry_and_full_reload(
    spark, lake, tmp_path
):
    warehouse = Warehouse(lake, f"test_{uuid.uuid4().hex}_")
    landing_dir = tmp_path / "landing"

    def refresh():
        return refresh_from_landing(warehouse, str(landing_dir))

    def make_export(record_id, amount):
        return make_payment_csv(
            make_payment(record_id, amount, paying_manufacturer="Acme")
        )

    def get_amounts(model):
        return [
            amount
            for (amount,) in collect_sorted_rows(warehouse[model], "payment_amount_usd")
        ]

    land(landing_dir, {"payments/1.csv": make_export("a", "1")})
    assert refresh().data_tests.passed
    assert (get_amounts("rpt_provider_payments"), warehouse["stg_reports"].count()) == (
        [1],
        0,
    )

    reports = {
        "2.csv": "SEX,primaryid\n2,7",
        "2.json": page({"safetyreportid": "8"}),
        "3.json": "",
    }
    land(landing_dir, {"payments/may/2.csv": make_export("a", "2")})
    land(landing_dir / "reports", reports)
    with stopped_before_publishing("load_report"):
        refresh()
    assert (get_amounts("stg_payments"), get_amounts("rpt_provider_payments")) == (
        [1, 2],
        [1],
    )

    other_writer_dir = Path(
        lake.table("marts", FACT_TABLES[0]).batch_path("of-another-process")
    )
    other_writer_dir.mkdir()
    retry_result = refresh()
    assert not retry_result.data_tests.passed
    assert collect_sorted_rows(retry_result.load_report, *LOAD_RESULT_COLUMNS) == [
        ("1.csv", "LOAD_SKIPPED", 0, 0),
        ("2.csv", "LOADED", 1, 0),
        ("2.json", "LOADED", 1, 0),
        ("3.json", "LOAD_FAILED", 0, 1),
        ("may/2.csv", "LOADED", 1, 0),
    ]
    load_totals_df = (
        lake.table("ingest", "load_report").read().groupBy("folder").sum("rows_loaded")
    )
    assert collect_sorted_rows(load_totals_df) == [
        ("payments", 2),
        ("reports", lake.raw_table(RAW_REPORTS).read().count()),
    ]
    assert collect_sorted_rows(
        warehouse["rpt_adverse_events"], "report_id", "patient_sex"
    ) == [("7", "F"), ("8", None)]
    assert [lake.table("marts", mart).unused_folders() for mart in FACT_TABLES] == [
        [str(other_writer_dir)],
        [],
    ]

    reload_df = records_by_position(
        files(spark, {"full": make_export("z", "9")}), RAW_PAYMENTS
    )
    full_loads.replace_raw_table(lake, RAW_PAYMENTS, reload_df)
    assert (get_amounts("stg_payments"), get_amounts("rpt_provider_payments")) == (
        [9],
        [1, 2],
    )
