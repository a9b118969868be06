"""Tests for reading CSV files and JSON pages. The malformed files are synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.errors import AnalysisException

from carelake.schemas import RAW_CONDITIONS, RawLayout
from carelake.sources import csv_records
from carelake.sources.files import decoded, read_folder
from carelake.sources.large_csv import LargeCsv
from carelake.sources.report_pages import parse_report_records
from tests.helpers import files, page, collect_sorted_rows

LAYOUT = RawLayout("letters", ("a", "b", "c"))


def random_csv(rng):
    """Return random `csv.writer` output and its records, some with the wrong field count."""

    def random_value():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\\", " ", "x", "é"], k=random_length()
            )
        )

    def random_length():
        return rng.choice([0, 0, 1, 2, 6])

    field_counts = rng.choices([3, 3, 3, 3, 1, 2, 4], k=rng.randrange(12))
    records = [
        [random_value() for _ in range(field_count)] for field_count in field_counts
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_end = rng.choice(["\n", "\r\n", "\n\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [LAYOUT.columns, *records]
    )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end])), records


def test_well_formed_csv_round_trips(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "RECORDS_PER_BLOCK", 3)
    rng = Random(6)
    csv_by_path = {f"{file_no:03}": random_csv(rng) for file_no in range(300)}
    files_df = files(spark, {path: text for path, (text, _) in csv_by_path.items()})

    assert collect_sorted_rows(
        csv_records.parse_records_as_arrays(files_df), "path", "record_no", "fields"
    ) == [
        (path, record_no, record)
        for path, (_, records) in csv_by_path.items()
        for record_no, record in enumerate(records, start=1)
    ]
    first_two = csv_records.parse_first_records(files_df, LAYOUT, 2)
    assert collect_sorted_rows(first_two, "path", "record_no", *LAYOUT.columns) == [
        (path, record_no, *(value or None for value in record))
        for path, (_, records) in csv_by_path.items()
        for record_no, record in enumerate(
            [r for r in records if len(r) == 3][:2], start=1
        )
    ]


def test_headers_are_resolved_per_file(spark):
    files_df = files(
        spark, {"1": "\N{BYTE ORDER MARK}a,b,c\n1,2,3", "2": '" C ",extra,A\n6,x,4'}
    )
    by_name = csv_records.records_by_name(files_df, LAYOUT)
    by_position = csv_records.records_by_position(files_df, LAYOUT)
    assert collect_sorted_rows(by_name, *LAYOUT.columns) == [
        ("1", "2", "3"),
        ("4", None, "6"),
    ]
    assert collect_sorted_rows(by_position, *LAYOUT.columns) == [
        ("1", "2", "3"),
        ("6", "x", "4"),
    ]


def test_rejected_records_preserve_raw_text(spark):
    files_df = files(spark, {"f": 'a,b,c\r\n1,2,3\r\n\r\n"x\n""y""",2\r\n1,2,3,\r\n'})
    rejected_df = csv_records.records_by_name(files_df, LAYOUT).filter(
        "rejection IS NOT NULL"
    )
    assert collect_sorted_rows(rejected_df, "rejection.*") == [
        (2, 3, 2, "too_few_fields", '"x\n""y""",2'),
        (3, 3, 4, "too_many_fields", "1,2,3,"),
    ]


def test_parser_tolerates_malformed_quotes_and_large_fields(spark):
    contents = {
        "stray": 'a,b,c\n5" disk,2,3\n4,5,6',
        "unclosed": 'a,b,c\n"never closed,2,3\n4,5,6',
        "huge": 'a,b,c\n1,2,"' + 'x""\n' * 200_000 + '"\n4,5,6',
    }
    records = csv_records.records_by_name(files(spark, contents), LAYOUT)
    assert collect_sorted_rows(records.filter("a = '4'"), "path", "c") == [
        (p, "6") for p in sorted(contents)
    ]


def test_files_are_decoded_with_given_encoding(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("a,b,c\né,2,3".encode("latin-1"))
    (tmp_path / "notes.txt").write_text("not a delivery")
    files_df = read_folder(spark, str(tmp_path), "*.csv")
    assert collect_sorted_rows(decoded(files_df, "ISO-8859-1"), "content") == [
        ("a,b,c\né,2,3",)
    ]
    assert collect_sorted_rows(decoded(files_df), "content") == [
        ("a,b,c\n\N{REPLACEMENT CHARACTER},2,3",)
    ]


def test_large_csv_reader_matches_whole_file_parser(spark, tmp_path):
    text = ' Patient ,extra,START\r\n"é, ""x""\ny",1, 2020\\\r\nshort\r\n\r\n"",2,NA\r\n1,2,3,4\r\n'
    (tmp_path / "conditions.csv").write_bytes(text.encode("latin-1"))
    large_csv_df = LargeCsv(spark, str(tmp_path), "ISO-8859-1").records_by_name(
        RAW_CONDITIONS
    )
    whole_file_df = csv_records.records_by_name(
        files(spark, {"f": text}), RAW_CONDITIONS
    )

    def collect_valid_rows(df):
        return collect_sorted_rows(
            df.filter("rejection IS NULL"), *RAW_CONDITIONS.columns
        )

    assert collect_valid_rows(large_csv_df) == collect_valid_rows(whole_file_df)
    assert len(collect_valid_rows(large_csv_df)) == 2
    assert sum(row.rejection is not None for row in large_csv_df.collect()) == 2


def test_large_csv_raises_on_mismatched_headers_and_missing_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "2.csv").write_text("c,b,a\n3,2,1\n")
    reader = LargeCsv(spark, str(tmp_path), has_quoted_line_breaks=False)
    assert collect_sorted_rows(reader.records_by_position(LAYOUT), "a") == [
        ("1",),
        ("3",),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reader.records_by_name(LAYOUT).collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        LargeCsv(spark, str(tmp_path / "absent.csv")).records_by_name(LAYOUT)


def test_malformed_report_does_not_drop_other_reports_on_page(spark):
    valid_report = {
        "safetyreportid": 7,
        "patient": {"patientsex": "2", "drug": [{"name": "x"}]},
    }
    pages = {
        "mixed": page({"safetyreportid": "6", "patient": "withheld"}, valid_report),
        "empty": page(),
        "cut off": page(valid_report)[:-2],
        "error": '{"error": "rate limit"}',
    }
    records = parse_report_records(files(spark, pages))
    assert collect_sorted_rows(
        records, "path", "record_no", "primaryid", "sex", "rejection.reason"
    ) == [
        ("cut off", None, None, None, "unreadable_page"),
        ("error", None, None, None, "unreadable_page"),
        ("mixed", 1, "6", None, None),
        ("mixed", 2, "7", "2", None),
    ]
