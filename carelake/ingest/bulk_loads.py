"""Incremental loads that append each file once, skip invalid records and report per-file status."""

from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from carelake.functions.calendar import timestamp_literal
from carelake.ingest.landing import land_files
from carelake.ingest.lineage import load_time
from carelake.ingest.load_report import record_loads
from carelake.ingest.raw_tables import RawTableLoader
from carelake.schemas import RAW_PAYMENTS, RAW_REPORTS, RawLayout
from carelake.session import run_concurrently
from carelake.sources.csv_records import (
    parse_records_as_arrays,
    records_by_name,
    records_by_position,
)
from carelake.sources.report_pages import parse_report_records
from carelake.storage.lake import Lake


def append_payment_files(
    lake: Lake, files: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Append payment CSV files, matching their columns by position."""
    parse = partial(records_by_position, layout=RAW_PAYMENTS)
    return RawTableLoader(lake, RAW_PAYMENTS).append_new_files(
        files, parse, load_time(loaded_at)
    )


def append_report_files(
    lake: Lake, files: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Append report CSV files, matching their columns by header name."""
    parse = partial(records_by_name, layout=RAW_REPORTS)
    return RawTableLoader(lake, RAW_REPORTS).append_new_files(
        files, parse, load_time(loaded_at)
    )


def append_report_pages(
    lake: Lake, pages: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Append reports from JSON API pages without filtering by quarter."""
    return RawTableLoader(lake, RAW_REPORTS).append_new_files(
        pages,
        lambda df: parse_report_records(df).hint("rebalance"),
        load_time(loaded_at),
    )


DAILY_LOADS = {
    "payments": (RAW_PAYMENTS, records_by_position),
    "reports": (RAW_REPORTS, records_by_name),
}


def daily_ingest(lake: Lake, files: DataFrame, run_date: date) -> DataFrame:
    """Land and load the payment and report files that have arrived by the end of ``run_date``.

    The ``folder`` column of ``files`` identifies each file's source. The result has one row per
    discovered file and is also appended to the ``ingest/load_report`` table.
    """
    has_arrived = col("arrived_at") <= timestamp_literal(
        datetime.combine(run_date, time.max)
    )

    def ingest_source(source: str) -> tuple[str, tuple[RawLayout, DataFrame]]:
        layout, parse = DAILY_LOADS[source]
        landed = land_files(
            lake, source, files.filter(has_arrived & (col("folder") == source))
        )
        eligible_files = landed.filter(has_arrived)
        RawTableLoader(lake, layout).load_new_files(
            eligible_files, partial(parse, layout=layout), load_time()
        )
        return source, (layout, eligible_files)

    return record_loads(
        lake, dict(run_concurrently(lake.spark, ingest_source, DAILY_LOADS)), run_date
    )


@dataclass(frozen=True)
class ValidatedRecords:
    """Validation result: valid records ready to load and invalid records in quarantine."""

    good: DataFrame
    quarantined: DataFrame


def quarantine_bad_records(lake: Lake, files: DataFrame) -> ValidatedRecords:
    """Validate files from all sources and write malformed records to ``ingest/quarantine``.

    Payment records are loaded by position, so their field count must match the raw table's source
    columns. All other records must match the field count of their file's header.
    """
    payment_field_count = when(col("folder") == "payments", len(RAW_PAYMENTS.columns))
    records = parse_records_as_arrays(files, payment_field_count)
    is_valid = isnull("rejection")
    quarantine = lake.table("ingest", "quarantine")
    quarantine.replace(records.filter(~is_valid).select("path", "rejection.*"))
    return ValidatedRecords(
        records.filter(is_valid).drop("rejection"), quarantine.read()
    )
