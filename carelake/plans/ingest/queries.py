"""Queries that land, validate and load the source files in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit, nullif

from carelake.ingest import bulk_loads, full_loads, landing
from carelake.operators.reshape import union_all, union_with_source_tag
from carelake.schemas import (
    RAW_CONDITIONS,
    RAW_PATIENTS,
    RAW_PAYMENTS,
    RAW_REPORTS,
    SHORT_PAYMENT_NAMES,
)
from carelake.session import run_concurrently
from carelake.sources import catalog
from carelake.sources.files import (
    select_export_files,
    select_landed_files,
    select_page_files,
)
from carelake.sources.report_pages import compute_quarter_coverage
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake

REPORT_QUARTER = "2024q4"
INGEST_RUN_DATES = (date(2024, 10, 31), date.max)
EXTRACT_FORMATS = {"payments": (RAW_PAYMENTS, "csv"), "reports": (RAW_REPORTS, "json")}


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment exports listed in the dataset catalog, and return the raw table."""
    lake = Lake.scratch(spark)
    datasets = read_table(spark, data_dir, "dataset_catalog")
    full_loads.load_payments(lake, datasets, _read_export_files(spark, data_dir))
    return lake.raw_table(RAW_PAYMENTS).read().withColumnsRenamed(SHORT_PAYMENT_NAMES)


def load_reports(
    spark: SparkSession, data_dir: str, quarter: str = REPORT_QUARTER
) -> DataFrame:
    """Load one quarter of reports from the API pages, and return the raw table."""
    lake = Lake.scratch(spark)
    full_loads.load_reports(lake, _read_page_files(spark, data_dir), quarter)
    return lake.raw_table(RAW_REPORTS).read()


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient and condition files, and return the raw patients table."""
    return _create_lake_with_patients(spark, data_dir).raw_table(RAW_PATIENTS).read()


def load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient and condition files, and return the raw conditions table."""
    return _create_lake_with_patients(spark, data_dir).raw_table(RAW_CONDITIONS).read()


def bulk_load_payments_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed payment files by column position, and return the raw table."""
    lake = Lake.scratch(spark)
    bulk_loads.append_payment_files(
        lake, _read_landed_files(spark, data_dir, "payments")
    )
    return lake.raw_table(RAW_PAYMENTS).read().withColumnsRenamed(SHORT_PAYMENT_NAMES)


def bulk_load_reports_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed report files by header name, and return the raw table."""
    lake = Lake.scratch(spark)
    bulk_loads.append_report_files(lake, _read_landed_files(spark, data_dir, "reports"))
    return lake.raw_table(RAW_REPORTS).read()


def bulk_load_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all API pages, and return the load status and row counts per page."""
    lake = Lake.scratch(spark)
    load_results = bulk_loads.append_report_pages(
        lake, _read_page_files(spark, data_dir)
    )
    report_id = nullif("primaryid", lit(""))
    page_counts = (
        lake.raw_table(RAW_REPORTS)
        .read()
        .groupBy(col("_source_file").alias("path"))
        .agg(
            count_if(report_id.isNull()).alias("rows_without_id"),
            count_distinct(report_id).alias("distinct_reports"),
        )
    )
    pages = load_results.join(page_counts, "path", "left").fillna(0).drop("errors_seen")
    return pages.withColumnRenamed("path", "page_path")


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest at the end of October 2024 and again once all files have landed."""
    lake = Lake.scratch(spark)
    files = _read_landed_files(spark, data_dir)
    runs = [
        bulk_loads.daily_ingest(lake, files, run_date).withColumn("run_no", lit(run_no))
        for run_no, run_date in enumerate(INGEST_RUN_DATES, start=1)
    ]
    return union_all(runs).selectExpr(
        "run_no", "path AS file_path", "folder", "status", "rows_loaded", "errors_seen"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed records from all landed CSV files."""
    result = bulk_loads.quarantine_bad_records(
        Lake.scratch(spark), _read_landed_files(spark, data_dir)
    )
    return result.quarantined.withColumnRenamed("path", "file_path")


def resolve_download_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's current CSV URL and whether that file has been downloaded."""
    datasets = read_table(spark, data_dir, "dataset_catalog")
    return catalog.resolve_download_urls(datasets, _read_export_files(spark, data_dir))


def preview_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid records of each payment export."""
    preview = full_loads.preview_exports(_read_export_files(spark, data_dir))
    return preview.withColumnsRenamed({"path": "download_url", **SHORT_PAYMENT_NAMES})


def extract_quarter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quarter requested from the API, count the fetched reports that fall within it."""
    return compute_quarter_coverage(read_table(spark, data_dir, "report_pages"))


def landing_inventory(
    spark: SparkSession, data_dir: str, expected: DataFrame | None = None
) -> DataFrame:
    """List staged files with their sizes. Fails if any ``expected`` path is missing."""
    sources = {
        "landed_csv": _read_landed_files(spark, data_dir),
        "report_pages": _read_page_files(spark, data_dir),
        "payment_exports": _read_export_files(spark, data_dir),
    }
    return landing.list_source_files(sources, expected)


def land_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land payments and reports by run date, rerun the latest date, and return the data volumes."""
    lake = Lake.scratch(spark)

    def land_source(source: str) -> tuple[str, DataFrame]:
        layout, file_format = EXTRACT_FORMATS[source]
        raw_df = read_table(spark, data_dir, layout.name)
        dated_df = raw_df.withColumn("run_date", col("_loaded_at").cast("date"))
        extracts = landing.DailyExtracts(lake, source, layout, file_format)
        latest_run_date = extracts.land(dated_df)
        extracts.land(dated_df.filter(col("run_date") == lit(latest_run_date)))
        return source, extracts.volumes()

    return union_with_source_tag(
        dict(run_concurrently(spark, land_source, EXTRACT_FORMATS)), "source"
    )


def _create_lake_with_patients(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    full_loads.load_patients_and_conditions(
        lake,
        _read_landed_files(spark, data_dir, "patients"),
        _read_landed_files(spark, data_dir, "conditions"),
    )
    return lake


def _read_landed_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    return select_landed_files(read_table(spark, data_dir, "landed_csv"), folder)


def _read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_page_files(read_table(spark, data_dir, "report_pages"))


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_export_files(read_table(spark, data_dir, "payment_exports"))
