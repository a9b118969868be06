"""Streaming jobs that run until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from carelake.ml.readmission_model import DEFAULT_SETTINGS, TrainingSettings
from carelake.ml.training import load_current_model
from carelake.plans.ml.setup import train_on_outcomes
from carelake.sources.files import select_landed_files, select_page_files
from carelake.sources.tables import read_table, stream_table
from carelake.storage.lake import Lake
from carelake.streaming import patients, payments, reports


def stream_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payment file once as it lands, and return the resulting payment facts."""
    files = select_landed_files(stream_table(spark, data_dir, "landed_csv"), "payments")
    return payments.load_payment_files(Lake.scratch(spark), files)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per load date: received, to be dropped by the mart, and missing a hash."""
    payment_stream = stream_table(spark, data_dir, "raw_payments")
    return payments.monitor_payment_loads(Lake.scratch(spark), payment_stream)


def stream_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports from streamed API pages, keeping the earliest fetched copy."""
    pages = select_page_files(stream_table(spark, data_dir, "report_pages"))
    return reports.collect_report_pages(Lake.scratch(spark), pages)


def stream_reports_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct report counts per quarter, accounting for duplicates and revisions."""
    report_stream = stream_table(spark, data_dir, "raw_reports")
    return reports.count_reports_by_quarter(Lake.scratch(spark), report_stream)


def stream_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each patient's condition counts and risk tier as conditions arrive."""
    static_patients = read_table(spark, data_dir, "raw_patients")
    condition_stream = stream_table(spark, data_dir, "raw_conditions")
    return patients.track_patient_risk(
        Lake.scratch(spark), static_patients, condition_stream
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the readmission model, then score each incoming request once."""
    lake, _ = train_on_outcomes(spark, data_dir, settings)
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    return patients.score_request_stream(lake, load_current_model(lake), request_stream)
