"""Staging models and marts over the raw tables of a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.ingest.lineage import loaded_since
from carelake.schemas import RAW_PAYMENTS, SHORT_PAYMENT_NAMES
from carelake.sources.tables import RawTables, read_table
from carelake.storage.lake import Lake
from carelake.warehouse.build import Warehouse, write_mart
from carelake.warehouse.marts import STUDY_DATE
from carelake.warehouse.models import Models
from carelake.warehouse.repeats import current_payments, dedup_by_content

INCREMENT_STARTS = (datetime(2024, 1, 1), datetime(2024, 10, 1))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payments with columns cast and renamed."""
    return Models.in_folder(spark, data_dir).stg_payments


def stg_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-loaded record of each adverse-event report, cast, renamed and decoded."""
    return Models.in_folder(spark, data_dir).stg_reports


def stg_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw patients with columns cast and renamed."""
    return Models.in_folder(spark, data_dir).stg_patients


def stg_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw conditions with columns cast and renamed, plus an active flag."""
    return Models.in_folder(spark, data_dir).stg_conditions


def fct_provider_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the payment fact table."""
    return _materialize_mart(Models.in_folder(spark, data_dir), "fct_provider_payments")


def fct_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the adverse-event fact table."""
    return _materialize_mart(Models.in_folder(spark, data_dir), "fct_adverse_events")


def mart_patient_risk(
    spark: SparkSession, data_dir: str, study_date: date = STUDY_DATE
) -> DataFrame:
    """Materialize the mart with each patient's age, condition counts and risk tier."""
    models = Models(RawTables.in_folder(spark, data_dir), study_date)
    return _materialize_mart(models, "mart_patient_risk")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all ten models in isolated namespaces and return their row counts."""
    with Warehouse.scratch(spark) as warehouse:
        warehouse.build(RawTables.in_folder(spark, data_dir))
        return warehouse.row_counts()


def dedup_payments_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw payments by content, keeping the first-loaded record."""
    deduped = dedup_by_content(
        read_table(spark, data_dir, RAW_PAYMENTS.name), RAW_PAYMENTS
    )
    return deduped.withColumnsRenamed(SHORT_PAYMENT_NAMES)


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments into a keyed table in three incremental batches, then replay the second."""
    payments = Models.in_folder(spark, data_dir).fct_provider_payments
    after_first_batch, after_second_batch = map(loaded_since, INCREMENT_STARTS)
    in_second_batch = after_first_batch & ~after_second_batch
    table = current_payments(Lake.scratch(spark))
    for batch_filter in (
        ~after_first_batch,
        in_second_batch,
        after_second_batch,
        in_second_batch,
    ):
        table.merge(payments.filter(batch_filter))
    return table.read()


def _materialize_mart(models: Models, name: str) -> DataFrame:
    return write_mart(Lake.scratch(models.raw.spark), name, models[name])
