"""Data profiling and data quality tests over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.joins import find_orphan_rows
from carelake.quality import data_tests, profile, value_losses
from carelake.sources.tables import RawTables, read_table
from carelake.storage.lake import Lake
from carelake.warehouse.models import Models

ORPHAN_COLUMNS = (
    "patient_id encounter_id snomed_code condition_description is_active _loaded_at _source_file"
).split()


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the raw tables, and return their row and null counts."""
    results = profile.validate_raw_tables(
        RawTables.in_folder(spark, data_dir), Lake.scratch(spark)
    )
    return results["row_and_null_counts"]


def duplicate_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated record ids in the raw payments."""
    return profile.find_duplicate_keys(
        read_table(spark, data_dir, "raw_payments"), "record_id"
    )


def payments_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of raw payments by nature of payment."""
    return profile.payments_by_nature(read_table(spark, data_dir, "raw_payments"))


def report_age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw report rows by age group, including missing values."""
    return profile.value_distribution(
        read_table(spark, data_dir, "raw_reports"), "age_grp"
    )


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw patient rows by gender and race."""
    return profile.value_distribution(
        read_table(spark, data_dir, "raw_patients"), "gender", "race"
    )


def condition_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient, condition and active condition counts, plus conditions per patient."""
    return profile.condition_volume(read_table(spark, data_dir, "raw_conditions"))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent condition descriptions."""
    return profile.most_frequent_values(
        read_table(spark, data_dir, "raw_conditions"), "description"
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing hashes, source files, and first and last load times per raw table."""
    return profile.lineage_audit(RawTables.in_folder(spark, data_dir))


def row_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw table for rows whose stored hash is missing or does not match their values."""
    return profile.audit_row_hashes(RawTables.in_folder(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each key column in the raw tables."""
    return profile.approx_key_counts(RawTables.in_folder(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 data tests, and return the failure count for each."""
    return data_tests.run_data_tests(Models.in_folder(spark, data_dir)).report


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that fails a data test, so it can be fixed at the source."""
    return data_tests.find_data_test_failures(Models.in_folder(spark, data_dir))


def orphan_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions whose ``patient_id`` has no matching patient."""
    models = Models.in_folder(spark, data_dir)
    orphans = find_orphan_rows(models.stg_conditions, models.stg_patients, "patient_id")
    return orphans.select(ORPHAN_COLUMNS)


def staging_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated raw values that become null in each cast or decoded staging column."""
    return value_losses.count_staging_value_losses(RawTables.in_folder(spark, data_dir))
