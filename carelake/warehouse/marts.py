"""Data marts at payment, adverse-event report and patient grain."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, quarter, year

from carelake.functions import risk
from carelake.operators.reshape import prevent_filter_pushdown
from carelake.storage.table import Table

STUDY_DATE = date(2025, 1, 1)
HOME_COUNTRY = "United States"

# The published columns of each mart, in order.
PAYMENT_COLUMNS = (
    "payment_id",
    "recipient_npi",
    "physician_profile_id",
    "physician_first_name",
    "physician_last_name",
    "recipient_type",
    "recipient_state",
    "recipient_country",
    "is_foreign_recipient",
    "paying_manufacturer",
    "submitting_manufacturer",
    "payment_nature",
    "payment_form",
    "payment_amount_usd",
    "payment_date",
    "payment_count",
    "program_year",
    "payment_year",
    "payment_quarter",
    "_loaded_at",
    "_source_file",
)
EVENT_COLUMNS = (
    "report_id",
    "case_id",
    "case_version",
    "initial_or_followup",
    "is_initial_report",
    "report_type",
    "patient_age_raw",
    "age_unit",
    "age_group",
    "patient_age_years",
    "patient_sex_raw",
    "patient_sex",
    "patient_weight_raw",
    "weight_unit",
    "reporter_occupation_raw",
    "reporter_occupation",
    "reporter_country",
    "manufacturer_sender",
    "manufacturer_report_number",
    "sent_to_manufacturer",
    "event_date",
    "report_date",
    "fda_receive_date",
    "initial_fda_receive_date",
    "manufacturer_receive_date",
    "report_year",
    "report_quarter",
    "occurrence_country",
    "_loaded_at",
    "_source_file",
)
CONDITION_COUNT_COLUMNS = [
    "comorbidity_score",
    "total_condition_count",
    "distinct_condition_types",
]
RISK_COLUMNS = [*CONDITION_COUNT_COLUMNS, "polypharmacy_flag", "risk_tier"]
PATIENT_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "birth_date",
    "death_date",
    "is_deceased",
    "age_at_study_end",
    "gender",
    "race",
    "ethnicity",
    "marital_status",
    "state",
    "zip",
    "income_usd",
    "healthcare_expenses_usd",
    "healthcare_coverage_usd",
)


def get_study_date(table: Table) -> date:
    """Return the study date that a stored mart or feature table was built for."""
    label = table.current().batches[0].label
    return date.fromisoformat(label) if label else STUDY_DATE


def is_valid_payment() -> Column:
    """Check that a staged payment has the fact table's required fields: ID, amount and date."""
    return (
        col("record_id").isNotNull()
        & col("payment_amount_usd").isNotNull()
        & col("payment_date").isNotNull()
    )


def fct_provider_payments(payments: DataFrame) -> DataFrame:
    """Return valid staged payments with a foreign-recipient flag and calendar quarter."""
    derived_columns = {
        "payment_id": col("record_id"),
        "is_foreign_recipient": col("recipient_country") != HOME_COUNTRY,
        "payment_year": year("payment_date"),
        "payment_quarter": quarter("payment_date"),
    }
    valid_df = prevent_filter_pushdown(
        payments, "payment_amount_usd", "payment_date"
    ).filter(is_valid_payment())
    return valid_df.withColumns(derived_columns).selectExpr(*PAYMENT_COLUMNS)


def fct_adverse_events(reports: DataFrame) -> DataFrame:
    """Return staged reports with a non-null ID, adding an initial-report flag and calendar quarter."""
    derived_columns = {
        "is_initial_report": col("initial_or_followup") == "I",
        "report_year": year("report_date"),
        "report_quarter": quarter("report_date"),
    }
    valid_df = reports.filter(col("report_id").isNotNull())
    return valid_df.withColumns(derived_columns).selectExpr(*EVENT_COLUMNS)


def mart_patient_risk(
    patients: DataFrame, condition_counts: DataFrame, study_date: date = STUDY_DATE
) -> DataFrame:
    """Return staged patients with their age, condition counts and risk tier.

    ``condition_counts`` is the output of ``count_conditions_by_patient_and_code``.
    Government ID numbers and the street address are excluded from the mart.
    """
    derived_columns = {
        "is_deceased": col("death_date").isNotNull(),
        "age_at_study_end": risk.age_at(
            col("birth_date"), col("death_date"), study_date
        ),
    }
    return with_risk_columns(
        patients.withColumns(derived_columns), condition_counts
    ).selectExpr(*PATIENT_COLUMNS, *RISK_COLUMNS, "_loaded_at", "_source_file")


def count_conditions_by_patient_and_code(conditions: DataFrame) -> DataFrame:
    """Count staged conditions per patient and code.

    Partial aggregation handles skew: even a patient with a third of all rows is reduced to their
    distinct codes before any shuffle. Counts from separate loads can be merged and still give
    exact distinct counts.
    """
    return (
        conditions.filter(col("patient_id").isNotNull())
        .groupBy("patient_id", "snomed_code")
        .agg(
            count("*").alias("diagnoses"),
            count_if("is_active").alias("active_diagnoses"),
        )
    )


def combined_tallies(partial_counts: DataFrame) -> DataFrame:
    """Sum the results of ``count_conditions_by_patient_and_code`` across loads."""
    return partial_counts.groupBy("patient_id", "snomed_code").agg(
        F.sum("diagnoses").alias("diagnoses"),
        F.sum("active_diagnoses").alias("active_diagnoses"),
    )


def summarize_conditions(condition_counts: DataFrame) -> DataFrame:
    """Count active conditions, total conditions and distinct codes per patient.

    ``condition_counts`` must be unique on patient and code.
    """
    return condition_counts.groupBy("patient_id").agg(
        F.sum("active_diagnoses").alias("comorbidity_score"),
        F.sum("diagnoses").alias("total_condition_count"),
        count("snomed_code").alias("distinct_condition_types"),
    )


def with_risk_columns(patients: DataFrame, condition_counts: DataFrame) -> DataFrame:
    """Add ``RISK_COLUMNS`` to patients. Counts default to zero for patients without conditions."""
    active_count = col("comorbidity_score")
    return (
        patients.join(summarize_conditions(condition_counts), "patient_id", "left")
        .fillna(0, CONDITION_COUNT_COLUMNS)
        .withColumn("polypharmacy_flag", risk.polypharmacy_flag(active_count))
        .withColumn("risk_tier", risk.risk_tier(active_count))
    )
