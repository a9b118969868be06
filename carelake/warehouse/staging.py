"""Staging models that cast, rename and decode raw columns. Invalid values become null."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from carelake import schemas
from carelake.functions import casts, codes


@dataclass(frozen=True)
class Field:
    """A staging column, with its raw source column and the SQL expression that derives it."""

    name: str
    source: str
    expression: str
    is_converted: bool = False


def passthrough_field(name: str, source: str | None = None) -> Field:
    """Define a column that is passed through unchanged, including empty strings."""
    return Field(name, source or name, f"`{source or name}`")


def text(name: str, source: str | None = None) -> Field:
    """Define a string column that converts empty strings to null."""
    return Field(name, source or name, casts.blank_to_null(f"`{source or name}`"))


def converted_field(name: str, source: str, converter: Callable[[str], str]) -> Field:
    """Define a cast or decoded column. Values that fail conversion may be lost."""
    return Field(name, source, converter(f"`{source}`"), is_converted=True)


@dataclass(frozen=True)
class StagingModel:
    """A model definition that produces both a DataFrame and the SQL for a catalog view.

    If ``repeat_rank`` is set, raw rows are deduplicated by keeping only those for which that
    window expression is 1.
    """

    name: str
    layout: schemas.RawLayout
    fields: tuple[Field, ...]
    repeat_rank: str | None = None

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        if self.repeat_rank:
            raw_df = raw_df.selectExpr("*", f"{self.repeat_rank} AS _rank").filter(
                "_rank = 1"
            )
        return self.typed(raw_df)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Apply the column conversions to every raw row, without deduplicating."""
        return raw_df.selectExpr(*self._select_list())

    def view_sql(self, raw_table: str) -> str:
        """Return the model as a SQL query over ``raw_table``."""
        source = raw_table
        if self.repeat_rank:
            source = f"(SELECT *, {self.repeat_rank} AS _rank FROM {raw_table}) WHERE _rank = 1"
        return f"SELECT {', '.join(self._select_list())} FROM {source}"

    def _select_list(self) -> list[str]:
        derived_columns = [
            f"{field.expression} AS `{field.name}`" for field in self.fields
        ]
        return [*derived_columns, *schemas.LINEAGE_COLUMNS]


stg_payments = StagingModel(
    "stg_payments",
    schemas.RAW_PAYMENTS,
    (
        passthrough_field("record_id"),
        text("recipient_type", "covered_recipient_type"),
        text("recipient_npi", "covered_recipient_npi"),
        text("physician_profile_id"),
        text("physician_first_name"),
        text("physician_last_name"),
        text("recipient_state"),
        text("recipient_country"),
        text(
            "submitting_manufacturer",
            "submitting_applicable_manufacturer_or_applicable_gpo_name",
        ),
        text(
            "paying_manufacturer",
            "applicable_manufacturer_or_applicable_gpo_making_payment_name",
        ),
        converted_field(
            "payment_amount_usd",
            "total_amount_of_payment_usdollars",
            casts.safe_decimal,
        ),
        converted_field("payment_date", "date_of_payment", casts.month_day_year_date),
        converted_field(
            "payment_count",
            "number_of_payments_included_in_total_amount",
            casts.safe_int,
        ),
        text("payment_form", "form_of_payment_or_transfer_of_value"),
        text("payment_nature", "nature_of_payment_or_transfer_of_value"),
        converted_field("program_year", "program_year", casts.safe_int),
    ),
)

# Overlapping pages produce duplicate reports; keep the earliest load. All rows in a load share a
# timestamp, so break ties on the hash and then the column values to stay deterministic.
FIRST_DELIVERY_ORDER = (
    "_loaded_at",
    "_row_hash",
    *schemas.RAW_REPORTS.columns,
    "_source_file",
)
REPORT_ID = casts.blank_to_null("primaryid")

stg_reports = StagingModel(
    "stg_reports",
    schemas.RAW_REPORTS,
    (
        text("report_id", "primaryid"),
        text("case_id", "caseid"),
        text("case_version", "caseversion"),
        text("initial_or_followup", "i_f_cod"),
        text("report_type", "rept_cod"),
        converted_field("event_date", "event_dt", casts.compact_date),
        converted_field("report_date", "rept_dt", casts.compact_date),
        converted_field("fda_receive_date", "fda_dt", casts.compact_date),
        converted_field("initial_fda_receive_date", "init_fda_dt", casts.compact_date),
        converted_field("manufacturer_receive_date", "mfr_dt", casts.compact_date),
        converted_field("patient_age_raw", "age", codes.reported_measure),
        text("age_unit", "age_cod"),
        text("age_group", "age_grp"),
        converted_field(
            "patient_age_years", "age", partial(codes.age_in_years, unit="age_cod")
        ),
        text("patient_sex_raw", "sex"),
        converted_field("patient_sex", "sex", codes.decode_sex),
        converted_field("patient_weight_raw", "wt", codes.reported_measure),
        text("weight_unit", "wt_cod"),
        text("reporter_occupation_raw", "occp_cod"),
        converted_field("reporter_occupation", "occp_cod", codes.decode_occupation),
        text("reporter_country"),
        text("manufacturer_sender", "mfr_sndr"),
        text("manufacturer_report_number", "mfr_num"),
        text("sent_to_manufacturer", "to_mfr"),
        text("occurrence_country", "occr_country"),
    ),
    repeat_rank=(
        f"row_number() OVER (PARTITION BY xxhash64({REPORT_ID}), {REPORT_ID} "
        f"ORDER BY {', '.join(f'{column} NULLS LAST' for column in FIRST_DELIVERY_ORDER)})"
    ),
)

stg_patients = StagingModel(
    "stg_patients",
    schemas.RAW_PATIENTS,
    (
        passthrough_field("patient_id", "id"),
        text("name_prefix", "prefix"),
        text("first_name", "first"),
        text("last_name", "last"),
        text("name_suffix", "suffix"),
        text("maiden_name", "maiden"),
        text("ssn"),
        text("drivers_license", "drivers"),
        text("passport_number", "passport"),
        converted_field("birth_date", "birthdate", casts.iso_date),
        converted_field("death_date", "deathdate", casts.iso_date),
        text("marital_status", "marital"),
        *map(text, ("race", "ethnicity", "gender", "birthplace")),
        *map(text, ("address", "city", "state", "county", "zip")),
        converted_field("latitude", "lat", casts.safe_double),
        converted_field("longitude", "lon", casts.safe_double),
        converted_field(
            "healthcare_expenses_usd", "healthcare_expenses", casts.safe_decimal
        ),
        converted_field(
            "healthcare_coverage_usd", "healthcare_coverage", casts.safe_decimal
        ),
        converted_field("income_usd", "income", casts.safe_decimal),
    ),
)

stg_conditions = StagingModel(
    "stg_conditions",
    schemas.RAW_CONDITIONS,
    (
        text("patient_id", "patient"),
        text("encounter_id", "encounter"),
        text("snomed_code", "code"),
        text("code_system", "system"),
        text("condition_description", "description"),
        converted_field("condition_start_date", "start_dt", casts.iso_date),
        converted_field("condition_end_date", "stop_dt", casts.iso_date),
        # Any non-null stop value marks a condition inactive, even if it is not a valid date.
        Field("is_active", "stop_dt", "stop_dt IS NULL"),
    ),
)

STAGING_MODELS = (stg_payments, stg_reports, stg_patients, stg_conditions)
