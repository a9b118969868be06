"""Fixed layouts for the raw tables and schemas for all other input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

LINEAGE_COLUMNS = ("_loaded_at", "_source_file", "_row_hash")
LINEAGE_SCHEMA = "_loaded_at timestamp_ntz, _source_file string, _row_hash string"


@dataclass(frozen=True, eq=False)
class RawLayout:
    """The layout of a raw table: source columns followed by lineage columns.

    Source columns are stored as strings so that no value can fail a load. ``null_token`` replaces
    nulls in the row hash. ``header_names`` maps column names to source file headers where the two
    differ.
    """

    name: str
    columns: tuple[str, ...]
    null_token: str = "nan"
    header_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def source_schema(self) -> str:
        return ", ".join(f"`{column}` string" for column in self.columns)

    @property
    def schema(self) -> str:
        return f"{self.source_schema}, {LINEAGE_SCHEMA}"


# Columns are listed in the order of the published source files. The row hash uses this order.
RAW_PAYMENTS = RawLayout(
    "raw_payments",
    (
        "record_id",
        "covered_recipient_type",
        "covered_recipient_npi",
        "physician_profile_id",
        "physician_first_name",
        "physician_last_name",
        "recipient_state",
        "recipient_country",
        "submitting_applicable_manufacturer_or_applicable_gpo_name",
        "applicable_manufacturer_or_applicable_gpo_making_payment_name",
        "total_amount_of_payment_usdollars",
        "date_of_payment",
        "number_of_payments_included_in_total_amount",
        "form_of_payment_or_transfer_of_value",
        "nature_of_payment_or_transfer_of_value",
        "program_year",
    ),
)
RAW_REPORTS = RawLayout(
    "raw_reports",
    (
        "primaryid",
        "caseid",
        "caseversion",
        "i_f_cod",
        "event_dt",
        "mfr_dt",
        "init_fda_dt",
        "fda_dt",
        "rept_cod",
        "mfr_num",
        "mfr_sndr",
        "age",
        "age_cod",
        "age_grp",
        "sex",
        "wt",
        "wt_cod",
        "rept_dt",
        "to_mfr",
        "occp_cod",
        "reporter_country",
        "occr_country",
    ),
    null_token="None",
)
RAW_PATIENTS = RawLayout(
    "raw_patients",
    (
        "id",
        "birthdate",
        "deathdate",
        "ssn",
        "drivers",
        "passport",
        "prefix",
        "first",
        "last",
        "suffix",
        "maiden",
        "marital",
        "race",
        "ethnicity",
        "gender",
        "birthplace",
        "address",
        "city",
        "state",
        "county",
        "fips",
        "zip",
        "lat",
        "lon",
        "healthcare_expenses",
        "healthcare_coverage",
        "income",
    ),
)
RAW_CONDITIONS = RawLayout(
    "raw_conditions",
    ("start_dt", "stop_dt", "patient", "encounter", "code", "system", "description"),
    header_names={"start_dt": "start", "stop_dt": "stop"},
)
RAW_LAYOUTS = (RAW_PAYMENTS, RAW_REPORTS, RAW_PATIENTS, RAW_CONDITIONS)

# Short aliases for the longest payment column names, used when displaying raw rows.
SHORT_PAYMENT_NAMES = {
    "submitting_applicable_manufacturer_or_applicable_gpo_name": "submitting_manufacturer",
    "applicable_manufacturer_or_applicable_gpo_making_payment_name": "paying_manufacturer",
    "total_amount_of_payment_usdollars": "payment_amount_usd",
    "number_of_payments_included_in_total_amount": "payment_count",
    "form_of_payment_or_transfer_of_value": "payment_form",
    "nature_of_payment_or_transfer_of_value": "payment_nature",
}

INPUT_SCHEMAS = {
    **{layout.name: layout.schema for layout in RAW_LAYOUTS},
    "dataset_catalog": "dataset_id string, modified_at timestamp_ntz, record_json string",
    "payment_exports": "download_url string, published_at timestamp_ntz, content binary",
    "landed_csv": (
        "file_path string, folder string, run_date date, landed_at timestamp_ntz, content string"
    ),
    "report_pages": "page_path string, quarter_label string, fetched_at timestamp_ntz, body string",
    "reaction_batches": (
        "report_id string, drug_name string, reaction string, event_date string, "
        "age_years bigint, serious_flag string, batch_no int, delivered_at timestamp_ntz"
    ),
    "readmission_labels": "patient_id string, readmitted int",
    "scoring_requests": (
        "request_id bigint, requested_at timestamp_ntz, age_at_study_end int, "
        "comorbidity_score int, total_condition_count int, distinct_condition_types int, "
        "polypharmacy_flag int, income_usd double, healthcare_expenses_usd double"
    ),
    "analyst_questions": (
        "question_id bigint, question string, report_year int, report_quarter int, "
        "reporter_country string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
