"""Convert adverse-event reports to short documents with metadata for citation and filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from carelake.functions.text import format_template

METADATA_COLUMNS = (
    "report_year",
    "report_quarter",
    "reporter_country",
    "is_initial_report",
)
TOKENS_PER_DOCUMENT = 40
USD_PER_MILLION_TOKENS = 0.02

# Document templates. Stored embeddings depend on the exact text, so do not fix "a initial".
OPENING_TEMPLATE = "Adverse event reported for a {}."
PATIENT_AGE_SEX_TEMPLATE = "{}-year-old {} patient"
PATIENT_AGE_TEMPLATE = "{}-year-old patient"
PATIENT_SEX_TEMPLATE = "{} patient of unknown age"
UNKNOWN_PATIENT_TEXT = "patient of unknown age and sex"
TEMPLATES_BY_COLUMN = {
    "age_group": "Age group: {}.",
    "occurrence_country": "Event occurred in {}.",
    "reporter_country": "Report submitted from {}.",
    "reporter_occupation": "Reported by a {}.",
}
INITIAL_REPORT_TEXT = "This is a initial report."
FOLLOW_UP_REPORT_TEXT = "This is a follow-up report."
UNKNOWN_REPORT_TYPE_TEXT = (
    "Whether this is an initial or follow-up report is not known."
)
REPORT_QUARTER_TEMPLATE = "Reported in Q{} {}."


def build_report_documents(events: DataFrame) -> DataFrame:
    """Build one document per adverse-event mart row. Documents are too short to need chunking."""
    return events.select(
        "report_id", format_report_text().alias("text"), *METADATA_COLUMNS
    )


def format_report_text() -> Column:
    """Render a report as sentences. Missing values are omitted or described as unknown."""
    age = col("patient_age_years").cast("bigint")
    sex = when(col("patient_sex") == "M", "male").when(
        col("patient_sex") == "F", "female"
    )
    patient = coalesce(
        format_template(PATIENT_AGE_SEX_TEMPLATE, age, sex),
        format_template(PATIENT_AGE_TEMPLATE, age),
        format_template(PATIENT_SEX_TEMPLATE, sex),
        lit(UNKNOWN_PATIENT_TEXT),
    )
    is_initial = col("is_initial_report")
    report_type = when(is_initial, INITIAL_REPORT_TEXT).when(
        ~is_initial, FOLLOW_UP_REPORT_TEXT
    )
    return concat_ws(
        " ",
        format_template(OPENING_TEMPLATE, patient),
        *[
            format_template(template, col(column))
            for column, template in TEMPLATES_BY_COLUMN.items()
        ],
        report_type.otherwise(UNKNOWN_REPORT_TYPE_TEXT),
        format_template(
            REPORT_QUARTER_TEMPLATE, col("report_quarter"), col("report_year")
        ),
    )


def estimate_embedding_cost(documents: DataFrame) -> DataFrame:
    """Return a one-row estimate of the cost of embedding the documents with a paid service."""
    tokens = count("*") * TOKENS_PER_DOCUMENT
    return documents.agg(
        count("*").alias("document_count"),
        tokens.alias("estimated_tokens"),
        (tokens * USD_PER_MILLION_TOKENS / 1e6).alias("estimated_cost_usd"),
    )
