"""Reporting and analyst queries over the marts built from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.calendar import Quarter
from carelake.operators.reshape import union_with_source_tag
from carelake.questions.figures import answer_with_sql
from carelake.reporting import adverse_events, patients, payments
from carelake.reporting.analyst_sql import register_reporting_views, run_analyst_query
from carelake.reporting.drug_reactions import count_drug_reaction_pairs
from carelake.sources.files import select_page_files
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake
from carelake.warehouse.build import write_mart
from carelake.warehouse.models import MARTS, Models

TOP_RECIPIENTS_SQL = """
    SELECT recipient_npi,
           count(*) AS payment_rows,
           CAST(sum(payment_amount_usd) AS decimal(38, 2)) AS total_usd
    FROM rpt_provider_payments
    WHERE recipient_npi IS NOT NULL
    GROUP BY recipient_npi
    ORDER BY total_usd DESC, recipient_npi
"""
REQUESTED_LIMITS = {"no_limit": "", "limit_500": "LIMIT 500", "limit_10": "LIMIT 10"}
STATES_WITH_PAYMENTS_OR_HIGH_RISK_SQL = """
    SELECT recipient_state AS state FROM rpt_provider_payments WHERE recipient_state IS NOT NULL
    UNION
    SELECT state FROM rpt_patient_risk WHERE risk_tier = 'high' AND state IS NOT NULL
    ORDER BY state
"""


def reports_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per quarter, flagging the highest- and lowest-volume quarters."""
    return adverse_events.reports_by_quarter(_load_adverse_events(spark, data_dir))


def initial_vs_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initial, follow-up and unknown reports."""
    return adverse_events.initial_vs_followup(_load_adverse_events(spark, data_dir))


def report_cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts and shares by age band and sex."""
    return adverse_events.cohort_shares(_load_adverse_events(spark, data_dir))


def reports_outside_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report counts and shares by submitting country, excluding the US."""
    return adverse_events.foreign_report_shares(_load_adverse_events(spark, data_dir))


def european_report_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sex, age and reporter type for the reports from each European country."""
    return adverse_events.country_patterns(_load_adverse_events(spark, data_dir))


def reporter_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reports from physicians, consumers and other reporters."""
    return adverse_events.reporter_type_comparison(
        _load_adverse_events(spark, data_dir)
    )


def page_reports_by_key(
    spark: SparkSession, data_dir: str, quarter: str = "2024q4"
) -> DataFrame:
    """Paginate a quarter's reports into stable pages of 500, ordered by key."""
    return adverse_events.paginate_reports(
        _load_adverse_events(spark, data_dir), Quarter.parse(quarter)
    )


def top_states_by_mean_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest mean payment."""
    return payments.top_states_by_mean_payment(_load_payments(spark, data_dir))


def manufacturer_quarter_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, recipient count and foreign spend per manufacturer and quarter."""
    return payments.manufacturer_quarter_spend(_load_payments(spark, data_dir))


def top_recipients_per_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-paid recipients per manufacturer."""
    return payments.top_recipients_per_manufacturer(_load_payments(spark, data_dir))


def escalating_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three quarters of rising payments per manufacturer and recipient."""
    return payments.escalating_payments(_load_payments(spark, data_dir))


def drug_reaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug-reaction pairs that co-occur in fetched reports, and their disproportionality."""
    return count_drug_reaction_pairs(
        select_page_files(read_table(spark, data_dir, "report_pages"))
    )


def approx_anomaly_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quarter's median payment and its 95th and 99th percentile audit cutoffs."""
    return payments.approx_quarter_cutoffs(_load_payments(spark, data_dir))


def risk_tier_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk tier's size and composition, separately for living and deceased patients."""
    return patients.risk_tier_cohorts(
        Models.in_folder(spark, data_dir).mart_patient_risk
    )


def analyst_query_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-recipients SQL under the row cap with no limit, a high limit and a low limit."""
    register_reporting_views({"fct_provider_payments": _load_payments(spark, data_dir)})
    results = {
        request: run_analyst_query(spark, f"{TOP_RECIPIENTS_SQL} {limit_clause}")
        for request, limit_clause in REQUESTED_LIMITS.items()
    }
    return union_with_source_tag(results, "request")


def analyst_union_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with payments or high-risk patients, using a UNION of two views."""
    models = Models.in_folder(spark, data_dir)
    register_reporting_views(
        {m: models[m] for m in ("fct_provider_payments", "mart_patient_risk")}
    )
    return run_analyst_query(spark, STATES_WITH_PAYMENTS_OR_HIGH_RISK_SQL)


def answer_questions_with_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each analyst's question into checked, capped SQL, and run it on the reporting views.

    Nearly all questions are about reports, so that mart is stored once for all of them.
    """
    models = Models.in_folder(spark, data_dir)
    events = write_mart(
        Lake.scratch(spark), "fct_adverse_events", models.fct_adverse_events
    )
    register_reporting_views(
        {mart: models[mart] for mart in MARTS} | {"fct_adverse_events": events}
    )
    return answer_with_sql(read_table(spark, data_dir, "analyst_questions"))


def _load_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.in_folder(spark, data_dir).fct_adverse_events


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.in_folder(spark, data_dir).fct_provider_payments
