"""Reports over the adverse-event mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from carelake.functions.calendar import Quarter
from carelake.functions.codes import EUROPEAN_COUNTRIES
from carelake.functions.numeric import decimal_mean
from carelake.operators.ranking import with_global_row_number
from carelake.operators.reshape import count_by, with_share

ADULT_AGE = 18
ELDERLY_AGE = 80
PAGE_SIZE = 500


def quarter_counts(events: DataFrame) -> DataFrame:
    """Count reports per calendar quarter. Undated reports are grouped into one row."""
    return count_by(events, "report_year", "report_quarter", name="report_count")


def reports_by_quarter(events: DataFrame) -> DataFrame:
    """Return ``quarter_counts`` with flags for the dated quarters with the most and fewest reports."""
    counts = quarter_counts(events)
    dated_count = when(col("report_year").isNotNull(), col("report_count"))
    extremes = counts.select(
        struct(F.max(dated_count).alias("most"), F.min(dated_count).alias("least"))
    ).scalar()
    return counts.select(
        "*",
        coalesce(dated_count == extremes["most"], lit(False)).alias("is_busiest"),
        coalesce(dated_count == extremes["least"], lit(False)).alias("is_quietest"),
    )


def initial_vs_followup(events: DataFrame) -> DataFrame:
    """Count initial, follow-up and unknown reports, always as three rows. Nulls are not imputed."""
    is_initial = col("is_initial_report")
    counts = events.agg(
        count_if(is_initial).alias("initial"),
        count_if(~is_initial).alias("follow-up"),
        count_if(is_initial.isNull()).alias("unknown"),
    )
    return counts.unpivot([], counts.columns, "report_kind", "report_count")


def cohort_shares(events: DataFrame) -> DataFrame:
    """Return the report count and share per age band and sex."""
    age = col("patient_age_years")
    age_band = (
        when(age.isNull(), "unknown")
        .when(age < ADULT_AGE, "child")
        .when(age <= ELDERLY_AGE, "adult")
        .otherwise("over_80")
    )
    return shares_by(events.withColumn("age_band", age_band), "age_band", "patient_sex")


def foreign_report_shares(events: DataFrame, home_country: str = "US") -> DataFrame:
    """Return each foreign country's report count and share of all reports."""
    return shares_by(events, "reporter_country").filter(
        col("reporter_country") != home_country
    )


def shares_by(events: DataFrame, *columns: str) -> DataFrame:
    """Return the report count and share of all reports, grouped by ``columns``."""
    return with_share(count_by(events, *columns, name="report_count"), "report_count")


def country_patterns(
    events: DataFrame, countries: Sequence[str] = EUROPEAN_COUNTRIES
) -> DataFrame:
    """Aggregate patient demographics and the share of physician reports for each given country."""
    physician_share = count_if(col("reporter_occupation") == "physician") / count("*")
    return (
        events.filter(col("reporter_country").isin(*countries))
        .groupBy("reporter_country")
        .agg(*_demographic_aggregates(), physician_share.alias("physician_share"))
    )


def reporter_type_comparison(events: DataFrame) -> DataFrame:
    """Aggregate report volume, patient demographics and age completeness per reporter occupation."""
    age_known_share = count("patient_age_years") / count("*")
    stats = events.groupBy("reporter_occupation").agg(
        *_demographic_aggregates(), age_known_share.alias("age_known_share")
    )
    occupation, report_count, *metrics = stats.columns
    return with_share(stats, report_count).select(
        occupation, report_count, "share", *metrics
    )


def paginate_reports(
    events: DataFrame, quarter: Quarter, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign row and page numbers to the reports received in a quarter, ordered by ``report_id``."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one report, not {page_size}")
    numbered = with_global_row_number(
        _filter_by_received_quarter(events, quarter), ["report_id"]
    )
    return numbered.withColumn("page_no", expr(f"(position - 1) div {page_size:d} + 1"))


def fetch_page(
    events: DataFrame, quarter: Quarter, skip: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to ``page_size`` reports, starting at offset ``skip``.

    Filters by row number because ``OFFSET`` would send all skipped rows through a single task.
    """
    pages = paginate_reports(events, quarter, page_size)
    return pages.filter(col("position").between(skip + 1, skip + page_size)).orderBy(
        "position"
    )


def _filter_by_received_quarter(events: DataFrame, quarter: Quarter) -> DataFrame:
    is_in_quarter = col("fda_receive_date").between(quarter.first_day, quarter.last_day)
    return events.filter(is_in_quarter).select("report_id", "fda_receive_date")


def _demographic_aggregates() -> list[Column]:
    return [
        count("*").alias("report_count"),
        count_if(col("patient_sex") == "F").alias("female_count"),
        count_if(col("patient_sex") == "M").alias("male_count"),
        decimal_mean("patient_age_years", scale=6).alias("mean_age_years"),
    ]
