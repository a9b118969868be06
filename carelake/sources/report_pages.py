"""Parse adverse-event API pages: JSON objects whose ``results`` array contains the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    isnull,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from carelake.functions.calendar import (
    normalize_quarter,
    compact_date_between,
    quarter_bounds,
)
from carelake.functions.json_text import STRICT_JSON_OPTIONS, parse_json_object
from carelake.schemas import RAW_REPORTS

# JSON path of each raw column within a report. The API does not provide the other six columns.
REPORT_PATHS = {
    "primaryid": "safetyreportid",
    "caseversion": "safetyreportversion",
    "mfr_dt": "transmissiondate",
    "fda_dt": "receivedate",
    "rept_cod": "reporttype",
    "mfr_num": "companynumb",
    "mfr_sndr": "sender.senderorganization",
    "age": "patient.patientonsetage",
    "age_cod": "patient.patientonsetageunit",
    "sex": "patient.patientsex",
    "wt": "patient.patientweight",
    "wt_cod": "patient.patientweightunit",
    "rept_dt": "receiptdate",
    "occp_cod": "primarysource.qualification",
    "reporter_country": "primarysource.reportercountry",
    "occr_country": "occurcountry",
}
UNREADABLE_PAGE = "unreadable_page"


def report_schema() -> StructType:
    """Build the nested report schema with only the ``REPORT_PATHS`` fields, all as strings."""
    schema = StructType()
    for path in REPORT_PATHS.values():
        *parents, leaf = path.split(".")
        struct = schema
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(leaf, StringType())
    return schema


def with_reports(pages: DataFrame, report_ddl: str | None = None) -> DataFrame:
    """Replace ``content`` with the parsed ``reports`` array, which is null for an unreadable page.

    ``report_ddl`` is the schema of one report and defaults to ``report_schema``. Nearly all pages
    match it and are parsed once. The rest fall back to per-report parsing, so that one malformed
    report does not invalidate the whole page.
    """
    report_ddl = report_ddl or report_schema().simpleString()
    parsed = pages.withColumn(
        "_page", parse_json_object("content", f"results: array<{report_ddl}>")
    )
    raw_reports = parse_json_object("content", "results: array<string>")["results"]
    fallback = transform(
        raw_reports, lambda text: from_json(text, report_ddl, STRICT_JSON_OPTIONS)
    )
    reports = when(col("_page").isNotNull(), col("_page.results")).otherwise(fallback)
    return parsed.withColumn("reports", reports).drop("content", "_page")


def parse_report_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row of raw columns per report, in the same format as CSV records.

    An unreadable page, such as a truncated body or an error response, yields one rejected row.
    """
    exploded = (
        with_reports(pages)
        .withColumn("_unreadable", isnull("reports"))
        .select("*", posexplode_outer("reports").alias("_offset", "_report"))
    )
    column_exprs = [
        (
            f"_report.{REPORT_PATHS[column]} AS {column}"
            if column in REPORT_PATHS
            else f"CAST(NULL AS string) AS {column}"
        )
        for column in RAW_REPORTS.columns
    ]
    return exploded.filter("_unreadable OR _offset IS NOT NULL").selectExpr(
        *[column for column in pages.columns if column != "content"],
        "_offset + 1L AS record_no",
        *column_exprs,
        f"if(_unreadable, named_struct('reason', '{UNREADABLE_PAGE}'), NULL) AS rejection",
    )


def compute_quarter_coverage(report_pages: DataFrame) -> DataFrame:
    """Return the date range and the page, report and in-quarter counts per requested quarter."""
    start_date, end_date = quarter_bounds(col("quarter"))
    pages = report_pages.select(
        normalize_quarter(col("quarter_label")).alias("quarter"),
        col("body").alias("content"),
    ).withColumns({"start_date": start_date, "end_date": end_date})
    reports = with_reports(pages).select(
        "*", posexplode_outer("reports").alias("offset", "report")
    )
    is_in_quarter = compact_date_between(
        *map(col, ["report.receivedate", "start_date", "end_date"])
    )
    return reports.groupBy("quarter", "start_date", "end_date").agg(
        count_if(zeroifnull("offset") == 0).alias("page_count"),
        count("offset").alias("report_count"),
        count_if(is_in_quarter).alias("in_quarter"),
    )
