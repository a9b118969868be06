"""Drug-reaction co-occurrence in the fetched reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    posexplode_outer,
    try_divide,
)

from carelake.operators.joins import broadcast_if_small
from carelake.operators.ranking import deduplicate_by_key
from carelake.operators.reshape import count_by
from carelake.session import materialize_with_metrics
from carelake.sources.report_pages import with_reports

REPORT_SCHEMA = (
    "struct<safetyreportid: string, patient: struct<"
    "drug: array<struct<product: string>>, reaction: array<struct<term: string>>>>"
)


def count_drug_reaction_pairs(pages: DataFrame) -> DataFrame:
    """Count reports per co-occurring drug-reaction pair, with totals for the drug and the reaction.

    ``reporting_ratio`` is the proportional reporting ratio (PRR): the reaction's rate in reports
    with the drug divided by its rate in all other reports, or null if no other report has it. It is
    a signal to investigate, not proof of causation. Reports are deduplicated to the earliest fetched
    record, which is counted only if it lists both a drug and a reaction.
    """
    raw_reports = with_reports(pages, REPORT_SCHEMA).select(
        "*", posexplode_outer("reports")
    )
    raw_reports = raw_reports.filter(col("col.safetyreportid") != "").select(
        "col.safetyreportid",
        "arrived_at",
        "path",
        "pos",
        _distinct_non_empty("col.patient.drug.product").alias("drugs"),
        _distinct_non_empty("col.patient.reaction.term").alias("reactions"),
    )
    deduplicated = deduplicate_by_key(
        raw_reports, ["safetyreportid"], ["arrived_at", "path", "pos"]
    )
    complete = deduplicated.filter("size(drugs) > 0 AND size(reactions) > 0").select(
        "drugs", "reactions"
    )
    reports, metrics = materialize_with_metrics(complete, total=count("*"))

    drug = explode("drugs").alias("drug")
    reaction = explode("reactions").alias("reaction")
    pairs = reports.select(drug, "reactions").select("drug", reaction)
    drug_counts = count_by(reports.select(drug), "drug", name="drug_reports")
    reaction_counts = count_by(
        reports.select(reaction), "reaction", name="reaction_reports"
    )
    pair_reports = col("pair_reports")
    drug_reports = col("drug_reports")
    background_rate = try_divide(
        col("reaction_reports") - pair_reports, metrics["total"] - drug_reports
    )
    ratio = try_divide(pair_reports / drug_reports, background_rate).alias(
        "reporting_ratio"
    )
    return (
        count_by(pairs, "drug", "reaction", name="pair_reports")
        .join(broadcast_if_small(drug_counts), "drug")
        .join(broadcast_if_small(reaction_counts), "reaction")
        .select(
            "drug", "reaction", pair_reports, drug_reports, "reaction_reports", ratio
        )
    )


def _distinct_non_empty(array_col: str) -> Column:
    return array_distinct(F.filter(array_col, lambda value: value != ""))
