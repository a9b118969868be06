"""Incrementally deduplicate and count adverse-event reports that may arrive out of order.

Deduplication keeps the earliest record rather than the first to arrive. ``dropDuplicates`` is
unsuitable because a late-arriving record must be able to replace the stored row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col

from carelake.operators.ranking import deduplicate_by_key
from carelake.operators.reshape import union_all
from carelake.reporting.adverse_events import quarter_counts
from carelake.schemas import RAW_REPORTS
from carelake.session import materialize
from carelake.sources.report_pages import parse_report_records
from carelake.storage.keyed import KeyedTable
from carelake.storage.lake import Lake
from carelake.streaming.runner import process_available
from carelake.warehouse.marts import fct_adverse_events
from carelake.warehouse.staging import FIRST_DELIVERY_ORDER, stg_reports


def collect_report_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Flatten a stream of API pages into a table, keeping the earliest fetched record per report."""
    fetch_order = [asc("_loaded_at"), asc("_source_file"), asc("record_no")]
    reports_table = KeyedTable(
        lake.spark, lake.path("live", "reports"), "primaryid", fetch_order
    )
    valid_df = parse_report_records(pages).filter(col("primaryid") != "")
    records = valid_df.selectExpr(
        *RAW_REPORTS.columns,
        "arrived_at AS _loaded_at",
        "path AS _source_file",
        "record_no"
    )
    reports_table.create(records.schema)
    process_available(
        lake, "report_pages", records, lambda df, _label: reports_table.merge(df)
    )
    return reports_table.read().drop("record_no")


def count_reports_by_quarter(lake: Lake, raw_reports: DataFrame) -> DataFrame:
    """Incrementally update and return the table of distinct report counts per quarter.

    Each micro-batch retracts the affected reports from the counts, then adds back their earliest
    records after deduplication. Unaffected reports are never recounted.
    """
    job_name = "reports_by_quarter"
    order_by = [asc_nulls_last(column) for column in FIRST_DELIVERY_ORDER]
    state_table = KeyedTable(
        lake.spark, lake.path("streams", job_name, "deliveries"), "primaryid"
    )
    state_table.create(RAW_REPORTS.schema)
    counts_table = lake.table("live", job_name)
    counts_table.create("report_year int, report_quarter int, report_count bigint")

    def update_counts(batch_df: DataFrame, label: str) -> None:
        existing = materialize(state_table.lookup(batch_df))
        updated = materialize(
            deduplicate_by_key(existing.unionByName(batch_df), ["primaryid"], order_by)
        )
        # Write the counts first: they depend on the state from before this batch.
        if not counts_table.holds(label):
            retractions = _count(existing).withColumn(
                "report_count", -col("report_count")
            )
            totals = (
                union_all([counts_table.read(), retractions, _count(updated)])
                .groupBy("report_year", "report_quarter")
                .agg(F.sum("report_count").alias("report_count"))
            )
            counts_table.replace(totals.filter(col("report_count") > 0), label)
        state_table.merge(updated)

    process_available(
        lake, job_name, raw_reports.filter(col("primaryid") != ""), update_counts
    )
    return counts_table.read()


def _count(deduplicated_reports: DataFrame) -> DataFrame:
    return quarter_counts(fct_adverse_events(stg_reports.typed(deduplicated_reports)))
