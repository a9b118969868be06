"""Streaming payment ingestion and monitoring. No watermark is set, so late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from carelake.ingest.folders import Reader, read_payment_files
from carelake.ingest.raw_tables import RawTableLoader
from carelake.operators.joins import broadcast_if_small
from carelake.schemas import RAW_PAYMENTS
from carelake.sources.csv_records import records_by_position
from carelake.sources.files import stream_folder
from carelake.storage.lake import Lake
from carelake.streaming.runner import process_available
from carelake.warehouse.marts import fct_provider_payments, is_valid_payment
from carelake.warehouse.staging import stg_payments


def load_payment_folder(lake: Lake, folder: str) -> DataFrame:
    """Run ``load_payment_files`` on CSV files of any size by streaming only file metadata."""

    def parse_files(files: DataFrame) -> DataFrame:
        arrival_times = broadcast_if_small(files.select("path", "arrived_at"))
        return read_payment_files(files).join(arrival_times, "path")

    file_metadata = stream_folder(lake.spark, folder, "*.csv").drop("content")
    return load_payment_files(lake, file_metadata, parse_files)


def load_payment_files(
    lake: Lake, files: DataFrame, reader: Reader | None = None
) -> DataFrame:
    """Append a stream of payment files to the raw table, and valid payments to the fact table.

    The raw table tracks ingested files and the fact table tracks processed raw batches, so a
    restart at any point neither loses nor duplicates rows. If another load has overwritten the
    raw table, the fact table is rebuilt. Returns the fact table.
    """
    loader = RawTableLoader(lake, RAW_PAYMENTS)
    raw_table = loader.table
    fact_table = lake.table("live", "fct_provider_payments")
    fact_table.create(fct_provider_payments(stg_payments(raw_table.read())).schema)
    reader = reader or partial(records_by_position, layout=RAW_PAYMENTS)

    def sync_fact_table() -> None:
        snapshot = raw_table.current()
        processed = {batch.label for batch in fact_table.batches()}
        is_stale = not processed <= {batch.folder for batch in snapshot.batches}
        for index, batch in enumerate(snapshot.batches):
            if batch.folder not in processed:
                write = (
                    fact_table.replace if is_stale and index == 0 else fact_table.append
                )
                staged_df = stg_payments(raw_table.scan([batch], snapshot.schema))
                write(fct_provider_payments(staged_df), label=batch.folder)

    def load_batch(batch_df: DataFrame, _label: str) -> None:
        loader.load_new_files(batch_df, reader, col("arrived_at"))
        sync_fact_table()

    process_available(lake, "payment_files", files, load_batch)
    sync_fact_table()
    return fact_table.read()


def monitor_payment_loads(lake: Lake, raw_payments: DataFrame) -> DataFrame:
    """Update and return a table of ``compute_daily_load_metrics`` for a stream of raw payments.

    The streaming state is one row per load date.
    """
    metrics = compute_daily_load_metrics(raw_payments)
    table = lake.table("live", "payment_load_days")
    table.create(metrics.schema)
    process_available(
        lake, "payment_load_days", metrics, table.replace, output_mode="complete"
    )
    return table.read()


def compute_daily_load_metrics(raw_payments: DataFrame) -> DataFrame:
    """Count total rows, rows the mart will drop (by reason) and null hashes per load date."""
    return (
        stg_payments(raw_payments)
        .groupBy(col("_loaded_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("record_id")).alias("null_id_rows"),
            count_if(isnull("payment_amount_usd")).alias("bad_amount_rows"),
            count_if(isnull("payment_date")).alias("bad_date_rows"),
            count_if(~is_valid_payment()).alias("dropped_rows"),
            count_if(isnull("_row_hash")).alias("null_hash_rows"),
        )
    )
