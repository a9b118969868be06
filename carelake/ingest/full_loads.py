"""Full loads that overwrite a raw table with a complete source extract."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    pmod,
    sqrt,
    xxhash64,
)

from carelake.functions.calendar import Quarter
from carelake.ingest.lineage import load_time
from carelake.ingest.raw_tables import LoadSummary, RawTableLoader
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import count_by
from carelake.schemas import (
    RAW_CONDITIONS,
    RAW_PATIENTS,
    RAW_PAYMENTS,
    RAW_REPORTS,
    RawLayout,
)
from carelake.session import materialize_with_metrics, run_concurrently
from carelake.sources.catalog import resolve_download_urls
from carelake.sources.csv_records import (
    parse_blocks_by_name,
    parse_first_records,
    split_into_record_blocks,
    records_by_name,
)
from carelake.sources.files import EXPORT_ENCODING, decoded
from carelake.sources.report_pages import parse_report_records
from carelake.storage.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PaymentLoadSummary(LoadSummary):
    """A load summary that also lists datasets whose CSV file is unspecified or not yet fetched."""

    datasets_without_file: DataFrame


def load_payments(
    lake: Lake,
    catalog: DataFrame,
    exports: DataFrame,
    encoding: str = EXPORT_ENCODING,
    loaded_at: datetime | None = None,
) -> PaymentLoadSummary:
    """Load each catalog dataset's current export, using the dataset ID as the source path."""
    is_file_missing = ~col("is_fetched")
    datasets, metrics = materialize_with_metrics(
        resolve_download_urls(catalog, exports), without_file=count_if(is_file_missing)
    )
    log.info("%d datasets have no file to load", metrics["without_file"])

    dataset_paths = datasets.filter(~is_file_missing).selectExpr(
        "dataset_id", "download_url AS path"
    )
    records = _read_dataset_records(dataset_paths, exports, encoding)
    summary = replace_raw_table(lake, RAW_PAYMENTS, records, loaded_at)
    datasets_without_file = datasets.filter(is_file_missing).select(
        "dataset_id", "download_url"
    )
    return PaymentLoadSummary(
        summary.rows_loaded, summary.errors_seen, datasets_without_file
    )


def _read_dataset_records(
    dataset_paths: DataFrame, exports: DataFrame, encoding: str
) -> DataFrame:
    """Read the records in each dataset's file, with ``path`` set to the dataset ID.

    Each file is decoded and split once, however many datasets reference it. To reduce skew, the n
    datasets sharing a file are hashed into about sqrt(n) salt buckets (the ``team`` column). Each
    block is replicated per bucket so the copies can be processed in parallel.
    """
    salt = pmod(xxhash64("dataset_id"), floor(sqrt("n"))).alias("team")
    with_counts = dataset_paths.join(
        broadcast_if_small(count_by(dataset_paths, "path")), "path"
    )
    dataset_ids = collect_list("dataset_id").alias("ids")
    buckets = broadcast_if_small(with_counts.groupBy("path", salt).agg(dataset_ids))
    files = exports.select("path", "content").join(
        buckets.select("path"), "path", "left_semi"
    )
    blocks = split_into_record_blocks(decoded(files, encoding)).join(buckets, "path")
    records = parse_blocks_by_name(
        blocks.hint("rebalance", "path", "_block_no", "team"), RAW_PAYMENTS
    )
    return records.withColumn("path", explode("ids")).drop("ids", "team")


def preview_exports(
    exports: DataFrame, limit: int = 5, encoding: str = EXPORT_ENCODING
) -> DataFrame:
    """Return the first ``limit`` valid records of each export for inspection before loading."""
    return parse_first_records(decoded(exports, encoding), RAW_PAYMENTS, limit).select(
        "path", col("record_no").cast("int"), *RAW_PAYMENTS.columns
    )


def load_reports(
    lake: Lake, pages: DataFrame, quarter: str, loaded_at: datetime | None = None
) -> LoadSummary:
    """Load the reports received in a quarter (``2024q4`` or ``24Q4``) from API pages."""
    in_quarter = Quarter.parse(quarter).holds(col("fda_dt"))
    records = parse_report_records(pages).filter(
        in_quarter | col("rejection").isNotNull()
    )
    return replace_raw_table(lake, RAW_REPORTS, records.hint("rebalance"), loaded_at)


def load_patients_and_conditions(
    lake: Lake,
    patient_files: DataFrame,
    condition_files: DataFrame,
    loaded_at: datetime | None = None,
) -> dict[str, LoadSummary]:
    """Load the raw patients and conditions tables.

    The tables depend on each other, so neither is loaded if either source has no files.
    """
    files_by_layout = {RAW_PATIENTS: patient_files, RAW_CONDITIONS: condition_files}
    for layout, files in files_by_layout.items():
        if files.isEmpty():
            raise FileNotFoundError(f"No file was delivered for {layout.name}")

    def load_table(layout: RawLayout) -> tuple[str, LoadSummary]:
        records = records_by_name(files_by_layout[layout], layout)
        return layout.name, replace_raw_table(lake, layout, records, loaded_at)

    return dict(run_concurrently(lake.spark, load_table, files_by_layout))


def replace_raw_table(
    lake: Lake, layout: RawLayout, records: DataFrame, loaded_at: datetime | None = None
) -> LoadSummary:
    """Overwrite a raw table with the valid rows from ``records``."""
    summary = RawTableLoader(lake, layout).replace(records, load_time(loaded_at))
    log.info("Loaded %s: %s", layout.name, summary)
    return summary
