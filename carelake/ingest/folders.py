"""Load each CSV and JSON file from filesystem folders once, leaving the source files in place."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, regexp_replace

from carelake.ingest.lineage import load_time
from carelake.ingest.load_report import record_loads
from carelake.ingest.raw_tables import RawTableLoader
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import union_all
from carelake.schemas import RAW_PAYMENTS, RAW_REPORTS, RawLayout
from carelake.session import create_local_dataframe, run_concurrently
from carelake.sources.report_pages import parse_report_records
from carelake.sources.split_csv import SplitCsv
from carelake.storage.filesystem import list_files, literal_path, uri_to_path
from carelake.storage.lake import Lake

# Takes a file listing with ``uri`` and ``path`` columns and returns the parsed records.
Reader = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderSource:
    """A target raw table layout and the reader for each source glob pattern."""

    layout: RawLayout
    readers: Mapping[str, Reader]

    def append_new_files(self, lake: Lake, folder: str) -> DataFrame:
        """Load files not yet in the table and return the ``path`` of every discovered file.

        Files are identified by their path relative to ``folder``. Only new files are opened.
        """
        spark = lake.spark
        loader = RawTableLoader(lake, self.layout)
        listings = []
        for pattern, reader in self.readers.items():
            names_by_uri = list_files(spark, folder, pattern)
            listed = create_local_dataframe(
                spark, names_by_uri.items(), "uri string, path string"
            )
            loader.load_new_files(listed, reader, load_time())
            listings.append(listed.select("path"))
        return union_all(listings)


def read_payment_files(files: DataFrame) -> DataFrame:
    """Read payment CSV files of any size, matching their columns by position."""
    return SplitCsv(files.sparkSession, _collect_file_names(files)).records_by_position(
        RAW_PAYMENTS
    )


def _read_report_files(files: DataFrame) -> DataFrame:
    return SplitCsv(files.sparkSession, _collect_file_names(files)).records_by_name(
        RAW_REPORTS
    )


def _collect_file_names(files: DataFrame) -> dict[str, str]:
    """Collect the URI-to-path mapping. Spark needs the file list on the driver to plan a scan."""
    return dict(files.select("uri", "path").collect())


def _read_pages(listed: DataFrame) -> DataFrame:
    """Read report records from JSON page files.

    Spark returns no rows for empty files, so they are added back to count as unreadable pages.
    """
    spark = listed.sparkSession
    names_by_uri = _collect_file_names(listed)
    paths = [(uri_to_path(uri), name) for uri, name in names_by_uri.items()]
    path_lookup = create_local_dataframe(spark, paths, "file string, path string")
    files = spark.read.load(list(map(literal_path, names_by_uri)), "binaryFile").select(
        regexp_replace("path", "^[^/]*(//[^/]*)?", "").alias("file"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
    empty = path_lookup.join(files, "file", "left_anti").withColumn("content", lit(""))
    pages = (
        files.join(broadcast_if_small(path_lookup), "file")
        .unionByName(empty)
        .drop("file")
    )
    return parse_report_records(pages).hint("rebalance")


SOURCES = {
    "payments": FolderSource(RAW_PAYMENTS, {"*.csv": read_payment_files}),
    "reports": FolderSource(
        RAW_REPORTS, {"*.csv": _read_report_files, "*.json": _read_pages}
    ),
}


def append_folders(lake: Lake, folders: Mapping[str, str]) -> DataFrame:
    """Append new files from each source's folder and return this run's load report.

    ``payments`` are CSV files read by position. ``reports`` are CSV files read by header name,
    or JSON pages. CSV files can be any size. Invalid records are skipped and counted, and an
    interrupted load is completed by the next run.
    """

    def append_source(source: str) -> tuple[str, tuple[RawLayout, DataFrame]]:
        discovered_files = SOURCES[source].append_new_files(lake, folders[source])
        return source, (SOURCES[source].layout, discovered_files)

    return record_loads(
        lake, dict(run_concurrently(lake.spark, append_source, folders))
    )


def append_exports(lake: Lake, folder: str) -> DataFrame:
    """Append new payment exports from a folder to the raw payments table."""
    return append_folders(lake, {"payments": folder})
