"""The landing zone, which retains source files unmodified before and after loading."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, octet_length

from carelake.ingest.raw_tables import find_new_files
from carelake.operators.reshape import union_with_source_tag
from carelake.schemas import RawLayout
from carelake.session import observe_metrics, shuffle_partitions
from carelake.storage.lake import Lake

MAX_PATHS_IN_ERROR = 10
# The CSV options preserve whitespace, quotes, backslashes and line breaks on a round trip.
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}


def list_source_files(
    sources: Mapping[str, DataFrame], expected: DataFrame | None = None
) -> DataFrame:
    """List each source's files with their sizes, checking that all ``expected`` paths exist."""

    def get_file_sizes(files: DataFrame) -> DataFrame:
        size = col("length") if "length" in files.columns else octet_length("content")
        return files.select(
            "path", "arrived_at", size.cast("bigint").alias("size_bytes")
        )

    sizes = {name: get_file_sizes(files) for name, files in sources.items()}
    listed = union_with_source_tag(sizes, "source").withColumn(
        "is_empty", col("size_bytes") == 0
    )
    if expected is not None:
        require_files(listed, expected)
    return listed


def require_files(actual: DataFrame, expected: DataFrame) -> None:
    """Raise ``FileNotFoundError`` if any expected ``path`` is missing, listing the first few."""
    missing = expected.select("path").join(actual.select("path"), "path", "left_anti")
    missing_paths = [
        row.path for row in missing.orderBy("path").take(MAX_PATHS_IN_ERROR)
    ]
    if missing_paths:
        raise FileNotFoundError(
            f"Expected files have not landed: {', '.join(missing_paths)}"
        )


def land_files(lake: Lake, source: str, files: DataFrame) -> DataFrame:
    """Append new files to a source's landing table, verify the write and return all landed files.

    File contents are stored unmodified in Parquet to avoid the small files problem: millions of
    small files would take longer to list and open than to load.
    """
    landing_table = lake.table("landing", source)
    files = files.select("path", "arrived_at", "content")
    new_files = (
        find_new_files(files, landing_table.read())
        if landing_table.batches()
        else files
    )
    if new_files is not None:
        landing_table.append(new_files)
        require_files(landing_table.read(), new_files)
    return landing_table.read()


class DailyExtracts:
    """Source extracts stored as CSV or JSON files, partitioned by run date.

    Reruns use dynamic partition overwrite: Spark replaces a date's partition once all new files
    are written, so readers see no duplicates. Other partitions are untouched.

        <lake>/extracts/<source>/run_date=2024-10-01/part-*.csv
    """

    def __init__(self, lake: Lake, source: str, layout: RawLayout, file_format: str):
        self.spark = lake.spark
        self.path = lake.path("extracts", source)
        self.layout = layout
        self._options = {"format": file_format, **FORMAT_OPTIONS[file_format]}

    def land(self, df: DataFrame) -> date | None:
        """Write the source columns of ``df``, overwriting the matching ``run_date`` partitions.

        Return the latest run date written, or None if there is none.
        """
        # AQE splits a skewed date along the input partition boundaries. Unlike range partitioning,
        # this needs no sampling pass over the data.
        rebalanced = df.selectExpr(*self.layout.columns, "run_date").hint(
            "rebalance", shuffle_partitions(self.spark), "run_date"
        )
        observed, metrics = observe_metrics(rebalanced, latest=F.max("run_date"))
        writer = observed.write.partitionBy("run_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path, mode="overwrite", **self._options)
        return metrics.get["latest"]

    def read(self) -> DataFrame:
        """Read the landed records with their ``run_date``."""
        schema = f"{self.layout.source_schema}, run_date date"
        return self.spark.read.load(self.path, schema=schema, **self._options)

    def volumes(self) -> DataFrame:
        """Return row and character counts per run date for reconciliation with the source."""
        char_count = length(concat_ws("", *self.layout.columns))
        return (
            self.read()
            .groupBy("run_date")
            .agg(count("*").alias("row_count"), F.sum(char_count).alias("value_chars"))
        )
