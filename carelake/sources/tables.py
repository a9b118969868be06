"""Read input tables with their declared schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import INPUT_SCHEMAS, RawLayout
from carelake.storage.lake import Lake

STREAM_OPTIONS = {
    # By default a stream ignores files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so that a failure only reprocesses one of them.
    "maxBytesPerTrigger": 256 * 2**30,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's ``<name>.parquet`` path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a table from ``data_dir`` as a Parquet file stream."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **STREAM_OPTIONS | options
    )
    # File streams reject a single-file path but accept a glob that matches a file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


@dataclass(frozen=True)
class RawTables:
    """Reader for the four raw tables. ``location`` resolves a layout to its Parquet path."""

    spark: SparkSession
    location: Callable[[RawLayout], str]
    lake: Lake | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Create a reader for raw tables written to ``data_dir`` by an external system."""
        return cls(spark, lambda layout: table_path(data_dir, layout.name))

    @classmethod
    def in_lake(cls, lake: Lake) -> "RawTables":
        """Create a reader for ingested raw tables. Each read returns the latest snapshot."""
        return cls(lake.spark, lambda layout: lake.raw_table(layout).location(), lake)

    def read(self, layout: RawLayout) -> DataFrame:
        if self.lake is not None:
            return self.lake.raw_table(layout).read()
        return self.spark.read.schema(layout.schema).parquet(self.location(layout))
