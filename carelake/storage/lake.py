"""Directory layout of the data lake that stores all job output."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from carelake.schemas import RawLayout
from carelake.session import new_scratch_path
from carelake.storage.table import Table


@dataclass(frozen=True)
class Lake:
    """Storage for tables, models and streaming state, laid out as ``<root>/<layer>/<name>``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def path(self, *segments: str) -> str:
        return "/".join([self.root.rstrip("/"), *segments])

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def raw_table(self, layout: RawLayout) -> Table:
        return self.table("raw", layout.name)
