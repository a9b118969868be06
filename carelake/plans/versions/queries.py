"""Queries on the versioned drug reaction table, built from a data directory's batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.ingest.reactions import (
    SCHEMA_CHANGES,
    SchemaChanges,
    load_reactions,
    rename_reaction,
)
from carelake.operators.reshape import align_to_schema
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake
from carelake.storage.versioned import VersionedTable

RENAMED_FROM_VERSION = 6
AUDIT_TIME = datetime(2024, 10, 14, 12)


def versioned_append_and_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot; ``serious_flag`` is null for rows that predate the column."""
    return _load_reactions_table(spark, data_dir).read()


def versioned_serious_scan(
    spark: SparkSession, data_dir: str, condition: Column | str = "serious_flag = 'Y'"
) -> DataFrame:
    """Read the current rows matching ``condition``, which defaults to serious reactions."""
    return _load_reactions_table(spark, data_dir).read_where(condition)


def versioned_as_of_batch(
    spark: SparkSession, data_dir: str, version: int = 3
) -> DataFrame:
    """Read the table as of ``version``, using that version's schema."""
    return _load_reactions_table(spark, data_dir).read_as_of_version(version)


def versioned_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIME
) -> DataFrame:
    """Read the table as of a timestamp, aligned to the current schema, with its version number."""
    table = _load_reactions_table(spark, data_dir)
    snapshot_df = align_to_schema(table.read_as_of_time(moment), table.current().schema)
    return snapshot_df.select(
        lit(table.version_at(moment)).cast("int").alias("version"), "*"
    )


def versioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table version with its timestamp, operation and size."""
    return _load_reactions_table(spark, data_dir).history()


def versioned_renamed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table after a column rename, with old and new rows under the new name."""
    changes = {**SCHEMA_CHANGES, RENAMED_FROM_VERSION: rename_reaction}
    return _load_reactions_table(spark, data_dir, changes).read()


def _load_reactions_table(
    spark: SparkSession, data_dir: str, changes: SchemaChanges = SCHEMA_CHANGES
) -> VersionedTable:
    batches = read_table(spark, data_dir, "reaction_batches")
    return load_reactions(Lake.scratch(spark), batches, changes)
