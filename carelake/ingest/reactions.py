"""Load batches of drug reactions into a versioned table with schema evolution."""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carelake.storage.lake import Lake
from carelake.storage.versioned import VersionedTable

SchemaChanges = Mapping[int, Callable[[VersionedTable], None]]

INITIAL_SCHEMA = "report_id string, drug_name string, reaction string, event_date string, age_years bigint"


def add_serious_flag(table: VersionedTable) -> None:
    """Add the ``serious_flag`` column, which records whether a reaction was serious."""
    table.add_column("serious_flag", "string")


def rename_reaction(table: VersionedTable) -> None:
    """Rename the ``reaction`` column to ``reaction_term``; a no-op if already renamed."""
    if "reaction" in table.current().schema.names:
        table.rename_column("reaction", "reaction_term")


SCHEMA_CHANGES: SchemaChanges = {4: add_serious_flag}


def reaction_table(lake: Lake) -> VersionedTable:
    """Return the lake's versioned drug reactions table."""
    return VersionedTable(lake.spark, lake.path("versioned", "drug_reactions"))


def load_reactions(
    lake: Lake, batches: DataFrame, schema_changes: SchemaChanges = SCHEMA_CHANGES
) -> VersionedTable:
    """Append each batch as version ``batch_no``, with its latest ``delivered_at`` as commit time.

    ``schema_changes`` is keyed by the first version each change applies to. Each batch is written
    with the table's schema at that point. Existing versions are skipped.
    """
    table = reaction_table(lake)
    table.create(INITIAL_SCHEMA)
    commit_times = dict(
        batches.groupBy("batch_no").agg(F.max("delivered_at")).collect()
    )
    with_reaction_term = batches.withColumn("reaction_term", col("reaction"))
    for start_version, end_version in pairwise(
        [-math.inf, *sorted(schema_changes), math.inf]
    ):
        if start_version in schema_changes:
            schema_changes[start_version](table)
        columns = table.current().schema.names
        batches_by_version = {
            version: with_reaction_term.filter(col("batch_no") == version).selectExpr(
                *columns
            )
            for version in commit_times
            if start_version <= version < end_version
        }
        table.append_versions(batches_by_version, commit_times)
    return table
