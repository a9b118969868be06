"""Helpers to union, count and reshape DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from carelake.session import materialize_with_metrics


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source_tag(sources: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``tag_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in sources.items()
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling any missing from ``df`` with nulls."""
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(*schema.names)


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns`` so later filters do not re-evaluate them.

    Spark inlines a column's expression into a filter in order to push it down, but not through a
    generator. Filters on the other columns are still pushed down to the scan.
    """
    columns_sql = ", ".join(columns)
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"stack(1, {columns_sql}) AS ({columns_sql})")


def count_by(df: DataFrame, *columns: str, name: str = "n") -> DataFrame:
    """Count rows grouped by ``columns``, including groups with null keys."""
    return df.groupBy(*columns).agg(count("*").alias(name))


def with_share(group_counts: DataFrame, count_col: str) -> DataFrame:
    """Add each group's ``share`` of the ``count_col`` total.

    The total is computed while the groups are materialized. A window would shuffle all groups to
    one task, and a subquery would compute them twice.
    """
    materialized, stats = materialize_with_metrics(group_counts, total=F.sum(count_col))
    return materialized.withColumn("share", col(count_col) / lit(stats["total"]))
