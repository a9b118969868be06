"""Row keys and helpers for adding computed columns to DataFrames with arbitrary schemas."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def document_key() -> Column:
    """Return a sortable document key that handles null and duplicate IDs."""
    return _row_key("doc_id", "text")


def page_key() -> Column:
    """Return a sortable page key that handles null and duplicate IDs."""
    return _row_key("page_id", "url", "html")


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives a struct of the lookup row whose ``key`` equals ``join_key``, or null
    if there is no match.
    """
    match_col = temp_column_name()
    lookup_struct_df = lookup_df.select(F.struct("*").alias(match_col))
    joined_df = df.join(lookup_struct_df, join_key == col(match_col)["key"], "left")
    return joined_df.withColumns(build_columns(col(match_col))).drop(match_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def _row_key(id_column: str, *content_columns: str) -> Column:
    return F.struct(
        col(id_column).isNull().alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(*content_columns).alias("content"),
    )
