"""Lineage columns for raw tables: load timestamp, source path and row hash."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, md5

from carelake.functions.calendar import timestamp_literal, utc_now
from carelake.schemas import LINEAGE_COLUMNS, RawLayout


def load_time(moment: datetime | None = None) -> Column:
    """Return the UTC ``_loaded_at`` literal for a load, truncated to seconds. Defaults to now."""
    return timestamp_literal((moment or utc_now()).replace(microsecond=0))


def loaded_since(moment: datetime) -> Column:
    """Build an incremental filter matching rows loaded at or after ``moment``."""
    return col("_loaded_at") >= timestamp_literal(moment)


def row_hash(layout: RawLayout) -> Column:
    """Compute a row's content hash: the MD5 of its source values joined by ``|``."""
    column_list = ", ".join(f"`{column}`" for column in layout.columns)
    return md5(array_join(expr(f"array({column_list})"), "|", layout.null_token))


def with_lineage(records: DataFrame, layout: RawLayout, loaded_at: Column) -> DataFrame:
    """Add lineage columns for the load timestamp, source ``path`` and row hash."""
    lineage = (loaded_at, col("path"), row_hash(layout))
    return records.withColumns(dict(zip(LINEAGE_COLUMNS, lineage, strict=True)))
