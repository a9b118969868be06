"""Ranking, top-k and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from carelake.session import materialize

Columns = Sequence[Column | str]


def top_k_per_key(df: DataFrame, keys: Columns, order_by: Columns, k: int) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``position``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so a hot key
    shuffles at most ``k`` rows from each input partition.
    """
    return df.withColumn("position", _row_number_per_key(keys, order_by)).filter(
        col("position") <= k
    )


def deduplicate_by_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate, keeping the first row per key. Hot keys are handled as in ``top_k_per_key``."""
    rank = _row_number_per_key(keys, order_by)
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def top_k_rows(df: DataFrame, order_by: Columns, k: int) -> DataFrame:
    """Return the global top ``k`` rows with a leading ``position``, computed after the limit."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def with_running_total(
    df: DataFrame,
    order_by: Columns,
    amount: Column,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row, within each ``by`` group.

    Rows are range-partitioned by the sort order and summed in parallel. Only one subtotal per
    range is then combined across a group to compute offsets. Range boundaries come from sampling,
    so the partitioned rows are materialized to give both steps the same ranges.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", struct(*by, spark_partition_id().alias("_range_no"))
        )
    )
    offset_window = (
        Window.partitionBy(*[col("_range")[column] for column in by])
        .orderBy("_range._range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            "_range",
            zeroifnull(F.sum("_subtotal").over(offset_window)).alias("_carried"),
        )
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_col, F.sum(amount).over(local_window))
        .join(offsets.hint("shuffle_hash"), "_range")
        .withColumn(output_col, col(output_col) + col("_carried"))
        .drop("_range", "_carried")
    )


def with_global_row_number(df: DataFrame, order_by: Columns) -> DataFrame:
    """Number all rows from 1, without gaps, in a bigint column ``position``.

    The input is materialized first; otherwise sampling for range boundaries would compute it twice.
    """
    return with_running_total(materialize(df), order_by, lit(1), "position")


def _row_number_per_key(keys: Columns, order_by: Columns) -> Column:
    """Return a ``row_number`` expression partitioned by ``keys``.

    The key hash comes first to speed up sorting: Spark compares an eight-byte sort prefix first,
    and ids tend to share their leading bytes.
    """
    return row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
