"""Deduplication strategies for payments that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, isnull, struct, xxhash64

from carelake.schemas import LINEAGE_COLUMNS, RawLayout
from carelake.storage.keyed import KeyedTable
from carelake.storage.lake import Lake
from carelake.warehouse.marts import PAYMENT_COLUMNS


def dedup_by_content(raw_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Deduplicate rows by content, keeping the earliest load's lineage and a ``copies`` count.

    Compares column values rather than the row hash, which may be missing and cannot distinguish
    null from its placeholder string; the hash in the grouping keys only speeds up sorting. Partial
    aggregation collapses any number of duplicates before the shuffle.
    """
    content = struct(*layout.columns)
    lineage_with_nulls_last = struct(
        "_loaded_at",
        isnull("_source_file").alias("lacks_file"),
        "_source_file",
        isnull("_row_hash").alias("lacks_hash"),
        "_row_hash",
    )
    return (
        raw_df.groupBy(xxhash64(content), content.alias("content"))
        .agg(
            F.min(lineage_with_nulls_last).alias("first_load"),
            count("*").alias("copies"),
        )
        .select(
            "content.*", *[f"first_load.{name}" for name in LINEAGE_COLUMNS], "copies"
        )
    )


def current_payments(lake: Lake) -> KeyedTable:
    """Return the upsert target for payment facts, which keeps the latest record per payment.

    The precedence defines a total order over each payment's rows, so the table's contents do not
    depend on how loads are batched, ordered or replayed.
    """
    sort_columns = ["_loaded_at", "payment_amount_usd"]
    tiebreakers = [
        name for name in PAYMENT_COLUMNS if name not in ("payment_id", *sort_columns)
    ]
    precedence = [*map(desc, sort_columns), *map(asc_nulls_last, tiebreakers)]
    return KeyedTable(
        lake.spark, lake.path("marts", "current_payments"), "payment_id", precedence
    )
