"""Random splits that are exact, reproducible and independent of partitioning and row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, shiftright, struct, when

from carelake.functions.numeric import seeded_hash, ceil_fraction

BUCKET_BITS = 16


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split``, marking exactly ``test_fraction`` of each label's rows (rounded up) as 'test'.

    ``label_col`` must be 0 or 1 and ``key_col`` must be unique. Rows with the lowest key hashes
    form the test set. Ranking an entire label would run in one task, so the hashes are counted in
    65,536 buckets and only the bucket containing the cutoff is ranked. The full rows are never
    shuffled. ``df`` is scanned three times and should be cheap to read.
    """
    key_hash = seeded_hash("split", seed, key_col)
    sort_key = struct(key_hash.alias("rank"), col(key_col).alias("key"))
    bucketed_keys = df.select(
        label_col,
        shiftright(key_hash, 64 - BUCKET_BITS).alias("bucket"),
        sort_key.alias("ticket"),
    )

    label_window = Window.partitionBy(label_col)
    preceding_count = F.sum("count").over(label_window.orderBy("bucket")) - col("count")
    test_count = ceil_fraction(F.sum("count").over(label_window), test_fraction)
    cutoff_buckets = (
        bucketed_keys.groupBy(label_col, "bucket")
        .count()
        .withColumn("places_left", test_count - preceding_count)
        .filter(col("places_left").between(1, col("count")))
    )
    # Both broadcasts hold at most one row for each of the two labels.
    cutoff_keys = (
        bucketed_keys.join(broadcast(cutoff_buckets), [label_col, "bucket"])
        .withColumn("place", row_number().over(label_window.orderBy("ticket")))
        .filter(col("place") == col("places_left"))
        .select(label_col, col("ticket").alias("_last_ticket"))
    )
    split = when(sort_key <= col("_last_ticket"), "test").otherwise("train")
    return df.join(broadcast(cutoff_keys), label_col, "left").select(
        *df.columns, split.alias("split")
    )
