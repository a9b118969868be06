"""Joins that avoid shuffling a large or skewed table when the other side can be broadcast.

The other side is materialized and measured. If it exceeds the broadcast limit, the join falls back
to sort-merge, where adaptive query execution splits skewed partitions.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, to_json

from carelake.session import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.carelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
ROW_OVERHEAD_BYTES = 48
MAX_PUSHDOWN_KEYS = 200


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether ``df`` is within the broadcast limit.

    Size is estimated from each row's JSON, which works for every type and tends to overestimate.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = (
        octet_length(to_json(struct(*df.columns))).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    return coalesce(F.sum(row_bytes), lit(0)) <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast or sort-merge join hint based on its measured size."""
    materialized_df, metrics = materialize_with_metrics(df, is_small=fits_broadcast(df))
    return _with_join_hint(materialized_df, metrics["is_small"])


@dataclass(frozen=True)
class KeySet:
    """A column's distinct non-null values, materialized for filtering other DataFrames."""

    key: str
    values: DataFrame
    count: int
    lowest: object
    highest: object

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeySet":
        distinct_keys = df.select(key).filter(col(key).isNotNull()).distinct()
        values, metrics = materialize_with_metrics(
            distinct_keys,
            count=F.count("*"),
            lowest=F.min(key),
            highest=F.max(key),
            is_small=fits_broadcast(distinct_keys),
        )
        return cls(key, _with_join_hint(values, metrics.pop("is_small")), **metrics)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        return df.filter(self._scan_filter).join(self.values, self.key, "left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join)."""
        return df.join(self.values, self.key, "left_anti")

    @cached_property
    def _scan_filter(self) -> Column:
        """A pushdown predicate that lets Parquet skip pages and row groups.

        Uses an IN list for a few keys, and a min/max range otherwise.
        """
        if 1 < self.count <= MAX_PUSHDOWN_KEYS:
            return col(self.key).isin([value for (value,) in self.values.collect()])
        return col(self.key).between(self.lowest, self.highest)


def find_new_rows(
    incoming_df: DataFrame, history_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the incoming rows whose ``join_key`` is not in a much larger history table.

    A plain anti-join would shuffle the whole history; this only scans it for the incoming keys.
    """
    existing_df = KeySet.of(incoming_df, join_key).matching(history_df)
    return KeySet.of(existing_df, join_key).not_matching(incoming_df)


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the child rows whose non-null ``join_key`` has no match in ``parent_df``.

    Only distinct keys are compared, so even a heavily skewed key contributes just one row.
    """
    unmatched_keys = (
        child_df.select(join_key)
        .distinct()
        .join(parent_df.select(join_key), join_key, "left_anti")
    )
    return KeySet.of(unmatched_keys, join_key).matching(child_df)


def _with_join_hint(df: DataFrame, is_small: bool) -> DataFrame:
    return df.hint("broadcast" if is_small else "merge")
