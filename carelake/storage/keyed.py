"""A merge-on-read table with one current row per key, maintained by incremental upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from carelake.operators.joins import KeySet
from carelake.operators.ranking import deduplicate_by_key
from carelake.operators.reshape import union_all
from carelake.storage.table import Batch, Commit, Table

MAX_UNCOMPACTED_MERGES = 8
MERGE_SEQUENCE_COLUMN = "_merge_no"


class KeyedTable(Table):
    """A table with one row per non-null ``key``, ranked by ``precedence`` and then latest merge.

    A merge writes only a delta batch, so its cost does not grow with the table. Reads deduplicate
    the keys affected by recent merges. Every few merges the deltas are compacted into one, and the
    base is rewritten only once they reach its size. Files are sorted by key, so looking up a few
    keys reads only a few Parquet pages per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        precedence: Sequence[Column] = (),
    ):
        super().__init__(spark, path)
        self.key = key
        self.precedence = list(precedence)

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by key.

        Without ``precedence`` there is no way to choose between duplicates, so keys in ``df``
        must then be unique.
        """
        self.append(
            deduplicate_by_key(df, [self.key], self.precedence)
            if self.precedence
            else df
        )
        commit = self.current()
        base, *deltas = commit.batches
        if len(deltas) < MAX_UNCOMPACTED_MERGES:
            return
        if sum(batch.row_count for batch in deltas) >= base.row_count:
            self.compact()
        else:
            self.combine_last(
                len(deltas), self._settle(union_all(self._merges(commit)[1:]))
            )

    def compact(self) -> None:
        """Rewrite the current rows as one batch, so that later reads are plain scans."""
        if batches := self.batches():
            self.combine_last(len(batches), self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key. The base is not shuffled while deltas are small."""
        commit = self.current()
        if len(commit.batches) <= 1:
            return self.scan(commit.batches, commit.schema)
        base, *deltas = self._merges(commit)
        base_row_count, *delta_row_counts = (
            batch.row_count for batch in commit.batches
        )
        if sum(delta_row_counts) >= base_row_count:
            return self._settle(union_all([base, *deltas]))
        delta_keys = KeySet.of(union_all(deltas), self.key)
        merged = self._settle(union_all([delta_keys.matching(base), *deltas]))
        unchanged = delta_keys.not_matching(base).drop(MERGE_SEQUENCE_COLUMN)
        return unchanged.unionByName(merged).select(commit.schema.names)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys`` without deduplicating the rest of the table."""
        commit = self.current()
        if not commit.batches:
            return self.read()
        matched = KeySet.of(keys, self.key).matching(union_all(self._merges(commit)))
        return self._settle(matched).select(commit.schema.names)

    def location(self) -> str:
        """Return the Parquet path. Requires compaction, or readers would see superseded rows."""
        if len(self.batches()) > 1:
            raise ValueError(f"Compact {self.path} before reading it as plain Parquet")
        return super().location()

    def _write(self, df: DataFrame, label: str | None = None) -> Batch:
        return super()._write(df.sortWithinPartitions(self.key), label)

    def _merges(self, commit: Commit) -> list[DataFrame]:
        return [
            self.scan([batch], commit.schema).withColumn(
                MERGE_SEQUENCE_COLUMN, lit(sequence)
            )
            for sequence, batch in enumerate(commit.batches)
        ]

    def _settle(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate rows by key, ordering by ``precedence`` and then latest merge.

        Keys are unique within each merge, so there are no hot keys to reduce before the shuffle.
        """
        order_by = [*self.precedence, desc(MERGE_SEQUENCE_COLUMN)]
        return deduplicate_by_key(
            candidates.repartition(self.key), [self.key], order_by
        ).drop(MERGE_SEQUENCE_COLUMN)
