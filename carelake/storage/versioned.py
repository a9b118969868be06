"""An append-only table with schema evolution and time travel."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, size
from pyspark.sql.types import StructField, StructType

from carelake.functions.calendar import as_utc
from carelake.session import run_concurrently
from carelake.storage.table import Batch, Commit, Table

LOG_SCHEMA = (
    "version int, committed_at timestamp_ntz, operation string, rows_added bigint, "
    "batches array<struct<row_count: bigint>>, schema struct<fields: array<struct<name: string>>>"
)


class VersionedTable(Table):
    """A table where each append is a numbered version and schema changes are metadata-only."""

    def append_version(
        self,
        df: DataFrame,
        version: int | None = None,
        committed_at: datetime | None = None,
    ) -> int:
        """Append ``df`` as ``version`` (the next one by default) and return the version number."""
        if version is None:
            version = next((commit.version for commit in self._versions()), 0) + 1
        self.append_versions({version: df}, {version: committed_at})
        return version

    def append_versions(
        self,
        versions: Mapping[int, DataFrame],
        commit_times: Mapping[int, datetime | None],
    ) -> None:
        """Stage multiple versions concurrently, then commit them in order.

        Existing versions are skipped, so rerunning a load is idempotent.
        """
        if not versions:
            return
        committed = (commit.version for commit in self._versions())
        existing = set(takewhile(lambda version: version >= min(versions), committed))
        pending = sorted(versions.keys() - existing)
        if pending and existing and pending[0] < max(existing):
            raise ValueError(
                f"Version {pending[0]} cannot follow version {max(existing)}"
            )
        self.create(versions[min(versions)].schema)
        batches = run_concurrently(
            self.spark, self.stage, [versions[version] for version in pending]
        )
        for version, batch in zip(pending, batches, strict=True):
            self.publish(batch, version=version, committed_at=commit_times[version])

    def add_column(self, name: str, data_type: str) -> None:
        """Add a nullable column if it does not exist. It is null for existing rows."""
        current = self.current()
        if name not in current.schema.names:
            fields = [*current.schema, *StructType.fromDDL(f"`{name}` {data_type}")]
            self._commit(current, "add_column", StructType(fields), current.batches)

    def rename_column(self, old_name: str, new_name: str) -> None:
        """Rename a column in the current schema. Earlier versions keep the old name."""
        current = self.current()
        if old_name not in current.schema.names or new_name in current.schema.names:
            raise ValueError(
                f"Cannot rename {old_name} to {new_name} among {current.schema.names}"
            )
        fields = [
            StructField(new_name, field.dataType) if field.name == old_name else field
            for field in current.schema
        ]
        self._commit(current, "rename_column", StructType(fields), current.batches)

    def scan(self, batches: Sequence[Batch], schema: StructType) -> DataFrame:
        """Read ``batches`` using ``schema``, including those written with an older schema.

        Columns are only ever appended or renamed in place, so stored columns are matched by
        position. Columns added after a batch was written are read as null.
        """
        batches_by_columns = defaultdict(list, {tuple(schema.names): []})
        for batch in batches:
            batches_by_columns[tuple(batch.columns)].append(batch)
        scans = []
        for stored_names, group in batches_by_columns.items():
            stored_schema = StructType(
                [StructField(n, f.dataType) for n, f in zip(stored_names, schema)]
            )
            scans.append(
                super()
                .scan(group, stored_schema)
                .toDF(*schema.names[: len(stored_schema)])
            )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def read_where(self, condition: Column | str) -> DataFrame:
        """Read the current rows that match ``condition``.

        The predicate is pushed down to the Parquet scan, and batches that predate the filtered
        column are pruned.
        """
        return self.read().filter(condition)

    def read_as_of_version(self, version: int) -> DataFrame:
        """Read the table with the data and schema it had at ``version``."""
        return self._read_at(
            next((c for c in self._versions() if c.version <= version), None)
        )

    def read_as_of_time(self, timestamp: datetime) -> DataFrame:
        """Read the data and schema of the latest version committed at or before ``timestamp``."""
        return self._read_at(self._committed_by(timestamp))

    def version_at(self, timestamp: datetime) -> int | None:
        """Return the latest version committed at or before ``timestamp``, or None."""
        commit = self._committed_by(timestamp)
        return commit.version if commit else None

    def history(self) -> DataFrame:
        """Return each version's commit time, operation and size from the commit log."""
        log = self.spark.read.schema(LOG_SCHEMA).json(self._log.path)
        total_rows = aggregate(
            "batches.row_count", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return log.filter(col("version").isNotNull()).select(
            "version",
            "committed_at",
            "operation",
            "rows_added",
            total_rows.alias("total_rows"),
            size("schema.fields").alias("column_count"),
        )

    def _versions(self) -> Iterator[Commit]:
        """Lazily read the versioned commits, newest first."""
        commits = (
            Commit.from_json(self._log.read(name))
            for name in reversed(self._log.names())
        )
        return (commit for commit in commits if commit.version is not None)

    def _committed_by(self, timestamp: datetime) -> Commit | None:
        for commit in self._versions():
            if datetime.fromisoformat(commit.committed_at) <= as_utc(timestamp):
                return commit
        return None

    def _read_at(self, commit: Commit | None) -> DataFrame:
        """Read the snapshot at ``commit``, or the table's initial snapshot if it is None."""
        commit = commit or Commit.from_json(self._log.read(self._log.names()[0]))
        return self.scan(commit.batches, commit.schema)
