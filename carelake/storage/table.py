"""A Parquet table with atomic commits.

Spark writes each batch to a new folder, then a small commit log entry lists the folders that make
up the table. A job that fails midway commits nothing, readers are isolated from rebuilds, and files
are never overwritten. A table supports only one writer at a time.

    <table>/data/<batch>/part=rows/*.parquet
    <table>/log/0000000001.json
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from carelake.functions.calendar import as_utc, utc_now
from carelake.session import create_local_dataframe, observe_metrics
from carelake.storage.filesystem import MetadataFolder, OwnedFolderRegistry

ROWS_PART = "rows"
OWNED_BATCHES = OwnedFolderRegistry()


@dataclass(frozen=True)
class Batch:
    """Metadata for the folder produced by one write.

    ``parts`` lists its subfolders: the table's rows and any side outputs committed with them.
    ``label`` is an idempotency key that lets a job detect work it has already done.
    """

    folder: str
    row_count: int
    columns: Sequence[str]
    parts: Sequence[str] = (ROWS_PART,)
    label: str | None = None


@dataclass(frozen=True)
class Commit:
    """A commit log entry recording an operation and the resulting table snapshot."""

    sequence: int
    version: int | None
    operation: str
    committed_at: str
    rows_added: int
    schema: StructType
    batches: Sequence[Batch]

    def to_json(self) -> str:
        return json.dumps(asdict(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        entry = json.loads(text)
        entry["schema"] = StructType.fromJson(entry["schema"])
        entry["batches"] = [Batch(**batch) for batch in entry["batches"]]
        return cls(**entry)


class Table:
    """A table at ``path`` that supports appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = MetadataFolder(spark, f"{self.path}/log")

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist."""
        log_files = self._log.names()
        return Commit.from_json(self._log.read(log_files[-1])) if log_files else None

    def current(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if the table does not exist."""
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return commit

    def batches(self) -> Sequence[Batch]:
        """Return the batches in the current snapshot, oldest first."""
        commit = self.latest()
        return commit.batches if commit else []

    def holds(self, label: str) -> bool:
        """Return whether the current snapshot contains a batch with this label."""
        return any(batch.label == label for batch in self.batches())

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if self.latest() is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(None, "create", parsed_schema, [])

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""
        self.create(df.schema)
        return self.publish(self.stage(df, label))

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table's data and schema with ``df`` and return the row count."""
        previous = self.latest()
        batch = self._write(df, label)
        self._commit(previous, "replace", df.schema, [batch], batch.row_count)
        return batch.row_count

    def combine_last(self, num_batches: int, df: DataFrame) -> None:
        """Replace the last ``num_batches`` batches with ``df``, which must preserve their data."""
        current = self.current()
        batch = self.stage(df, current.batches[-num_batches].label)
        self._commit(
            current, "combine", current.schema, [*current.batches[:-num_batches], batch]
        )

    def stage(self, df: DataFrame, label: str | None = None) -> Batch:
        """Validate ``df`` against the table schema and write it as an uncommitted batch."""
        schema = self.current().schema
        expected = {field.name: field.dataType.simpleString() for field in schema}
        if dict(df.dtypes) != expected:
            raise ValueError(f"{self.path} holds {expected}, not {dict(df.dtypes)}")
        return self._write(
            df if df.columns == schema.names else df[schema.names], label
        )

    def publish(
        self,
        batch: Batch,
        replace: bool = False,
        version: int | None = None,
        committed_at: datetime | None = None,
    ) -> int:
        """Commit a staged batch as an append or an overwrite, and return its row count."""
        current = self.current()
        operation, retained_batches = (
            ("replace", []) if replace else ("append", current.batches)
        )
        batches = [*retained_batches, batch]
        rows_added = batch.row_count
        self._commit(
            current,
            operation,
            current.schema,
            batches,
            rows_added,
            version,
            committed_at,
        )
        return rows_added

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self.current()
        return self.scan(commit.batches, commit.schema)

    def read_last_batch(self) -> DataFrame:
        """Read the most recently committed batch."""
        commit = self.current()
        return self.scan(commit.batches[-1:], commit.schema)

    def scan(self, batches: Sequence[Batch], schema: StructType) -> DataFrame:
        """Read the rows of ``batches`` using ``schema``."""
        return self.read_part(ROWS_PART, schema, batches)

    def read_part(
        self, part: str, schema: StructType | str, batches: Sequence[Batch]
    ) -> DataFrame:
        """Read ``part`` from the ``batches`` that contain it."""
        paths = [
            self.part_path(batch.folder, part)
            for batch in batches
            if part in batch.parts
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def location(self) -> str:
        """Return a data path, or a glob for multiple batches, usable by any Parquet reader."""
        folders = [batch.folder for batch in self.batches() if ROWS_PART in batch.parts]
        if not folders:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        return self.part_path(
            folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}", ROWS_PART
        )

    def unused_folders(self) -> list[str]:
        """List the folders of replaced or uncommitted batches, for a retention policy to expire."""
        referenced = {batch.folder for batch in self.batches()}
        folders = MetadataFolder(self.spark, f"{self.path}/data").names()
        return [
            self.batch_path(folder) for folder in folders if folder not in referenced
        ]

    def clear_replaced(self) -> None:
        """Delete the ``unused_folders`` written by this process.

        This invalidates DataFrames read before the table was replaced. Folders written by other
        processes are left to the storage retention policy.
        """
        for path in self.unused_folders():
            OWNED_BATCHES.remove_if_own(self.spark, path)

    @staticmethod
    def new_folder() -> str:
        return uuid.uuid4().hex

    def batch_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def part_path(self, folder: str, part: str) -> str:
        return f"{self.batch_path(folder)}/part={part}"

    def _write(self, df: DataFrame, label: str | None = None) -> Batch:
        folder = self.new_folder()
        observed_df, observation = observe_metrics(df, count=count("*"))
        observed_df.write.parquet(self.part_path(folder, ROWS_PART))
        OWNED_BATCHES.add(self.batch_path(folder))
        return Batch(folder, observation.get["count"], df.columns, label=label)

    def _commit(
        self,
        previous: Commit | None,
        operation: str,
        schema: StructType,
        batches: Sequence[Batch],
        rows_added: int = 0,
        version: int | None = None,
        committed_at: datetime | None = None,
    ) -> None:
        sequence = previous.sequence + 1 if previous else 1
        timestamp = as_utc(committed_at or utc_now()).isoformat()
        commit = Commit(
            sequence, version, operation, timestamp, rows_added, schema, batches
        )
        self._log.publish(f"{sequence:010d}.json", commit.to_json())
