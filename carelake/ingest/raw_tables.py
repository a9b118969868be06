"""Write parsed records to a raw table with lineage columns.

Each load stores its valid rows, rejected records and per-file status as parts of one batch.
The parts are published atomically, so retrying an interrupted load never drops or duplicates a file.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from carelake.ingest.lineage import with_lineage
from carelake.operators.joins import KeySet
from carelake.schemas import LINEAGE_COLUMNS, RawLayout
from carelake.session import create_local_dataframe, observe_metrics
from carelake.storage.catalog import update_raw_views
from carelake.storage.lake import Lake
from carelake.storage.table import ROWS_PART, Batch

REJECTED = "rejected"
FILES = "files"
REJECTED_SCHEMA = (
    "_source_file string, rejection struct<record_no: bigint, expected_fields: int, "
    "field_count: int, reason: string, record_text: string>"
)
FILES_SCHEMA = "path string, status string, rows_loaded bigint, errors_seen bigint"


@dataclass(frozen=True)
class LoadSummary:
    """Counts of rows loaded and of malformed records or unreadable pages skipped."""

    rows_loaded: int
    errors_seen: int


def find_new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame | None:
    """Return the files whose path is not in ``loaded_files``, or None if there are none.

    The anti join uses only paths, to avoid shuffling file contents.
    """
    new_paths = KeySet.of(
        files.select("path").join(loaded_files, "path", "left_anti"), "path"
    )
    return new_paths.matching(files) if new_paths.count else None


class RawTableLoader:
    """Loads one raw table in a lake, creating the table if it does not exist."""

    def __init__(self, lake: Lake, layout: RawLayout):
        self.lake = lake
        self.layout = layout
        self.table = lake.raw_table(layout)
        self.table.create(layout.schema)

    def replace(self, records: DataFrame, loaded_at: Column) -> LoadSummary:
        """Overwrite the table with the valid records, so that reruns are idempotent."""
        batch, errors_seen = self._write(records, loaded_at)
        rows_loaded = self.table.publish(batch, replace=True)
        update_raw_views(self.lake, self.layout)
        return LoadSummary(rows_loaded, errors_seen)

    def append_new_files(
        self,
        files: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        loaded_at: Column,
    ) -> DataFrame:
        """Append files that have not been loaded yet and return the load status of every file.

        ``status`` is LOADED, PARTIALLY_LOADED, LOAD_FAILED, or LOAD_SKIPPED if already loaded.
        """
        return self.outcomes(files, self.load_new_files(files, parse, loaded_at))

    def load_new_files(
        self,
        files: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        loaded_at: Column,
    ) -> list[Batch]:
        """Append files that have not been loaded yet and return the published batch, if any."""
        if self.table.batches():
            new_files = find_new_files(files, self.loaded_files())
        else:
            new_files = None if files.select("path").isEmpty() else files
        new_batches = []
        if new_files is not None:
            batch, _ = self._write(parse(new_files), loaded_at)
            self._count_stored(new_files, batch).write.parquet(
                self.table.part_path(batch.folder, FILES)
            )
            new_batches = [replace(batch, parts=(*batch.parts, FILES))]
            self.table.publish(*new_batches)
        update_raw_views(self.lake, self.layout)
        return new_batches

    def outcomes(self, files: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        """Return per-file load results for ``batches``, marking the rest of ``files`` as skipped."""
        load_results = self.table.read_part(FILES, FILES_SCHEMA, batches)
        skipped_defaults = {
            "status": "LOAD_SKIPPED",
            "rows_loaded": 0,
            "errors_seen": 0,
        }
        return (
            files.select("path")
            .join(load_results, "path", "full")
            .fillna(skipped_defaults)
        )

    def loaded_files(self) -> DataFrame:
        """Return the load result of every file appended since the table was last overwritten."""
        return self.table.read_part(FILES, FILES_SCHEMA, self.table.batches())

    def rejected_records(self) -> DataFrame:
        """Return the rejected records and rejection reasons for the table's current batches."""
        rejected_df = self.table.read_part(
            REJECTED, REJECTED_SCHEMA, self.table.batches()
        )
        return rejected_df.select(col("_source_file").alias("path"), "rejection.*")

    def _write(self, records: DataFrame, loaded_at: Column) -> tuple[Batch, int]:
        """Write valid and rejected records in a single pass, so that files are parsed only once."""
        folder = self.table.new_folder()
        columns = (*self.layout.columns, *LINEAGE_COLUMNS)
        partition_expr = f"if(rejection IS NULL, '{ROWS_PART}', '{REJECTED}') AS part"
        observed_df, observation = observe_metrics(
            with_lineage(records, self.layout, loaded_at).selectExpr(
                *columns, "rejection", partition_expr
            ),
            good=count_if(isnull("rejection")),
            bad=count("rejection"),
        )
        observed_df.write.partitionBy("part").parquet(self.table.batch_path(folder))
        valid_count = observation.get["good"]
        rejected_count = observation.get["bad"]
        if not valid_count:
            empty_df = create_local_dataframe(
                records.sparkSession, [], self.layout.schema
            )
            empty_df.write.parquet(self.table.part_path(folder, ROWS_PART))
        return (
            Batch(
                folder,
                valid_count,
                columns,
                (ROWS_PART, REJECTED) if rejected_count else (ROWS_PART,),
            ),
            rejected_count,
        )

    def _count_stored(self, files: DataFrame, batch: Batch) -> DataFrame:
        """Compute per-file counts and status from the written data, including files with no records."""
        written_df = self.table.spark.read.schema(
            "_source_file string, part string"
        ).parquet(self.table.batch_path(batch.folder))
        counts = (
            written_df.toDF("path", "part")
            .unionByName(files.select("path"), allowMissingColumns=True)
            .groupBy("path")
            .agg(
                count_if(col("part") == ROWS_PART).alias("rows_loaded"),
                count_if(col("part") == REJECTED).alias("errors_seen"),
            )
        )
        status = (
            when(col("errors_seen") == 0, "LOADED")
            .when(col("rows_loaded") == 0, "LOAD_FAILED")
            .otherwise("PARTIALLY_LOADED")
        )
        return counts.select(
            "path", status.alias("status"), "rows_loaded", "errors_seen"
        )
