"""Audit table that records the load outcome of each file in every run."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carelake.functions.calendar import utc_now
from carelake.ingest.raw_tables import RawTableLoader
from carelake.operators.reshape import union_with_source_tag
from carelake.schemas import RawLayout
from carelake.storage.lake import Lake


def record_loads(
    lake: Lake,
    sources: Mapping[str, tuple[RawLayout, DataFrame]],
    run_date: date | None = None,
) -> DataFrame:
    """Append a run's load outcomes to ``ingest/load_report`` and return them.

    ``sources`` maps each source to its raw table layout and the files discovered in this run.
    Outcomes are read from raw batches that have not been reported yet, so files loaded by an
    interrupted run are reported by the next one and the report reconciles with the raw tables.
    """
    report = lake.table("ingest", "load_report")
    reported = {
        folder for batch in report.batches() for folder in (batch.label or "").split()
    }
    outcomes, new_folders = {}, []
    for source, (layout, files) in sources.items():
        loader = RawTableLoader(lake, layout)
        batches = [
            batch for batch in loader.table.batches() if batch.folder not in reported
        ]
        outcomes[source] = loader.outcomes(files, batches)
        new_folders += [batch.folder for batch in batches]
    date_col = lit(run_date or utc_now().date())
    report.append(
        union_with_source_tag(outcomes, "folder").withColumn("run_date", date_col),
        " ".join(new_folders),
    )
    return report.read_last_batch()
