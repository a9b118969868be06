"""Streaming jobs for incremental patient risk updates and readmission scoring."""

from pyspark.sql import DataFrame

from carelake.ml.readmission_model import ReadmissionModel
from carelake.ml.scoring import score_requests
from carelake.operators.joins import KeySet, find_new_rows
from carelake.storage.keyed import KeyedTable
from carelake.storage.lake import Lake
from carelake.storage.table import Table
from carelake.streaming.runner import process_available
from carelake.warehouse import marts
from carelake.warehouse.staging import stg_conditions, stg_patients

CONDITION_COUNTS_SCHEMA = (
    "patient_id string, snomed_code string, diagnoses bigint, active_diagnoses bigint"
)
MAX_TALLY_BATCHES = 16


def track_patient_risk(
    lake: Lake, raw_patients: DataFrame, raw_conditions: DataFrame
) -> DataFrame:
    """Incrementally update and return the table of condition counts and risk tiers per patient.

    ``raw_conditions`` is a stream and ``raw_patients`` a static table. Each micro-batch is stored
    as counts per patient and code, and only the affected patients are recomputed. A patient's codes
    are never collected into a single value, so a skewed key cannot exhaust task memory. Counts and
    results are sorted by patient, so a small micro-batch reads only a few Parquet pages.
    The static table is read once per run to pick up new patients.
    """
    job_name = "patient_risk"
    patients = stg_patients(raw_patients).select("patient_id")
    counts_table = lake.table("streams", f"{job_name}/tallies")
    counts_table.create(CONDITION_COUNTS_SCHEMA)
    risk_table = KeyedTable(lake.spark, lake.path("live", job_name), "patient_id")
    risk_table.create(marts.with_risk_columns(patients, counts_table.read()).schema)

    def recompute_risk(patient_ids: KeySet) -> None:
        if patient_ids.count:
            merged_counts = marts.combined_tallies(
                patient_ids.matching(counts_table.read())
            )
            risk_table.merge(marts.with_risk_columns(patient_ids.values, merged_counts))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not counts_table.holds(label):
            _compact_condition_counts(counts_table)
            counts_table.append(
                marts.count_conditions_by_patient_and_code(
                    batch_df
                ).sortWithinPartitions("patient_id"),
                label,
            )
        if risk_table.batches():
            recompute_risk(
                KeySet.of(
                    risk_table.lookup(counts_table.read_last_batch()), "patient_id"
                )
            )

    process_available(lake, job_name, stg_conditions(raw_conditions), process_batch)
    recompute_risk(
        KeySet.of(
            patients.join(risk_table.read(), "patient_id", "left_anti"), "patient_id"
        )
    )
    return risk_table.read()


def _compact_condition_counts(table: Table) -> None:
    """Compact batches once the limit is reached, skipping the first if it exceeds the rest combined."""
    batches = table.batches()
    if len(batches) >= MAX_TALLY_BATCHES:
        if batches[0].row_count > sum(batch.row_count for batch in batches[1:]):
            batches = batches[1:]
        merged_counts = marts.combined_tallies(
            table.scan(batches, table.current().schema)
        )
        table.combine_last(
            len(batches), merged_counts.sortWithinPartitions("patient_id")
        )


def score_request_stream(
    lake: Lake, model: ReadmissionModel, requests: DataFrame
) -> DataFrame:
    """Append one prediction or rejection per streamed request to a table, and return that table.

    Requests are deduplicated against the stored responses, so arbitrarily late retries and
    replayed micro-batches are both skipped.
    """
    responses_table = lake.table("live", "readmission_answers")
    responses_table.create(score_requests(model, requests).schema)

    def score_batch(batch_df: DataFrame, _label: str) -> None:
        pending_requests = batch_df.distinct()
        if responses_table.batches():
            pending_requests = find_new_rows(
                pending_requests, responses_table.read(), "request_id"
            )
        responses_table.append(score_requests(model, pending_requests))

    process_available(lake, "readmission_answers", requests, score_batch)
    return responses_table.read()
