"""Shared runner for Structured Streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from carelake.storage.lake import Lake

BatchWriter = Callable[[DataFrame, str], None]


def process_available(
    lake: Lake,
    job_name: str,
    stream: DataFrame,
    writer: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Pass all input that has arrived since the job's last run to ``writer``, then stop.

    After a failure Spark replays the in-flight micro-batch, so ``writer`` must be idempotent.
    It receives a batch label that is stable across replays.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: writer(batch_df, f"{job_name} batch {batch_id}")
        )
        .option("checkpointLocation", lake.path("streams", job_name, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
