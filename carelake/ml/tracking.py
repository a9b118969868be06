"""Experiment tracking: the training run log and the metadata saved with each model."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from carelake.functions.calendar import utc_now
from carelake.session import create_local_dataframe
from carelake.storage.filesystem import MetadataFolder
from carelake.storage.lake import Lake

RUN_SCHEMA = (
    "experiment string, logged_at timestamp_ntz, parameters map<string, string>, "
    "metrics map<string, double>, model_path string"
)
METADATA_FILE = "model.json"


class RunLog:
    """A log of each training run's parameters, metrics and model path."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = lake.table("ml", "runs")

    def new_model_path(self, experiment: str) -> str:
        """Return a unique path, so that saving never overwrites a model that is being served."""
        return self.lake.path("ml", "models", experiment, uuid.uuid4().hex)

    def log_run(
        self,
        experiment: str,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
        model_path: str,
    ) -> None:
        """Append a run, making its model the experiment's current model."""
        string_parameters = {name: str(value) for name, value in parameters.items()}
        run = (experiment, utc_now(), string_parameters, dict(metrics), model_path)
        self.table.append(create_local_dataframe(self.lake.spark, [run], RUN_SCHEMA))

    def newest_runs(self) -> DataFrame:
        """Return the latest run and the ``run_count`` for each experiment."""
        run = struct("logged_at", "parameters", "metrics", "model_path")
        return (
            self.table.read()
            .groupBy("experiment")
            .agg(
                count("*").alias("run_count"), max_by(run, "logged_at").alias("newest")
            )
            .select("experiment", "run_count", "newest.*")
        )

    def newest_run(self, experiment: str) -> Row:
        """Return the ``newest_runs`` row for ``experiment``."""
        latest_run = self.newest_runs().filter(col("experiment") == experiment).first()
        if latest_run is None:
            raise FileNotFoundError(f"No model has been trained for {experiment}")
        return latest_run


def save_model_metadata(
    spark: SparkSession, model_path: str, metadata: Mapping
) -> None:
    """Write a model's metadata file. Call this last, as the file marks the save as complete."""
    MetadataFolder(spark, model_path).publish(METADATA_FILE, json.dumps(metadata))


def load_model_metadata(spark: SparkSession, model_path: str) -> dict:
    """Read the metadata written by ``save_model_metadata``."""
    return json.loads(MetadataFolder(spark, model_path).read(METADATA_FILE))


def validate_input_schema(df: DataFrame, input_schema: Mapping[str, str]) -> None:
    """Raise ``ValueError`` unless ``df`` has the columns and types in ``input_schema``."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {data_type}, but is {actual_types.get(name, 'absent')}"
        for name, data_type in input_schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError(f"The rows do not fit the model: {'; '.join(errors)}")
