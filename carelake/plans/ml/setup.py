"""Set up scratch lakes with the features and models that the ML queries require."""

from pyspark.sql import DataFrame, SparkSession

from carelake.ml.features import FeatureTable
from carelake.ml.readmission_model import DEFAULT_SETTINGS, TrainingSettings
from carelake.ml.training import TrainingRun, train_readmission
from carelake.sources.tables import read_table
from carelake.storage.lake import Lake
from carelake.warehouse.models import Models


def create_lake_with_features(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing the feature table."""
    lake = Lake.scratch(spark)
    FeatureTable(lake).build(Models.in_folder(spark, data_dir).mart_patient_risk)
    return lake


def train_on_outcomes(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> tuple[Lake, TrainingRun]:
    """Build features in a scratch lake, train on recorded outcomes, and return the lake and run."""
    lake = create_lake_with_features(spark, data_dir)
    return lake, train_readmission(
        lake, outcomes(spark, data_dir), "recorded", settings
    )


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded readmission labels."""
    return read_table(spark, data_dir, "readmission_labels")
