"""Readmission feature definitions and the feature table, keyed by patient."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl

from carelake.functions.risk import expense_to_income_ratio
from carelake.operators.joins import KeySet
from carelake.operators.reshape import count_by
from carelake.storage.keyed import KeyedTable
from carelake.storage.lake import Lake
from carelake.warehouse import marts

KEY = "patient_id"
# Required inputs for scoring a patient, with their data types.
INPUT_TYPES = {
    "age_at_study_end": "int",
    "comorbidity_score": "int",
    "total_condition_count": "int",
    "distinct_condition_types": "int",
    "polypharmacy_flag": "int",
    "income_usd": "double",
    "healthcare_expenses_usd": "double",
}
RATIO_FEATURE = "expense_to_income_ratio"
FEATURES = (*INPUT_TYPES, RATIO_FEATURE)


def with_ratio(df: DataFrame) -> DataFrame:
    """Add the derived expense-to-income ratio. Shared by training and scoring."""
    expenses = col("healthcare_expenses_usd")
    income = col("income_usd")
    return df.withColumn(
        RATIO_FEATURE, nanvl(expense_to_income_ratio(expenses, income), lit(None))
    )


def patient_features(patient_risk: DataFrame) -> DataFrame:
    """Return the key and the eight features for each risk mart row, without imputation."""
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in INPUT_TYPES.items()
    ]
    return with_ratio(patient_risk.selectExpr(KEY, *cast_exprs))


class FeatureTable:
    """A stored feature table with one row per patient."""

    def __init__(self, lake: Lake):
        self.table = KeyedTable(
            lake.spark, lake.path("features", "patient_risk_features"), KEY
        )

    def build(
        self, patient_risk: DataFrame, study_date: date = marts.STUDY_DATE
    ) -> int:
        """Overwrite the table with features from the risk mart and return the verified row count.

        The mart's ``study_date`` is stored with the table so that refreshes compute the same ages.
        """
        features = patient_features(patient_risk)
        invalid_key = (
            count_by(features, KEY).filter(col(KEY).isNull() | (col("n") > 1)).first()
        )
        if invalid_key is not None:
            value, count = invalid_key
            raise ValueError(
                f"{KEY} must be set and unique, but {count} rows have {value!r}"
            )
        initial_features = features.withColumn("was_refreshed", lit(False))
        n_written = self.table.replace(initial_features, label=study_date.isoformat())
        n_stored = self.table.read().count()
        if n_stored != n_written:
            raise OSError(
                f"Wrote {n_written} patients to {self.table.path} but read back {n_stored}"
            )
        return n_stored

    def refresh(
        self, patients: DataFrame, conditions: DataFrame, new_conditions: DataFrame
    ) -> None:
        """Recompute and upsert features for the patients in ``new_conditions``.

        All three inputs are staging DataFrames. ``conditions`` is the full history, including the
        new rows. Recomputing from it keeps distinct counts exact and makes the refresh idempotent.
        """
        affected_keys = KeySet.of(new_conditions, KEY)
        study_date = marts.get_study_date(self.table)
        condition_counts = affected_keys.matching(
            marts.count_conditions_by_patient_and_code(conditions)
        )
        patient_risk = marts.mart_patient_risk(
            affected_keys.matching(patients), condition_counts, study_date
        )
        self.table.merge(
            patient_features(patient_risk).withColumn("was_refreshed", lit(True))
        )

    def read(self) -> DataFrame:
        """Read the key and feature columns. Use ``self.table`` for the ``was_refreshed`` flag."""
        return self.table.read().select(KEY, *FEATURES)

    def training_set(
        self, labels: DataFrame, exclude_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Left join the features onto the labels; unmatched patients get null features."""
        return labels.join(self.read(), KEY, "left").drop(*exclude_columns)
