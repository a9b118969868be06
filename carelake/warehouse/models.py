"""The dependency graph of warehouse models, exposed as lazy DataFrames."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.tables import RawTables
from carelake.warehouse import marts, staging

# Maps each reporting view to its source mart.
REPORTING_VIEWS = {
    "rpt_provider_payments": "fct_provider_payments",
    "rpt_adverse_events": "fct_adverse_events",
    "rpt_patient_risk": "mart_patient_risk",
}
MARTS = tuple(REPORTING_VIEWS.values())
MODEL_NAMES = (*(model.name for model in staging.STAGING_MODELS), *MARTS)


@dataclass(frozen=True)
class Models:
    """Staging models and marts computed directly from the raw tables, without materialization.

    A mart query compiles to a single plan over the raw files and reads only the data it needs.
    """

    raw: RawTables
    study_date: date = marts.STUDY_DATE

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Models":
        return cls(RawTables.in_folder(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._staged(staging.stg_payments)

    @cached_property
    def stg_reports(self) -> DataFrame:
        return self._staged(staging.stg_reports)

    @cached_property
    def stg_patients(self) -> DataFrame:
        return self._staged(staging.stg_patients)

    @cached_property
    def stg_conditions(self) -> DataFrame:
        return self._staged(staging.stg_conditions)

    @cached_property
    def fct_provider_payments(self) -> DataFrame:
        return marts.fct_provider_payments(self.stg_payments)

    @cached_property
    def fct_adverse_events(self) -> DataFrame:
        return marts.fct_adverse_events(self.stg_reports)

    @cached_property
    def mart_patient_risk(self) -> DataFrame:
        condition_counts = marts.count_conditions_by_patient_and_code(
            self.stg_conditions
        )
        return marts.mart_patient_risk(
            self.stg_patients, condition_counts, self.study_date
        )

    def _staged(self, model: staging.StagingModel) -> DataFrame:
        return model(self.raw.read(model.layout))
