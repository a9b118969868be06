"""Rebuild the warehouse and publish it in the Spark catalog, one namespace per layer."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from carelake.operators.reshape import union_all
from carelake.session import run_concurrently
from carelake.sources.tables import RawTables
from carelake.storage.catalog import register_raw_view
from carelake.storage.lake import Lake
from carelake.warehouse import staging
from carelake.warehouse.marts import STUDY_DATE
from carelake.warehouse.models import MARTS, REPORTING_VIEWS, Models

LAYERS = ("raw", "staging", "marts", "reporting")
STAGING_MODELS_BY_MART = {
    "fct_provider_payments": (staging.stg_payments,),
    "fct_adverse_events": (staging.stg_reports,),
    "mart_patient_risk": (staging.stg_patients, staging.stg_conditions),
}
LAYER_BY_MODEL = {
    **{model.name: "staging" for model in staging.STAGING_MODELS},
    **dict.fromkeys(MARTS, "marts"),
    **dict.fromkeys(REPORTING_VIEWS, "reporting"),
}


def write_mart(
    lake: Lake, name: str, df: DataFrame, study_date: date = STUDY_DATE
) -> DataFrame:
    """Overwrite a mart, label it with the study date, and return the stored data."""
    table = lake.table("marts", name)
    table.replace(df, label=study_date.isoformat())
    return table.read()


@dataclass(frozen=True)
class Warehouse:
    """Models published in the Spark catalog. ``prefix`` isolates each warehouse's namespaces."""

    lake: Lake
    prefix: str = ""

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a temporary warehouse in a new lake and drop its catalog namespaces on exit."""
        warehouse = cls(Lake.scratch(spark), f"scratch_{uuid.uuid4().hex}_")
        try:
            yield warehouse
        finally:
            for layer in reversed(LAYERS):
                spark.sql(
                    f"DROP DATABASE IF EXISTS `{warehouse.prefix}{layer}` CASCADE"
                )

    def build(
        self,
        raw_tables: RawTables,
        study_date: date = STUDY_DATE,
        marts: Sequence[str] = MARTS,
    ) -> None:
        """Create the given marts' staging views, rebuild the marts, then create their reporting views.

        Every step is idempotent, so an interrupted build can be completed by rerunning it.
        Readers see the previous version of a mart until the new one is fully written. Staging
        views reflect subsequent loads immediately.
        """
        spark = self.lake.spark
        for layer in LAYERS:
            location = _quote_sql_string(self.lake.path("catalog", layer))
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` LOCATION {location}"
            )
        for model in (
            model for mart in marts for model in STAGING_MODELS_BY_MART[mart]
        ):
            if raw_tables.lake is None:
                raw_table = f"parquet.`{raw_tables.location(model.layout)}`"
            else:
                raw_table = register_raw_view(
                    raw_tables.lake, model.layout, f"{self.prefix}raw"
                )
            self._define_view(model.name, model.view_sql(raw_table))
        models = Models(raw_tables, study_date)
        run_concurrently(spark, lambda mart: self._publish_mart(mart, models), marts)
        for view, mart in REPORTING_VIEWS.items():
            if mart in marts:
                self._define_view(view, f"SELECT * FROM {self.qualified_name(mart)}")

    def __getitem__(self, model: str) -> DataFrame:
        return self.lake.spark.table(self.qualified_name(model))

    def qualified_name(self, model: str) -> str:
        return f"`{self.prefix}{LAYER_BY_MODEL[model]}`.{model}"

    def row_counts(self) -> DataFrame:
        """Return the layer and row count of each model, queried through the catalog."""
        return union_all(
            self[model].select(
                lit(model).alias("model"),
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
            )
            for model, layer in LAYER_BY_MODEL.items()
        )

    def _define_view(self, model: str, query: str) -> None:
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified_name(model)} AS {query}"
        )

    def _publish_mart(self, mart: str, models: Models) -> None:
        schema_ddl = write_mart(
            self.lake, mart, models[mart], models.study_date
        ).schema.toDDL()
        location = _quote_sql_string(self.lake.table("marts", mart).location())
        spark = self.lake.spark
        table_name = self.qualified_name(mart)
        definition = f"({schema_ddl}) USING parquet LOCATION {location}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")


def _quote_sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
