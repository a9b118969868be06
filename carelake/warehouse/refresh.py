"""Refresh the payment and report models of a persistent warehouse from a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carelake.ingest.folders import SOURCES, append_folders
from carelake.quality.data_tests import DATA_TESTS, DataTestResult, run_data_tests
from carelake.sources.tables import RawTables
from carelake.warehouse.build import STAGING_MODELS_BY_MART, Warehouse

FACT_TABLES = ("fct_provider_payments", "fct_adverse_events")


@dataclass(frozen=True)
class RefreshResult:
    """Per-file load status and data test results for one refresh."""

    load_report: DataFrame
    data_tests: DataTestResult


def refresh_from_landing(warehouse: Warehouse, landing_folder: str) -> RefreshResult:
    """Load new files under ``payments/`` and ``reports/``, then rebuild and test their models.

    Every step is idempotent, so the next run completes an interrupted one. Superseded versions of
    the fact tables are deleted where ``Table.clear_replaced`` allows.
    """
    lake = warehouse.lake
    load_report = append_folders(
        lake, {source: f"{landing_folder}/{source}" for source in SOURCES}
    )
    warehouse.build(RawTables.in_lake(lake), marts=FACT_TABLES)
    for mart in FACT_TABLES:
        lake.table("marts", mart).clear_replaced()
    built_models = {
        *FACT_TABLES,
        *(model.name for mart in FACT_TABLES for model in STAGING_MODELS_BY_MART[mart]),
    }
    return RefreshResult(
        load_report,
        run_data_tests(warehouse, [t for t in DATA_TESTS if t.model in built_models]),
    )
