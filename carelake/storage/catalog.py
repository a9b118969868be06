"""Register and refresh Spark catalog views over a lake's raw tables."""

from pyspark.sql.types import StructType

from carelake.schemas import RawLayout
from carelake.storage.filesystem import MetadataFolder
from carelake.storage.lake import Lake


def register_raw_view(lake: Lake, layout: RawLayout, namespace: str) -> str:
    """Register a raw table view that is refreshed on every later load, and return its name."""
    if namespace not in _namespace_registry(lake).names():
        _namespace_registry(lake).publish(namespace, "")
    return _define_view(lake, layout, namespace)


def update_raw_views(lake: Lake, layout: RawLayout) -> None:
    """Refresh a raw table's views to point at its current batches."""
    for namespace in _namespace_registry(lake).names():
        if lake.spark.catalog.databaseExists(f"`{namespace}`"):
            _define_view(lake, layout, namespace)


def _namespace_registry(lake: Lake) -> MetadataFolder:
    return MetadataFolder(lake.spark, lake.path("raw", "namespaces"))


def _define_view(lake: Lake, layout: RawLayout, namespace: str) -> str:
    table = lake.raw_table(layout)
    schema = StructType.fromDDL(layout.schema)
    if table.current().batches:
        columns = [f"`{name}`" for name in schema.names]
        source = f"FROM parquet.`{table.location()}`"
    else:
        columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        source = "WHERE false"
    name = f"`{namespace}`.{layout.name}"
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} {source}"
    )
    return name
