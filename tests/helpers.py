"""Helpers for building test inputs and comparing results with expected rows or reference SQL."""

import contextlib
import io
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.schemas import INPUT_SCHEMAS, RAW_PAYMENTS, SHORT_PAYMENT_NAMES
from carelake.session import create_local_dataframe
from carelake.storage.filesystem import MetadataFolder

LOAD_TIME = datetime(2025, 1, 1)
FILE_SCHEMA = "path string, arrived_at timestamp_ntz, content string"
LONG_PAYMENT_NAMES = {short: long for long, short in SHORT_PAYMENT_NAMES.items()}


def make_payment(
    record_id: str | None, amount: str | None = "10", **overrides: object
) -> dict:
    """Build a raw payment record with valid defaults and optional overrides."""
    values = {"payment_amount_usd": amount, "date_of_payment": "1/5/2024", **overrides}
    renamed = {
        LONG_PAYMENT_NAMES.get(name, name): value for name, value in values.items()
    }
    return {"record_id": record_id, **renamed}


def make_payment_csv(*records: Mapping | str) -> str:
    """Build the contents of a payment CSV file. String records are written verbatim."""
    lines = [
        (
            record
            if isinstance(record, str)
            else ",".join(record.get(name) or "" for name in RAW_PAYMENTS.columns)
        )
        for record in records
    ]
    return "\n".join([",".join(RAW_PAYMENTS.columns), *lines])


def page(*reports: object) -> str:
    """Build a JSON response page for the report API."""
    return json.dumps({"meta": {"total": len(reports)}, "results": reports})


def make_input_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Omitted columns are null, except a raw table's ``_loaded_at``."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [{"_loaded_at": LOAD_TIME, **record} for record in records], schema
    )


def make_input_df(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, records), INPUT_SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, *records: Mapping) -> None:
    """Append one Parquet file to a table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(name, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def files(
    spark: SparkSession, contents: Mapping[str, str], arrived_at: datetime = LOAD_TIME
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(path, arrived_at, text) for path, text in contents.items()],
        FILE_SCHEMA,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def evaluate_expression(
    spark: SparkSession, expression: Column | str, values: Iterable
) -> dict:
    """Evaluate an expression over the string column ``x`` and map each input to its result."""
    column = expr(expression) if isinstance(expression, str) else expression
    input_df = create_local_dataframe(spark, [[value] for value in values], "x string")
    return dict(input_df.select("x", column).collect())


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings. On exit they revert to defaults, not prior values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextlib.contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject and expect a failure after data is written to ``table`` but before the commit."""
    original_publish = MetadataFolder.publish

    def failing_publish(folder: MetadataFolder, name: str, text: str) -> None:
        if f"/{table}/" in folder.path and '"operation": "create"' not in text:
            raise OSError("stopped for the test")
        original_publish(folder, name, text)

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="stopped for the"),
    ):
        patch.setattr(MetadataFolder, "publish", failing_publish)
        yield


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def measure_rows_read[Result](
    spark: SparkSession, job: Callable[[], Result]
) -> tuple[Result, int]:
    """Run a job and return its result and the number of rows read from files across all stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = {
        stage for info in jobs for stage in info.stageIds if tracker.getStageInfo(stage)
    }
    return result, sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(source)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str | Path, sql: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_numeric, expected_row))


def assert_summary_matches_reports(row: Row, reports_df: DataFrame) -> None:
    """Assert that a comparison group's count, mean age and citations match the given reports."""
    [(count, mean_age)] = collect_sorted_rows(
        reports_df.selectExpr("count(*)", "avg(double(patient_age_years))")
    )
    cited_ids = [
        report_id for (report_id,) in collect_sorted_rows(reports_df, "report_id")[:5]
    ]
    assert (row.report_count, row.mean_age_years) == (count, pytest.approx(mean_age))
    assert row.cited_ids == ", ".join(cited_ids)
    assert f" is {count}" in row.answer
    assert all(f"Report {report_id}" in row.answer for report_id in cited_ids)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _approx_if_numeric(value: object) -> object:
    is_finite_float = isinstance(value, float) and math.isfinite(value)
    return pytest.approx(value, rel=1e-12, abs=1e-15) if is_finite_float else value
