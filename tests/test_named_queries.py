"""Compare each named query that has a SQL equivalent with that reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from carelake.functions.calendar import utc_now
from carelake.plans.expected_sql import PLANS_FOLDER, load_statements
from carelake.plans.registry import discover_queries
from tests.helpers import assert_matches_sql, physical_plan

QUERIES = discover_queries()
STATEMENTS = load_statements(PLANS_FOLDER)
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
# The load timestamp varies by run, so the reference SQL for loads covers only the other columns.
ROW_QUERY_BY_LOAD = {
    "load_payments": "catalog_payment_rows",
    "load_reports": "quarter_report_rows",
    "load_patients": "landed_patient_rows",
    "load_conditions": "landed_condition_rows",
    "bulk_load_payments_by_position": "landed_payment_rows",
    "bulk_load_reports_by_name": "landed_report_rows",
}
UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass(frozen=True)
class Run:
    started: datetime
    frame: DataFrame
    rows: pa.Table


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    """Yield a future per query. Queries run concurrently, as small jobs leave most cores idle."""

    def run_query(name):
        started_at = utc_now().replace(microsecond=0)
        df = QUERIES[name](spark, data_dir)
        return Run(started_at, df, df.toArrow())

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in [*QUERIES_WITH_SQL, *ROW_QUERY_BY_LOAD]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, data_dir, name):
    run = runs[name].result()
    assert_matches_sql(run.rows, data_dir, STATEMENTS[name])
    plan = physical_plan(run.frame)
    assert [node for node in UNSCALABLE_PLAN_OPERATORS if node in plan] == []


@pytest.mark.parametrize("name", ROW_QUERY_BY_LOAD)
def test_load_matches_reference_sql_and_has_single_timestamp(runs, data_dir, name):
    run = runs[name].result()
    sql = STATEMENTS[ROW_QUERY_BY_LOAD[name]]
    assert_matches_sql(run.rows.drop_columns("_loaded_at"), data_dir, sql)
    [loaded_at] = run.rows["_loaded_at"].unique().to_pylist()
    assert run.started <= loaded_at <= utc_now()
    assert loaded_at.microsecond == 0


def test_all_queries_have_docstrings():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
