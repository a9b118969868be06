"""Declarative tests on the staging models and the marts.

To add a test, pass ``[*DATA_TESTS, not_null("stg_patients", "birth_date")]`` to the functions here.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from carelake.functions.codes import OCCUPATIONS, SEXES
from carelake.operators.reshape import count_by, union_all
from carelake.session import create_local_dataframe

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "model string, column_name string, test string, failures bigint, passed boolean"
)


class ModelSource(Protocol):
    """A lookup of models by name, such as ``Models``, a built ``Warehouse`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for one column.

    A value fails if it matches ``is_suspect`` in more than ``tolerated_rows`` rows and, when a
    ``parent`` (model, column) is set, is missing from that column. The failure count is the number
    of rows with failing values or, with ``counts_values``, the number of distinct failing values.
    """

    model: str
    column: str
    name: str
    is_suspect: Callable[[Column], Column]
    tolerated_rows: int = 0
    counts_values: bool = False
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str) -> DataTest:
    """Build a test that the column contains no nulls."""
    return DataTest(model, column, "not_null", isnull)


def unique(model: str, column: str) -> DataTest:
    """Build a test that non-null values are unique."""
    return DataTest(
        model, column, "unique", isnotnull, tolerated_rows=1, counts_values=True
    )


def accepted_values(model: str, column: str, values: Iterable) -> DataTest:
    """Build a test that every non-null value is in ``values``."""
    accepted = list(values)
    return DataTest(
        model,
        column,
        "accepted_values",
        lambda value: ~value.isin(accepted),
        counts_values=True,
    )


def relationships(model: str, column: str, parent: str, parent_column: str) -> DataTest:
    """Build a referential integrity test: every non-null value must exist in the parent column."""
    return DataTest(
        model, column, "relationships", isnotnull, parent=(parent, parent_column)
    )


def primary_key_tests(model: str, column: str) -> list[DataTest]:
    """Build the not-null and uniqueness tests for a primary key column."""
    return [not_null(model, column), unique(model, column)]


DATA_TESTS = (
    *primary_key_tests("stg_payments", "record_id"),
    *primary_key_tests("stg_reports", "report_id"),
    *primary_key_tests("stg_patients", "patient_id"),
    not_null("stg_conditions", "patient_id"),
    relationships("stg_conditions", "patient_id", "stg_patients", "patient_id"),
    *primary_key_tests("fct_provider_payments", "payment_id"),
    not_null("fct_provider_payments", "payment_amount_usd"),
    not_null("fct_provider_payments", "payment_date"),
    not_null("fct_provider_payments", "paying_manufacturer"),
    *primary_key_tests("fct_adverse_events", "report_id"),
    accepted_values("fct_adverse_events", "initial_or_followup", ["I", "F"]),
    accepted_values("fct_adverse_events", "patient_sex", SEXES.values()),
    accepted_values("fct_adverse_events", "reporter_occupation", OCCUPATIONS.values()),
    *primary_key_tests("mart_patient_risk", "patient_id"),
    not_null("mart_patient_risk", "risk_tier"),
    accepted_values("mart_patient_risk", "risk_tier", ["high", "medium", "low"]),
    not_null("mart_patient_risk", "comorbidity_score"),
    not_null("mart_patient_risk", "polypharmacy_flag"),
)


@dataclass(frozen=True)
class DataTestResult:
    """The overall pass/fail status and a report with one row per test."""

    passed: bool
    report: DataFrame


def run_data_tests(
    models: ModelSource, tests: Sequence[DataTest] = DATA_TESTS
) -> DataTestResult:
    """Run all tests in one job; a failing test does not keep the others from running."""
    failing_df = _find_failing_values(models, tests)
    counts_values = _lookup_by_test([test.counts_values for test in tests])
    weight = when(counts_values, 1).otherwise(col("row_count"))
    failures = dict(failing_df.groupBy("test_no").agg(F.sum(weight)).collect())
    rows = [
        (
            test.model,
            test.column,
            test.name,
            failures.get(test_no, 0),
            test_no not in failures,
        )
        for test_no, test in enumerate(tests)
    ]
    log.info("%d of %d data tests failed", len(failures), len(tests))
    return DataTestResult(
        not failures,
        create_local_dataframe(failing_df.sparkSession, rows, REPORT_SCHEMA),
    )


def find_data_test_failures(
    models: ModelSource, tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """Return each test's failing values with their row counts."""
    return _find_failing_values(models, tests).select(
        _lookup_by_test([test.model for test in tests]).alias("model"),
        _lookup_by_test([test.column for test in tests]).alias("column_name"),
        _lookup_by_test([test.name for test in tests]).alias("test"),
        "value",
        "row_count",
    )


def _find_failing_values(models: ModelSource, tests: Sequence[DataTest]) -> DataFrame:
    """Return ``(test_no, value, row_count)`` for each failing value.

    Tests with the same model and parent share one scan and one aggregation.
    """
    candidates_by_scan = defaultdict(list)
    for test_no, test in enumerate(tests):
        value = col(test.column)
        candidate = struct(
            lit(test_no).alias("test_no"), value.cast("string").alias("value")
        )
        candidates_by_scan[test.model, test.parent].append(
            when(test.is_suspect(value), candidate)
        )

    count_dfs = []
    for (model, parent), candidates in candidates_by_scan.items():
        df = (
            models[model]
            .select(inline(array(*candidates)))
            .filter("test_no IS NOT NULL")
        )
        counts = count_by(df, "test_no", "value", name="row_count")
        if parent:
            parent_model, parent_column = parent
            parent_keys = models[parent_model].select(
                col(parent_column).cast("string").alias("value")
            )
            counts = counts.join(parent_keys, "value", "left_anti")
        count_dfs.append(counts)
    tolerated_rows = _lookup_by_test([test.tolerated_rows for test in tests])
    return union_all(count_dfs).filter(col("row_count") > tolerated_rows)


def _lookup_by_test(values: list) -> Column:
    """Index ``values`` by each row's ``test_no``."""
    return lit(values)[col("test_no")]
