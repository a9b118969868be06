"""Run an analyst's SQL: one read-only query, on the reporting views, with a capped result.

The text is parsed by Spark's own parser and checked before anything is resolved or read. This
guards against mistakes and generated SQL; storage permissions should still back it up.
"""

import re
from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from carelake.warehouse.models import REPORTING_VIEWS

MAX_ROWS = 100
# Plan leaf nodes that read no data: SELECT without FROM, and VALUES.
CONSTANT_SOURCES = {
    "OneRowRelation",
    "UnresolvedInlineTable",
    "ResolvedInlineTable",
    "LocalRelation",
}
# Matches external code execution and dynamic identifiers in the plan's JSON representation.
FORBIDDEN_PLAN_PATTERN = re.compile(
    r'"class":"[\w.]*(?:ScriptTransformation|WithUnresolvedIdentifier)"'
    r'|"nameParts":"\[(?:[^"]*, )?(?:reflect|try_reflect|java_method)\]"',
    re.IGNORECASE,
)


class QueryRejectedError(ValueError):
    """Raised when the SQL is not a valid query that analysts are allowed to run."""


def register_reporting_views(marts: Mapping[str, DataFrame]) -> None:
    """Register each given mart as a temp view under its reporting view name."""
    for view, mart in REPORTING_VIEWS.items():
        if mart in marts:
            marts[mart].createOrReplaceTempView(view)


def run_analyst_query(
    spark: SparkSession, sql: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Validate and run a query. ``max_rows`` limits the result, not the input."""
    sql = sql.rstrip("; \t\r\n")
    validate_query(spark, sql)
    try:
        return spark.sql(sql).limit(max_rows)
    except AnalysisException as error:
        raise QueryRejectedError(
            f"The query does not fit the views: {error.getCondition()}"
        ) from error


def validate_query(spark: SparkSession, sql: str) -> None:
    """Raise ``QueryRejectedError`` unless ``sql`` is one query that reads only reporting views."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except ParseException as error:
        raise QueryRejectedError("Only a single read-only query is accepted") from error
    _validate_sources(plan, frozenset(REPORTING_VIEWS))
    if FORBIDDEN_PLAN_PATTERN.search(plan.toJSON()):
        raise QueryRejectedError(
            "Scripts, Java calls and computed names are not accepted"
        )


def _validate_sources(plan: JavaObject, allowed_names: frozenset[str]) -> None:
    """Recursively validate a parsed plan's sources. A CTE is in scope only after its definition."""
    node_name = plan.nodeName()
    children = list(_iter_scala_seq(plan.children()))
    if node_name == "UnresolvedWith":
        for cte in _iter_scala_seq(plan.cteRelations()):
            _validate_sources(cte._2(), allowed_names)
            allowed_names |= {cte._1().lower()}
    else:
        for subquery in _iter_scala_seq(plan.subqueries()):
            _validate_sources(subquery, allowed_names)
    if node_name == "WithWindowDefinition":
        # A named window can contain a subquery that plan.subqueries() does not return.
        raise QueryRejectedError(
            "Write windows in their OVER clause, not in a WINDOW clause"
        )
    if node_name == "UnresolvedRelation":
        if (
            plan.multipartIdentifier().size() > 1
            or plan.tableName().lower() not in allowed_names
        ):
            raise QueryRejectedError(f"{plan.tableName()} is not a reporting view")
    elif not children and node_name not in CONSTANT_SOURCES:
        raise QueryRejectedError("Only the reporting views can be read")
    for child in children:
        _validate_sources(child, allowed_names)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(index) for index in range(sequence.size()))
