"""Render filter conditions stored as data to SQL, and evaluate them against rows."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    forall,
    get,
    lit,
    regexp_replace,
    rtrim,
    size,
    transform,
    when,
)

from carelake.functions.text import format_template
from carelake.operators.joins import broadcast_if_small

NUMERIC_TYPE = "decimal(24, 6)"
COMPARISON_OPERATORS = {
    "=": operator.eq,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def build_where_clause(conditions: Column) -> Column:
    """Build the body of a WHERE clause with escaped values, or null if there are no conditions."""

    def format_predicate(condition: Column) -> Column:
        values = condition["values"]
        op = condition["operator"]
        escaped = transform(
            values, lambda value: regexp_replace(value, r"['\\{]", r"\\$0")
        )
        in_list = format_template("('{}')", array_join(escaped, "', '"))
        operand = when(op == "IN", in_list).otherwise(array_join(values, " AND "))
        predicate = rtrim(concat_ws(" ", condition["field"], op, operand))
        return when(
            condition["is_negated"], format_template("NOT ({})", predicate)
        ).otherwise(predicate)

    return when(
        size(conditions) > 0,
        array_join(transform(conditions, format_predicate), " AND "),
    )


def collect_requested_fields(
    requests: DataFrame, fields: Column | str = "request.conditions.field"
) -> list[str]:
    """Collect the distinct requested fields to the driver. The parser supports only a few dozen."""
    return sorted(
        field for (field,) in requests.select(explode(fields)).distinct().collect()
    )


def build_field_map(columns: dict[str, Column]) -> Column:
    """Build a map column from field names to their values cast to strings."""
    entries = [
        part
        for name, column in columns.items()
        for part in (lit(name), column.cast("string"))
    ]
    return create_map(lit(""), lit(""), *entries)


def join_matching_rows(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row of a view with every ``request`` whose conditions it satisfies, in one scan."""
    field_map = build_field_map(
        {field: expr(field) for field in collect_requested_fields(requests)}
    )
    return join_on_conditions(requests, df.withColumn("fields", field_map))


def join_on_conditions(
    requests: DataFrame, df: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join like ``join_matching_rows``, given a ``fields`` column from ``build_field_map``.

    Each request is keyed by the field and values of its first non-negated IN condition, or by empty
    strings if it has none. An equi-join on that key limits each row to its candidate requests
    before the full conditions are evaluated.
    """
    conditions = col("request.conditions")
    key_condition = get(
        F.filter(conditions, lambda c: (c["operator"] == "IN") & ~c["is_negated"]), 0
    )
    keyed_requests = requests.select(
        "*",
        coalesce(key_condition["field"], lit("")).alias("filed_field"),
        explode(array_distinct(coalesce(key_condition["values"], lit([""])))).alias(
            "filed_value"
        ),
    )
    keyed_rows = df.select("*", explode("fields").alias("filed_field", "filed_value"))
    joined = keyed_rows.join(
        broadcast_if_small(keyed_requests), ["filed_field", "filed_value", *on]
    )
    return joined.filter(forall(conditions, _evaluate_condition)).drop(
        "filed_field", "filed_value"
    )


def _evaluate_condition(condition: Column) -> Column:
    """Evaluate a condition on a row. As in SQL, null satisfies no comparison, negated or not."""
    field_value = col("fields")[condition["field"]]
    values = condition["values"]
    numeric_value, first, second = (
        v.try_cast(NUMERIC_TYPE) for v in (field_value, get(values, 0), get(values, 1))
    )
    predicates = {
        "IN": array_contains(values, field_value),
        "IS NULL": field_value.isNull(),
        "BETWEEN": numeric_value.between(first, second),
        **{
            op: compare(numeric_value, first)
            for op, compare in COMPARISON_OPERATORS.items()
        },
    }
    is_match = coalesce(
        *[
            when(condition["operator"] == op, predicate)
            for op, predicate in predicates.items()
        ]
    )
    return is_match != condition["is_negated"]
