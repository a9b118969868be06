"""Answer a table of questions from the reporting views, showing the SQL behind each answer.

Questions are batched by view. Each view is aggregated once by all requested fields, and the result
is joined with the requests. A view is therefore scanned once for all aggregate requests and once
for all list requests, regardless of the number of questions, and none of its rows are collected to
the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from carelake.functions.text import format_template
from carelake.operators.ranking import top_k_per_key
from carelake.operators.reshape import union_all
from carelake.questions.conditions import (
    NUMERIC_TYPE,
    build_where_clause,
    build_field_map,
    collect_requested_fields,
    join_on_conditions,
    join_matching_rows,
)
from carelake.questions.reading import with_parsed_request
from carelake.reporting.analyst_sql import MAX_ROWS
from carelake.session import create_local_dataframe, materialize

LISTED_COLUMNS = (
    "report_id",
    "patient_age_years",
    "patient_sex",
    "reporter_occupation",
    "reporter_country",
    "occurrence_country",
    "is_initial_report",
    "report_date",
)
VALUE_TYPE = "decimal(38, 2)"
RESULT_SCHEMA = f"sql string, position int, row string, value {VALUE_TYPE}"
KEEP_NULLS_JSON_OPTIONS = {"ignoreNullFields": "false"}


def answer_with_sql(questions: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Return one row per ``question_id``. The reporting views must be registered in the session.

    ``status`` is ``answered``, or ``declined`` with the reason in ``detail``. An answer includes
    the equivalent read-only ``sql`` and up to ``max_rows`` rows as JSON objects in ``result``. A
    scalar aggregate is also returned as ``value``. Aggregates are rounded to two decimal places.
    """
    spark = questions.sparkSession
    request = col("request")
    is_valid = request["problem"].isNull()
    parsed = with_parsed_request(questions).select(
        "question_id",
        "request",
        when(is_valid, _build_sql(request, max_rows)).alias("sql"),
    )
    requests = materialize(
        parsed.filter(is_valid).drop("question_id").dropDuplicates(["sql"])
    )

    results = [create_local_dataframe(spark, [], RESULT_SCHEMA)]
    is_list_request = request["function"].isNull()
    for view, is_list in (
        requests.select(request["view"], is_list_request).distinct().collect()
    ):
        batch = requests.filter(
            (request["view"] == view) & (is_list_request == is_list)
        )
        results.append(
            (_run_list_requests if is_list else _run_aggregate_requests)(
                batch, spark.table(view), max_rows
            )
        )
    per_request = (
        union_all(results)
        .groupBy("sql")
        .agg(
            sort_array(collect_list(struct("position", "row")))["row"].alias("rows"),
            F.max("value").alias("value"),
        )
    )

    # An ungrouped aggregate over empty input still returns one row: 0 for count, otherwise null.
    is_scalar = is_valid & ~is_list_request & (size(request["groups"]) == 0)
    value = when(is_scalar, coalesce("value", when(request["function"] == "count", 0)))
    default_rows = when(
        is_scalar, array(_format_aggregate_row(lit(None), value))
    ).otherwise(array())
    result = when(is_valid, coalesce("rows", default_rows))
    return parsed.join(per_request, "sql", "left").select(
        "question_id",
        when(is_valid, "answered").otherwise("declined").alias("status"),
        "sql",
        request["problem"].alias("detail"),
        array_size(result).alias("row_count"),
        result.alias("result"),
        value.alias("value"),
    )


def _build_sql(request: Column, max_rows: int) -> Column:
    source = concat_ws(
        " WHERE ", request["view"], build_where_clause(request["conditions"])
    )
    agg_sql = format_template("{}({})", request["function"], request["measured"])
    agg_sql = when(
        request["function"] == "avg", format_template("round({}, 2)", agg_sql)
    ).otherwise(agg_sql)
    groups = array_join(request["groups"], ", ")
    limit = least(request["limit"], lit(max_rows))
    list_template = (
        f"SELECT {', '.join(LISTED_COLUMNS)} FROM {{}} ORDER BY report_id LIMIT {{}}"
    )
    ranking_template = "SELECT {}, {} AS value FROM {} GROUP BY ALL ORDER BY value {} NULLS LAST, {} LIMIT {}"
    return (
        when(
            request["function"].isNull(), format_template(list_template, source, limit)
        )
        .when(
            groups == "", format_template("SELECT {} AS value FROM {}", agg_sql, source)
        )
        .otherwise(
            format_template(
                ranking_template,
                groups,
                agg_sql,
                source,
                request["direction"],
                groups,
                limit,
            )
        )
    )


def _run_list_requests(
    requests: DataFrame, view: DataFrame, max_rows: int
) -> DataFrame:
    matches = join_matching_rows(requests, view).select("sql", *LISTED_COLUMNS)
    return top_k_per_key(matches, ["sql"], ["report_id"], max_rows).select(
        "sql",
        "position",
        to_json(struct(*LISTED_COLUMNS), KEEP_NULLS_JSON_OPTIONS).alias("row"),
        lit(None).cast(VALUE_TYPE).alias("value"),
    )


def _run_aggregate_requests(
    requests: DataFrame, view: DataFrame, max_rows: int
) -> DataFrame:
    request, value = col("request"), col("value")
    cube_cells = join_on_conditions(
        requests.select("*", "request.measured"),
        _build_cube(requests, view),
        ["measured"],
    )
    mean = try_divide(
        F.sum("sum").cast("decimal(32, 6)"), F.sum("count").cast("decimal(15, 0)")
    )
    final_aggs = {
        "count": F.sum("count"),
        "sum": F.sum("sum"),
        "avg": mean,
        "min": F.min("min"),
        "max": F.max("max"),
    }
    agg_cases = [
        when(request["function"] == name, agg.cast(VALUE_TYPE))
        for name, agg in final_aggs.items()
    ]
    groups = cube_cells.groupBy(
        "sql",
        "request",
        transform(request["groups"], lambda field: col("fields")[field]).alias("group"),
        transform(request["groups"], lambda field: col("members")[field]).alias(
            "labels"
        ),
    ).agg(coalesce(*agg_cases).alias("value"))
    sort_key = when(request["direction"] == "ASC", value).otherwise(-value)
    return (
        top_k_per_key(groups, ["sql"], [sort_key.asc_nulls_last(), "group"], max_rows)
        .filter(col("position") <= coalesce(request["limit"], lit(max_rows)))
        .select(
            "sql",
            "position",
            _format_aggregate_row(col("labels"), value).alias("row"),
            "value",
        )
    )


def _build_cube(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Compute partial aggregates of each ``measured`` field, grouped by all requested fields."""
    dimensions = collect_requested_fields(
        requests, concat("request.conditions.field", "request.groups")
    )
    measures = {
        name: (lit(1) if name == "*" else expr(name)).cast(NUMERIC_TYPE)
        for name in collect_requested_fields(requests, array("request.measured"))
    }
    measure_map = create_map(
        *[part for name in measures for part in (lit(name), measures[name])]
    )
    partial_aggs = {"count": count, "sum": F.sum, "min": F.min, "max": F.max}
    cube = (
        view.select("*", explode(measure_map).alias("measured", "number"))
        .groupBy("measured", *[expr(field).alias(field) for field in dimensions])
        .agg(*[agg_fn("number").alias(name) for name, agg_fn in partial_aggs.items()])
    )
    json_members = {
        f: regexp_extract(to_json(struct(f), KEEP_NULLS_JSON_OPTIONS), "(?s).(.*).", 1)
        for f in dimensions
    }
    return cube.select(
        "measured",
        *partial_aggs,
        build_field_map({field: col(field) for field in dimensions}).alias("fields"),
        build_field_map(json_members).alias("members"),
    )


def _format_aggregate_row(labels: Column, value: Column) -> Column:
    """Format a group's keys and aggregate value as a JSON object."""
    is_count = col("request.function") == "count"
    value_text = when(is_count, value.cast("bigint").cast("string")).otherwise(
        value.cast("string")
    )
    json_member = concat(lit('"value":'), coalesce(value_text, lit("null")))
    return concat(lit("{"), concat_ws(",", labels, json_member), lit("}"))
