"""Generate SQL with a language model for questions declined by the rule-based ``figures`` module.

Free-form SQL cannot be merged into one scan, so each statement runs as a separate Spark job and
this only suits a small number of questions. The SQL always runs through ``run_analyst_query`` and
is returned with its result so that it can be reviewed.
"""

from functools import partial
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, regexp_replace, struct, to_json

from carelake.functions.text import format_template
from carelake.questions.reading import QUESTION_FILTERS
from carelake.reporting.analyst_sql import (
    MAX_ROWS,
    QueryRejectedError,
    run_analyst_query,
)
from carelake.retrieval.answers import LanguageModel, complete
from carelake.session import create_local_dataframe, materialize, run_concurrently
from carelake.storage.lake import Lake
from carelake.warehouse.models import REPORTING_VIEWS

STATEMENTS_PER_WRITE = 256
CODE_FENCE_PATTERN = r"\A\s*(?:```\w*)?\s*|\s*(?:```)?\s*\z"
RESULT_SCHEMA = "sql string, status string, detail string, result array<string>"


def answer_with_generated_sql(
    questions: DataFrame, language_model: LanguageModel, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Return one row per question with its ``sql``, ``status`` and ``result`` rows as JSON objects.

    Each distinct statement runs once, as a separate Spark job, so a failure affects only the
    questions that use it. The reporting views must be registered in the session.
    """
    spark = questions.sparkSession
    generated = materialize(_generate_sql(questions, language_model))
    statements = (
        row.sql for row in generated.select("sql").dropna().distinct().toLocalIterator()
    )
    results = Lake.scratch(spark).table("reporting", "statement_results")
    results.create(RESULT_SCHEMA)
    for batch in batched(statements, STATEMENTS_PER_WRITE):
        batch_results = run_concurrently(
            spark, partial(_execute_statement, spark, max_rows=max_rows), batch
        )
        results.append(create_local_dataframe(spark, batch_results, RESULT_SCHEMA))
    declined = generated.filter("sql IS NULL").withColumn("status", lit("declined"))
    return (
        generated.join(results.read(), "sql")
        .unionByName(declined, allowMissingColumns=True)
        .withColumn("row_count", array_size("result"))
        .select("question_id", "status", "sql", "detail", "row_count", "result")
    )


def _generate_sql(questions: DataFrame, language_model: LanguageModel) -> DataFrame:
    spark = questions.sparkSession
    view_schemas = "\n".join(
        f"{view}({spark.table(view).schema.toDDL()})" for view in REPORTING_VIEWS
    )
    template = (
        f"Reply with one Spark SQL query over these views, or with nothing if they cannot "
        f"answer the question.\n{view_schemas}\nRequired values: {{}}\nQuestion: {{}}"
    )
    prompt = format_template(
        template, to_json(struct(*QUESTION_FILTERS)), col("question")
    )
    sql_text = regexp_replace(complete(language_model, prompt), CODE_FENCE_PATTERN, "")
    return questions.select("question_id", sql_text.alias("sql")).replace(
        "", None, "sql"
    )


def _execute_statement(spark: SparkSession, sql: str, max_rows: int) -> tuple:
    try:
        result = run_analyst_query(spark, sql, max_rows)
        json_rows = result.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        return sql, "answered", None, [row[0] for row in json_rows.collect()]
    except QueryRejectedError as rejection:
        return sql, "refused", str(rejection), None
    except PySparkException as error:
        return sql, "failed", error.getCondition(), None
