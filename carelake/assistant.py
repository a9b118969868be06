"""Route each question in a DataFrame to a tool and return the answers in a common schema.

Aggregate questions go to SQL, patient risk questions to the readmission model, and comparisons and
all other questions to the reports. Each answer includes its supporting context: the SQL query, the
model notice or the report IDs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, count_if, lit, nullif, when

from carelake.functions.text import format_template
from carelake.ml.descriptions import score_descriptions
from carelake.ml.readmission_model import ReadmissionModel
from carelake.operators.reshape import union_with_source_tag
from carelake.questions.comparisons import compare_reports
from carelake.questions.figures import answer_with_sql
from carelake.retrieval.answers import answer_questions
from carelake.retrieval.store import VectorStore
from carelake.session import materialize_with_metrics

WRITE_INTENT_PATTERN = r"(?i)\b(?:delete|drop|insert|update|truncate|remove|alter)\b"
COMPARISON_INTENT_PATTERN = r"(?i)\b(?:versus|vs|compared?|differ|differences?)\b"
RISK_INTENT_PATTERN = r"(?i)\breadmi(?:ssions?|tted)\b"
AGGREGATE_INTENT_PATTERN = (
    r"(?i)\b(?:how\s+(?:many|much)|number\s+of|count|average|mean|total|top|most|more|least"
    r"|fewest|which\s+countries|payments?|tiers?)\b"
)


@dataclass(frozen=True)
class Assistant:
    """Dispatches questions to tools. The reporting views must be registered in the session.

    A tool runs only if a question needs it, so reports can be searched before a model is trained.
    """

    store: VectorStore
    events: DataFrame
    load_model: Callable[[], ReadmissionModel]

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return one row per question with the selected ``tool`` and its ``answer``."""
        tools = {
            "none": _decline_write_requests,
            "sql": _get_sql_answers,
            "comparison": self._from_comparison,
            "risk_model": self._from_model,
            "report_search": self._from_reports,
        }
        routed, metrics = materialize_with_metrics(
            questions.withColumn("tool", route_question(col("question"))),
            **{name: count_if(col("tool") == name) for name in tools},
        )
        selected = [name for name in tools if metrics[name]] or ["none"]
        answers = {
            name: tools[name](routed.filter(col("tool") == name)) for name in selected
        }
        return union_with_source_tag(answers, "tool").select(
            "question_id", "tool", "answer"
        )

    def _from_reports(self, questions: DataFrame) -> DataFrame:
        return answer_questions(self.store, self.events, questions).select(
            "question_id", "answer"
        )

    def _from_comparison(self, questions: DataFrame) -> DataFrame:
        comparisons = compare_reports(questions, self.events)
        return comparisons.filter("side = 1").select("question_id", "answer")

    def _from_model(self, questions: DataFrame) -> DataFrame:
        descriptions = questions.selectExpr("question_id", "question AS description")
        answer = coalesce(
            format_template(
                "The readmission risk is {}. {}", col("risk"), col("notice")
            ),
            format_template(
                "Please also state: {}.", nullif("missing_fields", lit(""))
            ),
            lit("The stated income and expenses cannot be scored."),
        )
        scored = score_descriptions(self.load_model(), descriptions)
        return scored.select("question_id", answer.alias("answer"))


def route_question(question: Column) -> Column:
    """Return the name of the tool that handles a question. All tools are read-only."""
    return (
        when(question.rlike(WRITE_INTENT_PATTERN), "none")
        .when(question.rlike(RISK_INTENT_PATTERN), "risk_model")
        .when(question.rlike(COMPARISON_INTENT_PATTERN), "comparison")
        .when(question.rlike(AGGREGATE_INTENT_PATTERN), "sql")
        .otherwise("report_search")
    )


def _decline_write_requests(questions: DataFrame) -> DataFrame:
    return questions.select(
        "question_id", lit("Data can only be read here.").alias("answer")
    )


def _get_sql_answers(questions: DataFrame) -> DataFrame:
    answer = coalesce(
        format_template("{} gives: [{}]", col("sql"), array_join("result", ", ")),
        format_template(
            "No query on the reporting views is known to answer this. {}", col("detail")
        ),
    )
    return answer_with_sql(questions).select("question_id", answer.alias("answer"))
