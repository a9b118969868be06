"""Answer adverse-event questions with text grounded only in the retrieved reports."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    size,
    struct,
    when,
)

from carelake.functions.text import format_template
from carelake.operators.ranking import top_k_per_key
from carelake.operators.reshape import count_by
from carelake.questions.conditions import build_where_clause, join_matching_rows
from carelake.questions.reading import QUESTION_FILTERS, with_parsed_request
from carelake.questions.subjects import REPORTS
from carelake.retrieval.context import PROMPT_TEMPLATE, format_citations, with_hits
from carelake.retrieval.documents import format_report_text
from carelake.retrieval.store import HITS_PER_QUESTION, VectorStore

LanguageModel = Callable[[], Callable[[Sequence[str]], Sequence[str]]]

INSTRUCTIONS = (
    "Use nothing but the reports below, give the id of each report that you rely on, and say so "
    "if they do not settle the question.\n\n"
)
OUT_OF_SCOPE_PATTERN = (
    r"(?i)\b(?:drugs?|medicines?|medications?|reactions?|outcomes?|symptoms?)\b"
)


def answer_questions(
    store: VectorStore,
    events: DataFrame,
    questions: DataFrame,
    language_model: LanguageModel | None = None,
    k: int = HITS_PER_QUESTION,
) -> DataFrame:
    """Return one row per question with its ``status``, ``answer`` and ``cited_report_ids``.

    A fully parsed question is evaluated against the fields of all reports, and its answer gives
    the match count and cites up to ``k`` matches. If nothing matches or a word cannot be parsed,
    the answer says so and cites the nearest stored reports that pass the question's filters,
    without presenting them as matches. If ``language_model`` is provided, it generates the answer
    from the same reports instead.
    """
    parsed = with_parsed_request(questions, [REPORTS])
    request = col("request")
    needs_aggregation = (size(request["groups"]) > 0) | (request["measured"] != "*")
    problem = coalesce(
        request["problem"], when(needs_aggregation, "It asks for a table or a mean.")
    )
    parsed = parsed.withColumn("problem", problem)
    matches = _find_matching_reports(
        parsed.where(isnull("problem")).select("question_id", "request"), events, k
    )
    results = with_hits(store, parsed, k, QUESTION_FILTERS).join(
        matches, "question_id", "left"
    )
    cited = when(col("status") == "out_of_scope", array()).otherwise(
        coalesce("matches", "hits")
    )
    results = results.withColumn("status", _answer_status()).withColumn("cited", cited)

    answer = _extractive_answer()
    if language_model is not None:
        context = format_citations(col("cited"), "\n\n")
        prompt = format_template(
            INSTRUCTIONS + PROMPT_TEMPLATE, context, col("question")
        )
        answer = coalesce(
            complete(language_model, when(size("cited") > 0, prompt)), answer
        )
    cited_ids = col("cited.report_id").alias("cited_report_ids")
    return results.select("question_id", "status", answer.alias("answer"), cited_ids)


def complete(language_model: LanguageModel, prompt: Column) -> Column:
    """Return the model's completion for each non-null prompt.

    ``language_model`` is called once per task and returns a function that maps prompts to
    completions.
    """

    @pandas_udf("string")
    def generate_completions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        generate = language_model()
        for prompts in batches:
            non_null = prompts.dropna()
            completions = pd.Series(
                generate(list(non_null)), index=non_null.index, dtype=object
            )
            yield completions.reindex(prompts.index)

    return generate_completions.asNondeterministic()(prompt)


def _find_matching_reports(requests: DataFrame, events: DataFrame, k: int) -> DataFrame:
    """Return ``n_matches`` and the first ``k`` ``matches`` for each question that has a match."""
    matched = join_matching_rows(requests, events).select(
        "question_id", "report_id", format_report_text().alias("text")
    )
    top_matches = top_k_per_key(matched, ["question_id"], ["report_id"], k).groupBy(
        "question_id"
    )
    sorted_matches = array_sort(collect_list(struct("position", "report_id", "text")))
    counts = count_by(matched, "question_id", name="n_matches")
    return top_matches.agg(sorted_matches.alias("matches")).join(counts, "question_id")


def _answer_status() -> Column:
    return (
        when(col("question").rlike(OUT_OF_SCOPE_PATTERN), "out_of_scope")
        .when(isnotnull("problem"), "not_understood")
        .when(isnotnull("matches"), "answered")
        .when(size("hits") == 0, "no_reports")
        .otherwise("no_match")
    )


def _extractive_answer() -> Column:
    status = col("status")
    citations = format_citations(col("cited"), " ")
    criteria = coalesce(
        build_where_clause(col("request.conditions")), lit("all reports")
    )
    match_summary = format_template(
        "Reports that match ({}): {}. Among them: {}",
        criteria,
        col("n_matches"),
        citations,
    )
    fallback_reason = coalesce(
        format_template(
            "The question cannot be checked against the reports. {}", col("problem")
        ),
        format_template("No report matches ({}).", criteria),
    )
    nearest = when(
        citations != "",
        format_template("The nearest in wording, not matches: {}", citations),
    )
    return (
        when(status == "answered", match_summary)
        .when(status == "no_reports", "No report lies within the question's filters.")
        .when(
            status == "out_of_scope",
            "The reports hold no drugs, reactions or outcomes.",
        )
        .otherwise(concat_ws(" ", fallback_reason, nearest))
    )
