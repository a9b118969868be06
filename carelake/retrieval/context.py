"""Assemble retrieved reports into a context that an answer can cite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    size,
    struct,
    transform,
)

from carelake.functions.text import format_template
from carelake.operators.joins import broadcast_if_small
from carelake.retrieval.store import HITS_PER_QUESTION, VectorStore

CITATION_TEMPLATE = "[Report {}] {}"
PROMPT_TEMPLATE = "Context:\n{}\n\nQuestion: {}"


def with_hits(
    store: VectorStore,
    questions: DataFrame,
    k: int = HITS_PER_QUESTION,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Add a ``hits`` array of up to ``k`` nearest documents per question, nearest first."""
    nearest = broadcast_if_small(store.search(questions, k, filters))
    hit = struct("position", "report_id", "text")
    hits = (
        store.read()
        .join(nearest, "report_id")
        .groupBy("question_id")
        .agg(array_sort(collect_list(hit)).alias("hits"))
    )
    joined = questions.join(hits, "question_id", "left")
    return joined.withColumn("hits", coalesce("hits", array()))


def format_citations(hits: Column, separator: str) -> Column:
    """Concatenate the hit texts, prefixing each with its report ID."""
    citations = transform(
        hits,
        lambda hit: format_template(CITATION_TEMPLATE, hit["report_id"], hit["text"]),
    )
    return array_join(citations, separator)


def build_cited_context(
    store: VectorStore, questions: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the hit count, context with citations and LLM prompt for each question."""
    context = format_citations(col("hits"), "\n\n")
    contexts = with_hits(store, questions, k).withColumn("context", context)
    return contexts.select(
        "question_id",
        size("hits").alias("hit_count"),
        "context",
        format_template(PROMPT_TEMPLATE, col("context"), col("question")).alias(
            "prompt"
        ),
    )
