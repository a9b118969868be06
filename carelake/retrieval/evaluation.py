"""Evaluate retrieval precision on questions generated from the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    struct,
    when,
    xxhash64,
)

from carelake.functions.text import format_template
from carelake.operators.joins import broadcast_if_small
from carelake.operators.reshape import count_by, union_with_source_tag
from carelake.retrieval.store import HITS_PER_QUESTION, VectorStore
from carelake.session import materialize

EVAL_FIELDS = ("reporter_occupation", "reporter_country", "patient_sex")
EVAL_QUESTION_TEMPLATE = "What did a {} submit from {} about a {} patient?"


def compute_retrieval_precision(
    stores: Sequence[VectorStore], events: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Compute precision@k for each store's embedder.

    One question is generated per combination of reporter occupation, country and patient sex in
    the reports. A hit is relevant if it has the same field values, so scoring needs no text
    parsing. ``best_precision`` is the upper bound for a perfect search, since some combinations
    have fewer than ``k`` reports.
    """
    reports = events.select("report_id", struct(*EVAL_FIELDS).alias("held"))
    occupation, country, sex = (col("held")[name] for name in EVAL_FIELDS)
    question = format_template(
        EVAL_QUESTION_TEMPLATE,
        occupation,
        country,
        when(sex == "F", "female").when(sex == "M", "male"),
    )
    eval_questions = count_by(reports, "held", name="available").select(
        xxhash64("held").alias("question_id"),
        question.alias("question"),
        col("held").alias("wanted"),
        "available",
    )
    eval_questions = materialize(eval_questions.dropna(subset="question"))
    hits = union_with_source_tag(
        {s.embedder.name: s.search(eval_questions, k) for s in stores}, "embedder"
    )
    per_question = (
        reports.join(
            broadcast_if_small(hits.join(eval_questions, "question_id")), "report_id"
        )
        .groupBy("embedder", "question_id", "available")
        .agg(count("*").alias("hits"), count_if(expr("held = wanted")).alias("matches"))
    )
    return per_question.groupBy("embedder").agg(
        count("*").alias("questions"),
        count_if(col("matches") > 0).alias("questions_with_a_match"),
        (F.sum("matches") / F.sum("hits")).alias("precision"),
        (F.sum(least("available", "hits")) / F.sum("hits")).alias("best_precision"),
    )
