"""Tests for report documents, embeddings and retrieval-based question answering."""

import numpy as np
import pytest

from carelake.plans.retrieval import queries
from carelake.retrieval import answers, context, embedders, evaluation, semantic
from carelake.retrieval.documents import build_report_documents
from carelake.retrieval.store import VectorStore
from carelake.session import create_local_dataframe, materialize
from carelake.storage.lake import Lake
from carelake.warehouse.marts import fct_adverse_events
from carelake.warehouse.staging import stg_reports
from tests.helpers import make_input_df, collect_sorted_rows, stopped_before_publishing
from tests.tiny_encoder import write_tiny_encoder

AGE_IN_YEARS_FIELDS = {"age_cod": "801", "rept_dt": "20241101"}
REPORTS = [
    {
        "primaryid": "1",
        "age": "84.9",
        "sex": "2",
        "reporter_country": "DE",
        "occp_cod": "1",
    }
    | {"occr_country": "FR", "age_grp": "6", "i_f_cod": "I", **AGE_IN_YEARS_FIELDS},
    {
        "primaryid": "2",
        "age": "7",
        "reporter_country": "US",
        "i_f_cod": "F",
        **AGE_IN_YEARS_FIELDS,
    },
    {"primaryid": "3", "sex": "1", "reporter_country": "US", "occp_cod": "4"},
    {"primaryid": "4", "sex": "0"},
]


@pytest.fixture(scope="module")
def events(spark):
    return materialize(
        fct_adverse_events(stg_reports(make_input_df(spark, "raw_reports", *REPORTS)))
    )


@pytest.fixture(scope="module")
def word_store(spark, events, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("words")))
    store = VectorStore(lake, embedders.word_counts())
    store.build(build_report_documents(events))
    return store


def questions(spark, *texts, **filters):
    records = [
        {"question_id": n, "question": text, **filters} for n, text in enumerate(texts)
    ]
    return make_input_df(spark, "analyst_questions", *records)


def compute_embeddings(spark, embedder, *texts):
    single_batch_df = create_local_dataframe(
        spark, enumerate(texts), "n int, text string"
    ).coalesce(1)
    return np.array(
        [row.embedding for row in sorted(embedder.embed(single_batch_df).collect())]
    )


def test_document_text_describes_known_and_missing_fields(events):
    unknown_type_text = "Whether this is an initial or follow-up report is not known."
    expected_suffixes = [
        "84-year-old female patient. Age group: 6. Event occurred in FR. Report submitted from DE. "
        "Reported by a physician. This is a initial report. Reported in Q4 2024.",
        "7-year-old patient. Report submitted from US. This is a follow-up report. "
        "Reported in Q4 2024.",
        "male patient of unknown age. Report submitted from US. Reported by a lawyer. "
        + unknown_type_text,
        f"patient of unknown age and sex. {unknown_type_text}",
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            build_report_documents(events), "report_id", "text"
        )
    ]
    assert texts == [
        f"Adverse event reported for a {suffix}" for suffix in expected_suffixes
    ]


def test_hashed_embeddings_are_normalized_and_reflect_word_overlap(spark):
    texts = [
        "one two three four",
        "one two three five",
        "six seven",
        "one two three four",
    ]
    reference, similar, unrelated, duplicate = vectors = compute_embeddings(
        spark, embedders.hashed_words(), *texts
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert list(reference) == list(duplicate)
    assert np.linalg.norm(reference - similar) < np.linalg.norm(reference - unrelated)


def test_store_contains_all_documents_with_one_unit_vector_per_text(spark, odd_dir):
    store_df = queries.build_vector_store(spark, odd_dir)
    assert collect_sorted_rows(store_df.drop("embedding")) == collect_sorted_rows(
        queries.report_documents(spark, odd_dir)
    )
    pairs = {(row.text, tuple(row.embedding)) for row in store_df.collect()}
    assert len(pairs) == len(dict(pairs))
    assert np.linalg.norm(list(dict(pairs).values()), axis=1) == pytest.approx(1)


def test_store_is_reused_only_if_complete_and_embedder_matches(lake, events):
    documents = build_report_documents(events)
    store = VectorStore(lake)
    assert store.build(documents.limit(0)).count() == 0
    with stopped_before_publishing("report_vectors"):
        store.build(documents)
    assert store.build(documents.limit(1)).count() == 1
    assert store.build(documents).count() == 1
    assert store.build(documents, force=True).count() == 4

    custom_embedder = embedders.create_model_embedder(
        "fixed", lambda: lambda texts: np.array([[3, 4]] * len(texts))
    )
    assert VectorStore(lake, custom_embedder).build(
        documents
    ).first().embedding == pytest.approx([0.6, 0.8])
    with pytest.raises(FileNotFoundError, match="not built with"):
        store.read()


def test_question_without_tokens_has_empty_context(spark, word_store):
    questions_df = questions(spark, "a lawyer?", "?!", None)
    valid_row, no_tokens_row, null_row = sorted(
        context.build_cited_context(word_store, questions_df, k=2).collect()
    )
    assert valid_row.hit_count == len(valid_row.context.split("\n\n")) == 2
    assert valid_row.prompt.startswith("Context:\n[Report 3] Adverse event")
    assert no_tokens_row[1:] == (0, "", "Context:\n\n\nQuestion: ?!")
    assert null_row[1:] == (0, "", None)


def test_pretrained_encoder_mean_pools_full_text_excluding_padding(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    word_vectors = {"[PAD]": [9, 9], "doctor": [1, 0], "physician": [1, 0], "x": [0, 1]}
    write_tiny_encoder(tmp_path, word_vectors)
    encoder = semantic.create_sentence_embedder(spark, str(tmp_path))
    vectors = compute_embeddings(
        spark, encoder, "doctor", "physician", "doctor " * 600 + "x " * 800
    )
    assert vectors == pytest.approx(np.array([[1, 0], [1, 0], [0.6, 0.8]]))


def test_answer_cites_only_supporting_reports(spark, word_store, events, join_strategy):
    questions_df = questions(
        spark,
        "Were any patients over 80 years old?",
        "What came from the United States?",
        "Did a pharmacist write?",
        "Which drugs did women take?",
        "Show reports not from the US",
        "Reports about women in Mexico",
        "Any reports about elderly patients?",
        "Any women who never smoked?",
        None,
    )
    rows = sorted(answers.answer_questions(word_store, events, questions_df).collect())
    assert [(row.status, sorted(row.cited_report_ids)) for row in rows] == [
        ("answered", ["1"]),
        ("answered", ["2", "3"]),
        ("no_match", ["1", "2", "3", "4"]),
        ("out_of_scope", []),
        ("answered", ["1"]),
        ("no_match", ["1", "2", "3", "4"]),
        ("answered", ["1"]),
        ("not_understood", ["1", "2", "3", "4"]),
        ("not_understood", []),
    ]
    for row in rows:
        assert row.answer.count("[Report ") == len(row.cited_report_ids)
        assert ("Reports that match" in row.answer) == (row.status == "answered")


def test_answer_respects_question_filters(spark, word_store, events):
    questions_df = questions(spark, "a woman", report_year=2019)
    assert (
        answers.answer_questions(word_store, events, questions_df).first().status
        == "no_reports"
    )


def test_llm_is_called_only_with_supporting_evidence(spark, word_store, events):
    def load_echo_llm():
        return lambda prompts: prompts

    questions_df = questions(spark, "a woman", "?!")
    answers_df = answers.answer_questions(
        word_store, events, questions_df, load_echo_llm
    )
    grounded, ungrounded = sorted(answers_df.collect())
    assert grounded.answer.startswith(answers.INSTRUCTIONS + "Context:\n[Report 1] ")
    assert grounded.answer.endswith("Question: a woman")
    assert answers.INSTRUCTIONS not in ungrounded.answer


def test_sample_question_answers_cite_existing_reports(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.report_documents(spark, sample_dir), "report_id", "text"
        )
    )
    rows = queries.answer_report_questions(spark, sample_dir).collect()
    assert {"answered", "no_match", "not_understood"} <= {row.status for row in rows}
    for row in rows:
        assert all(
            f"[Report {n}] {texts[n]}" in row.answer for n in row.cited_report_ids
        )


def test_retrieval_precision_uses_report_fields_for_relevance(word_store, events):
    precision_df = evaluation.compute_retrieval_precision([word_store], events, k=2)
    assert collect_sorted_rows(precision_df) == [("word counts", 2, 2, 0.5, 0.5)]
