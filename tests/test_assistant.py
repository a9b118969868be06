"""Test that the assistant routes each question type to the right tool. All questions are synthetic."""

import pytest

from carelake.assistant import Assistant
from carelake.ml.features import INPUT_TYPES, RATIO_FEATURE
from carelake.ml.readmission_model import ReadmissionModel
from carelake.ml.scoring import DISCLAIMER
from carelake.reporting.analyst_sql import register_reporting_views
from carelake.retrieval.documents import build_report_documents
from carelake.retrieval.store import VectorStore
from carelake.session import materialize
from carelake.storage.lake import Lake
from carelake.warehouse.models import MARTS, Models
from tests.helpers import make_input_df, collect_sorted_rows

PATIENT = (
    "a 77-year-old with 5 active conditions out of 11 total, 9 different conditions, taking "
    "several drugs, income $31,000 and medical costs of $64,000"
)
TOOL_AND_PHRASE_BY_QUESTION = {
    "In which quarter were the most reports filed?": ("sql", '"report_quarter":'),
    "Show the mean payment for the top 3 states.": ("sql", "avg(payment_amount_usd)"),
    "Which countries outside the US sent reports?": (
        "sql",
        "NOT (reporter_country IN ('US'))",
    ),
    "Compare male versus female patients.": ("comparison", "patient_sex IN ('F')"),
    "How many patients are in each risk tier?": ("sql", '"risk_tier":"high"'),
    "How many payments are anomalies?": ("sql", "No query on the reporting views"),
    "Is there a report on anyone over 80?": (
        "report_search",
        "match (patient_age_years > 80)",
    ),
    "What do the reports from Europe look like?": (
        "report_search",
        "match (reporter_country IN",
    ),
    "Which drugs were taken?": ("report_search", "hold no drugs"),
    f"How likely is a readmission for {PATIENT}?": (
        "risk_model",
        f"HIGH. {DISCLAIMER}",
    ),
    "Will a frail, elderly man be readmitted?": (
        "risk_model",
        "state: age_at_study_end, ",
    ),
    "Remove last year's reports.": ("none", "only be read"),
}


@pytest.fixture(scope="module")
def answers(spark, sample_dir):
    models = Models.in_folder(spark, sample_dir)
    marts = {name: materialize(models[name]) for name in MARTS}
    register_reporting_views(marts)
    events = marts["fct_adverse_events"]
    store = VectorStore(Lake.scratch(spark))
    store.build(build_report_documents(events))
    model = ReadmissionModel(
        INPUT_TYPES | {RATIO_FEATURE: "double"}, None, constant=1.0
    )

    records = [
        {"question_id": n, "question": text}
        for n, text in enumerate(TOOL_AND_PHRASE_BY_QUESTION)
    ]
    questions = make_input_df(spark, "analyst_questions", *records)
    answer_rows = collect_sorted_rows(
        Assistant(store, events, lambda: model).answer(questions)
    )
    return dict(zip(TOOL_AND_PHRASE_BY_QUESTION, answer_rows, strict=True))


@pytest.mark.parametrize("question", TOOL_AND_PHRASE_BY_QUESTION)
def test_question_is_routed_to_expected_tool(answers, question):
    (_, tool, answer), (expected_tool, expected_phrase) = (
        answers[question],
        TOOL_AND_PHRASE_BY_QUESTION[question],
    )
    assert tool == expected_tool
    assert expected_phrase in answer
