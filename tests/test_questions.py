"""Tests that questions are answered correctly or declined. All questions are synthetic."""

import json
from decimal import Decimal

import pytest

from carelake.plans.reporting import queries
from carelake.questions.comparisons import compare_reports
from carelake.questions.figures import LISTED_COLUMNS, answer_with_sql
from carelake.questions.written_sql import answer_with_generated_sql
from carelake.reporting.analyst_sql import register_reporting_views, run_analyst_query
from carelake.session import materialize
from carelake.warehouse.models import MARTS, Models
from tests.helpers import assert_summary_matches_reports, make_input_df, physical_plan

REPORT_COUNT_SQL = "SELECT count(*) FROM rpt_adverse_events WHERE"
PAYMENT_COUNT_SQL = "SELECT count(*) FROM rpt_provider_payments WHERE"
PATIENT_COUNT_SQL = "SELECT count(*) FROM rpt_patient_risk WHERE"
EXPECTED_SQL_BY_QUESTION = {
    "How many reports are not from the US?": f"{REPORT_COUNT_SQL} reporter_country != 'US'",
    "How many reports were not made by a physician?": (
        f"{REPORT_COUNT_SQL} reporter_occupation != 'physician'"
    ),
    "How many reports came from Mexico?": f"{REPORT_COUNT_SQL} reporter_country = 'MX'",
    "How many reports from Germany or France?": f"{REPORT_COUNT_SQL} reporter_country IN ('DE', 'FR')",
    "How many reports involve patients between 60 and 40?": (
        f"{REPORT_COUNT_SQL} patient_age_years BETWEEN 40 AND 60"
    ),
    "HOW MANY EVENTS OCCURRED IN IN OR DE DURING Q3 2024?": (
        f"{REPORT_COUNT_SQL} occurrence_country IN ('IN', 'DE') "
        "AND report_year = 2024 AND report_quarter = 3"
    ),
    "How many reports came from a non-health professional?": (
        f"{REPORT_COUNT_SQL} reporter_occupation_raw = '5'"
    ),
    "Count the follow-up reports on women of unknown age": (
        f"{REPORT_COUNT_SQL} NOT is_initial_report AND patient_sex = 'F' AND patient_age_years IS NULL"
    ),
    "How many patients are there?": f"{PATIENT_COUNT_SQL} true",
    "How many patients are between 40 and 60?": f"{PATIENT_COUNT_SQL} age_at_study_end BETWEEN 40 AND 60",
    "How many living patients are not high risk?": (
        f"{PATIENT_COUNT_SQL} NOT is_deceased AND risk_tier != 'high'"
    ),
    "How many deceased patients over 70 are low or medium risk?": (
        f"{PATIENT_COUNT_SQL} is_deceased AND age_at_study_end > 70 AND risk_tier != 'high'"
    ),
    "How many patients are not 30 to 50 years old?": (
        f"{PATIENT_COUNT_SQL} age_at_study_end < 30 OR age_at_study_end > 50"
    ),
    "How many payments were made in Texas?": f"{PAYMENT_COUNT_SQL} recipient_state = 'TX'",
    "How many payments were not made in New York in 2023?": (
        f"{PAYMENT_COUNT_SQL} recipient_state != 'NY' AND payment_year = 2023"
    ),
    "How many payments are over $1,000.50?": f"{PAYMENT_COUNT_SQL} payment_amount_usd > 1000.5",
    "What is the total of all payments?": (
        "SELECT sum(payment_amount_usd) FROM rpt_provider_payments"
    ),
    "What is the largest payment?": "SELECT max(payment_amount_usd) FROM rpt_provider_payments",
    "What is the average payment in 1999?": "SELECT NULL",
    "Give the top 3 states by average payment.": (
        "SELECT recipient_state, round(avg(payment_amount_usd), 2) FROM rpt_provider_payments "
        "GROUP BY 1 ORDER BY 2 DESC LIMIT 3"
    ),
    "In which quarter were the fewest reports filed?": (
        "SELECT report_year, report_quarter, count(*) FROM rpt_adverse_events "
        "GROUP BY 1, 2 ORDER BY 3, 1, 2"
    ),
    "Do initial reports outnumber follow-up ones?": (
        "SELECT is_initial_report, count(*) FROM rpt_adverse_events GROUP BY 1 ORDER BY 2 DESC"
    ),
    "Find cases of a 57-year-old female patient.": (
        f"SELECT {', '.join(LISTED_COLUMNS)} FROM rpt_adverse_events "
        "WHERE floor(patient_age_years) = 57 AND patient_sex = 'F' ORDER BY 1"
    ),
    "  Show \t what a consumer submitted from US.": (
        f"SELECT {', '.join(LISTED_COLUMNS)} FROM rpt_adverse_events "
        "WHERE reporter_occupation_raw = '5' AND reporter_country = 'US' ORDER BY 1 LIMIT 100"
    ),
}
REJECTION_REASON_BY_QUESTION = {
    "How many reports are on patients over 12 months old?": "months",
    "How many reports came from Atlantis?": "Atlantis",
    "How many reports are on women or from Japan?": "understood: or",
    "How many reports came from female doctors?": "female",
    "How many physicians are there?": "many",
    "How many patients smoke?": "smoke",
    "How many patients received payments?": "patients",
    "Which countries have over 100 reports?": "100",
    "Which drugs did women take?": "drugs",
    "Delete all payments from 2024": "Delete",
    "Señora, 71, vue à l'hôpital in FR?": "Señora",
    "How many reports are not about women over 80?": "negation",
    "How many reports came in Q4 2023 and Q1 2024?": "separate places",
    "Which states have an average payment over $100?": "bound",
    "What is the average number of payments?": "several things",
    "How many are the top 5 payments?": "without naming groups",
    "How many reports involve children and elderly patients?": "exclude each other",
    "Who received the largest payment?": "asks who",
    "payments in 2023": "no figure",
    None: "no figure",
}


@pytest.fixture(scope="module")
def marts(spark, sample_dir):
    models = Models.in_folder(spark, sample_dir)
    return {name: materialize(models[name]) for name in MARTS}


@pytest.fixture(autouse=True)
def views(marts):
    register_reporting_views(marts)


def questions(spark, texts, **filters):
    records = [
        {"question_id": n, "question": text, **filters} for n, text in enumerate(texts)
    ]
    return make_input_df(spark, "analyst_questions", *records)


def parse_answer_rows(answer):
    return [
        tuple(json.loads(row, parse_float=Decimal).values()) for row in answer.result
    ]


def run(spark, sql):
    rows = run_analyst_query(spark, sql).collect()
    return [
        tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def answers(spark, marts):
    register_reporting_views(marts)
    texts = [*EXPECTED_SQL_BY_QUESTION, *REJECTION_REASON_BY_QUESTION]
    return dict(
        zip(
            texts,
            sorted(answer_with_sql(questions(spark, texts)).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize("question", EXPECTED_SQL_BY_QUESTION)
def test_answer_rows_match_returned_and_expected_sql(spark, answers, question):
    answer = answers[question]
    assert (answer.status, answer.detail) == ("answered", None)
    assert (
        parse_answer_rows(answer)
        == run(spark, answer.sql)
        == run(spark, EXPECTED_SQL_BY_QUESTION[question])
    )


@pytest.mark.parametrize("question", REJECTION_REASON_BY_QUESTION)
def test_declines_questions_that_cannot_be_fully_parsed(answers, question):
    answer = answers[question]
    assert (answer.status, answer.sql, answer.result, answer.value) == (
        "declined",
        None,
        None,
        None,
    )
    assert REJECTION_REASON_BY_QUESTION[question] in answer.detail


def test_filters_apply_to_reports_and_cannot_inject_sql(spark):
    texts = ["How many women over 80 years old?", "How many payments are there?", "?!"]
    count_answer, *other_answers = sorted(
        answer_with_sql(questions(spark, texts, report_quarter=4)).collect()
    )
    expected_sql = f"{REPORT_COUNT_SQL} patient_sex = 'F' AND patient_age_years > 80 AND report_quarter = 4"
    assert [(count_answer.value,)] == run(spark, expected_sql) != [(0,)]
    assert [answer.status for answer in other_answers] == ["declined"] * 2

    # Synthetic SQL injection attempt.
    injection_df = questions(
        spark, ["List the women"], reporter_country="\\' OR true OR '${env:HOME}"
    )
    escaped_answer = answer_with_sql(injection_df).first()
    assert escaped_answer.result == run(spark, escaped_answer.sql) == []


def test_batched_questions_share_one_file_scan(spark, sample_dir):
    payments = Models.in_folder(spark, sample_dir).fct_provider_payments
    register_reporting_views({"fct_provider_payments": payments})
    texts = [f"How many payments were made in {year}?" for year in range(1900, 2100)]
    answers_df = answer_with_sql(questions(spark, texts))
    assert physical_plan(answers_df).count("FileScan") == 1
    assert sum(row.value for row in answers_df.collect()) == payments.count()


def test_llm_generated_sql_is_validated(spark):
    # Stubbed LLM responses.
    responses = {
        "list": "```sql\nSELECT report_id FROM rpt_adverse_events\n```",
        "leak": "SELECT * FROM secrets",
        "crash": "SELECT int(patient_sex) FROM rpt_adverse_events",
        "pass": " ",
    }

    def load_stub_llm():
        return lambda prompts: [responses[prompt.split()[-1]] for prompt in prompts]

    answers = sorted(
        answer_with_generated_sql(questions(spark, responses), load_stub_llm).collect()
    )
    assert [(answer.status, answer.row_count) for answer in answers] == [
        ("answered", 100),
        ("refused", None),
        ("failed", None),
        ("declined", None),
    ]


def test_comparison_aggregates_each_cohort_over_all_reports(spark, marts):
    cohort_filters = {
        "Compare 1999 with 2024": ("report_year = 1999", "report_year = 2024"),
        "From Germany versus Japan": (
            "reporter_country = 'DE'",
            "reporter_country = 'JP'",
        ),
        "What is the difference between men and women in Q2?": (
            "patient_sex = 'M' AND report_quarter = 2",
            "patient_sex = 'F' AND report_quarter = 2",
        ),
        "Compare children with lawyers": (
            ("patient_age_years < 18", "reporter_occupation = 'lawyer'")
        ),
    }
    unsupported = [
        "Compare smokers with women",
        "Compare the women",
        "Men vs women vs children",
        None,
    ]
    events = marts["fct_adverse_events"]
    rows = sorted(
        compare_reports(
            questions(spark, [*cohort_filters, *unsupported]), events
        ).collect()
    )
    for row, condition in zip(rows[:8], sum(cohort_filters.values(), ()), strict=True):
        assert_summary_matches_reports(row, events.filter(condition))
    assert "no such reports" in rows[0].answer
    assert [(r.report_count, "cannot be answered" in r.answer) for r in rows[8:]] == [
        (None, True)
    ] * 8


def test_sample_question_answers_match_their_sql_results(spark, sample_dir):
    rows = queries.answer_questions_with_sql(spark, sample_dir).collect()
    answered = [row for row in rows if row.status == "answered"]
    assert len(answered) > 0.75 * len(rows)
    assert [parse_answer_rows(row) for row in answered] == [
        run(spark, row.sql) for row in answered
    ]
