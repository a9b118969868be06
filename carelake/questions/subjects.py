"""Question grammar for each reporting view. If several phrases match, the first takes precedence."""

from collections.abc import Mapping
from dataclasses import dataclass

from carelake.functions.codes import EUROPEAN_COUNTRIES
from carelake.questions import words
from carelake.questions.phrases import (
    CONDITION,
    GROUPING,
    LIMIT,
    MEASURE,
    NUMBER_PATTERN,
    ORDER,
    UNREAD,
    Phrase,
    comparison_phrase,
    group_by_phrase,
    numbers_in,
    value_list_phrase,
    number_list_phrase,
    range_phrases,
)


@dataclass(frozen=True)
class Subject:
    """A reporting view, the keyword pattern that routes questions to it, and its phrases."""

    view: str
    cue: str
    phrases: tuple[Phrase, ...]


YEAR_PATTERN = r"(?:19|20)\d\d"
MEAN_PATTERN = "(?:average|mean)"
DOLLARS_PATTERN = rf"(?:\${NUMBER_PATTERN}|{NUMBER_PATTERN} (?:dollars|usd))"
LOCATION_PREFIX = "(?:in|from|outside of|outside) "
AGE_SUFFIX = " years?(?: old| of age)?"
REPORTER_PATTERN = "|".join(words.REPORTERS.values())
# A bare number is parsed as an age only after a word for people, and if no other unit follows it.
PERSON_LOOKBEHIND = r"(?<=(?:patients?|people|anyone|those|m[ae]n|males?|adults|children|are|were|and) )"
CLAUSE_END_LOOKAHEAD = (
    r"(?= ?[,.?!;]| ?$| (?:and|in|from|by|who|are|were|is|have|live|during|per)\b)"
)
COMMON_PHRASES = (
    # Exclude questions like "how many physicians", which are not a row count of any view.
    Phrase(
        "how many(?: total)?|(?:total )?number of|count (?:of|the|all)",
        MEASURE,
        "*",
        "count",
        after=rf"(?! (?:{REPORTER_PATTERN})\b(?! reports))",
    ),
    Phrase("most|highest|largest", ORDER, operator="DESC"),
    Phrase("least|fewest|lowest|smallest", ORDER, operator="ASC"),
    Phrase(r"top [1-9]\d{0,5}", LIMIT, values=numbers_in),
    Phrase(
        "in total|look like|tell me|a|about|all|altogether|among|an|and|any|are|at|be|been|by|can"
        "|data|did|do|does|find|for|give|had|has|have|in|is|list|me|of|on|ones|overall|please|say"
        "|show|that|the|there|these|they|those|was|we|were|what's|what|which|who|with|you"
    ),
)


def _period_phrases(year_col: str, quarter_col: str) -> list[Phrase]:
    prefix = "(?:(?:in|during|from) )?"
    return [
        comparison_phrase(
            year_col,
            "BETWEEN",
            f"between {YEAR_PATTERN} and {YEAR_PATTERN}|from {YEAR_PATTERN} to {YEAR_PATTERN}",
        ),
        comparison_phrase(year_col, "<", f"before {YEAR_PATTERN}"),
        comparison_phrase(year_col, ">", f"after {YEAR_PATTERN}"),
        comparison_phrase(year_col, ">=", f"since {YEAR_PATTERN}"),
        number_list_phrase(year_col, YEAR_PATTERN, prefix),
        value_list_phrase(quarter_col, words.QUARTERS, prefix),
        group_by_phrase("quarters?", year_col, quarter_col),
        group_by_phrase("years?", year_col),
    ]


def _age_phrases(age_col: str) -> list[Phrase]:
    whole_years = f"int({age_col})"
    range_pattern = r"\d{1,3} to \d{1,3}"
    return [
        *range_phrases(age_col, NUMBER_PATTERN, "(?:aged )?", AGE_SUFFIX),
        *range_phrases(age_col, NUMBER_PATTERN, "aged ", after=CLAUSE_END_LOOKAHEAD),
        *range_phrases(
            age_col,
            f"(?:the age of |age )?{NUMBER_PATTERN}",
            before=PERSON_LOOKBEHIND,
            after=CLAUSE_END_LOOKAHEAD,
        ),
        comparison_phrase(
            age_col,
            ">=",
            f"(?:aged )?{NUMBER_PATTERN}(?:{AGE_SUFFIX})? (?:or|and) (?:older|over)",
        ),
        comparison_phrase(
            whole_years,
            "BETWEEN",
            f"aged {range_pattern}(?:{AGE_SUFFIX})?|{range_pattern}{AGE_SUFFIX}",
        ),
        comparison_phrase(
            whole_years,
            "=",
            rf"aged \d{{1,3}}(?:{AGE_SUFFIX})?|\d{{1,3}}[- ]years?[- ]olds?",
        ),
        Phrase("infants?|babies", CONDITION, age_col, "<", ("1",)),
        Phrase("children|child|minors", CONDITION, age_col, "<", ("18",)),
        Phrase("adults?", CONDITION, age_col, ">=", ("18",)),
        Phrase("elderly|seniors?", CONDITION, age_col, ">=", ("65",)),
        Phrase("unknown age", CONDITION, age_col, "IS NULL"),
        Phrase(f"{MEAN_PATTERN} (?:patient )?age", MEASURE, age_col, "avg"),
    ]


def _contrast_phrase(field: str, synonyms: Mapping[str, str]) -> Phrase:
    """Build a phrase that parses a comparison like "men versus women" as a group-by on ``field``."""
    operand = f"(?:{'|'.join(synonyms.values())})(?: reports| patients)?"
    pattern = f"(?:from )?{operand} (?:versus|vs\\.?|outnumber) {operand}|more {operand} (?:or|than) {operand}"
    return Phrase(pattern, GROUPING, values=(field,))


AMOUNT_COLUMN = "payment_amount_usd"
AMOUNT_SUFFIX = "(?:(?: of)?(?: all)?(?: payment)? amounts?)?"
PAYMENTS = Subject(
    "rpt_provider_payments",
    "payments?|paid|spent",
    (
        *range_phrases(AMOUNT_COLUMN, DOLLARS_PATTERN),
        *_period_phrases("payment_year", "payment_quarter"),
        value_list_phrase(
            "recipient_state",
            words.STATES,
            "(?:(?:to recipients )?in|to|outside of|outside) ",
        ),
        Phrase("foreign|abroad", CONDITION, "is_foreign_recipient", "IN", ("true",)),
        Phrase(f"{MEAN_PATTERN}{AMOUNT_SUFFIX}", MEASURE, AMOUNT_COLUMN, "avg"),
        Phrase(
            f"(?:total(?! number)|sum){AMOUNT_SUFFIX}|how much(?: money)?",
            MEASURE,
            AMOUNT_COLUMN,
            "sum",
        ),
        Phrase(
            "(?:paid|spent|received) (?:the )?most(?! payments)",
            MEASURE,
            AMOUNT_COLUMN,
            "sum",
        ),
        Phrase(
            "(?:largest|highest|biggest|maximum) payment(?: amount)?",
            MEASURE,
            AMOUNT_COLUMN,
            "max",
        ),
        Phrase(
            "(?:smallest|lowest|minimum) payment(?: amount)?",
            MEASURE,
            AMOUNT_COLUMN,
            "min",
        ),
        Phrase("(?:paid|spent|received) (?:the )?least", UNREAD),
        Phrase("(?:largest|highest|smallest|lowest) (?:payments|paid)", UNREAD),
        group_by_phrase("(?:recipient )?states?", "recipient_state"),
        group_by_phrase("manufacturers?", "paying_manufacturer"),
        group_by_phrase("natures?", "payment_nature"),
        group_by_phrase("recipients?", "recipient_npi"),
        *COMMON_PHRASES,
        Phrase("payments?|made|paid|received|spent|went"),
    ),
)
PATIENTS = Subject(
    "rpt_patient_risk",
    "patients?|people|risk|tiers?|living|alive|deceased",
    (
        _contrast_phrase("gender", words.SEXES),
        *_age_phrases("age_at_study_end"),
        *range_phrases(
            "income_usd", DOLLARS_PATTERN, "(?:incomes? (?:of )?|earn |earning )"
        ),
        *range_phrases("comorbidity_score", NUMBER_PATTERN, tail=" active conditions?"),
        value_list_phrase("state", words.STATES, f"(?:living )?{LOCATION_PREFIX}"),
        value_list_phrase("gender", words.SEXES),
        value_list_phrase("risk_tier", words.RISK_TIERS, "(?:in )?"),
        value_list_phrase("is_deceased", words.VITAL_STATUSES),
        Phrase(f"{MEAN_PATTERN} income", MEASURE, "income_usd", "avg"),
        Phrase(
            f"{MEAN_PATTERN} (?:healthcare )?expenses",
            MEASURE,
            "healthcare_expenses_usd",
            "avg",
        ),
        group_by_phrase("(?:risk )?tiers?", "risk_tier"),
        group_by_phrase("states?", "state"),
        group_by_phrase("gender|sex", "gender"),
        *COMMON_PHRASES,
        Phrase("patients?|people|live"),
    ),
)
REPORTS = Subject(
    "rpt_adverse_events",
    f"report(?:s|ed|ers?)?|events?|cases?|filings?|filed|submitted|{REPORTER_PATTERN}",
    (
        _contrast_phrase("patient_sex", words.SEXES),
        _contrast_phrase("is_initial_report", words.REPORT_TYPES),
        _contrast_phrase("reporter_occupation", words.REPORTERS),
        *_period_phrases("report_year", "report_quarter"),
        *_age_phrases("patient_age_years"),
        # Reports record the patient's sex, not the reporter's, so leave these phrases unparsed.
        Phrase(f"(?:male|female) (?:{REPORTER_PATTERN})", UNREAD),
        Phrase(
            f"(?:by|from) (?:an? )?(?:{'|'.join(words.SEXES.values())})(?! patient)",
            UNREAD,
        ),
        value_list_phrase("patient_sex", words.SEXES),
        value_list_phrase("reporter_occupation", words.REPORTERS, "(?:(?:by|from) )?"),
        value_list_phrase("is_initial_report", words.REPORT_TYPES),
        value_list_phrase(
            "occurrence_country",
            words.COUNTRIES,
            "in |(?:occurred|happened) outside (?:of )?",
        ),
        value_list_phrase(
            "reporter_country", words.COUNTRIES, "(?:from )?outside (?:of )?|from "
        ),
        Phrase(
            "(?:from |(?:from )?outside )Europe|(?:from )?European(?: countries)?",
            CONDITION,
            "reporter_country",
            "IN",
            EUROPEAN_COUNTRIES,
        ),
        group_by_phrase("country|countries", "reporter_country"),
        group_by_phrase(
            "(?:reporter )?occupations?|reporter types?", "reporter_occupation"
        ),
        group_by_phrase("sex|gender", "patient_sex"),
        *COMMON_PHRASES,
        Phrase(
            "adverse|events?|reports?|reported|cases?|filings?|filed|submitted|sent|send|made|came"
            "|come|write|wrote|occur|occurred|happened|involved?|involving|concern|concerning"
            "|patients?|people|anyone|anything|patterns|see|them"
        ),
    ),
)
# A question is routed to the first subject whose keywords match, defaulting to REPORTS.
SUBJECTS = (PAYMENTS, REPORTS, PATIENTS)
