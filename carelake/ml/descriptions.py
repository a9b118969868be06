"""Extract model inputs from free-text descriptions. Values not explicitly stated are left null.

Only clauses that state a current fact about the patient are parsed, and only if they match known
patterns with the expected units. A request with a missing input is rejected, which is safer than
scoring an incorrect value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from carelake.ml.features import INPUT_TYPES
from carelake.ml.readmission_model import ReadmissionModel
from carelake.ml.scoring import score_requests

# Match a number, excluding ranges ("70-80"), abbreviations ("35k") and approximations ("over 5").
NUMBER_PATTERN = (
    r"(?=[-$\d])(?<!\b(?:over|under|about|around|than|least|most|to|or) \$?)(?<![\w.$-])(?<!\d,)"
    r"(-?\$?-?(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?+(?:e[+-]?\d++)?+)"
    r"(?![\w+]|[,-]\$?\d| (?:to|or) | (?:thousand|million)\b)"
)
CONNECTOR_PATTERN = r"\s*(?:of|is|are|:|=)?\s*"
CONDITIONS_PATTERN = r"(?:conditions?|diagnos[ei]s)"
# Each line holds one clause. A statement must end at the end of its clause or at a connecting word.
START = r"(?:^|\b(?:and|but|with|has|have|who|an?|her|his|their|the) )"
END = r"(?= ?$| (?:and|but|with|who)\b)"
CURRENCY_SUFFIX_PATTERN = r"(?: dollars| usd)?"
COUNT_PATTERN = rf"(?!-?\$){NUMBER_PATTERN}"
# Supported patterns for each numeric feature.
FEATURE_PATTERNS = {
    "age_at_study_end": (
        rf"{COUNT_PATTERN}[- ](?:years?[- ]old|y/?o)"
        rf"(?:{END}| (?:on|taking|takes|has|is)\b|(?: \w+)? (?:patient|(?:wo)?man|(?:fe)?male)\b)",
        rf"(?:\baged|(?:^|\b(?:and|her|his|patient|patient's) )age){CONNECTOR_PATTERN}{COUNT_PATTERN}(?: years)?{END}",
    ),
    "comorbidity_score": (
        rf"{COUNT_PATTERN} (?:active|ongoing|current) {CONDITIONS_PATTERN}",
        rf"\b(?:active {CONDITIONS_PATTERN} ?[:=] ?|comorbidity score{CONNECTOR_PATTERN}){COUNT_PATTERN}{END}",
    ),
    "total_condition_count": (
        rf"{COUNT_PATTERN} (?:{CONDITIONS_PATTERN} (?:in )?total|total {CONDITIONS_PATTERN})\b",
        rf"{CONDITIONS_PATTERN}\s+(?:out )?of {COUNT_PATTERN} (?:in )?total{END}",
        rf"\btotal {CONDITIONS_PATTERN} ?[:=] ?{COUNT_PATTERN}{END}",
    ),
    "distinct_condition_types": (
        rf"{COUNT_PATTERN} (?:distinct|different) (?:types of )?{CONDITIONS_PATTERN}",
        rf"\bdistinct condition types ?[:=] ?{COUNT_PATTERN}{END}",
    ),
    "income_usd": (
        rf"(?:{START}(?:annual |yearly )?income{CONNECTOR_PATTERN}|\bearn(?:s|ing) ){NUMBER_PATTERN}{CURRENCY_SUFFIX_PATTERN}"
        rf"(?: (?:per|a) year| annually)?{END}",
    ),
    "healthcare_expenses_usd": (
        rf"{START}(?:total |lifetime )?(?:(?:health ?care|medical) (?:expenses|costs)|expenses)"
        rf"{CONNECTOR_PATTERN}{NUMBER_PATTERN}{CURRENCY_SUFFIX_PATTERN}(?: in total| to date| so far)?{END}",
    ),
}
POLYPHARMACY_PATTERN = (
    r"(?:(?:multiple|many|several) (?:medications|drugs)|polypharmacy)"
)
NEGATION_PATTERN = r"(?:\b(?:no longer|not?|without|never|denies|neither|nor)|n't)\b"
NEGATED_POLYPHARMACY_PATTERN = (
    rf"(?im){NEGATION_PATTERN} (?:(?:currently|now|being|on|takes?|taking|have) )*{POLYPHARMACY_PATTERN}{END}"
    rf"|{POLYPHARMACY_PATTERN} ?[:=] ?(?:no|0){END}"
)
AFFIRMED_POLYPHARMACY_PATTERN = (
    r"(?im)(?:^|\b(?:and|but|who|s?he|patient|(?:wo)?man|(?:fe)?male|old) )"
    rf"(?:(?:is|currently|now|also|still) )*(?:on|takes|taking|with|has) {POLYPHARMACY_PATTERN}{END}"
    rf"|^{POLYPHARMACY_PATTERN} ?[:=] ?(?:yes|1){END}"
)

CLAUSE_DELIMITER_PATTERN = r" ?(?:[.,](?!\d)|[;?!()\r\n]) ?"
# After another person is mentioned, the subject is ambiguous until the text returns to the patient.
OTHER_PERSON_PATTERN = (
    r"(?im)^.*\b(?:(?:grand)?(?:mother|father|parent|son|daughter|child|children)|mom|dad|wife"
    r"|husband|spouse|partner|sister|brother|sibling|aunt|uncle|cousin|niece|nephew|relative|family"
    r"|friend|neighbou?r|roommate|caregiver|carer)s?\b(?s:.*?)(?=^(?:the )?patient (?!'s)|\z)"
)
UNCERTAIN_OR_NONCURRENT_PATTERN = (
    r"(?im)^.*\b(?:unknown|unclear|uncertain|unsure|sure|known|whether|if|may|might|could|should"
    r"|maybe|perhaps|possibly|probably|suspected|approximately|roughly|nearly|almost|was|were|had"
    r"|used to|previously|formerly|once|ago|since|until|last year|plans?|stopped|quit)\b.*"
)


def extract_inputs(descriptions: DataFrame) -> DataFrame:
    """Add the seven model inputs parsed from ``description``. Conflicting values yield null."""
    clauses = regexp_replace(
        regexp_replace("description", r"\h+", " "), CLAUSE_DELIMITER_PATTERN, "\n"
    )
    facts = regexp_replace(
        regexp_replace(clauses, OTHER_PERSON_PATTERN, ""),
        UNCERTAIN_OR_NONCURRENT_PATTERN,
        "",
    )
    # Negation scope extends to the end of the clause. Drop clauses with multiple negations.
    unambiguous_facts = regexp_replace(
        facts, rf"(?im)^.*{NEGATION_PATTERN}.*{NEGATION_PATTERN}.*", ""
    )
    affirmed_facts = regexp_replace("_facts", rf"(?i){NEGATION_PATTERN}.*", "?")
    text = col("_affirmed")
    values = {
        name: _extract_number(text, patterns)
        for name, patterns in FEATURE_PATTERNS.items()
    }
    is_negated = col("_facts").rlike(NEGATED_POLYPHARMACY_PATTERN)
    is_affirmed = text.rlike(AFFIRMED_POLYPHARMACY_PATTERN)
    values["polypharmacy_flag"] = when(is_affirmed != is_negated, is_affirmed)
    return (
        descriptions.withColumn("_facts", unambiguous_facts)
        .withColumn("_affirmed", affirmed_facts)
        .withColumns(
            {name: values[name].try_cast(dtype) for name, dtype in INPUT_TYPES.items()}
        )
        .drop("_facts", "_affirmed")
    )


def score_descriptions(model: ReadmissionModel, descriptions: DataFrame) -> DataFrame:
    """Score descriptions with ``score_requests`` and include the extracted values in ``inputs``."""
    requests = extract_inputs(descriptions).withColumn("inputs", struct(*INPUT_TYPES))
    return score_requests(model, requests)


def _extract_number(text: Column, patterns: tuple[str, ...]) -> Column:
    matches = concat(
        *[regexp_extract_all(text, lit(f"(?im){pattern}")) for pattern in patterns]
    )
    numbers = array_distinct(
        transform(matches, lambda number: translate(number, "$,", ""))
    )
    # With zero or multiple values, the joined string is not numeric and try_cast returns null.
    return array_join(numbers, " ")
