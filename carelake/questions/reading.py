"""Parse each question into a ``request`` struct, or report why it cannot be parsed.

A question is tokenized using its subject's phrases. Every word must belong to a phrase: an unparsed
word could change the meaning, so the question is declined rather than answered with that word
ignored.

A request holds the ``view``, the ``conditions`` (combined with AND), an aggregate ``function``
(null to list rows) over the ``measured`` field, the ``groups``, their sort ``direction`` and a
``limit``. Its ``problem`` is null if the whole question parsed successfully.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from carelake.functions.text import format_template
from carelake.questions.phrases import (
    CONDITION,
    GROUPING,
    LIMIT,
    MEASURE,
    ORDER,
    UNREAD,
    Phrase,
)
from carelake.questions.subjects import REPORTS, SUBJECTS, Subject
from carelake.session import materialize

# Optional columns of the questions table that filter the reports a question applies to.
QUESTION_FILTERS = ("report_year", "report_quarter", "reporter_country")
WORD_CHAR_PATTERN = r'[^ ,.?!;:"—]'
MAX_UNPARSED_WORDS_SHOWN = 10
WHO_QUESTION_PATTERN = r"(?i)^\s*who\b"
YES_NO_QUESTION_PATTERN = r"(?i)^\s*(?:is|are|was|were|do|does|did)\b"
# Rewrite text in which two phrases share a noun so that each phrase matches separately.
REWRITE_RULES = {
    r"(?i)\b(top \d+) (?=(?:states|manufacturers|natures|recipients|countries|quarters)\b)": (
        "$1 by "
    ),
    r"(?i)\b(each|which|per|by) European (countr(?:y|ies))\b": "$1 $2 from Europe",
}


def with_parsed_request(
    questions: DataFrame, subjects: Sequence[Subject] = SUBJECTS
) -> DataFrame:
    """Add a ``request`` column by parsing each ``question`` against one of the ``subjects``."""
    text = trim(regexp_replace(coalesce("question", lit("")), r"\s+", " "))
    for pattern, replacement in REWRITE_RULES.items():
        text = regexp_replace(text, pattern, replacement)
    view_cases = [
        when(text.rlike(rf"(?i)\b(?:{subject.cue})\b"), subject.view)
        for subject in subjects
    ]
    view = col("request.view")
    terms = coalesce(
        *[
            when(view == subject.view, _extract_terms(text, subject))
            for subject in subjects
        ]
    )
    filters = [
        _conditions_from_filter(name)
        for name in QUESTION_FILTERS
        if name in questions.columns
    ]
    tokenized = questions.withColumn(
        "request", struct(coalesce(*view_cases, lit(REPORTS.view)).alias("view"))
    ).withColumn("request", struct(view, concat(terms, *filters).alias("terms")))
    # Materialize to keep the large regexes out of downstream query plans.
    materialized = materialize(tokenized)
    return materialize(
        materialized.withColumn("request", _build_request(view, col("request.terms")))
    )


def _extract_terms(text: Column, subject: Subject) -> Column:
    alternatives = "|".join(
        f"{p.before}{p.negatable_pattern}{p.after}" for p in subject.phrases
    )
    pattern = f"(?i)(?:{alternatives})(?!{WORD_CHAR_PATTERN})|{WORD_CHAR_PATTERN}+"

    def parse_token(token: Column) -> Column:
        phrase_cases = [
            when(token.rlike(f"(?i)^{phrase.negatable_pattern}$"), phrase.term(token))
            for phrase in subject.phrases
        ]
        return coalesce(*phrase_cases, Phrase("", UNREAD).term(token))

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_token)


def _conditions_from_filter(name: str) -> Column:
    """Return an array with the filter column's condition, or an empty array if it is null."""
    term = Phrase("", field=name, operator="IN", values=lambda _: array(name)).term(
        lit("")
    )
    condition = term.withField("role", lit(CONDITION))
    return array_compact(array(when(isnotnull(name), condition)))


def _build_request(view: Column, terms: Column) -> Column:
    def filter_by_role(role: int) -> Column:
        return F.filter(terms, lambda term: term["role"] == role)

    conditions = filter_by_role(CONDITION)
    unparsed = filter_by_role(UNREAD)["text"]
    single_use_terms = [
        filter_by_role(role) for role in (MEASURE, GROUPING, ORDER, LIMIT)
    ]
    measure, grouping, order, limit = (
        get(role_terms, 0) for role_terms in single_use_terms
    )
    function = coalesce(measure["operator"], when(grouping.isNotNull(), "count"))
    in_conditions = F.filter(
        conditions, lambda c: (c["operator"] == "IN") & (c["text"] != "")
    )
    inclusion_fields = F.filter(
        in_conditions, lambda condition: ~condition["is_negated"]
    )["field"]
    has_no_text_conditions = forall(
        conditions, lambda condition: condition["text"] == ""
    )
    is_yes_or_no = col("question").rlike(YES_NO_QUESTION_PATTERN)
    unparsed_preview = array_join(F.slice(unparsed, 1, MAX_UNPARSED_WORDS_SHOWN), ", ")
    problem_checks = {
        "It asks for several things at once.": greatest(*map(size, single_use_terms))
        > 1,
        "It ranks without naming groups.": coalesce(order, limit).isNotNull()
        & grouping.isNull(),
        "It names values of one field in separate places.": (
            size(inclusion_fields) > size(array_distinct(inclusion_fields))
        ),
        "It asks who; ask which recipient or manufacturer.": col("question").rlike(
            WHO_QUESTION_PATTERN
        ),
        "Its ranges exclude each other; ask for one at a time.": _are_disjoint(
            conditions
        ),
        "It is unclear how far a negation reaches.": _has_ambiguous_negation(terms),
        "It is unclear whether a bound is on the rows or on their figure.": (
            array_contains(conditions["field"], measure["field"])
            & (grouping.isNotNull() | is_yes_or_no)
        ),
        "Its filters apply only to reports.": (
            (view != REPORTS.view) & array_contains(conditions["text"], "")
        ),
        "It names no figure and no reports to look for.": (
            function.isNull() & ((view != REPORTS.view) | has_no_text_conditions)
        ),
    }
    problem = coalesce(
        when(
            size(unparsed) > 0,
            format_template("These words were not understood: {}.", unparsed_preview),
        ),
        *[
            when(has_problem, message)
            for message, has_problem in problem_checks.items()
        ],
    )
    direction = coalesce(order["operator"], when(function == "min", "ASC"), lit("DESC"))
    return struct(
        view.alias("view"),
        conditions.alias("conditions"),
        function.alias("function"),
        coalesce(measure["field"], lit("*")).alias("measured"),
        coalesce(grouping["values"], array()).alias("groups"),
        direction.alias("direction"),
        get(limit["values"], 0).cast("int").alias("limit"),
        problem.alias("problem"),
    )


def _are_disjoint(conditions: Column) -> Column:
    """Detect disjoint ranges on a field, as in "children and seniors", where "and" means OR."""

    def get_bounds(operator: str) -> Column:
        return F.filter(
            conditions, lambda c: c["operator"].startswith(operator) & ~c["is_negated"]
        )

    def bounds_conflict(lower: Column, upper: Column) -> Column:
        low, high = (bound["values"][0].cast("double") for bound in (lower, upper))
        return (lower["field"] == upper["field"]) & (low >= high)

    return exists(
        get_bounds(">"),
        lambda lower: exists(
            get_bounds("<"), lambda upper: bounds_conflict(lower, upper)
        ),
    )


def _has_ambiguous_negation(terms: Column) -> Column:
    """Detect a negated condition directly followed by another, as in "not women over 80".

    A following year or quarter condition is treated as outside the scope of the negation.
    """

    def is_ambiguous(term: Column, index: Column) -> Column:
        next_term = get(terms, index + 1)
        is_period = next_term["field"].rlike("_(?:year|quarter)$")
        is_condition = (next_term["role"] == CONDITION) & (next_term["text"] != "")
        return term["is_negated"] & is_condition & ~is_period

    return size(F.filter(terms, is_ambiguous)) > 0
