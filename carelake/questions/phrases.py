"""Phrase patterns for tokenizing questions, and the *term* struct that each match parses to."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sign,
    split,
    struct,
    transform,
)

# Term roles.
FILLER, CONDITION, MEASURE, GROUPING, ORDER, LIMIT, UNREAD = range(7)
NEGATION_PATTERN = (
    r"(?:not|(?:is|are|was|were|do|does|did)n't|except|excluding|other than) "
    r"(?:(?:made|paid|sent|filed|submitted|reported|come|occur|live|about|at) )?|non-"
)
NUMBER_PATTERN = r"(?:\d{1,3}(?:,\d{3}){1,5}|\d{1,16})(?:\.\d{1,6})?(?![.,]?\d)"
OPERATOR_PATTERNS = {
    ">": "over|above|more than|greater than|older than",
    "<": "under|below|less than|younger than",
    ">=": "at least",
    "<=": "at most",
}


@dataclass(frozen=True)
class Phrase:
    """A regex pattern and the term it parses to. ``values`` can be a function of the matched text.

    ``before`` and ``after`` are lookaround assertions and are not part of the match.
    """

    pattern: str
    role: int = FILLER
    field: str = ""
    operator: str = ""
    values: tuple[str, ...] | Callable[[Column], Column] = ()
    before: str = ""
    after: str = ""

    @property
    def negatable_pattern(self) -> str:
        return (
            f"(?:{NEGATION_PATTERN})?" * (self.role == CONDITION)
            + f"(?:{self.pattern})"
        )

    def term(self, text: Column) -> Column:
        """Build the term struct for text that matches this phrase."""
        is_negated, base_text = lit(False), text
        if self.role == CONDITION:
            base_text = regexp_extract(
                text, f"(?i)^(?:{NEGATION_PATTERN})??({self.pattern})$", 1
            )
            is_negated = (base_text != text) != base_text.rlike(r"(?i)\boutside\b")
        values = (
            self.values(base_text) if callable(self.values) else lit(list(self.values))
        )
        return struct(
            lit(self.role).alias("role"),
            text.alias("text"),
            lit(self.field).alias("field"),
            lit(self.operator).alias("operator"),
            values.cast("array<string>").alias("values"),
            is_negated.alias("is_negated"),
        )


def value_list_phrase(
    field: str, synonyms: Mapping[str, str], prefix: str = "", **lookarounds: str
) -> Phrase:
    """Build an IN phrase such as "from Germany or France". Two-letter codes map to themselves."""
    lookup = {
        word.lower(): value
        for value, names in synonyms.items()
        for word in names.split("|")
    }
    codes = [value for value in synonyms if len(value) == 2]
    alternatives = [
        *sorted(lookup, key=len, reverse=True),
        *(f"(?-i:{code})" for code in codes),
    ]
    lookup |= {code.lower(): code for code in codes}
    map_entries = ", ".join(f"'{word}', '{value}'" for word, value in lookup.items())
    return _in_list_phrase(
        field,
        "|".join(alternatives),
        prefix,
        lambda w: expr(f"map({map_entries})")[w],
        lookarounds,
    )


def number_list_phrase(field: str, number_pattern: str, prefix: str = "") -> Phrase:
    """Build an IN phrase for a list of numbers, such as "in 2023 or 2024"."""
    return _in_list_phrase(field, number_pattern, prefix, lambda word: word, {})


def comparison_phrase(
    field: str, operator: str, pattern: str, **lookarounds: str
) -> Phrase:
    """Build a phrase that compares a field with the numbers in the matched text."""
    return Phrase(pattern, CONDITION, field, operator, numbers_in, **lookarounds)


def numbers_in(text: Column) -> Column:
    """Extract the numbers in ``text``, sorted ascending and without thousands separators."""
    matches = regexp_extract_all(text, lit(NUMBER_PATTERN), 0)
    numbers = transform(matches, lambda number: replace(number, lit(",")))
    return array_sort(numbers, lambda a, b: sign(a.cast("double") - b).cast("int"))


def range_phrases(
    field: str, bound: str, prefix: str = "", tail: str = "", **lookarounds: str
) -> list[Phrase]:
    """Build range phrases such as "over 80" and "between 40 and 60". BETWEEN is inclusive."""
    patterns = {
        operator: f"(?:{words}) {bound}"
        for operator, words in OPERATOR_PATTERNS.items()
    }
    patterns["BETWEEN"] = f"between {bound} and {bound}"
    return [
        comparison_phrase(field, op, prefix + pattern + tail, **lookarounds)
        for op, pattern in patterns.items()
    ]


def group_by_phrase(noun: str, *fields: str) -> Phrase:
    """Build a phrase that groups by ``fields``, such as "by state" or "which state"."""
    return Phrase(
        f"(?:by|per|each|every|which|what) (?:{noun})", GROUPING, values=fields
    )


def _in_list_phrase(
    field: str,
    item_pattern: str,
    prefix: str,
    to_value: Callable[[Column], Column],
    lookarounds: dict[str, str],
) -> Phrase:
    article = "(?:the |an? )?"
    separator = f"(?:,? or |,? and |, )(?:{prefix})?{article}"

    def parse_values(text: Column) -> Column:
        list_text = regexp_replace(lower(text), f"^(?:{prefix}){article}", "")
        return transform(split(list_text, separator), to_value)

    pattern = f"(?:{prefix}){article}(?:{item_pattern})(?:{separator}(?:{item_pattern})){{0,60}}"
    return Phrase(pattern, CONDITION, field, "IN", parse_values, **lookarounds)
