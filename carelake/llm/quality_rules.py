"""Filter out low-quality text with a short-circuiting rule cascade, using only Spark SQL functions.

Each rule's cost and rejection rate are measured on a sample. Rules then run in descending order of
rejections per second, and evaluation stops at the first failure. The order affects the cost and
which failed rule is reported, but never whether a text is kept.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from carelake.llm.expressions import (
    indexes,
    let,
    matches,
    null_to_empty,
    shingle_hashes,
    shingles,
)
from carelake.llm.rows import with_struct_fields

WORD_PATTERN = r"\S+"
NON_BLANK_LINE_PATTERN = r"\S[^\n]*"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``fails`` takes non-null text and returns true to reject it."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost, measured on a sample."""

    rule: Rule
    rejected_share: float
    seconds_per_text: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected_share / self.seconds_per_text


def make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def make_char_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: length(array_join(matches(text, pattern), ""))


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a five-word shingle that occurs more than once.

    A hash check rules out most texts. Shingle strings are built and sorted only for the rest.
    """

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(windows, index - 1)
            next_window = get(windows, index + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def add_coverage(acc: Column, index: Column) -> Column:
            return acc + least(
                get(starts, index + 1) - starts[index], lit(WINDOW_WORDS)
            )

        return aggregate(indexes(size(starts)), lit(0), add_coverage)

    windows = transform(
        shingles(words, WINDOW_WORDS),
        lambda text, start: struct(text.alias("text"), start.alias("start")),
    )
    n_distinct = size(array_distinct(shingle_hashes(words, WINDOW_WORDS)))
    exact_count = let(
        let(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return when(n_distinct <= size(words) - WINDOW_WORDS, exact_count).otherwise(0)


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words.cast("bigint") > MAX_REPEAT_PERCENT * n_words.cast(
        "bigint"
    )


def ratio_rule(
    name: str,
    numerator: Callable[[Column], Column],
    max_ratio: float,
    denominator: Callable[[Column], Column],
) -> Rule:
    """Build a rule that fails if ``numerator >= 3`` and ``numerator > max_ratio * denominator``."""
    return Rule(
        name,
        lambda text: let(
            numerator(text), lambda n: (n >= 3) & (n > max_ratio * denominator(text))
        ),
    )


def word_list_rule(name: str, words: Iterable[str], at_least: int = 1) -> Rule:
    """Build a rule that fails on ``at_least`` or more case-insensitive matches of ``words``."""
    pattern = rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
    return Rule(name, lambda text: make_match_counter(pattern)(text) >= at_least)


def _is_too_short(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")


def _is_repetitive_text(text: Column) -> Column:
    return let(
        matches(text, WORD_PATTERN),
        lambda words: is_repetitive(count_repeated_words(words), size(words)),
    )


_WORDS = make_match_counter(WORD_PATTERN)
_LINES = make_match_counter(NON_BLANK_LINE_PATTERN)
BASE_RULES = (Rule("too_short", _is_too_short), Rule("repetitive", _is_repetitive_text))
STYLE_RULES = (
    ratio_rule("symbols", make_match_counter(SYMBOL_PATTERN), 0.2, _WORDS),
    ratio_rule(
        "capitals", make_char_counter(r"\p{Lu}{2,}"), 0.6, make_char_counter(r"\p{L}+")
    ),
    ratio_rule("digits", make_char_counter(r"[0-9]+"), 0.5, length),
    ratio_rule("stutter", make_match_counter(r"\s(\S++)(?=\s++\1(?!\S))"), 0.3, _WORDS),
    ratio_rule("duplicate_lines", duplicate_lines, 0.5, _LINES),
    ratio_rule("bullet_lines", make_match_counter(r"\n[ \t]*+[•‣▪◦*-] "), 0.9, _LINES),
    ratio_rule(
        "cut_off_lines",
        make_match_counter(r"[.…](?<=\.\.\.|…)[ \t\r]*+(?:\n|\z)"),
        0.3,
        _LINES,
    ),
    ratio_rule(
        "encoded_data", make_char_counter(r"(?<![!-~])[!-~]{100,}"), 0.5, length
    ),
    ratio_rule(
        "broken_encoding", make_match_counter(r"[\x00-\x08\x0E-\x1F�]"), 0.02, length
    ),
    Rule("placeholder", lambda text: text.contains("orem ipsum dolor")),
)
DEFAULT_RULES = BASE_RULES + STYLE_RULES


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for null text."""
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": make_match_counter(SYMBOL_PATTERN)(text),
            "n_dup_lines": duplicate_lines(text),
            "n_repeat_words": count_repeated_words(words),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    return with_struct_fields(docs, let(matches(text, WORD_PATTERN), compute_metrics))


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile rules on about ``sample_rows`` random texts; sort by rejections per second.

    Executors read the clock between rules, so a single job times them all and excludes scheduling
    overhead. Each rejection count is smoothed by 0.5, so rules that reject nothing rank by cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = docs.select(null_to_empty("text").alias("text")).sample(
        fraction=fraction, seed=0
    )
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rule(rule_index: int, text: Column) -> Column:
        fails = rules[rule_index].fails(text).alias("fails")
        return struct(
            lit(rule_index).alias("rule"),
            nano_time.alias("start"),
            fails,
            nano_time.alias("end"),
        )

    timings = let(
        col("text"),
        lambda text: array(*[time_rule(i, text) for i in range(len(rules))]),
    )
    grouped_by_rule = sample_df.select(inline(timings)).groupBy("rule")
    rejection_rate = (count_if("fails") + 0.5) / (count("*") + 1)
    avg_seconds = (avg(col("end") - col("start")) + 1) / 1e9
    stats_by_rule = {
        rule_index: stats
        for rule_index, *stats in grouped_by_rule.agg(
            rejection_rate, avg_seconds
        ).collect()
    }
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.5, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def first_failed_rule(rules: Iterable[Rule]) -> Column:
    """Return the name of the first rule ``text`` fails, or null. Later rules are not evaluated."""
    failures = [when(rule.fails(null_to_empty("text")), rule.name) for rule in rules]
    return coalesce(*failures, lit(None).cast("string"))


def build_rule_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> Column:
    """Build a ``first_failed_rule`` expression with rules ordered to minimize cost on ``docs``."""
    if len(rules) > 1:
        rules = [estimate.rule for estimate in estimate_rules(docs, rules, sample_rows)]
    return first_failed_rule(rules)


def with_verdict(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``rejected_by``: the name of a rule the text fails, or null if it passes all rules.

    Each row is evaluated independently on its full text. Null and empty texts count as too short.
    """
    return docs.withColumn("rejected_by", build_rule_cascade(docs, rules, sample_rows))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``with_verdict`` does not reject, with the schema unchanged."""
    return docs.filter(build_rule_cascade(docs, rules, sample_rows).isNull())
