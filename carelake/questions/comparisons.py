"""Answer questions that compare two groups of adverse-event reports, with metrics and examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from carelake.functions.numeric import decimal_mean
from carelake.functions.text import format_template
from carelake.operators.ranking import top_k_per_key
from carelake.questions import words
from carelake.questions.conditions import build_where_clause, join_matching_rows
from carelake.questions.reading import with_parsed_request
from carelake.questions.subjects import REPORTS
from carelake.session import materialize

EXAMPLES_PER_SIDE = 5
COMPARISON_PATTERN = r"(?i)\b(?:how do(?:es)?|compared?|comparison|differ|differences? between|versus|vs)\b"
# Separators between the two sides of a comparison, least ambiguous first.
SEPARATOR_PATTERNS = (
    r"(?:versus|vs\.?|against|compared? (?:with|to)|differ from)",
    "with",
    "to",
    r"(?<!between \d{1,4} )and",
)
COUNTRY_PATTERN = f"(?:the )?(?:{'|'.join(words.COUNTRIES.values())}|(?-i:[A-Z]{{2}}))"


def compare_reports(
    questions: DataFrame, events: DataFrame, max_examples: int = EXAMPLES_PER_SIDE
) -> DataFrame:
    """Return two rows per ``question_id``, one for each ``side`` in order of mention.

    ``report_count`` and ``mean_age_years`` are computed over all reports matching the side, and
    ``cited_ids`` lists the first ``max_examples`` of them. ``answer`` summarizes both sides. If a
    question cannot be parsed, the answer says so, the metrics are null and nothing is cited.
    """
    sides = materialize(_parse_sides(questions))
    keys = ["question_id", "side"]
    matches = join_matching_rows(
        sides.filter(isnull("problem")).select(*keys, "request"), events
    )
    matches = materialize(matches.select(*keys, "report_id", "patient_age_years"))
    metrics = matches.groupBy(*keys).agg(
        count("*").alias("count"),
        decimal_mean("patient_age_years", 6).alias("mean_age_years"),
    )
    citations = top_k_per_key(matches, keys, ["report_id"], max_examples).groupBy(*keys)
    citations = citations.agg(sort_array(collect_list("report_id")).alias("ids"))
    side_result = struct(
        "side",
        when(isnull("problem"), zeroifnull("count")).alias("report_count"),
        "mean_age_years",
        concat_ws(", ", "ids").alias("cited_ids"),
        _format_side_summary().alias("sentences"),
    )
    per_question = (
        sides.join(metrics, keys, "left")
        .join(citations, keys, "left")
        .groupBy("question_id", "problem")
        .agg(sort_array(collect_list(side_result)).alias("sides"))
    )
    decline_message = format_template(
        "The question cannot be answered from the reports. {}", col("problem")
    )
    answer = coalesce(decline_message, array_join("sides.sentences", " "))
    return per_question.select(
        "question_id", inline("sides"), answer.alias("answer")
    ).drop("sentences")


def _parse_sides(questions: DataFrame) -> DataFrame:
    """Parse each question into one ``request`` per side, with any parse error in ``problem``."""
    text = regexp_replace("question", r"\s+", " ")
    splits = [split(text, f"(?i) {separator} ") for separator in SEPARATOR_PATTERNS]
    halves = coalesce(
        *[when(text.rlike(COMPARISON_PATTERN) & (size(s) == 2), s) for s in splits]
    )
    first, second = (
        regexp_replace(col("halves")[i], COMPARISON_PATTERN, "") for i in (0, 1)
    )
    # Copy the preposition to the second country in phrases like "from Germany versus France".
    preposition = regexp_extract(
        trim(first), rf"(?i)\b(from |in ){COUNTRY_PATTERN}$", 1
    )
    second = when(
        second.rlike(rf"(?i)^{COUNTRY_PATTERN}\b"), concat(preposition, second)
    ).otherwise(second)
    parts = questions.withColumn("halves", halves).drop("question")
    parts = parts.select(
        "*", posexplode(array(first, second)).alias("side", "question")
    )

    request_pairs = (
        with_parsed_request(parts, [REPORTS])
        .groupBy("question_id", isnull("halves").alias("is_whole"))
        .agg(
            *[
                F.max(when(col("side") == i, col("request"))).alias("ab"[i])
                for i in (0, 1)
            ]
        )
    )
    has_groups = size(concat("a.groups", "b.groups")) > 0
    parse_error = coalesce(
        when(col("is_whole") | has_groups, "It does not name two groups to compare."),
        "a.problem",
        "b.problem",
    )
    sides = [
        struct(
            lit(side).alias("side"),
            struct(conditions.alias("conditions")).alias("request"),
        )
        for side, conditions in enumerate(_propagate_shared_conditions(), start=1)
    ]
    return request_pairs.select(
        "question_id", parse_error.alias("problem"), inline(array(*sides))
    )


def _propagate_shared_conditions() -> tuple[Column, Column]:
    """Apply leading and trailing conditions to both sides, as in "men versus women in 2024"."""
    a = col("a.conditions")
    b = col("b.conditions")

    def find_shared_field_indices(conditions: Column, other: Column) -> Column:
        return transform(
            conditions, lambda c, i: when(array_contains(other["field"], c["field"]), i)
        )

    leading = F.filter(a, lambda _, i: i < array_min(find_shared_field_indices(a, b)))
    trailing = F.filter(b, lambda _, i: i > array_max(find_shared_field_indices(b, a)))
    return concat(a, trailing), concat(leading, b)


def _format_side_summary() -> Column:
    conditions = col("request.conditions")
    label = format_template(
        '"{}" ({})',
        trim(array_join(conditions["text"], " ")),
        build_where_clause(conditions),
    )
    count_text = coalesce(
        col("count").cast("string"), lit("0: there are no such reports")
    )
    return concat_ws(
        " ",
        format_template(
            "For {}, the number of reports is {}.",
            coalesce(label, lit("all")),
            count_text,
        ),
        format_template(
            "The mean of their known ages is {} years.", F.round("mean_age_years", 1)
        ),
        format_template("See Report {}.", array_join("ids", ", Report ")),
    )
