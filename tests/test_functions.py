"""Tests for scalar conversions and business rules."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, corr, lit

from carelake.functions import calendar, casts, codes, numeric, risk, text
from carelake.functions.json_text import parse_json_object
from carelake.session import create_local_dataframe
from tests.helpers import evaluate_expression

NON_NUMERIC_STRINGS = [
    "",
    " ",
    "$5",
    "1,200.50",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "1e",
    ".",
    "1\n",
    "\t1",
]
NON_NUMERIC_STRINGS += ["\N{ARABIC-INDIC DIGIT ONE}", None]


def assert_evaluates_to(spark, expression, expected, null_for=()):
    expected = expected | dict.fromkeys(null_for)
    assert evaluate_expression(spark, expression, expected) == expected


def test_blank_to_null_converts_only_empty_strings(spark):
    assert_evaluates_to(
        spark, casts.blank_to_null("x"), {" ": " ", "NA": "NA"}, null_for=["", None]
    )


def test_decimals_round_half_away_from_zero(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 12 ": "12",
        "3.5e2": "350",
        "+.5": "0.5",
    }
    expected |= {"1e-99999999": "0", "9999999999999999.994": "9999999999999999.99"}
    overflow_values = ["9999999999999999.995", "1e99999999", "1e9999999999999"]
    decimals = {value: Decimal(number) for value, number in expected.items()}
    assert_evaluates_to(
        spark,
        casts.safe_decimal("x"),
        decimals,
        null_for=NON_NUMERIC_STRINGS + overflow_values,
    )


def test_safe_int_rounds_and_returns_null_on_overflow(spark):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "2.024e3": 2024,
        "2147483647": 2**31 - 1,
    }
    assert_evaluates_to(
        spark,
        casts.safe_int("x"),
        expected,
        null_for=[*NON_NUMERIC_STRINGS, "2147483647.5"],
    )


def test_safe_double_returns_null_for_non_finite_values(spark):
    expected = {" -71.5 ": -71.5, "1e-3": 0.001}
    assert_evaluates_to(
        spark,
        casts.safe_double("x"),
        expected,
        null_for=[*NON_NUMERIC_STRINGS, "1e999"],
    )


@pytest.mark.parametrize(
    ("conversion", "accepted", "refused"),
    [
        (
            casts.month_day_year_date,
            ["2/9/2024", "02/09/2024"],
            [
                "2/30/2024",
                "13/1/2024",
                "2/9/24",
                "002/9/2024",
                " 2/9/2024",
                "2024-02-09",
            ],
        ),
        (
            casts.compact_date,
            ["20240209"],
            ["202402", "20230229", "202402091", "00000209"],
        ),
        (
            casts.iso_date,
            ["2024-02-09", "2024-02-09T23:00:00Z", "2024-02-09 or so"],
            ["2024", "2024-2-9", "2024-02-30", " 2024-02-09"],
        ),
    ],
)
def test_date_casts_require_valid_date_and_format(spark, conversion, accepted, refused):
    expected = dict.fromkeys(accepted, date(2024, 2, 9))
    assert_evaluates_to(spark, conversion("x"), expected, null_for=[*refused, "", None])


def test_age_is_converted_to_years_by_unit_code(spark):
    years_by_unit = {
        "800": "100",
        "801": "10",
        "802": "0.833333",
        "803": "0.192308",
        "804": "0.027397",
    }
    expected = {unit: Decimal(value) for unit, value in years_by_unit.items()}
    assert_evaluates_to(
        spark, codes.age_in_years("'10'", "x"), expected, null_for=["805", "YR", None]
    )


def test_unknown_codes_decode_to_null(spark):
    assert_evaluates_to(
        spark, codes.decode_sex("x"), {"0": "U", "1": "M", "2": "F"}, ["M", "1 ", "01"]
    )
    assert_evaluates_to(
        spark, codes.decode_occupation("x"), {"4": "lawyer", "6": "other"}, ["7", ""]
    )


def test_risk_tiers_start_at_two_and_five_active_conditions(spark):
    active_count = col("x").cast("int")
    tiers = {"0": "low", "1": "low", "2": "medium", "4": "medium", "5": "high"}
    assert_evaluates_to(spark, risk.risk_tier(active_count), tiers)
    assert_evaluates_to(
        spark, risk.polypharmacy_flag(active_count), {"4": False, "5": True}
    )


def test_age_is_calendar_year_difference_at_death_or_study_date(spark):
    age = risk.age_at(lit(date(2000, 12, 31)), col("x").cast("date"), date(2025, 1, 1))
    assert_evaluates_to(spark, age, {"2001-01-01": 1, "1999-06-01": -1, None: 25})


def test_expense_to_income_ratio_is_null_when_income_is_minus_one_or_null(spark):
    ratio = risk.expense_to_income_ratio(lit(100.0), col("x").cast("double"))
    assert_evaluates_to(spark, ratio, {"0": 100.0, "49": 2.0}, null_for=["-1", None])


def test_quarter_labels_map_to_date_bounds(spark):
    bounds = concat_ws(
        " ", *calendar.quarter_bounds(calendar.normalize_quarter(col("x")))
    )
    expected = {"2024q4": "20241001 20241231", "24Q1": "20240101 20240331"}
    assert_evaluates_to(
        spark, bounds, expected | dict.fromkeys(["2024q5", "024q1", "24q1\n", None], "")
    )


def test_quarter_parse_accepts_only_valid_labels():
    quarter = calendar.Quarter.parse("24Q4")
    assert quarter == calendar.Quarter.parse("2024q4")
    assert (quarter.first_day, quarter.last_day) == (
        date(2024, 10, 1),
        date(2024, 12, 31),
    )
    with pytest.raises(ValueError, match="2024-4"):
        calendar.Quarter.parse("2024-4")


def test_timestamp_literals_are_utc_regardless_of_session_timezone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    aware_ts = dst_gap_ts.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    literals = map(calendar.timestamp_literal, [dst_gap_ts, aware_ts])
    assert spark.range(1).select(*literals).first() == (dst_gap_ts, dst_gap_ts)


def test_add_to_cents_rounds_once_half_away_from_zero(spark):
    cases = [
        ("1", "0.005", "1.01"),
        ("-1", "-0.005", "-1.01"),
        ("1", "-0.005", "1.00"),
        ("-1", "0.005", "-1.00"),
        ("0", "-0.005", "-0.01"),
        ("1e24", "2.004999999999999999999", "1000000000000000000000002.00"),
    ]
    df = create_local_dataframe(
        spark,
        [list(map(Decimal, case)) for case in cases],
        "cents decimal(28, 2), fractions decimal(31, 21), expected decimal(38, 2)",
    )
    totals_df = df.select(
        numeric.add_to_cents(col("cents"), col("fractions")), "expected"
    )
    assert [
        (actual, expected)
        for actual, expected in totals_df.collect()
        if actual != expected
    ] == []


def test_ratio_and_fraction_helpers(spark):
    count = col("x").cast("bigint")
    assert_evaluates_to(
        spark, numeric.safe_ratio(lit(1), count, 1), {"4": Decimal("0.3")}, ["0"]
    )
    assert_evaluates_to(
        spark, numeric.ratio_or_zero(lit(1), count), {"4": 0.25, "0": 0.0}
    )
    assert_evaluates_to(
        spark, numeric.ceil_fraction(count, 0.07), {"100": 7, "101": 8, "0": 0}
    )
    with pytest.raises(ValueError, match="share"):
        numeric.ceil_fraction(count, 20)


def test_draws_are_uniform_and_uncorrelated_across_salts(spark):
    label_draw, split_draw = (
        numeric.uniform_draw(salt, 42, "id") for salt in ("label", "split")
    )
    stats_df = spark.range(20_000).select(
        avg(label_draw), F.max(label_draw), corr(label_draw, split_draw)
    )
    assert stats_df.first() == pytest.approx((0.5, 1.0, 0.0), abs=0.02)


def test_format_template_propagates_nulls(spark):
    assert_evaluates_to(
        spark, text.format_template("<{}> 100%", col("x")), {"{}": "<{}> 100%"}, [None]
    )


def test_json_must_be_exactly_one_complete_object(spark):
    # Synthetic inputs that are intentionally invalid.
    invalid_inputs = [
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}}',
        "{'a': '1'}",
        '[{"a": "1"}]',
        "",
        None,
    ]
    expected = {'{"a": 1, "b": []}': "1", '\n{"a": ""}\n': ""}
    assert_evaluates_to(
        spark,
        parse_json_object("x", "a: string")["a"],
        expected,
        null_for=invalid_inputs,
    )
