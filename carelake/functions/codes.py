"""Spark SQL expressions that decode the coded fields in adverse-event reports."""

from collections.abc import Mapping

from carelake.functions.casts import safe_decimal

# Lookup tables for report codes: patient sex, reporter occupation, and units per year for each
# age unit (decades, years, months, weeks, days).
SEXES = {"1": "M", "2": "F", "0": "U"}
OCCUPATIONS = {
    "1": "physician",
    "2": "pharmacist",
    "3": "other health professional",
    "4": "lawyer",
    "5": "consumer or non-health professional",
    "6": "other",
}
AGE_UNITS_PER_YEAR = {"800": 0.1, "801": 1, "802": 12, "803": 52, "804": 365}
# EU member states plus Iceland, Norway, Switzerland and the United Kingdom.
EUROPEAN_COUNTRIES = tuple(
    "AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LT LU LV MT NL NO PL PT RO SE SI "
    "SK".split()
)


def decode_sex(code: str) -> str:
    """Map a sex code to M, F or U (reported as unknown); null for unmapped codes."""
    return _decode(code, SEXES)


def decode_occupation(code: str) -> str:
    """Map a reporter occupation code to its label; null for unmapped codes."""
    return _decode(code, OCCUPATIONS)


def reported_measure(value: str) -> str:
    """Parse an age or weight as a decimal, without unit conversion."""
    return safe_decimal(value, 8, 2)


def age_in_years(age: str, unit: str) -> str:
    """Convert an age in decades, years, months, weeks or days to years; null for other units."""
    return f"CAST({reported_measure(age)} / {_decode(unit, AGE_UNITS_PER_YEAR)} AS decimal(18, 6))"


def _decode(code: str, mapping: Mapping[str, str | float]) -> str:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return f"CASE {code} {cases} END"
