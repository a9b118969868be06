"""Safe casts for raw strings that return null on invalid input instead of failing the job.

Each function takes and returns a Spark SQL expression string, so one definition works for both
DataFrames (``selectExpr``, ``F.expr``) and catalog views, which can only be defined in SQL.
Spark's casts are more permissive than the source formats (``NaN``, ``1d``, a bare year), so
values are validated against a regex before casting.
"""

NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
MONTH_DAY_YEAR_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def blank_to_null(value: str) -> str:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return f"nullif({value}, '')"


def safe_decimal(value: str, precision: int = 18, scale: int = 2) -> str:
    """Cast to decimal, rounding half away from zero; null on invalid input or overflow.

    Near-zero values are replaced with zero before casting, because rescaling a number such as
    ``1e-99999999`` would stall a task for minutes.
    """
    return (
        f"CASE WHEN {value} RLIKE r'{NUMBER_PATTERN}' THEN try_cast("
        f"if(abs(try_cast({value} AS double)) < 1e-40, '0', {value}) "
        f"AS decimal({precision}, {scale})) END"
    )


def safe_int(value: str) -> str:
    """Cast to int, rounding half away from zero (2.5 to 3); null on invalid input or overflow."""
    return f"try_cast({safe_decimal(value, 18, 0)} AS int)"


def safe_double(value: str) -> str:
    """Cast to a finite double; null on invalid input or overflow."""
    cast_expr = f"try_cast({value} AS double)"
    is_finite = f"abs({cast_expr}) < double('inf')"
    return f"CASE WHEN {value} RLIKE r'{NUMBER_PATTERN}' AND {is_finite} THEN {cast_expr} END"


def month_day_year_date(value: str) -> str:
    """Parse a month/day/year date with optional zero padding; null if invalid."""
    iso = f"concat(right({value}, 4), '-', replace(substring_index({value}, '/', 2), '/', '-'))"
    return _cast_date_if_matches(value, MONTH_DAY_YEAR_PATTERN, iso)


def compact_date(value: str) -> str:
    """Parse an eight-digit yyyyMMdd date; null if invalid."""
    iso = f"concat_ws('-', left({value}, 4), substr({value}, 5, 2), substr({value}, 7, 2))"
    return _cast_date_if_matches(value, COMPACT_DATE_PATTERN, iso)


def iso_date(value: str) -> str:
    """Parse a yyyy-MM-dd date, ignoring any trailing time component; null if invalid."""
    return _cast_date_if_matches(value, ISO_DATE_PATTERN, f"left({value}, 10)")


def _cast_date_if_matches(value: str, pattern: str, iso: str) -> str:
    return f"CASE WHEN {value} RLIKE r'{pattern}' THEN try_cast({iso} AS date) END"
