"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` would also map symbols such as the Kelvin sign to letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def format_template(template: str, *values: Column) -> Column:
    """Substitute values into a template's ``{}`` placeholders; null if any value is null.

    ``concat_ws`` skips nulls, so joining the results omits any sentence with a missing value.
    """
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)
