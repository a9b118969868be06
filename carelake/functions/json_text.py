"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_json, get, lit

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(column: str, fields: str) -> Column:
    """Parse a string as exactly one JSON object with the given fields; null for any other input.

    By default, ``from_json`` returns partial results for malformed input and ignores content after
    the first value. To detect both, wrap the input in an envelope with a trailing sentinel field.
    """
    envelope = from_json(
        concat(lit('{"document":'), column, lit(',"is_complete":true}')),
        f"document struct<{fields}>, is_complete boolean, _corrupt string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_corrupt"},
    )
    valid = F.filter(
        array(envelope), lambda e: e["is_complete"] & e["_corrupt"].isNull()
    )
    return get(valid, 0)["document"]
