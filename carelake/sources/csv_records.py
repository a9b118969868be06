"""Parse CSV files (RFC 4180, with a header) into records with string columns.

``spark.read.csv`` applies one header to all files, which silently swaps values when files differ
in column order, and it cannot report a malformed record's position or field count. This module
parses each file against its own header, in a single query plan of built-in functions.

The readers return one row per record: the file's columns other than ``content``, ``record_no``, the
values, and ``rejection``, which is null unless the record has the wrong number of fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from carelake.functions.text import ascii_lower
from carelake.schemas import RawLayout

RECORDS_PER_BLOCK = 2000

# Every quantifier is possessive, so matching takes linear time and constant stack space.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
LINE_END_PATTERN = r"(?:\r?\n|\z)"
# Matches up to the next unquoted line ending. Only a quote at the start of a field opens quoting.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
# Matches a comma and the following field, capturing the field without its enclosing quotes.
FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'


def records_by_name(files: DataFrame, layout: RawLayout) -> DataFrame:
    """Map fields to layout columns by each file's header names, ignoring case and order.

    Columns missing from a file are null, and columns not in the layout are dropped.
    """
    return parse_blocks_by_name(_distribute_blocks(files), layout)


def records_by_position(files: DataFrame, layout: RawLayout) -> DataFrame:
    """Map fields to layout columns by position. The first record is always skipped."""
    return parse_blocks_by_position(_distribute_blocks(files), layout)


def parse_blocks_by_name(blocks: DataFrame, layout: RawLayout) -> DataFrame:
    """Like ``records_by_name``, but for the output of ``split_into_record_blocks``."""
    return _parse_blocks(blocks, layout, _header_positions(layout), size("header"))


def parse_blocks_by_position(blocks: DataFrame, layout: RawLayout) -> DataFrame:
    """Like ``records_by_position``, but for the output of ``split_into_record_blocks``."""
    num_columns = len(layout.columns)
    return _parse_blocks(
        blocks, layout, lit(list(range(num_columns))), lit(num_columns)
    )


def parse_records_as_arrays(
    files: DataFrame, expected_fields: Column | None = None
) -> DataFrame:
    """Parse each record into a ``fields`` array, alongside its file's ``header``.

    If ``expected_fields`` is omitted or null, it defaults to the header's field count.
    """
    header_size = size("header")
    expected = (
        header_size
        if expected_fields is None
        else coalesce(expected_fields, header_size)
    )
    return _records(_distribute_blocks(files), expected)


def parse_first_records(files: DataFrame, layout: RawLayout, count: int) -> DataFrame:
    """Parse the first ``count`` valid records of each file by header name, numbered from 1.

    Matching stops after those records, so the rest of a file is neither split nor shuffled.
    """
    comma_count = size(_parse_fields(regexp_extract("content", RECORD_PATTERN, 0))) - 1
    valid_pattern = rf"(?!{LINE_END_PATTERN}){FIELD_PATTERN}(?:,{FIELD_PATTERN}){{%1$d}}+{LINE_END_PATTERN}"
    skip_pattern = rf"(?!{valid_pattern})(?:{RECORD_PATTERN})?+\r?\n"
    prefix_pattern = format_string(
        rf"\A(?:(?:{skip_pattern})*+{valid_pattern}){{0,{count + 1}}}+", comma_count
    )
    prefixes = _split_header_and_records(
        files.withColumn("content", regexp_substr("content", prefix_pattern))
    )
    valid_records = F.filter(
        "_records", lambda text: size(_parse_fields(text)) == size("header")
    )
    blocks = prefixes.withColumns({"_block": valid_records, "_block_no": lit(0)}).drop(
        "_records"
    )
    return parse_blocks_by_name(blocks, layout)


def split_into_record_blocks(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``_block`` of raw records, each with the ``header``."""
    starts = sequence(lit(0), size("_records"), lit(RECORDS_PER_BLOCK))
    blocks = transform(
        starts, lambda start: F.slice("_records", start + 1, RECORDS_PER_BLOCK)
    )
    exploded_blocks = posexplode(blocks).alias("_block_no", "_block")
    return (
        _split_header_and_records(files).select("*", exploded_blocks).drop("_records")
    )


def header_names(record: Column) -> Column:
    """Parse a header record into trimmed, lowercase column names."""
    return transform(_parse_fields(record), _normalize_column_name)


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the normalized ``header`` and an array of raw data records."""
    split_files = files.withColumn(
        "_records", regexp_extract_all("content", lit(RECORD_PATTERN), 0)
    )
    return split_files.drop("content").withColumns(
        {
            "header": header_names(get("_records", 0)),
            "_records": F.slice("_records", 2, size("_records")),
        }
    )


def _distribute_blocks(files: DataFrame) -> DataFrame:
    """Rebalance record blocks across partitions to parse and write large files in parallel."""
    return split_into_record_blocks(files).hint("rebalance", "path", "_block_no")


def _records(blocks: DataFrame, expected_fields: Column) -> DataFrame:
    field_count = size("fields")
    expected = col("_expected")
    reason = when(field_count < expected, "too_few_fields").otherwise("too_many_fields")
    rejection = struct(
        "record_no",
        expected.alias("expected_fields"),
        field_count.alias("field_count"),
        reason.alias("reason"),
        col("_text").alias("record_text"),
    )
    record_no = col("_block_no").cast("bigint") * RECORDS_PER_BLOCK + col("_offset") + 1
    # A non-outer explode would add a filter for empty blocks, which parses the file a second time.
    return (
        blocks.withColumn("_expected", expected_fields)
        .select("*", posexplode_outer("_block").alias("_offset", "_text"))
        .filter(col("_text").isNotNull())
        .withColumns({"record_no": record_no, "fields": _parse_fields(col("_text"))})
        .withColumn("rejection", when(field_count != expected, rejection))
        .drop("_block", "_block_no", "_offset", "_text", "_expected")
    )


def _parse_blocks(
    blocks: DataFrame, layout: RawLayout, positions: Column, expected_fields: Column
) -> DataFrame:
    """Extract the layout's columns from the fields at ``positions``. Empty fields become null."""
    # A single transform over all columns keeps the generated code small enough to JIT-compile.
    values = transform("_positions", lambda pos: nullif(get("fields", pos), lit("")))
    columns = [
        f"get(_values, {index}) AS `{name}`"
        for index, name in enumerate(layout.columns)
    ]
    return (
        _records(blocks.withColumn("_positions", positions), expected_fields)
        .withColumn("_values", values)
        .selectExpr("*", *columns)
        .drop("header", "fields", "_positions", "_values")
    )


def _header_positions(layout: RawLayout) -> Column:
    """Return each layout column's index in the header, or -1 if it is missing."""

    def build_position_expr(column: str) -> str:
        names = (column, layout.header_names.get(column, column))
        lookups = ", ".join(f"array_position(header, '{name}')" for name in names)
        return f"int(greatest({lookups})) - 1"

    return expr(f"array({', '.join(map(build_position_expr, layout.columns))})")


def _parse_fields(record: Column) -> Column:
    """Parse a record into unquoted fields. Most records have no quotes and need only a split."""
    contents = regexp_extract_all(concat(lit(","), record), lit(FIELD_CONTENT_PATTERN))
    unescaped = transform(contents, lambda text: replace(text, lit('""'), lit('"')))
    return when(record.contains('"'), unescaped).otherwise(split(record, ","))


def _normalize_column_name(name: Column) -> Column:
    return ascii_lower(btrim(name, lit(" \t\r\n\N{BYTE ORDER MARK}")))
