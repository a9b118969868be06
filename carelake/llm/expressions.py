"""Column expressions for text and URLs. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from carelake.functions.text import ascii_lower

# The characters matched by \s in a Java regex, which Python's bytes.split() also splits on.
WHITESPACE = " \t\n\x0b\x0c\r"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def indexes(count: Column) -> Column:
    """Return 0 to ``count - 1``; empty if ``count < 1``, where ``sequence`` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingles(words: Column, length: int) -> Column:
    """Return every window of ``length`` consecutive words, joined by spaces.

    A shorter array produces a single shingle, and an empty array produces none.
    """
    return _map_sliding_windows(words, length, lambda *window: concat_ws(" ", *window))


def shingle_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash of each shingle without building the shingle strings."""
    return _map_sliding_windows(words, length, xxhash64)


def url_host(url: Column) -> Column:
    """Extract the lowercase host, or an empty string if there is none.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return regexp_extract(url, URL_PARTS_PATTERN, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading ``?`` and excluding the fragment."""
    return regexp_extract(url, URL_PARTS_PATTERN, 3)


def _map_sliding_windows(
    words: Column, length: int, combine: Callable[..., Column]
) -> Column:
    def map_windows(words: Column) -> Column:
        count = least(size(words), greatest(size(words) - length + 1, lit(1)))
        return transform(
            indexes(count),
            lambda start: combine(*[get(words, start + i) for i in range(length)]),
        )

    return let(words, map_windows)
