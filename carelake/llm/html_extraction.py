"""Extract the main text of web pages by diffing each against the nearest page on the same site.

Pages with the same host and similar paths share a template. Pages are therefore sorted by URL and
paired with their nearest neighbour, their text lines are aligned by longest common subsequence, and
the shared lines are removed. Only line hashes are sorted and joined, and the sort is
range-partitioned, so a host may have any number of pages.

Diffing misses ads and menus that change from page to page, and two articles may share a sentence.
The result is therefore checked against the markup: lines marked as boilerplate are removed even if
they are not shared, and lines marked as article prose are kept even if they are.
"""

import os
from collections import Counter

import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    length,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    udf,
    when,
    zeroifnull,
)

from carelake.llm.alignment import longest_common_subsequence
from carelake.llm.expressions import null_to_empty, url_host, url_path, url_query
from carelake.llm.html_lines import (
    ARTICLE,
    BODY,
    MAIN,
    NAMED,
    PROSE_TAGS,
    Line,
    extract_text_lines,
)
from carelake.llm.rows import page_key
from carelake.operators.joins import broadcast_if_small
from carelake.operators.ranking import deduplicate_by_key, with_global_row_number
from carelake.session import materialize

# Line roles inferred from the markup. FURNITURE marks boilerplate such as menus and ads.
FURNITURE, UNDECIDED, ARTICLE_PROSE = range(3)
# Text below this fraction of a page is treated as a teaser or changed date, not as the article.
MINOR_SHARE = 0.2
OUTLINE_SCHEMA = (
    "title bigint, hashes array<bigint>, roles array<int>, sizes array<int>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_lines`` for each page.

    The text has one line per block, with HTML entities decoded and whitespace collapsed.
    ``n_template_lines`` counts the lines removed because they also appear in the neighbouring page.

    A null or empty page produces empty text. A page is never compared with a capture of the same
    URL or with a duplicate of its article. If it has no other neighbour, or no host, only the
    markup is used. All other columns are dropped.
    """

    @udf("string", useArrow=True)
    def remove_boilerplate(page: str, template_lines: list[int] | None) -> str:
        _, lines = extract_text_lines(page)
        excluded = set(template_lines or ())
        content_indexes = (
            i
            for i, role in enumerate(_classify_lines(lines))
            if role != FURNITURE and i not in excluded
        )
        return "\n".join(lines[i].text for i in content_indexes)

    keyed = pages.select(
        page_key().alias("key"),
        "url",
        make_valid_utf8(null_to_empty("html")).alias("html"),
    )
    extracted = keyed.join(_find_template_lines(keyed), "key", "left").withColumn(
        "text", remove_boilerplate("html", "template")
    )
    return extracted.select(
        col("key.id").alias("page_id"),
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        zeroifnull(array_size("template")).alias("n_template_lines"),
    )


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return the indexes of the lines to remove, as ``template``, for each ``key`` that has any."""
    url = null_to_empty("url")
    outlines = pages.filter(url_host(url) != "").select(
        "key",
        url_host(url).alias("host"),
        concat(url_path(url), url_query(url)).alias("path"),
        udf(_build_outline, OUTLINE_SCHEMA, useArrow=True)("html").alias("outline"),
    )
    outlines = materialize(outlines)

    # Deduplicate captures so each URL appears once in the sort order.
    url_columns = ["host", "path"]
    ordered = with_global_row_number(
        deduplicate_by_key(outlines, url_columns, ["key"]), url_columns
    )
    exploded = ordered.select(
        explode(sequence(col("position") - 1, col("position") + 1)).alias("to"),
        struct("position", "host", "path", "outline").alias("page"),
    )
    is_self = col("to") == col("page.position")
    neighbours = exploded.groupBy("to", "page.host").agg(
        F.max(when(is_self, col("page.path"))).alias("path"),
        sort_array(collect_list(when(~is_self, col("page")))).alias("neighbours"),
    )
    shared = udf(_find_shared_lines, "array<int>", useArrow=True)(
        "path", "outline", "neighbours"
    )
    lines = outlines.join(neighbours, url_columns).select(
        "key", explode(shared).alias("line")
    )
    return broadcast_if_small(
        lines.groupBy("key").agg(collect_set("line").alias("template"))
    )


def _build_outline(page: str) -> dict:
    title, lines = extract_text_lines(page)
    return {
        "title": _hash(title),
        "hashes": [_hash(line.text) for line in lines],
        "roles": _classify_lines(lines),
        "sizes": [len(line.text) for line in lines],
    }


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _find_shared_lines(path: str, page: Row, neighbours: list[Row]) -> list[int]:
    """Return the indexes of the template lines shared with the nearest non-duplicate neighbour.

    A duplicate has all of the page's text, or the same title and nearly all of its text. A title
    shared with both neighbours is treated as the site name and ignored.
    """
    content_sizes = {
        i: size for i, size in enumerate(page.sizes) if page.roles[i] != FURNITURE
    }
    titles = [other.outline.title for other in neighbours]
    is_specific_title = page.title != _hash("") and titles.count(page.title) == 1
    nearest_first = sorted(
        neighbours, key=lambda n: -len(os.path.commonprefix([path, n.path]))
    )
    for other in (neighbour.outline for neighbour in nearest_first):
        shared = longest_common_subsequence(page.hashes, other.hashes)
        unique_size = sum(content_sizes.values()) - sum(
            content_sizes.get(i, 0) for i in shared
        )
        if unique_size > MINOR_SHARE * sum(content_sizes.values()) * (
            is_specific_title and other.title == page.title
        ):
            return [i for i in shared if page.roles[i] != ARTICLE_PROSE]
    return []


def _classify_lines(lines: list[Line]) -> list[int]:
    """Assign each line a role using only its own page's markup."""
    wrappers = {0, _find_page_wrapper(lines)}
    content_zone = _select_content_zone(
        [line for line in lines if line.place.furniture in wrappers]
    )

    def classify_line(line: Line) -> int:
        context = line.place
        if context.furniture not in wrappers:
            return FURNITURE
        if context.zone == ARTICLE == content_zone:
            return (
                ARTICLE_PROSE
                if context.block in PROSE_TAGS and not line.is_links
                else UNDECIDED
            )
        is_non_content = context.zone < content_zone or line.is_links
        return FURNITURE if is_non_content and context.block != "h1" else UNDECIDED

    return [classify_line(line) for line in lines]


def _find_page_wrapper(lines: list[Line]) -> int:
    """Return the ID of the element that is named like boilerplate but wraps the page, or 0 if none.

    A wrapper contains most of the text and the headline. On a page without a headline, it must be a
    form or layout element that contains most of the text and the highest-confidence zone.
    """
    sizes = Counter()
    for line in lines:
        sizes[line.place.furniture] += len(line.text)
    largest_id = max(sizes, key=sizes.get, default=0)
    if not largest_id or 2 * sizes[largest_id] <= sizes.total():
        return 0
    non_margin_lines = [line for line in lines if not line.place.is_margin]
    if ids_with_h1 := {
        line.place.furniture for line in non_margin_lines if line.place.block == "h1"
    }:
        return largest_id if largest_id in ids_with_h1 else 0
    contexts = [line.place for line in non_margin_lines if not line.is_links]
    max_outer_zone = max(
        (ctx.zone for ctx in contexts if not ctx.furniture), default=BODY
    )
    inner_contexts = [
        ctx for ctx in contexts if ctx.furniture == largest_id and ctx.may_be_layout
    ]
    return largest_id if any(ctx.zone > max_outer_zone for ctx in inner_contexts) else 0


def _select_content_zone(lines: list[Line]) -> int:
    """Return the highest-confidence zone that could contain the article.

    A zone identified only by its name (``NAMED``) must cover most of the text.
    """
    non_link_lines = [line for line in lines if not line.is_links]
    total_size = sum(len(line.text) for line in non_link_lines)
    headline_zone = max(
        (line.place.zone for line in lines if line.place.block == "h1"), default=BODY
    )
    for zone, min_fraction in (
        (ARTICLE, MINOR_SHARE),
        (MAIN, MINOR_SHARE),
        (NAMED, 0.5),
    ):
        zone_size = sum(
            len(line.text) for line in non_link_lines if line.place.zone >= zone
        )
        if zone_size > min_fraction * total_size or headline_zone >= zone > NAMED:
            return zone
    return BODY
