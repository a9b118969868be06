"""Sort web archive captures by URL key and timestamp using an external k-way merge.

Each task sorts its captures into *runs*. Sampled range bounds split the runs into key ranges, and
one task per range merges its slice of every run with a loser tree. A bound may fall between
captures of the same URL, so a frequently captured URL does not cause partition skew.

Runs are shuffled as small *pages*. A page is needed only once the previous page of its run has been
consumed, so Spark delivers them in that order and a merge holds only one page per run in memory.
"""

import bisect
import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.expressions import null_to_empty, url_host, url_path, url_query
from carelake.session import materialize, materialize_with_metrics, shuffle_partitions

RUN_SIZE = 200_000
PAGE_SIZE = 256
SAMPLES_PER_RANGE = 40
ROWS_PER_BATCH = 4096
INDEX_COLUMNS = ("url_key", "timestamp", "position", "capture_no")


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL that capture indexes use, such as ``org,example)/a?b=1``.

    It drops scheme, user, ``www``, default port and fragment, and sorts the query's arguments.
    """
    host = regexp_replace(
        url_host(url), r"^(?:.*@)?(?:www\d*\.)?|\.?(?::80|:443)?$", ""
    )
    labels = array_join(reverse(split(host, r"\.")), ",")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    params = array_join(sort_array(split(substr(url_query(url), lit(2)), "&")), "&")
    key = concat_ws("?", concat(labels, lit(")"), path), nullif(params, lit("")))
    return regexp_replace(
        lower(when(host != "", key).otherwise(url)), r"[\x00-\x20]", "%20"
    )


def build_capture_index(
    captures: DataFrame, run_size: int = RUN_SIZE, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``url_key``, ``timestamp``, ``position`` and ``capture_no`` to WARC captures.

    Takes the output of ``warc.read_captures`` and sorts it globally across partitions. ``position``
    is the 1-based global row number, and ``capture_no`` is the row number within each URL key.
    Timestamp ties are broken by ``page_id`` (nulls last), then by archive path and offset. A null
    URL or date produces an empty key.
    """
    keyed = captures.drop(*INDEX_COLUMNS).withColumns(
        {
            "url_key": url_key(null_to_empty("url")),
            "timestamp": substring(
                regexp_replace(null_to_empty("date"), r"\D", ""), 1, 14
            ),
        }
    )
    entries, metrics = materialize_with_metrics(
        keyed.select(_sort_key().alias("key"), struct("*").alias("capture")),
        count=count("*"),
    )
    bounds = _sample_range_bounds(entries, metrics["count"])

    def build_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for run in _iter_sorted_runs(batches, run_size):
            yield _paginate_run(next(run_ids), run, bounds, page_size)

    entry_type = entries.schema.simpleString()
    pages = entries.mapInArrow(
        build_pages,
        "range int, run bigint, needed_after string, is_last boolean, continued bigint, "
        f"entries array<{entry_type}>",
    )
    pages = materialize(pages)
    range_offsets = _compute_range_offsets(pages, bounds)
    schema = StructType([entries.schema["capture"]]).toNullable()
    schema.add("position", "long").add("capture_no", "long")
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_stream = (
            page.as_py() for batch in batches for page in batch.to_struct_array()
        )
        for range_id, range_pages in itertools.groupby(
            page_stream, lambda page: page["range"]
        ):
            rows = _number_captures(
                merge_runs(_open_runs(range_pages)), *range_offsets[range_id]
            )
            for chunk in itertools.batched(rows, ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    by_range = pages.repartitionById(len(bounds) + 1, "range")
    merged = by_range.sortWithinPartitions("range", "needed_after").mapInArrow(
        merge_partition, schema
    )
    return merged.select("capture.*", "position", "capture_no")


def merge_runs(runs: Sequence[Iterator[dict]]) -> Iterator[dict]:
    """Merge runs sorted by ``key`` using a loser tree; ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winner is replaced by the next
    entry of its run, only the comparisons on the path from that leaf to the root are repeated.
    """

    def next_candidate(run_index: int) -> tuple:
        entry = next(runs[run_index], None)
        return entry is None, entry["key"] if entry else "", run_index, entry

    n_runs = len(runs)
    if not n_runs:
        return
    winners = [None] * n_runs + [
        next_candidate(run_index) for run_index in range(n_runs)
    ]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, _, run_index, entry = winners[1]
    while not is_exhausted:
        yield entry
        winner = next_candidate(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        is_exhausted, _, run_index, entry = winner


def _sort_key() -> Column:
    def to_sortable_hex(column: str) -> Column:
        digits = lpad(F.hex(col(column).cast("bigint").bitwiseXOR(-(2**63))), 16, "0")
        return coalesce(digits, lit("~"))

    return concat_ws(
        " ",
        "url_key",
        "timestamp",
        to_sortable_hex("page_id"),
        "path",
        to_sortable_hex("offset"),
    )


def _extract_url_key(key: str) -> str:
    return key.partition(" ")[0]


def _sample_range_bounds(entries: DataFrame, row_count: int) -> list[str]:
    """Return the lower bound of each range after the first, using a fixed sample size per range."""
    sample_size = shuffle_partitions(entries.sparkSession) * SAMPLES_PER_RANGE
    sample = entries.select("key").sample(
        fraction=min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    return sorted({key for (key,) in sample.collect()})[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def _iter_sorted_runs(
    batches: Iterable[pa.RecordBatch], run_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), run_size):
            buffer.append(batch[start : start + run_size])
            if sum(map(len, buffer)) >= run_size:
                yield pa.concat_batches(buffer).sort_by("key")
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer).sort_by("key")


def _paginate_run(
    run_id: int, run: pa.RecordBatch, bounds: list[str], page_size: int
) -> pa.RecordBatch:
    """Split a run into pages. ``continued`` counts captures of the next range's first URL key."""
    keys = run["key"].to_pylist()
    pages = []
    offsets = [0]
    for range_id, range_keys in itertools.groupby(
        keys, lambda key: bisect.bisect(bounds, key)
    ):
        next_url = (
            _extract_url_key(bounds[range_id]) if range_id < len(bounds) else None
        )
        needed_after = ""
        for page in itertools.batched(range_keys, page_size):
            n_continued = sum(_extract_url_key(key) == next_url for key in page)
            pages.append([np.int32(range_id), run_id, needed_after, False, n_continued])
            offsets.append(offsets[-1] + len(page))
            needed_after = page[-1]
        pages[-1][3] = True
    entries = pa.ListArray.from_arrays(offsets, run.to_struct_array())
    column_names = ["range", "run", "needed_after", "is_last", "continued", "entries"]
    return pa.record_batch(
        [*map(pa.array, zip(*pages, strict=True)), entries], column_names
    )


def _compute_range_offsets(
    pages: DataFrame, bounds: list[str]
) -> list[tuple[int, str | None, int]]:
    """Return each range's row offset, first URL key and count of earlier captures of that key."""
    range_stats = (
        pages.groupBy("range").agg(F.sum(size("entries")), F.sum("continued")).collect()
    )
    counts_by_range = {range_id: counts for range_id, *counts in range_stats}
    offsets = [(0, None, 0)]
    for range_id, url in enumerate(map(_extract_url_key, bounds)):
        position, previous_url, capture_no = offsets[-1]
        row_count, n_continued = counts_by_range.get(range_id, (0, 0))
        offsets.append(
            (
                position + row_count,
                url,
                n_continued + capture_no * (url == previous_url),
            )
        )
    return offsets


def _open_runs(pages: Iterator[dict]) -> list[Iterator[dict]]:
    """Demultiplex a stream of pages into one entry iterator per run."""
    buffers = defaultdict(deque)
    for page in pages:
        buffers[page["run"]].append(page)
        if page["needed_after"]:
            break

    def iter_entries(run_id: int) -> Iterator[dict]:
        is_exhausted = False
        while not is_exhausted:
            while not buffers[run_id]:
                page = next(pages)
                buffers[page["run"]].append(page)
            page = buffers[run_id].popleft()
            yield from page["entries"]
            is_exhausted = page["is_last"]

    return [iter_entries(run_id) for run_id in sorted(buffers)]


def _number_captures(
    entries: Iterator[dict], position: int, previous_url: str | None, capture_no: int
) -> Iterator[dict]:
    for entry in entries:
        capture = entry["capture"]
        capture_no = capture_no + 1 if capture["url_key"] == previous_url else 1
        position = position + 1
        previous_url = capture["url_key"]
        yield {"capture": capture, "position": position, "capture_no": capture_no}
