"""Read multiline CSV files (with line breaks inside quoted values) of any size in parallel.

Spark's CSV reader assigns such a file to a single task, because a split cannot tell whether it
starts inside quotes. This module reads the files as lines in two passes. The first counts each
split's quote transitions, which determines the initial quote state of every split, and captures the
text at split boundaries. The second assembles the records within each split. Only records that
span a split boundary are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    left,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from carelake.operators.joins import broadcast_if_small
from carelake.schemas import RawLayout
from carelake.session import create_local_dataframe
from carelake.sources.csv_records import (
    RECORDS_PER_BLOCK,
    parse_blocks_by_name,
    parse_blocks_by_position,
    header_names,
)
from carelake.storage.filesystem import literal_path, uri_to_path

# A quote opens a quoted value only at the start of a field. Arrow matches these in a single pass.
QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
FIELD_END_PATTERN = r'(?:[^",][^,]*)?,'
UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{QUOTED_CONTENT_PATTERN}")?{FIELD_END_PATTERN})*"{QUOTED_CONTENT_PATTERN}'
)
# Match lines that end inside quotes when starting outside and inside quotes, respectively.
OPENS_QUOTE_PATTERN = rf"\A{UNCLOSED_QUOTE_PATTERN}\z"
STAYS_QUOTED_PATTERN = (
    rf'\A{QUOTED_CONTENT_PATTERN}(?:"{FIELD_END_PATTERN}{UNCLOSED_QUOTE_PATTERN})?\z'
)

# Size limit for boundary text captured in the first pass, to keep split summaries small.
MAX_BOUNDARY_BYTES = 2048
# Arrays are indexed by the split's initial quote state: 0 for outside quotes, 1 for inside.
SPLIT_SCHEMA = (
    "file string, start bigint, length bigint, added array<bigint>, header string, head string, "
    "tails array<string>"
)
BLOCK_SCHEMA = "path string, is_header boolean, _block array<string>"
FRAGMENT_SCHEMA = (
    "path string, is_header boolean, record bigint, place bigint, line string"
)


@dataclass(frozen=True)
class SplitCsv:
    """Reader for UTF-8 CSV files with a header. ``names`` maps each URI to its output ``path``.

    Records use the ``csv_records`` format but have no ``record_no``. After a quote that is never
    closed, each remaining line is treated as a separate record.
    """

    spark: SparkSession
    names: Mapping[str, str]

    def records_by_position(self, layout: RawLayout) -> DataFrame:
        """Map fields to the layout's columns by position, skipping each file's header."""
        blocks = self._scan().blocks()
        return parse_blocks_by_position(
            blocks.filter("NOT is_header").drop("is_header"), layout
        )

    def records_by_name(self, layout: RawLayout) -> DataFrame:
        """Map fields to the layout's columns by name, using each file's header."""
        scan = self._scan(with_headers=True)
        header = header_names(col("text")).alias("header")
        headers = broadcast_if_small(scan.headers().select("path", header))
        records = scan.blocks().filter("NOT is_header").drop("is_header")
        return parse_blocks_by_name(records.join(headers, "path"), layout)

    def _scan(self, with_headers: bool = False) -> "_Scan":
        """Run the first pass: collect split summaries and broadcast their quote states."""
        lines = self._lines()
        summaries = lines.mapInArrow(_summarize_splits, SPLIT_SCHEMA)
        splits = sorted(
            (summaries if with_headers else summaries.drop("header")).collect()
        )
        return _Scan(
            lines, splits, self.spark.sparkContext.broadcast(self._split_starts(splits))
        )

    def _lines(self) -> DataFrame:
        """Read each line along with the metadata of its input split."""
        lines = self.spark.read.text(list(map(literal_path, self.names)), lineSep="\n")
        return lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            col("_metadata.file_block_length").alias("length"),
            make_valid_utf8("value").alias("line"),
        )

    def _split_starts(
        self, splits: list[Row]
    ) -> dict[tuple, tuple[str, int, int, int]]:
        """Map each split to its file name and cumulative quote transition counts.

        Counts are taken at the split's start, the split's end and the end of the file. An odd count
        means inside quotes. There is one entry per scan task.
        """
        spans, totals = {}, {}
        for file, start, length, transition_counts, *_ in splits:
            start_count = totals.get(file, 0)
            totals[file] = start_count + transition_counts[start_count % 2]
            spans[file, start, length] = start_count, totals[file]
        names = {uri_to_path(uri): name for uri, name in self.names.items()}
        return {
            key: (names[uri_to_path(key[0])], *span, totals[key[0]])
            for key, span in spans.items()
        }


@dataclass(frozen=True)
class _Scan:
    """First-pass result: the input ``lines`` and the summaries of their ``splits``."""

    lines: DataFrame
    splits: list[Row]
    starts: Broadcast

    def blocks(self) -> DataFrame:
        """Return the raw text of all records in blocks, with headers in separate blocks."""
        split_states = self.starts

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in _assemble_records(
                _assign_line_positions(batches, split_states.value)
            ):
                for is_header in (True, False):
                    rows = records.filter(pc.equal(records["is_header"], is_header))
                    offsets = np.append(
                        np.arange(0, len(rows), RECORDS_PER_BLOCK), len(rows)
                    )
                    texts = pa.ListArray.from_arrays(offsets, rows["text"])
                    yield rows.select([0, 1]).take(offsets[:-1]).append_column(
                        "_block", texts
                    )

        blocks = self.lines.mapInArrow(build_blocks, BLOCK_SCHEMA)
        fragments = self._cut_pieces()
        if fragments is not None:
            sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
            reassembled = fragments.groupBy("path", "record").agg(
                F.max("is_header"), array(array_join(sorted_lines, "\n"))
            )
            blocks = blocks.union(reassembled.drop("record"))
        return blocks.withColumns(
            {
                "_block": transform("_block", _strip_trailing_cr),
                "_block_no": lit(None).cast("int"),
            }
        )

    def headers(self) -> DataFrame:
        """Return each header's ``path`` and ``text``, rescanning only if one was not captured."""
        first_splits = [
            split for split in self.splits if split.start == 0 and split.header != ""
        ]
        if any(split.header is None for split in first_splits):
            return (
                self.blocks()
                .filter("is_header")
                .selectExpr("path", "_block[0] AS text")
            )
        header_rows = [
            (self.starts.value[split[:3]][0], split.header) for split in first_splits
        ]
        headers = create_local_dataframe(
            self.lines.sparkSession, header_rows, "path string, text string"
        )
        return headers.withColumn("text", _strip_trailing_cr(col("text")))

    def _cut_pieces(self) -> DataFrame | None:
        """Return the fragments of records that span splits, or None if there are none."""
        fragments = []
        for split in self.splits:
            name, start_count, end_count, total_count = self.starts.value[split[:3]]
            for count, text in (
                (start_count, split.head),
                (end_count, split.tails[start_count % 2]),
            ):
                if count % 2 and count < total_count:
                    if text is None:
                        return self._read_pieces()
                    fragments.append((name, False, (count + 1) // 2, split.start, text))
        return (
            create_local_dataframe(self.lines.sparkSession, fragments, FRAGMENT_SCHEMA)
            if fragments
            else None
        )

    def _read_pieces(self) -> DataFrame:
        """Rescan the files for fragments, as a fallback when the first pass did not capture one."""
        split_states = self.starts

        def extract_fragments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _assign_line_positions(batches, split_states.value):
                yield batch.filter(batch["record"].is_valid()).drop_columns("goes_on")

        return self.lines.mapInArrow(extract_fragments, FRAGMENT_SCHEMA)


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, F.length(text) - 1)).otherwise(text)


def _detect_quote_transitions(lines: pa.Array) -> np.ndarray:
    """Flag lines that change the quote state, starting outside (row 0) or inside (row 1) quotes.

    A line either resets the state to a fixed value, preserves it or toggles it. The state after
    each line is therefore that of the last reset, inverted once for every toggle since.
    """
    binary_lines = lines.cast(pa.large_binary())
    opens_quote, stays_quoted = (
        pc.match_substring_regex(binary_lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (OPENS_QUOTE_PATTERN, STAYS_QUOTED_PATTERN)
    )
    parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(lines)), -1)
    )
    initial_states = np.array([[False], [True]])
    in_quotes = (
        np.where(last_reset < 0, initial_states, (opens_quote ^ parity)[last_reset])
        ^ parity
    )
    return np.diff(in_quotes, prepend=initial_states)


def _is_non_empty_line(lines: pa.Array) -> np.ndarray:
    return ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _join_boundary_lines(lines: pa.Array) -> str | None:
    """Join lines into one string, or return None if they exceed ``MAX_BOUNDARY_BYTES``."""
    size = pc.sum(pc.binary_length(lines)).as_py() + len(lines)
    return "\n".join(lines.to_pylist()) if size <= MAX_BOUNDARY_BYTES else None


def _extract_first_record(lines: pa.Array, transitions: np.ndarray) -> str | None:
    """Return the first record: empty if all lines are blank, None if too long or incomplete."""
    has_text = _is_non_empty_line(lines)
    if not has_text.any():
        return ""
    record_ends = np.flatnonzero(has_text & (np.cumsum(transitions) % 2 == 0))
    return (
        _join_boundary_lines(lines[has_text.argmax() : record_ends[0] + 1])
        if len(record_ends)
        else None
    )


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per split with its quote transition count for each initial quote state.

    ``head`` is the candidate end of a record from the previous split, and ``tails`` are candidate
    starts of a record that continues in the next. They are null if they are too long or extend past
    the split's first or last batch. A file's first split also reports its ``header``.
    """
    for (file, start, length), split_batches in groupby(
        _group_by_split(batches), key=itemgetter(0)
    ):
        counts = initial_states = np.arange(2)
        header, head, tails = "", None, [None, None]
        for batch_index, (_, batch) in enumerate(split_batches):
            lines = batch["line"]
            transitions = _detect_quote_transitions(lines)[counts % 2]
            counts = counts + transitions.sum(axis=1)
            if start == 0 and header == "":
                header = _extract_first_record(lines, transitions[0])
            if start > 0 and batch_index == 0 and transitions[1].any():
                head = _join_boundary_lines(lines[: transitions[1].argmax() + 1])
        for state in np.flatnonzero((counts % 2 == 1) & transitions.any(axis=1)):
            may_be_header = start == 0 and counts[state] == 1
            if not may_be_header:
                tails[state] = _join_boundary_lines(
                    lines[np.flatnonzero(transitions[state])[-1] :]
                )
        yield pa.record_batch(
            {
                "file": [file],
                "start": [start],
                "length": [length],
                "added": [counts - initial_states],
                "header": pa.array([header], pa.string()),
                "head": pa.array([head], pa.string()),
                "tails": pa.array([tails], pa.list_(pa.string())),
            }
        )


def _assign_line_positions(
    batches: Iterable[pa.RecordBatch], split_states: Mapping
) -> Iterator[pa.RecordBatch]:
    """Assign each line a sort key (``place``) and, if its record spans splits, a ``record`` ID."""
    current_split = None
    for split, lines in _group_by_split(batches):
        if split != current_split:
            (name, count, end_count, total_count), current_split = (
                split_states[split],
                split,
            )
            boundary_ids = [(n + 1) // 2 for n in (count, end_count) if n % 2]
            # A split has at most one line per byte plus one, so positions never overlap.
            position = 2 * split[1]
            header_pending = split[1] == 0
        transitions = _detect_quote_transitions(lines["line"])[count % 2]
        running_counts = count + np.cumsum(transitions)
        is_multiline = (transitions | running_counts % 2).astype(bool) & (
            running_counts + running_counts % 2 <= total_count
        )
        record_ids = (running_counts + 1) // 2
        has_text = _is_non_empty_line(lines["line"])
        yield pa.record_batch(
            {
                "path": pa.repeat(name, len(lines)),
                "is_header": has_text & (np.cumsum(has_text) == 1) & header_pending,
                "record": pa.array(
                    record_ids, mask=~(is_multiline & np.isin(record_ids, boundary_ids))
                ),
                "place": position + np.arange(len(lines)),
                "line": lines["line"],
                "goes_on": is_multiline & (running_counts % 2 == 1),
            }
        )
        count, position = running_counts[-1], position + len(lines)
        header_pending = header_pending and not has_text.any()


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join positioned lines into the ``text`` of each record contained in a single split."""
    pending_lines = []
    for batch in batches:
        lines = pa.concat_batches(
            [*pending_lines, batch.filter(batch["record"].is_null())]
        )
        record_ends = (
            np.flatnonzero(~lines["goes_on"].to_numpy(zero_copy_only=False)) + 1
        )
        offsets = np.append(0, record_ends)
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["line"]), "\n")
        records = lines.select(["path", "is_header"]).take(offsets[:-1])
        yield records.append_column("text", texts).filter(_is_non_empty_line(texts))
        pending_lines = [lines[offsets[-1] :]]


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in ("file", "start")
        ]
        start = 0
        for end in np.union1d(*run_ends):
            lines, start = batch[start:end], end
            yield tuple(
                lines[name][0].as_py() for name in ("file", "start", "length")
            ), lines
