"""Align two sequences of line hashes. Both algorithms run in linear space."""

import bisect
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np

Lines = Sequence[Hashable]
Span = tuple[int, int, int, int]


def patience_diff(a: Lines, b: Lines) -> dict[int, int]:
    """Return a mapping from each aligned line's index in ``a`` to its index in ``b``.

    The common prefix and suffix are aligned first. The longest common subsequence of the lines that
    occur once on each side provides the anchors, and the process repeats on the gaps between them.
    """
    alignment: dict[int, int] = {}
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_stop, b_start, b_stop = _align_ends(a, b, gaps.pop(), alignment)
        unique_a, unique_b = _unique_lines(a, a_start, a_stop), _unique_lines(
            b, b_start, b_stop
        )
        anchors = _longest_increasing_subsequence(
            [(i, unique_b[line]) for line, i in unique_a.items() if line in unique_b]
        )
        for a_index, b_index in anchors:
            alignment[a_index] = b_index
            gaps.append((a_start, a_index, b_start, b_index))
            a_start, b_start = a_index + 1, b_index + 1
        if anchors:
            gaps.append((a_start, a_stop, b_start, b_stop))
    return alignment


def find_common_blocks(a: Lines, b: Lines) -> list[range]:
    """Return the index ranges of ``a`` whose lines also appear contiguously in ``b``.

    Blocks are extended from patience diff matches. A diff omits moved or repeated lines, so each
    shared line that is still uncovered then seeds a block from its first occurrence in ``b``.
    """
    first_index_in_b = {line: i for i, line in reversed(list(enumerate(b)))}
    fallback_matches = [
        (i, first_index_in_b[line])
        for i, line in enumerate(a)
        if line in first_index_in_b
    ]
    blocks, is_covered = [], [False] * len(a)
    for a_index, b_index in [*sorted(patience_diff(a, b).items()), *fallback_matches]:
        if is_covered[a_index]:
            continue
        start = a_index
        stop = a_index + 1
        offset = b_index - a_index
        while min(start, start + offset) > 0 and a[start - 1] == b[start - 1 + offset]:
            start -= 1
        while stop < min(len(a), len(b) - offset) and a[stop] == b[stop + offset]:
            stop += 1
        is_covered[start:stop] = [True] * (stop - start)
        blocks.append(range(start, stop))
    return blocks


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence, using Hirschberg's algorithm."""
    common_lines = set(a) & set(b)
    original_indices = [i for i, line in enumerate(a) if line in common_lines]
    a, b = np.array([a[i] for i in original_indices]), np.array(
        [line for line in b if line in common_lines]
    )
    alignment: dict[int, int] = {}
    spans = [(0, len(a), 0, len(b))]
    while spans:
        a_start, a_stop, b_start, b_stop = _align_ends(a, b, spans.pop(), alignment)
        b_slice = b[b_start:b_stop]
        if a_stop - a_start == 1 and a[a_start] in b_slice:
            alignment[a_start] = b_start + int(np.argmax(b_slice == a[a_start]))
        elif a_stop - a_start > 1 and len(b_slice):
            a_mid = (a_start + a_stop) // 2
            prefix_lengths = _lcs_lengths(a[a_start:a_mid], b_slice)
            suffix_lengths = _lcs_lengths(a[a_mid:a_stop][::-1], b_slice[::-1])[::-1]
            b_split = b_start + int(np.argmax(prefix_lengths + suffix_lengths))
            spans += [
                (a_start, a_mid, b_start, b_split),
                (a_mid, a_stop, b_split, b_stop),
            ]
    return sorted(original_indices[i] for i in alignment)


def _align_ends(a: Lines, b: Lines, span: Span, alignment: dict[int, int]) -> Span:
    """Add a span's common prefix and suffix to ``alignment`` and return the remaining span."""
    a_start, a_stop, b_start, b_stop = span
    while a_start < a_stop and b_start < b_stop and a[a_start] == b[b_start]:
        alignment[a_start] = b_start
        a_start, b_start = a_start + 1, b_start + 1
    while a_start < a_stop and b_start < b_stop and a[a_stop - 1] == b[b_stop - 1]:
        a_stop, b_stop = a_stop - 1, b_stop - 1
        alignment[a_stop] = b_stop
    return a_start, a_stop, b_start, b_stop


def _unique_lines(lines: Lines, start: int, stop: int) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {lines[i]: i for i in range(start, stop) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect.bisect(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for line in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == line))
        )
    return lengths
