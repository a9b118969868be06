"""Tests for patience diff and longest common subsequence (LCS) alignment."""

from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.alignment import (
    find_common_blocks,
    longest_common_subsequence,
    patience_diff,
)

LINES = st.lists(st.integers(0, 6), max_size=25)
UNIQUE_LINES = st.lists(st.integers(0, 20), unique=True)


def lcs_length(a, b):
    @cache
    def suffix_lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        if a[i] == b[j]:
            return 1 + suffix_lcs_length(i + 1, j + 1)
        return max(suffix_lcs_length(i + 1, j), suffix_lcs_length(i, j + 1))

    return suffix_lcs_length(0, 0)


@given(LINES, LINES)
def test_lcs_returns_common_subsequence_of_maximum_length(a, b):
    indices = longest_common_subsequence(a, b)
    b_iter = iter(b)
    assert all(a[i] in b_iter for i in indices)
    assert len(set(indices)) == lcs_length(a, b)


@given(LINES, LINES)
def test_patience_diff_aligns_equal_lines_in_order(a, b):
    aligned = sorted(patience_diff(a, b).items())
    assert all(a[i] == b[j] for i, j in aligned)
    assert [j for _, j in aligned] == sorted({j for _, j in aligned})


@given(UNIQUE_LINES, UNIQUE_LINES)
def test_patience_diff_is_optimal_for_unique_lines(a, b):
    assert len(patience_diff(a, b)) == lcs_length(a, b)


def test_patience_diff_prefers_unique_line_over_repeated_lines():
    assert patience_diff("x}}}U", "yU}}}") == {4: 1}


@given(st.text("abcde", max_size=25), st.text("abcdf", max_size=25))
def test_common_blocks_occur_in_both_inputs_and_cover_all_shared_lines(a, b):
    blocks = find_common_blocks(a, b)
    assert all(a[block.start : block.stop] in b for block in blocks)
    assert {i for block in blocks for i in block} == {
        i for i, line in enumerate(a) if line in b
    }
