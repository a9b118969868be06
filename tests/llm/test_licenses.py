"""Tests for license detection, overlap resolution, and base phrase matching vs. a naive search."""

import random
import re
from re import _parser

from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.licenses import (
    BASE_PHRASES,
    Detection,
    Signature,
    load_signatures,
    resolve_overlaps,
    with_licenses,
)
from carelake.llm.queries import scan_licenses
from carelake.llm.tables import read_documents
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

LICENSES_BY_STATEMENT = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    " * the GNU General Public\n * License as published by the Free Software Foundation; either "
    "version 3 of the License, or (at your option) any later version.": ["gpl-3.0+"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Dual: MPL 2.0 or the BSD 3-Clause license": ["mpl-2.0", "bsd-3-clause"],
    "Copyright (c) 2021. Tous droits réservés.": ["copyright", "reserved"],
    "Er kommt mit dem Apache-Server vom MIT.": [],
    "The general public has a driving license; acc bypass.": [],
}


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    text = ""
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                text += chr(value)
            case "IN":
                text += generate_matching_text([rng.choice(value)], rng)
            case "RANGE":
                text += chr(rng.randint(*value))
            case "CATEGORY":
                text += "7"
            case "BRANCH":
                text += generate_matching_text(rng.choice(value[1]), rng)
            case _:
                min_repeats, max_repeats, subpattern = value
                count = rng.randint(min_repeats, min(max_repeats, min_repeats + 1))
                text += "".join(
                    generate_matching_text(subpattern, rng) for _ in range(count)
                )
    return text


def test_no_rule_can_match_without_its_keyword():
    signatures = load_signatures()
    rng = random.Random(0)
    assert len(signatures) > 250
    examples = [
        (rule, generate_matching_text(_parser.parse(rule.pattern), rng))
        for rule in signatures
        for _ in range(60)
    ]
    assert {
        text for rule, text in examples if set(rule.keywords).isdisjoint(text.split())
    } == set()
    assert {text for _, text in examples if text != " ".join(text.split())} == set()


def test_detects_most_specific_license(spark):
    result_df = with_licenses(documents(spark, list(LICENSES_BY_STATEMENT)))
    assert collect_by_id(result_df, "detections.label") == dict(
        enumerate(LICENSES_BY_STATEMENT.values())
    )


def test_positions_are_absolute_word_offsets_in_long_text(spark):
    texts = [
        f"{generate_text(1, 100_000)}\nCC-BY-NC; all RIGHTS_reserved",
        *EDGE_CASE_TEXTS,
    ]
    matched_row, *unmatched_rows = sorted(
        with_licenses(documents(spark, texts)).drop("text").collect()
    )
    assert matched_row.phrases == [("cc-by", 100_000), ("reserved", 100_003)]
    assert matched_row.detections == [
        ("cc-by-nc", 100_000, 100_003, 0.8),
        ("reserved", 100_003, 100_006, 0.6),
    ]
    assert (matched_row.labels, matched_row.score) == (
        ["cc-by", "cc-by-nc", "reserved"],
        0.8,
    )
    assert {(len(row.labels), row.score) for row in unmatched_rows} == {(0, 0.0)}


def test_rule_runs_only_when_keyword_is_present(spark):
    signatures = [Signature("own", 50, ("gate",), "house rules")]
    result_df = with_licenses(
        documents(spark, ["house rules", "gate: house rules"]), signatures
    )
    assert collect_by_id(result_df, "labels") == {0: [], 1: ["own"]}


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6), st.integers(1, 3))))
def test_overlaps_are_resolved_by_priority_then_length(spans):
    detections = [
        Detection(start, start + size, priority, i)
        for i, (start, size, priority) in enumerate(spans)
    ]
    resolved = resolve_overlaps(detections)
    assert all(
        first.end <= second.start
        for first, second in zip(resolved, resolved[1:], strict=False)
    )
    for dropped in set(detections) - set(resolved):
        overlapping = [
            other
            for other in resolved
            if other.start < dropped.end and dropped.start < other.end
        ]
        best_rank = max(
            (other.priority, other.end - other.start) for other in overlapping
        )
        assert best_rank >= (dropped.priority, dropped.end - dropped.start)


def test_query_finds_every_base_phrase(spark, sample_dir):
    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    rows = scan_licenses(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lowercased = texts[row.doc_id].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_offset = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        span = min(labels_by_offset, default=None), max(labels_by_offset, default=None)
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *span,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert set(labels_by_offset.values()) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) == bool(row.labels)
