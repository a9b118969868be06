"""Detect license and rights statements using ordered signature rules.

Text is normalized to lowercase words, so punctuation, comment markers and line breaks are ignored.
Each rule in ``license_rules.txt`` is a regular expression over those words, and runs only if the
text contains one of its keywords. When detections overlap, the higher-priority one is kept. A
detection contained in another of equal or higher priority is suppressed.
"""

import bisect
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    sort_array,
    udf,
    zeroifnull,
)

from carelake.llm.expressions import null_to_empty
from carelake.llm.rows import with_struct_fields

RULES_FILE = Path(__file__).with_name("license_rules.txt")
TOP_PRIORITY = 100
# Phrase-to-label mapping. Every occurrence is reported, independently of the rules.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Expansions of the {name} placeholders in rule patterns.
PATTERN_MACROS = {
    "{license}": "licen[cs]e",
    "{under}": "(?:licen[cs]ed|released|distributed|available|published|provided|covered) "
    "(?:under|by) (?:the terms of )?(?:the |an? )?",
    "{v}": "(?:version |ver |v ?)?",
    "{suffix}": "(?:v?| version | | v ?)",
    "{cc}": "(?:cc|creative commons)",
    "{gpl}": "general public licen[cs]e(?: as published by the free software foundation)?"
    "(?: either)?",
    "{later}": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?later",
    "{spdx}": "spdx license identifier",
}
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()
SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<label: string, start: bigint>>, "
    "detections array<struct<label: string, start: bigint, end: bigint, confidence: double>>"
)


class Signature(NamedTuple):
    """A detection rule. Every match of ``pattern`` must contain one of ``keywords`` as a word."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match of the rule at index ``order``, spanning word offsets ``[start, end)``."""

    start: int
    end: int
    priority: int
    order: int


def load_signatures(path: Path = RULES_FILE) -> list[Signature]:
    """Load rules, one per line: label, priority, comma-separated keywords and pattern."""
    signatures = []
    for line in path.read_text(encoding="utf-8").splitlines():
        if line and not line.startswith("#"):
            label, priority, keywords, pattern = line.split(maxsplit=3)
            pattern = re.sub(
                r"\{[a-z]+\}", lambda match: PATTERN_MACROS[match[0]], pattern
            )
            signatures.append(
                Signature(label, int(priority), tuple(keywords.split(",")), pattern)
            )
    return signatures


def with_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan each document's full text and add license columns. Positions are 0-based word offsets.

    - ``n_words``: the word count;
    - ``phrases``: the label and start of each ``BASE_PHRASES`` occurrence;
    - ``detections``: the label, start, end and confidence of rule matches after overlap resolution;
    - ``labels``: the sorted, distinct labels from both arrays;
    - ``score``: the highest confidence.

    Null or empty texts and texts with no statement get empty arrays and a score of 0. Ties between
    detections with the same span and priority go to the earlier rule.
    """
    rules = list(load_signatures() if signatures is None else signatures)
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword.encode()].append(rule_id)
    keywords = frozenset(rule_ids_by_keyword)

    @udf(SCAN_SCHEMA, useArrow=True)
    def scan_text(text: bytes) -> tuple:
        words = text.translate(WORD_TRANSLATION_TABLE).split()
        normalized_text = b" %b " % b" ".join(words)
        phrases = [
            (label, start)
            for phrase, label in BASE_PHRASES.items()
            if phrase.encode() in normalized_text
            for start, _ in _find_word_spans(phrase, normalized_text)
        ]
        candidate_rule_ids = {
            rule_id
            for keyword in keywords.intersection(words)
            for rule_id in rule_ids_by_keyword[keyword]
        }
        resolved = resolve_overlaps(
            Detection(start, end, rules[rule_id].priority, rule_id)
            for rule_id in candidate_rule_ids
            for start, end in _find_word_spans(rules[rule_id].pattern, normalized_text)
        )
        detections = [
            (rules[rule_id].label, start, end, priority / TOP_PRIORITY)
            for start, end, priority, rule_id in resolved
        ]
        return len(words), sorted(phrases, key=lambda phrase: phrase[1]), detections

    labels = array_union(col("phrases.label"), col("detections.label"))
    return with_struct_fields(
        docs, scan_text(null_to_empty("text").cast("binary"))
    ).withColumns(
        {
            "labels": sort_array(labels),
            "score": zeroifnull(array_max("detections.confidence")),
        }
    )


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Return non-overlapping detections in text order.

    Detections are selected greedily by descending priority, then descending length. Any that
    overlaps an already selected detection is dropped.
    """
    selected: list[Detection] = []
    for candidate in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.order, d.start)
    ):
        index = bisect.bisect(selected, candidate.start, key=lambda d: d.end)
        if index == len(selected) or selected[index].start >= candidate.end:
            selected.insert(index, candidate)
    return selected


def _find_word_spans(pattern: str, normalized_text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the word span of each match. Every word must have exactly one space on each side."""
    byte_offset, word_offset = 0, 0
    for match in re.finditer(b" (?:%b)(?= )" % pattern.encode(), normalized_text):
        word_offset += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_offset, word_offset + match[0].count(b" ")
