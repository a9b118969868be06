"""Tests for language model scores against a bitwise context-tree coder and a unigram baseline."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from carelake.llm.lm_scoring import score_texts
from carelake.llm.queries import score_documents
from carelake.llm.tables import read_documents
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


class SequentialCoder:
    """Textbook context-tree weighting (CTW) coder that updates the context path after each bit."""

    def __init__(self, depth):
        self.depth = depth
        # Per node: zero count, one count, own log probability and children's log probability.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0))

    def log10_probability(self, text, learn=False):
        data = b"\t" * self.depth + b" ".join(tokenize_words(text)) + b"\n"
        log_prob = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for i in range(8):
                log_prob += self._step(
                    bits[:i], data[pos - self.depth : pos], int(bits[i]), learn
                )
        return log_prob / math.log(10)

    def _step(self, bit_prefix, context, bit, learn):
        """Return the change in the root's weighted log probability for one bit."""
        delta = 0.0
        for offset in range(self.depth + 1):
            node_key = bit_prefix, context[offset:]
            *counts, node_logp, children_logp = self.nodes[node_key]
            new_node_logp = node_logp + math.log(
                (counts[bit] + 0.5) / (sum(counts) + 1)
            )
            new_children_logp = children_logp + delta if offset else new_node_logp
            delta = np.logaddexp(new_node_logp, new_children_logp) - np.logaddexp(
                node_logp, children_logp
            )
            if learn:
                counts[bit] += 1
                self.nodes[node_key] = *counts, new_node_logp, new_children_logp
        return delta


def tokenize_words(text):
    return (text or "").encode().lower().split()


def expected_baseline_scores(texts, is_held_out):
    tokens = {doc_id: [*tokenize_words(text), "end"] for doc_id, text in texts.items()}
    counts = Counter(token for i in tokens if not is_held_out(i) for token in tokens[i])
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return {
        doc_id: (
            is_held_out(doc_id),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in doc_tokens
                )
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


@pytest.mark.parametrize(("depth", "block_bytes"), [(2, 10**6), (3, 300), (5, 1)])
def test_scores_match_sequential_coder(spark, depth, block_bytes):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(i % 9, 40) for i in range(12))])
    )
    coder = SequentialCoder(depth)
    for doc_id, text in texts.items():
        if doc_id % 4:
            coder.log10_probability(text, learn=True)
    held_out = col("doc_id") % 4 == 0
    rows = score_texts(
        documents(spark, texts), held_out, depth, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row[1:6] for row in rows} == expected_baseline_scores(
        texts, lambda i: i % 4 == 0
    )
    for row in rows:
        assert row.score == pytest.approx(coder.log10_probability(texts[row.doc_id]))
        assert row.bits_per_byte * row.n_bytes == pytest.approx(
            -row.score / math.log10(2)
        )


def test_untrained_model_scores_eight_bits_per_byte_at_any_length(spark):
    texts = ["ab", None, "word " * 900_000]
    scored_df = score_texts(documents(spark, texts), lit(None))
    actual = {
        row.doc_id: (row.n_bytes, round(row.bits_per_byte, 9))
        for row in scored_df.collect()
    }
    assert actual == {0: (3, 8), 1: (1, 8), 2: (4_500_000, 8)}


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    texts = [
        generate_text("new", 300),
        generate_text("new", 300)[::-1],
        *(generate_text(i, 300) for i in range(30)),
    ]
    bits_per_byte = collect_by_id(
        score_texts(documents(spark, texts), col("doc_id") < 2), "bits_per_byte"
    )
    assert bits_per_byte[0] < 2.5 < 5 < bits_per_byte[1]


def test_query_holds_out_ten_percent_and_trains_on_the_rest(spark, sample_dir):
    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    rows = score_documents(spark, sample_dir).collect()
    expected = expected_baseline_scores(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert {row.doc_id: row[1:6] for row in rows} == expected
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
