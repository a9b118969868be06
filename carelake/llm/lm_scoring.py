"""Score texts by code length under context-tree weighting, alongside a unigram baseline.

Both models tokenize text into ASCII-lowercased words followed by an end token. They are fitted on
counts from the full training split, without pruning. Neither model is broadcast: each block of
documents looks up only the words and byte n-grams it contains.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from carelake.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Fields,
    dictionary_encode_words,
    argsort_by_hash,
    lengths_to_offsets,
    compress_indices,
    decompress_indices,
)
from carelake.llm.context_tree import with_code_lengths
from carelake.llm.expressions import null_to_empty
from carelake.session import materialize_with_metrics

# Words never contain whitespace, so these sentinels cannot collide with text.
END, PADDING = b"\n", b"\t"
NGRAMS_PER_BATCH = 2**21


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 3,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    The result contains ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the text under context-tree weighting with ``depth`` bytes
      of context, along with ``n_bytes`` (the length of the space-joined words plus the end token)
      and ``bits_per_byte``;
    - ``base_score``: the unigram log10 probability with additive ``smoothing``, along with
      ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    Null or empty text consists of just the end token. A null ``held_out`` is treated as true.
    Duplicate rows are counted once per occurrence. With no training data, each byte costs eight
    bits. Ids are passed through unchanged, and other columns are dropped.
    """
    texts_df = docs.select(
        "doc_id", coalesce(held_out, lit(True)), null_to_empty("text").cast("binary")
    ).toDF("doc_id", "held_out", "text")
    doc_id_type = texts_df.dtypes[0][1]
    blocks = Blocks.of(
        texts_df,
        lambda rows: _count_block(rows, depth),
        f"doc_ids array<{doc_id_type}>, held_out array<boolean>, lengths array<int>, slots binary, "
        "words array<binary>, word_counts array<bigint>, "
        "grams array<bigint>, gram_counts array<bigint>",
        block_bytes,
    )
    words = blocks.deal("words", "word_counts")
    ngrams = blocks.deal("grams", "gram_counts")
    word_totals_df, train_metrics = materialize_with_metrics(
        words.totals(),
        tokens=zeroifnull(F.sum("count")),
        types=count_if(col("count") > 0),
    )
    smoothed_total = train_metrics["tokens"] + smoothing * (train_metrics["types"] + 1)

    def score_block(block: Fields) -> Iterator[pa.RecordBatch]:
        word_indices = decompress_indices(block["slots"])
        doc_offsets = lengths_to_offsets(block["lengths"])[:-1]
        counts = block["word_totals"].to_numpy()
        word_scores = np.log10((counts + smoothing) / smoothed_total)
        padded_texts = _build_padded_texts(
            block["words"].take(word_indices), block["lengths"], depth
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"],
                "held_out": block["held_out"],
                "n_tokens": block["lengths"].cast(pa.int64()),
                "n_known": np.add.reduceat(
                    (counts > 0)[word_indices], doc_offsets, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_offsets), train_metrics["tokens"]),
                "base_score": np.add.reduceat(word_scores[word_indices], doc_offsets),
                "n_bytes": np.array([len(text) - depth for text in padded_texts]),
                "bits": _code_lengths(
                    padded_texts, block["grams"], block["gram_bits"], depth
                ),
            }
        )

    scored_df = blocks.reassemble(
        ["doc_ids", "held_out", "lengths", "slots", "words", "grams"],
        {
            "word_totals": words.look_up(word_totals_df, "count"),
            "gram_bits": ngrams.look_up(
                with_code_lengths(ngrams.totals(), depth), "bits"
            ),
        },
        score_block,
        f"doc_id {doc_id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, n_bytes bigint, bits double",
    )
    return scored_df.select(
        *scored_df.drop("n_bytes", "bits").columns,
        (-col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_block(rows: pa.Table, depth: int) -> Fields:
    """Return a block's distinct words and n-grams, with their counts over its training rows."""
    tokens_per_doc = [
        pa.array([*text.as_py().lower().split(), END], pa.binary())
        for text in rows["text"]
    ]
    tokens = pa.concat_arrays(tokens_per_doc)
    lengths = pa.array(map(len, tokens_per_doc), pa.int32())
    words, word_indices = dictionary_encode_words(tokens)
    is_training = ~rows["held_out"].to_numpy()
    word_counts = np.bincount(
        word_indices[np.repeat(is_training, lengths)], minlength=len(words)
    )

    partial_counts = []
    for ngrams, doc_indices in _iter_ngram_batches(
        _build_padded_texts(tokens, lengths, depth), depth
    ):
        encoded = ngrams.dictionary_encode()
        partial_counts.append(
            (encoded.dictionary, np.bincount(encoded.indices, is_training[doc_indices]))
        )
    ngrams, counts = (
        np.concatenate(column) for column in zip(*partial_counts, strict=True)
    )
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    sort_order = argsort_by_hash(pa.array(ngrams))
    return {
        "doc_ids": rows["doc_id"].combine_chunks(),
        "held_out": rows["held_out"].combine_chunks(),
        "lengths": lengths,
        "slots": compress_indices(word_indices),
        "words": words,
        "word_counts": pa.array(word_counts),
        "grams": pa.array(ngrams[sort_order]),
        "gram_counts": pa.array(
            np.bincount(inverse_indices, counts).astype(np.int64)[sort_order]
        ),
    }


def _build_padded_texts(tokens: pa.Array, lengths: pa.Array, depth: int) -> list[bytes]:
    """Join each text's words with spaces, append ``END`` and left-pad for the initial context."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), tokens), b" "
    )
    return [PADDING * depth + text.as_py().rstrip() + END for text in joined]


def _iter_ngram_batches(
    padded_texts: list[bytes], depth: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of the n-grams ending at each text byte, with their document indices."""
    offsets = lengths_to_offsets(np.array([len(text) for text in padded_texts]))
    buffer = b"".join([*padded_texts, PADDING * 8])
    windows = np.ndarray(offsets[-1], "<i8", buffer, strides=1)
    for start in range(0, len(windows), NGRAMS_PER_BATCH):
        ngrams = windows[start : start + NGRAMS_PER_BATCH] & (256 ** (depth + 1) - 1)
        ngrams_per_doc = np.diff(np.clip(offsets, start, start + len(ngrams)))
        doc_indices = np.repeat(
            np.arange(len(padded_texts), dtype=np.int32), ngrams_per_doc
        )
        is_text = ngrams >> 8 * depth != ord(PADDING)
        yield pa.array(ngrams[is_text]), doc_indices[is_text]


def _code_lengths(
    padded_texts: list[bytes], ngram_vocab: pa.Array, ngram_bits: pa.Array, depth: int
) -> np.ndarray:
    return sum(
        np.bincount(
            doc_indices,
            ngram_bits.take(pc.index_in(ngrams, ngram_vocab)),
            minlength=len(padded_texts),
        )
        for ngrams, doc_indices in _iter_ngram_batches(padded_texts, depth)
    )
