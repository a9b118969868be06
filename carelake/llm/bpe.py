"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens ("words") with their positions. The distinct words are shuffled,
encoded and joined back, and each text's token ids are reassembled by position. ``blocks``
aggregates occurrences before the shuffle, which keeps frequent words from becoming hot keys.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from carelake.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Fields,
    dictionary_encode_words,
    lengths_to_offsets,
    compress_indices,
    decompress_indices,
)
from carelake.llm.expressions import null_to_empty
from carelake.llm.pre_tokens import splitter

# The pre-tokenization pattern that the public rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 * 2**20
TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ids. A token's id is also its merge rank: lower ids are merged first."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        entries = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def token_bytes(self) -> pa.Array:
        """Return an array of token bytes indexed by token id, with nulls for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``token_ids``, with no special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Document ids
    are passed through unchanged, so they may be null or duplicated. Other columns are dropped.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    token_dtype = np.min_scalar_type(max(vocabulary.ranks.values())).newbyteorder("<")
    pre_tokenize = splitter(vocabulary.split_pattern)

    def pre_tokenize_block(rows: pa.Table) -> Fields:
        words_per_doc = [
            pa.array(pre_tokenize(text.as_py()), pa.binary()) for text in rows["text"]
        ]
        words, indices = dictionary_encode_words(pa.concat_arrays(words_per_doc))
        return {
            "doc_ids": rows["doc_id"].combine_chunks(),
            "lengths": pa.array(map(len, words_per_doc), pa.int32()),
            "slots": compress_indices(indices),
            "words": words,
        }

    def encode_words(words: pa.Array) -> pa.Array:
        ids_per_word = (
            merge_bytes(word, broadcast_ranks.value)
            for word in words.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [np.array(ids, token_dtype).tobytes() for ids in ids_per_word], pa.binary()
        )

    def assemble_token_ids(block: Fields) -> Iterator[pa.RecordBatch]:
        indices = decompress_indices(block["slots"])
        offsets = lengths_to_offsets(block["lengths"])
        for start in range(0, len(block["lengths"]), TEXTS_PER_BATCH):
            stop = min(start + TEXTS_PER_BATCH, len(block["lengths"]))
            doc_ids = block["doc_ids"][start:stop]
            lengths = block["lengths"][start:stop]
            encoded_words = block["word_ids"].take(
                indices[offsets[start] : offsets[stop]]
            )
            encoded_docs = _concat_segments(encoded_words, lengths).to_pylist()
            token_ids = [
                np.frombuffer(packed, token_dtype).astype(np.int32)
                for packed in encoded_docs
            ]
            yield pa.record_batch({"doc_id": doc_ids, "token_ids": pa.array(token_ids)})

    doc_id_type = docs.select("doc_id").dtypes[0][1]
    blocks = Blocks.of(
        docs.select("doc_id", make_valid_utf8(null_to_empty("text"))).toDF(
            "doc_id", "text"
        ),
        pre_tokenize_block,
        f"doc_ids array<{doc_id_type}>, lengths array<int>, slots binary, words array<binary>",
        block_bytes,
    )
    word_ids = blocks.deal("words").compute_once(encode_words, pa.binary())
    return blocks.reassemble(
        ["doc_ids", "lengths", "slots"],
        {"word_ids": word_ids},
        assemble_token_ids,
        f"doc_id {doc_id_type}, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id. Ids are resolved with
    a map-side lookup in a broadcast table, which preserves their order without a shuffle or sort.
    """
    broadcast_token_bytes = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    @arrow_udf("binary")
    def decode_batch(token_id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(token_id_lists), TEXTS_PER_BATCH)
        texts = [
            _decode_tokens(
                token_id_lists.slice(start, TEXTS_PER_BATCH),
                broadcast_token_bytes.value,
            )
            for start in starts
        ]
        return pa.chunked_array(texts, pa.binary()).combine_chunks()

    return encoded_df.withColumn("decoded", decode_batch("token_ids"))


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-rank adjacent pair, leftmost first.

    Candidate merges are kept in a heap, so even a multi-megabyte word takes only O(n log n) steps.
    """
    get_rank, size = ranks.get, len(word)
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    # Doubly linked list indexed by start offset: each token's end and the previous token's start.
    token_end = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start > 0 and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(word[start : token_end[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, token_end[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_end[:size]) if end]


def _decode_tokens(token_id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    token_ids = token_id_lists.flatten()
    is_in_range = pc.and_(
        pc.greater_equal(token_ids, 0), pc.less(token_ids, len(token_bytes))
    )
    tokens = token_bytes.take(pc.if_else(is_in_range, token_ids, None))
    texts = _concat_segments(tokens, pc.list_value_length(token_id_lists).fill_null(0))
    return pc.if_else(token_id_lists.is_valid(), texts, None)


def _concat_segments(values: pa.Array, lengths: pa.Array) -> pa.Array:
    """Concatenate the byte strings within each consecutive segment of the given lengths."""
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), values), b""
    )
