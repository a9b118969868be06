"""Tests that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm import bpe
from carelake.llm.queries import tokenize_documents
from carelake.llm.tables import read_documents
from carelake.session import create_local_dataframe
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("block_bytes", [1, 3000, bpe.BLOCK_BYTES])
def test_token_ids_match_tiktoken_for_any_block_size(
    spark, vocabulary, expected_ids, block_bytes
):
    long_word = "".join(random.Random(1).choices("abcé", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        " " * 5000,
        *(generate_text(i % 5, 200) for i in range(12)),
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, block_bytes)
    actual = {
        row.doc_id: row[1:] for row in bpe.decode(encoded_df, vocabulary).collect()
    }
    assert actual == {
        i: (expected_ids(text), (text or "").encode()) for i, text in enumerate(texts)
    }


def test_unicode_pretokenization_matches_tiktoken(spark, vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x40000, 50),
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 4000])
        for i in range(0, len(code_points), 4000)
    ]
    actual = collect_by_id(bpe.encode(documents(spark, texts), vocabulary), "token_ids")
    assert [i for i, text in enumerate(texts) if actual[i] != expected_ids(text)] == []


@given(st.text("aabbeéß中", min_size=1, max_size=40))
def test_merges_bytes_in_rank_order(vocabulary, expected_ids, word):
    assert bpe.merge_bytes(word.encode(), vocabulary.ranks) == expected_ids(word)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[vocabulary.ranks[b"a"]], [], None, [None], [-1], [0, 10**6]]
    encoded_df = create_local_dataframe(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    decoded = collect_by_id(bpe.decode(encoded_df, vocabulary), "decoded")
    assert decoded == dict(enumerate([b"a", b"", None, None, None, None]))


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, expected_ids):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_by_id(bpe.encode(docs_df, vocabulary), "token_ids") == {
        1: expected_ids("a\ufffdb")
    }


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_query_returns_token_and_text_digests(spark, sample_dir, expected_ids):
    def summarize(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    actual = {
        row.doc_id: row[1:] for row in tokenize_documents(spark, sample_dir).collect()
    }
    assert actual == {doc_id: summarize(text or "") for doc_id, text in texts.items()}
