"""Tests for shuffling distinct values across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.blocks import (
    Blocks,
    dictionary_encode_words,
    compress_indices,
    decompress_indices,
)
from tests.helpers import physical_plan
from tests.llm.helpers import documents, generate_text

TEXTS = [f"the the the {generate_text(i % 7, 30)}" for i in range(40)]
WORD_COUNTS = Counter(" ".join(TEXTS).encode().split())


@pytest.fixture(scope="module")
def blocks(spark):
    def count_words(batch):
        words, indices = dictionary_encode_words(
            pa.array(" ".join(batch["text"].to_pylist()).encode().split())
        )
        return {"words": words, "counts": pa.array(np.bincount(indices))}

    schema = "words array<binary>, counts array<bigint>"
    return Blocks.of(documents(spark, TEXTS), count_words, schema, block_bytes=700)


@given(st.lists(st.integers(0, 70_000)))
def test_index_compression_round_trips(indices):
    assert (
        decompress_indices(compress_indices(np.array(indices, np.int32))).tolist()
        == indices
    )


def test_totals_aggregate_across_all_blocks(blocks):
    totals_df = blocks.deal("words", "counts").totals()
    assert blocks.rows.count() > 10
    assert sorted(map(tuple, totals_df.drop("bucket").collect())) == sorted(
        WORD_COUNTS.items()
    )


def test_each_distinct_word_is_computed_once(spark, blocks):
    computed_count = spark.sparkContext.accumulator(0)

    def echo(words):
        computed_count.add(len(words))
        return words

    def compare(block):
        yield pa.record_batch({"same": [block["words"].equals(block["echo"])]})

    results = blocks.deal("words").compute_once(echo, pa.binary())
    comparison_df = blocks.reassemble(
        ["words"], {"echo": results}, compare, "same boolean"
    )
    assert {row.same for row in comparison_df.collect()} == {True}
    assert computed_count.value == len(WORD_COUNTS)
    assert "Bucketed: true" in physical_plan(comparison_df)


def test_blocks_do_not_leak_catalog_tables(spark, blocks):
    assert not [table for table in spark.catalog.listTables() if "blocks" in table.name]
