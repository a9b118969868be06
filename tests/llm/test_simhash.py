"""Test SimHash fingerprints, the Gray-code index and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from carelake.llm.components import connected_components
from carelake.llm.gray_index import find_spanning_edges
from carelake.llm.queries import group_near_copies
from carelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from carelake.llm.tables import read_documents
from carelake.session import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    documents,
    generate_text,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_edges(fingerprints, max_distance):
    codes = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance, 1)
    ).tolist()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "x " * 70_000, generate_text(1, 40_000)], ids=range(12)
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 7), (4, 16_384), (1, 50), (7, 100)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, page_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(2**bit for bit in rng.sample(range(bit_width), n_bits))

    values = {0, 2**63, 2**64 - 1} | {
        flip_random_bits(2**64 // 3, 5, bit_width=14) for _ in range(600)
    }
    for _ in range(500):
        base_value = rng.getrandbits(64)
        values |= {
            base_value,
            flip_random_bits(base_value, distance + rng.choice([0, 0, 1])),
        }
    signed_values = [value - 2**63 for value in values]
    fingerprints_df = create_local_dataframe(
        spark, [[value] for value in signed_values], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, distance, page_size).collect()
    expected = [
        (signed_values[a], signed_values[b])
        for a, b in brute_force_edges(signed_values, distance)
    ]
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(signed_values, expected)


def test_connected_components_handles_long_chains_and_hubs(spark, join_strategy):
    rng = random.Random(2)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:], strict=False), *[(n, 999) for n in range(500, 800)]]
    edges += [tuple(rng.sample(range(100, 400), 2)) for _ in range(150)]
    result_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    assert collect_by_id(result_df, "root") == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_null_and_blank_texts_form_one_group(spark):
    groups = find_near_duplicate_groups(
        documents(spark, {5: None, 3: "", 9: " \n", 1: "some words"})
    )
    assert collect_by_id(groups, "component_id") == {5: 3, 3: 3, 9: 3, 1: 1}


def test_deduplication_keeps_exactly_one_row_per_group(spark, join_strategy):
    text_a, text_b, text_c = (generate_text(name, 3000) for name in "abc")
    duplicates = [(n, text_a.replace("a", "A")) for n in range(10, 300)]
    rows = [
        (4, f"{text_a} more"),
        *duplicates,
        (None, text_b),
        (7, text_b),
        (7, text_b),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, text_c),
        (4, f"{text_a} more"),
        (7, text_b),
    ]


def test_query_matches_brute_force_comparison(spark, sample_dir):
    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    ids = list(texts)
    fingerprints = list(map(plain_fingerprint, texts.values()))
    root_by_id = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_edges(fingerprints, 4)]
    )
    expected = [
        (doc_id, f"{value:016x}", root_by_id[doc_id])
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]
    assert collect_sorted_rows(group_near_copies(spark, sample_dir)) == sorted(expected)
