"""Tests for exact and approximate nearest-neighbour search against a brute-force baseline."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.functions.distances import squared_distances, word_count_distances
from carelake.operators import nearest
from carelake.operators.approx_nearest import (
    SearchSettings,
    ToleranceNotMetError,
    approx_nearest,
)
from carelake.plans.retrieval.queries import approx_nearest_vectors
from carelake.session import create_local_dataframe
from tests.helpers import collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, vector array<double>"


def pairwise_squared_distances(queries, points):
    return np.square(queries[:, None, :] - points[None, :, :]).sum(axis=2)


def test_squared_distances_are_numerically_stable_far_from_origin():
    points = np.array([[1e9, 0.0], [1e9, 0.001], [0.0, 1.0]])
    vectors = pa.array(points.tolist())
    assert squared_distances(vectors, vectors) == pytest.approx(
        pairwise_squared_distances(points, points)
    )


def test_word_count_distances_use_cosine_similarity():
    texts = [
        "a a b",
        "B, A; a!",
        "c",
        "a \N{KELVIN SIGN} café 57-year",
        "caf 57 year a",
        "c",
    ]

    def compute_distance(left, right):
        a, b = (
            Counter(map(str.lower, re.findall("[A-Za-z0-9]+", text)))
            for text in (left, right)
        )
        norm_product = np.linalg.norm(list(a.values())) * np.linalg.norm(
            list(b.values())
        )
        return 2 - 2 * sum(a[word] * b[word] for word in a) / norm_product

    expected = np.array(
        [[compute_distance(left, right) for right in texts] for left in texts]
    )
    assert word_count_distances(pa.array(texts), pa.array(texts)) == pytest.approx(
        expected
    )


def test_exact_search_prefilters_and_breaks_ties_by_id(
    spark, join_strategy, monkeypatch
):
    monkeypatch.setattr(nearest, "QUERIES_PER_TILE", 4)
    monkeypatch.setattr(nearest, "ITEMS_PER_TILE", 25)
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (90, 3)) * 1.0
    query_points = rng.integers(0, 3, (12, 3)) * 1.0
    points[::3] = points[0]
    item_kinds = ["x", "y", None] * 29 + ["rare"] * 3
    query_kinds = ["x", "rare", "absent", None] * 3
    items_df = create_local_dataframe(
        spark, zip(range(90), points, item_kinds), f"{ITEM_SCHEMA}, kind string"
    )
    queries_df = create_local_dataframe(
        spark, zip(range(12), query_points, query_kinds), items_df.schema
    )

    hits_df = nearest.exact_nearest(
        queries_df.withColumnRenamed("item_id", "query_id"),
        items_df,
        squared_distances,
        5,
        ["kind"],
    )

    expected = []
    for query_id, distances in enumerate(
        pairwise_squared_distances(query_points, points)
    ):
        candidates = [
            (d, i)
            for i, d in enumerate(distances)
            if query_kinds[query_id] in (None, item_kinds[i])
        ]
        expected += [
            (query_id, rank, i, d)
            for rank, (d, i) in enumerate(sorted(candidates)[:5], start=1)
        ]
    assert collect_sorted_rows(hits_df) == expected


@pytest.mark.parametrize("cell_size", [48, 2000])
def test_approx_neighbour_distances_are_within_tolerance_of_exact(spark, cell_size):
    points = np.random.default_rng(4).normal(size=(1200, 16))
    points[:400], points[400:500] = points[0], points[500:600]
    settings = SearchSettings(cell_size=cell_size)

    hits = collect_sorted_rows(
        approx_nearest(
            create_local_dataframe(spark, enumerate(points), ITEM_SCHEMA), 5, settings
        )
    )

    distances = pairwise_squared_distances(points, points)
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in range(1200) for rank in range(1, 6)
    ]
    assert len(
        {(query_id, item_id) for query_id, _, item_id, _ in hits if query_id != item_id}
    ) == len(hits)
    assert [d for *_, d in hits] == pytest.approx(
        [distances[q, i] for q, _, i, _ in hits]
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], hit[3], hit[2]))
    assert np.mean([d for *_, d in hits]) <= 1.1 * np.sort(distances)[:, 1:6].mean()


@pytest.mark.parametrize("size", [0, 1, 3, 30])
def test_approx_search_returns_full_neighbour_count_for_sparse_cells(spark, size):
    points = np.random.default_rng(5).normal(size=(size, 2))
    settings = SearchSettings(cell_size=4, spill=1)
    hits_df = approx_nearest(
        create_local_dataframe(spark, enumerate(points), ITEM_SCHEMA), 5, settings
    )
    assert len(set(collect_sorted_rows(hits_df, "query_id", "item_id"))) == size * min(
        5, size - 1
    )


def test_approx_search_raises_when_tolerance_is_not_met(spark):
    points = np.random.default_rng(6).normal(size=(400, 16))
    settings = SearchSettings(cell_size=8, spill=1, max_passes=1)
    with pytest.raises(ToleranceNotMetError):
        approx_nearest(
            create_local_dataframe(spark, enumerate(points), ITEM_SCHEMA), 5, settings
        )


def test_invalid_vectors_are_excluded_from_queries_and_neighbours(spark, odd_dir):
    pairs = collect_sorted_rows(
        approx_nearest_vectors(spark, odd_dir), "vec_id", "neighbour_id"
    )
    assert len(pairs) == 20 * 5
    assert {vec_id for pair in pairs for vec_id in pair} == set(range(20))
