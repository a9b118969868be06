"""Pairwise distance matrices between a block of queries and a batch of items."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.functions.word_counts import WordCounts

Metric = Callable[[pa.Array, pa.Array], np.ndarray]


def squared_distances(queries: pa.ListArray, items: pa.ListArray) -> np.ndarray:
    """Compute squared Euclidean distances between equal-length dense vectors, as doubles."""
    query_matrix = as_matrix(queries)
    item_matrix = as_matrix(items)
    sq_norms = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
        item_matrix
    ).sum(axis=1)
    distances = sq_norms - 2 * query_matrix @ item_matrix.T
    # The matrix product is fast but loses precision for near-identical vectors, so recompute those.
    for query, row, is_close in zip(
        query_matrix, distances, distances < sq_norms / 1000, strict=True
    ):
        row[is_close] = np.square(item_matrix[is_close] - query).sum(axis=1)
    return distances


def word_count_distances(queries: pa.StringArray, items: pa.StringArray) -> np.ndarray:
    """Compute squared distances between the L2-normalized word count vectors of texts.

    Duplicate items are tokenized only once, and the product uses only the shared vocabulary.
    """
    encoded_items = items.dictionary_encode()
    query_counts = WordCounts.of(queries)
    item_counts = WordCounts.of(encoded_items.dictionary)
    vocab = query_counts.vocabulary.filter(
        pc.is_in(query_counts.vocabulary, item_counts.vocabulary)
    )
    query_matrix, item_matrix = (
        wc.dense(index_in(wc.vocabulary, vocab), len(vocab))
        for wc in (query_counts, item_counts)
    )
    norm_products = np.sqrt(
        np.outer(query_counts.squared_lengths(), item_counts.squared_lengths())
    )
    distances = 2 - 2 * (query_matrix @ item_matrix.T) / np.maximum(norm_products, 1)
    return distances.take(encoded_items.indices.to_numpy(), axis=1)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix of doubles with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def index_in(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
