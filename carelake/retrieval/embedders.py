"""Text embedders for similarity search."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carelake.functions.distances import (
    Metric,
    as_lists,
    squared_distances,
    word_count_distances,
)
from carelake.functions.word_counts import WordCounts

BatchEncoder = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class Embedder:
    """An embedding function and its distance metric.

    ``embed`` transforms a DataFrame with a ``text`` column, and ``metric`` compares the values in
    ``column``. A vector store records ``name`` so it is never queried with a different embedder.
    """

    name: str
    embed: Callable[[DataFrame], DataFrame]
    column: str = "embedding"
    metric: Metric = squared_distances


def word_counts() -> Embedder:
    """Create an embedder for exact lexical search.

    Text is stored unchanged because it is the most compact representation of its word counts.
    """
    return Embedder("word counts", lambda df: df, "text", word_count_distances)


def hashed_words(dimensions: int = 128) -> Embedder:
    """Create a random projection embedder over each text's word set (Achlioptas, PODS 2001).

    Each word contributes a +1/-1 vector derived from its hash. Unlike feature hashing, this
    avoids bucket collisions between words.
    """

    def hash_to_signs(word: str) -> np.ndarray:
        digest = hashlib.shake_128(word.encode()).digest(dimensions)
        return np.frombuffer(digest, np.uint8) % 2 * 2.0 - 1

    def encode(texts: Sequence[str]) -> np.ndarray:
        counts = WordCounts.of(pa.array(texts))
        words = counts.vocabulary.to_pylist()
        has_word = counts.dense(np.arange(len(words)), len(words)) > 0
        return has_word @ np.reshape(
            [hash_to_signs(word) for word in words], (len(words), dimensions)
        )

    return create_model_embedder(
        f"words hashed to {dimensions}", lambda: encode, batch_size=1024
    )


def create_model_embedder(
    name: str, load_model: Callable[[], BatchEncoder], batch_size: int = 256
) -> Embedder:
    """Create an embedder from a model that maps texts to a matrix, such as a sentence encoder.

    ``load_model`` runs once per task. Texts are deduplicated within each Arrow batch before
    encoding, and the vectors are L2-normalized.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_model()
        for texts in batches:
            dict_encoded = texts.dictionary_encode()
            model_batches = batched(dict_encoded.dictionary.to_pylist(), batch_size)
            vectors = np.vstack([encode(batch) for batch in model_batches])
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            unit_vectors = (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
            yield as_lists(unit_vectors[dict_encoded.indices.to_numpy()])

    def embed(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "embedding", arrow_udf(encode_batches, "array<float>")("text")
        )

    return Embedder(name, embed)
