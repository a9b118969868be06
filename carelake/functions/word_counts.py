"""Word counts for a batch of texts, computed with Arrow and NumPy inside a task.

Texts are tokenized into lowercased runs of ASCII letters and digits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_CHARACTERS = "A-Za-z0-9"


@dataclass(frozen=True)
class WordCounts:
    """A sparse document-term matrix in coordinate (COO) format.

    ``vocabulary[word[i]]`` occurs ``count[i]`` times in document ``text[i]``.
    """

    texts: int
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "WordCounts":
        tokens = pc.split_pattern_regex(pc.ascii_lower(texts), f"[^{WORD_CHARACTERS}]+")
        is_word = pc.not_equal(tokens.flatten(), "")
        row_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).dictionary_encode()
        width = max(len(words.dictionary), 1)
        flat_idx, counts = np.unique(
            row_idx * width + words.indices.to_numpy(), return_counts=True
        )
        return cls(
            len(texts), words.dictionary, flat_idx // width, flat_idx % width, counts
        )

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each text's count vector."""
        return np.bincount(self.text, weights=self.count**2, minlength=self.texts)

    def dense(self, word_to_column: np.ndarray, num_columns: int) -> np.ndarray:
        """Return a dense count matrix with one row per text, dropping words mapped to column -1."""
        col_idx = word_to_column[self.word]
        mask = col_idx >= 0
        flat_idx = (self.text * num_columns + col_idx)[mask]
        sums = np.bincount(
            flat_idx, weights=self.count[mask], minlength=self.texts * num_columns
        )
        return sums.reshape(self.texts, num_columns)
