"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted from counts.

A byte is encoded as eight binary decisions. Each decision is identified by the bits before it and
has a context tree over the preceding bytes. A node's weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities, which
mixes all depths. These probabilities depend only on counts, not on input order, so the trees can be
built from an aggregate of the corpus.

A *gram* is a little-endian integer of ``depth`` context bytes and the byte that follows them. A
node's key is its decision followed by its context, most recent byte first, so ``key >> 8`` is its
parent's key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, shiftright, xxhash64

from carelake.session import materialize_with_metrics, shuffle_partitions

# Subtrees rooted at this depth are built on executors. At most 255 * 257 nodes lie above them.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_GROUP = 50_000


@dataclass(frozen=True)
class Level:
    """The nodes at one depth, sorted by key. ``trust`` is the weight of each node's KT estimate."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> "Level":
        """Build a level by summing entries per key. Omit ``log_children`` for leaf nodes."""
        keys, node_index = np.unique(keys, return_inverse=True)
        zeros = np.bincount(node_index, zeros)
        ones = np.bincount(node_index, ones)
        log_estimate = _log_kt(zeros, ones)
        if log_children is None:
            return cls(keys, zeros, ones, log_estimate, np.ones(len(keys)))
        log_total = np.logaddexp(log_estimate, np.bincount(node_index, log_children))
        return cls(
            keys, zeros, ones, log_total - math.log(2), np.exp(log_estimate - log_total)
        )

    def parents(self) -> "Level":
        return self.of(self.keys >> 8, self.zeros, self.ones, self.log_weighted)

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_probability: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of ``bits``, mixing each node's estimate with its child's."""
        node_index = np.searchsorted(self.keys, keys)
        zeros = self.zeros[node_index]
        ones = self.ones[node_index]
        weight = self.trust[node_index]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probability


def with_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Add ``bits``, the code length of each gram's last byte given its context.

    ``grams`` must have one row per gram ``value``, with its training ``count``, which may be zero.
    A subtree holds at most ``256 ** (depth - 1)`` grams, regardless of its context's frequency.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")
    grams, metrics = materialize_with_metrics(grams, n_grams=count("*"))
    n_partitions = shuffle_partitions(grams.sparkSession)
    subtree_key = shiftright("value", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    n_groups = max(n_partitions, metrics["n_grams"] // GRAMS_PER_GROUP)
    grouped = grams.withColumn("group", pmod(xxhash64(subtree_key), lit(n_groups)))
    subtrees = grouped.repartition(n_partitions, "group").groupBy("group")

    def compute_root_stats(group: pa.Table) -> pa.Table:
        roots = _subtree_levels(group, depth)[-1]
        columns = [roots.keys >> 8, roots.zeros, roots.ones, roots.log_weighted]
        return pa.table(columns, ["parent", "zeros", "ones", "log_weighted"])

    root_stats = subtrees.applyInArrow(
        compute_root_stats,
        "parent bigint, zeros double, ones double, log_weighted double",
    )
    parent_totals = (
        root_stats.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    )
    depth_one = Level.of(*[column.to_numpy() for column in parent_totals.columns])
    top_levels = [depth_one, depth_one.parents()]

    def compute_code_lengths(group: pa.Table) -> pa.Table:
        keys, bits = _binary_decisions(group["value"].to_numpy(), depth)
        probability = 0.0
        for level in _subtree_levels(group, depth) + top_levels:
            probability = level.mix(keys, bits, probability)
            keys = keys >> 8
        lengths = -np.log2(probability).reshape(-1, 8).sum(axis=1)
        return group.drop_columns("group").append_column("bits", pa.array(lengths))

    return subtrees.applyInArrow(
        compute_code_lengths, f"{grams.schema.toDDL()}, bits double"
    )


def _binary_decisions(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf keys and outcomes of each gram's eight binary decisions."""
    byte, context = np.divmod(grams[:, None], 256**depth)
    prefixes = (byte + 256) >> np.arange(7, -1, -1)
    return ((prefixes >> 1) << 8 * depth | context).ravel(), (prefixes & 1).ravel()


def _subtree_levels(group: pa.Table, depth: int) -> list[Level]:
    """Build the levels of a group of whole subtrees, ordered from leaves to roots."""
    keys, bits = _binary_decisions(group["value"].to_numpy(), depth)
    counts = np.repeat(group["count"].to_numpy(), 8)
    levels = [Level.of(keys, counts * (1 - bits), counts * bits)]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a bit string with the given counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1) - 2 * math.lgamma(0.5)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.fromiter(map(math.lgamma, distinct), float)[
        np.searchsorted(distinct, values)
    ]
