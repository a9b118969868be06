"""An isolation forest on Spark (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Random splits isolate outliers in few steps, so a short mean path length indicates an anomaly.
Spark draws a small subsample for each tree and builds the trees in parallel. The model size
depends only on the settings, so the forest can be sent to every scoring task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, pandas_udf, sequence, struct

from carelake.functions.numeric import uniform_draw
from carelake.session import create_local_dataframe

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, path_length array<double>"
)
# Oversample candidate rows so that random sampling does not leave a tree with too few.
OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for fitting an isolation forest."""

    n_estimators: int = 100
    max_samples: int = 256
    seed: int = 42


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A fitted isolation forest, stored as arrays with one row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. All trees are padded to the same height to
    allow vectorized traversal. ``path_length`` holds one value per leaf, normalized by the
    expected path length of a random point.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        features: Sequence[str],
        row_count: int,
        settings: ForestSettings,
    ) -> "IsolationForest":
        """Fit on deduplicated ``points``, whose ``copies`` column sums to ``row_count``."""
        sample_size = min(settings.max_samples, row_count)
        height = max(1, math.ceil(math.log2(sample_size)))

        def fit_tree(key: tuple[int], candidates_pdf: pd.DataFrame) -> pd.DataFrame:
            sample = candidates_pdf.nsmallest(sample_size, "draw")[
                list(features)
            ].to_numpy()
            tree = _build_tree(
                sample, height, np.random.default_rng([settings.seed, *key])
            )
            return pd.DataFrame([(*key, *tree)])

        num_partitions = min(
            settings.n_estimators, points.sparkSession.sparkContext.defaultParallelism
        )
        candidates = _sample_rows_per_tree(
            points, features, row_count, settings
        ).repartition(num_partitions, "tree")
        return cls._from_trees(
            candidates.groupBy("tree").applyInPandas(fit_tree, TREE_SCHEMA)
        )

    def isolation_score(self, features: Sequence[str]) -> Column:
        """Return a score from 0 to 1 (higher is more anomalous), or null if any feature is null."""

        @pandas_udf("double")
        def score(batch: pd.DataFrame) -> pd.Series:
            complete_rows = batch.dropna()
            scores = self.score_points(complete_rows.to_numpy(dtype=float))
            return pd.Series(scores, index=complete_rows.index).reindex(batch.index)

        return score(
            struct(*[col(name).cast("double").alias(name) for name in features])
        )

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Score points that have no missing values.

        Points are binned by the split thresholds, so the trees are traversed only once per bin.
        """
        bin_ids = np.zeros(len(points), dtype=np.int64)
        for feature_index, values in enumerate(points.T):
            bin_edges = np.sort(self.threshold[self.feature == feature_index])
            bin_ids, _ = pd.factorize(
                bin_ids * (len(bin_edges) + 1) + np.searchsorted(bin_edges, values)
            )
        _, first_indices = np.unique(bin_ids, return_index=True)
        bin_points = points[first_indices]
        row_indices = np.arange(len(first_indices))

        num_internal_nodes = self.feature.shape[1]
        total_path_length = np.zeros(len(bin_points))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.zeros(len(bin_points), dtype=np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (bin_points[row_indices, feature[node]] > threshold[node])
                )
            total_path_length += path_length[node - num_internal_nodes]
        return np.exp2(-total_path_length / len(self.feature))[bin_ids]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest to Parquet, one row per tree."""
        arrays = (
            self.feature.tolist(),
            self.threshold.tolist(),
            self.path_length.tolist(),
        )
        trees = [
            (tree_index, *tree)
            for tree_index, tree in enumerate(zip(*arrays, strict=True))
        ]
        create_local_dataframe(spark, trees, TREE_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        return cls._from_trees(spark.read.schema(TREE_SCHEMA).parquet(path))

    @classmethod
    def _from_trees(cls, trees: DataFrame) -> "IsolationForest":
        table = trees.toArrow().sort_by("tree").drop_columns("tree")
        return cls(*(np.array(column.to_pylist()) for column in table.columns))


def expected_path_length(size: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def _sample_rows_per_tree(
    points: DataFrame, features: Sequence[str], row_count: int, settings: ForestSettings
) -> DataFrame:
    """Sample about twice ``max_samples`` rows per ``tree``, with a random sort key ``draw``.

    A single pass downsamples the data to a pool large enough for all trees. Each point is sampled
    in proportion to its ``copies``, with stochastic rounding; hashing whole rows would select
    either all of its duplicates or none.
    """
    num_trees = settings.n_estimators
    seed = settings.seed
    pool_size = min(row_count, OVERSAMPLING_FACTOR * num_trees * settings.max_samples)
    expected_count = col("copies") * (pool_size / row_count)
    sample_count = floor(expected_count) + (
        uniform_draw("pool", seed, *features) < expected_count % 1
    ).cast("int")
    pool = points.where(sample_count > 0).select(
        *[col(name).cast("double") for name in features],
        explode(sequence(lit(1), sample_count)).alias("entry"),
    )
    # Assign each entry to consecutive trees; a smaller pool needs more trees per entry.
    trees_per_entry = min(
        num_trees,
        math.ceil(OVERSAMPLING_FACTOR * num_trees * settings.max_samples / pool_size),
    )
    first_tree = floor(
        uniform_draw("first tree", seed, "entry", *features) * num_trees
    ).cast("int")
    return (
        pool.withColumn(
            "offer", explode(sequence(first_tree, first_tree + trees_per_entry - 1))
        )
        .withColumn("tree", col("offer") % num_trees)
        .withColumn(
            "draw", uniform_draw("tree sample", seed, "tree", "entry", *features)
        )
    )


def _build_tree(
    sample: np.ndarray, height: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree. Unsplit nodes keep an infinite threshold, which routes all points left."""
    num_internal_nodes = 2**height - 1
    feature = np.zeros(num_internal_nodes, dtype=np.int32)
    threshold = np.full(num_internal_nodes, np.inf)
    path_length = np.zeros(num_internal_nodes + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == height or not len(splittable_features):
            leftmost_leaf = (node + 1) * 2 ** (height - depth) - 1
            path_length[leftmost_leaf - num_internal_nodes] = (
                depth + expected_path_length(len(points))
            )
            continue
        split_feature = feature[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        split_value = rng.uniform(low[split_feature], high[split_feature])
        threshold[node] = (
            split_value if split_value < high[split_feature] else low[split_feature]
        )
        right_mask = points[:, split_feature] > threshold[node]
        stack.append((2 * node + 1, depth + 1, points[~right_mask]))
        stack.append((2 * node + 2, depth + 1, points[right_mask]))
    return feature, threshold, path_length / (expected_path_length(len(sample)) or 1)
