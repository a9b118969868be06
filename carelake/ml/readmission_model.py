"""The readmission classifier: gradient-boosted trees over the eight patient features."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from carelake.ml.features import FEATURES, KEY
from carelake.ml.labels import LABEL
from carelake.ml.tracking import (
    validate_input_schema,
    load_model_metadata,
    save_model_metadata,
)

# Boosting runs hundreds of short stages, so tasks need enough rows to offset start-up overhead.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_SMALL_TASKS = 32
VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class TrainingSettings:
    """Training parameters, logged with each run.

    ``min_leaf_weight`` is the minimum fraction of the total training weight in a leaf. It limits
    overfitting to small groups of patients whose outcomes are mostly noise; 0 disables it.
    """

    n_estimators: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    test_size: float = 0.2
    seed: int = 42
    min_leaf_weight: float = 0.02


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class ReadmissionModel:
    """A fitted gradient-boosted tree model and its input schema.

    If the training data has only one class, ``trees`` is None and the model predicts that label,
    stored in ``constant``, as the probability.
    """

    input_schema: dict[str, str]
    trees: GBTClassificationModel | None
    positive_weight: float = 1.0
    constant: float | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        positives: int,
        negatives: int,
        settings: TrainingSettings,
    ) -> "ReadmissionModel":
        """Fit on materialized, complete examples, balancing class weights by the given counts."""
        schema = dict(examples.select(*FEATURES).dtypes)
        row_count = positives + negatives
        if positives in (0, row_count):
            return cls(schema, trees=None, constant=float(positives > 0))
        positive_weight = negatives / positives

        # Split candidates are sampled per partition. Partitioning and row order depend only on
        # the data, so that the same seed produces the same model on any cluster.
        min_partitions = min(row_count / MIN_ROWS_PER_TASK, MAX_SMALL_TASKS)
        num_partitions = math.ceil(max(row_count / MAX_ROWS_PER_TASK, min_partitions))
        sorted_df = examples.repartition(num_partitions, KEY).sortWithinPartitions(KEY)
        weighted_df = sorted_df.select(
            LABEL,
            _assemble_feature_vector(),
            class_weight(positive_weight).alias("weight"),
        )
        classifier = GBTClassifier(
            featuresCol=VECTOR_COLUMN,
            labelCol=LABEL,
            weightCol="weight",
            maxIter=settings.n_estimators,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minWeightFractionPerNode=settings.min_leaf_weight,
            seed=settings.seed,
        )
        return cls(schema, classifier.fit(weighted_df), positive_weight)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of readmission, which is null if any feature is null."""
        validate_input_schema(df, self.input_schema)
        if self.trees is None:
            scored, probability = df, lit(self.constant)
        else:
            scored = self.trees.transform(df.select("*", _assemble_feature_vector()))
            probability = vector_to_array(col("probability"))[1]
        is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
        return scored.select(
            *df.columns, when(is_complete, probability).alias("probability")
        )

    def staged_log_odds(self, examples: DataFrame, step: int) -> DataFrame:
        """Repeat each row every ``step`` trees, adding ``trees`` and cumulative ``log_odds``."""
        scored = examples.select("*", _assemble_feature_vector())
        tree_cols = []
        for tree_index, tree in enumerate(self.trees.trees):
            tree_cols.append(f"_tree_{tree_index}")
            scored = (
                tree.setFeaturesCol(VECTOR_COLUMN)
                .setPredictionCol(tree_cols[-1])
                .transform(scored)
            )
        terms = [
            f"{2 * weight}D * {name}"
            for weight, name in zip(self.trees.treeWeights, tree_cols)
        ]
        stages_expr = (
            f"transform(sequence({step}, {len(terms)}, {step}), trees -> struct(trees AS trees, "
            "aggregate(slice(_terms, 1, trees), 0D, (total, term) -> total + term) AS log_odds))"
        )
        with_terms = scored.selectExpr(
            *examples.columns, f"array({', '.join(terms)}) AS _terms"
        )
        return with_terms.selectExpr(*examples.columns, f"inline({stages_expr})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its input schema to a new directory."""
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
        metadata = {
            "input_schema": self.input_schema,
            "positive_weight": self.positive_weight,
            "constant": self.constant,
        }
        save_model_metadata(spark, path, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReadmissionModel":
        metadata = load_model_metadata(spark, path)
        has_trees = metadata["constant"] is None
        trees = GBTClassificationModel.load(f"{path}/trees") if has_trees else None
        return cls(trees=trees, **metadata)


def class_weight(positive_weight: float) -> Column:
    """Return the sample weight: ``positive_weight`` for positive labels, otherwise 1."""
    return when(col(LABEL) == 1, positive_weight).otherwise(1.0)


def _assemble_feature_vector() -> Column:
    """Assemble the features into a vector column.

    Vectors cannot hold nulls, so they become NaN; ``predict`` discards those rows' scores.
    """
    values = ", ".join(f"coalesce(double({name}), double('NaN'))" for name in FEATURES)
    return array_to_vector(expr(f"array({values})")).alias(VECTOR_COLUMN)
