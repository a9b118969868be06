"""Exact binary classification metrics. Labels are 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from carelake.functions.numeric import ratio_or_zero
from carelake.operators.ranking import with_running_total
from carelake.session import create_local_dataframe

# The lower threshold favours recall; the higher one produces fewer false positives.
THRESHOLDS = (0.35, 0.50)


def threshold_suffix(threshold: float) -> str:
    """Format a threshold as a column or metric name suffix, e.g. ``t35`` for 0.35."""
    return f"t{threshold * 100:.0f}"


def roc_auc(df: DataFrame, score_cols: Sequence[str], label_col: str) -> DataFrame:
    """Return the ROC AUC of each score column as ``(score, positives, negatives, auc)``.

    Null scores are excluded separately for each column.
    """
    scores = df.select(label_col, *[col(name).cast("double") for name in score_cols])
    unpivoted = scores.unpivot(label_col, list(score_cols), "score", "value")
    auc_df = grouped_roc_auc(unpivoted, ["score"], "value", label_col)
    score_names = create_local_dataframe(
        df.sparkSession, [[name] for name in score_cols], "score string"
    )
    return score_names.join(auc_df, "score", "left").fillna(
        0, ["positives", "negatives"]
    )


def grouped_roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of positive-negative pairs ranked correctly.

    Ties count as half, and ``auc`` is null unless both classes are present. To avoid enumerating
    pairs, a distributed running total counts the negatives below each distinct score.
    """
    counts_by_score = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    ranked = with_running_total(
        counts_by_score, [score_col], col("negatives"), "negatives_so_far", group_cols
    )
    # Count pairs as decimals to avoid bigint overflow.
    positives = col("positives").cast("decimal(18, 0)")
    twice_u_statistic = F.sum(
        positives * (2 * col("negatives_so_far") - col("negatives"))
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(twice_u_statistic.cast("double"), 2 * pair_count).alias("auc"),
    )


def threshold_metrics(
    df: DataFrame,
    score_col: str,
    label_col: str,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per threshold in a single pass."""
    is_positive = col(label_col) == 1
    is_negative = col(label_col) == 0

    def build_confusion_matrix(threshold: float) -> Column:
        predicted_positive = col(score_col) >= threshold
        return struct(
            lit(threshold).cast("decimal(3, 2)").alias("threshold"),
            count_if(predicted_positive & is_positive).alias("tp"),
            count_if(predicted_positive & is_negative).alias("fp"),
            count_if(~predicted_positive & is_positive).alias("fn"),
            count_if(~predicted_positive & is_negative).alias("tn"),
        )

    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return df.select(
        inline(array(*map(build_confusion_matrix, thresholds)))
    ).withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )
