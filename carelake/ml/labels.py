"""Readmission labels: proxy labels for missing outcomes, and training set class balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from carelake.functions.numeric import indicator, ceil_fraction, uniform_draw
from carelake.ml.features import FEATURES, KEY

LABEL = "readmitted"
# Proxy readmission probability in percent: a base rate plus an increment for each risk factor.
BASE_PERCENT = 5
RISK_FACTOR_PERCENT = {
    "comorbidity_score >= 5": 8,
    "age_at_study_end >= 65": 5,
    "expense_to_income_ratio > 2": 4,
    "polypharmacy_flag = 1": 3,
}


def generate_proxy_labels(features: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a proxy label for each patient, for data that has no recorded outcomes.

    Labels are sampled using a hash of the seed and patient ID, so they never depend on other rows.
    """
    increments = (
        indicator(F.expr(factor)) * percent
        for factor, percent in RISK_FACTOR_PERCENT.items()
    )
    probability = sum(increments, lit(BASE_PERCENT)) / 100
    label = indicator(uniform_draw("proxy label", seed, KEY) < probability)
    return features.select(KEY, probability.alias("probability"), label.alias(LABEL))


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return labels.filter(col(LABEL).isin(0, 1))


def filter_complete_examples(training_set: DataFrame) -> DataFrame:
    """Return the rows with a valid label and no missing features."""
    return filter_valid_labels(training_set).dropna(subset=FEATURES)


def compute_label_balance(examples: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Compute ``label_balance_aggregates`` over ``examples`` as a single row."""
    aggregates = label_balance_aggregates(test_fraction)
    return examples.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def label_balance_aggregates(test_fraction: float) -> dict[str, Column]:
    """Return aggregates for label counts, stratified split sizes and the positive class weight."""
    positives = count_if(col(LABEL) == 1)
    negatives = count_if(col(LABEL) == 0)
    train_positives = positives - ceil_fraction(positives, test_fraction)
    train_negatives = negatives - ceil_fraction(negatives, test_fraction)
    return {
        "patient_count": count("*"),
        "positives": positives,
        "positive_rate": try_divide(positives, count("*")),
        "train_positives": train_positives,
        "train_negatives": train_negatives,
        "test_rows": count("*") - train_positives - train_negatives,
        "positive_weight": try_divide(train_negatives, train_positives),
    }
