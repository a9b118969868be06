"""Score readmission requests with a saved model. Incomplete requests are rejected, not imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_join, col, expr, size, when

from carelake.ml.features import INPUT_TYPES, RATIO_FEATURE, with_ratio
from carelake.ml.readmission_model import ReadmissionModel
from carelake.ml.tracking import validate_input_schema
from carelake.operators.reshape import count_by

HIGH_RISK_PROBABILITY = 0.5
DISCLAIMER = (
    "This estimate comes from a prototype model. It is not a diagnosis, and it needs a "
    "clinician's review before anyone acts on it."
)


def missing_inputs() -> Column:
    """Return the names of required inputs that are null or NaN, in declaration order."""
    exprs = (
        f"if({name} IS NULL OR isnan({name}), '{name}', NULL)" for name in INPUT_TYPES
    )
    return array_compact(expr(f"array({', '.join(exprs)})"))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct rows of request ID and inputs. Retries produce exact duplicates."""
    input_cols = [name for name in INPUT_TYPES if name in requests.columns]
    return requests.select("request_id", *input_cols).distinct()


def count_missing_inputs(requests: DataFrame) -> DataFrame:
    """Count requests by their set of missing inputs, which is empty for complete requests."""
    missing = missing_inputs()
    combinations = requests.select(
        array_join(missing, ", ").alias("missing_fields"),
        size(missing).alias("missing_count"),
    )
    return count_by(combinations, *combinations.columns, name="request_count")


def score_requests(model: ReadmissionModel, requests: DataFrame) -> DataFrame:
    """Replace each request's inputs with a prediction and disclaimer, or a rejection reason."""
    validate_input_schema(
        requests, {name: model.input_schema[name] for name in INPUT_TYPES}
    )
    probability = col("probability")
    is_scored = probability.isNotNull()
    return model.predict(with_ratio(requests)).select(
        *[column for column in requests.columns if column not in INPUT_TYPES],
        when(is_scored, "scored").otherwise("refused").alias("status"),
        array_join(missing_inputs(), ", ").alias("missing_fields"),
        RATIO_FEATURE,
        probability,
        when(probability >= HIGH_RISK_PROBABILITY, "HIGH")
        .when(is_scored, "LOW")
        .alias("risk"),
        when(is_scored, DISCLAIMER).alias("notice"),
    )
