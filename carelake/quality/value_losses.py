"""Find values that staging silently converts to null.

Staging never fails, so a changed date format or a wrong code list would otherwise null out a column
without anyone noticing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from carelake.operators.reshape import union_with_source_tag
from carelake.sources.tables import RawTables
from carelake.warehouse.staging import STAGING_MODELS, StagingModel


def count_staging_value_losses(raw: RawTables) -> DataFrame:
    """Run ``count_value_losses`` for every staging model and union the results."""
    losses = {
        model.name: count_value_losses(raw.read(model.layout), model)
        for model in STAGING_MODELS
    }
    return union_with_source_tag(losses, "model")


def count_value_losses(raw_df: DataFrame, model: StagingModel) -> DataFrame:
    """Count non-empty raw values, and those that become null, for each cast or decoded column."""
    metrics = []
    for field in model.fields:
        if field.is_converted:
            non_empty_count = count_if(col(field.source) != "")
            lost_count = non_empty_count - count(expr(field.expression))
            name = lit(field.name).alias("column_name")
            metrics.append(
                struct(
                    name, non_empty_count.alias("raw_filled"), lost_count.alias("lost")
                )
            )
    losses = raw_df.select(inline(array(*metrics)))
    return losses.withColumn("lost_share", try_divide("lost", "raw_filled"))
