"""Reports over the patient risk mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from carelake.functions.numeric import decimal_mean


def risk_tier_cohorts(patients: DataFrame) -> DataFrame:
    """Return patient count and mean age, comorbidity and expenses by risk tier and vital status."""
    return patients.groupBy("risk_tier", "is_deceased").agg(
        count("*").alias("patient_count"),
        avg("age_at_study_end").alias("mean_age"),
        avg("comorbidity_score").alias("mean_comorbidity_score"),
        decimal_mean("healthcare_expenses_usd", scale=2).alias("mean_expenses_usd"),
    )
