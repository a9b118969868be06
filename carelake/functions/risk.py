"""Patient risk rules shared by the data mart, streaming, training and scoring."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when, year

# Minimum active condition counts for the medium and high risk tiers.
MEDIUM_RISK_CONDITIONS = 2
HIGH_RISK_CONDITIONS = 5


def age_at(birth_date: Column, death_date: Column, study_date: date) -> Column:
    """Return age in calendar years at death, or at the study date for living patients."""
    return coalesce(year(death_date), lit(study_date.year)) - year(birth_date)


def risk_tier(active_conditions: Column) -> Column:
    """Bucket the active condition count into ``high``, ``medium`` or ``low`` risk."""
    return (
        when(active_conditions >= HIGH_RISK_CONDITIONS, "high")
        .when(active_conditions >= MEDIUM_RISK_CONDITIONS, "medium")
        .otherwise("low")
    )


def polypharmacy_flag(active_conditions: Column) -> Column:
    """Flag likely polypharmacy, using the active condition count as a proxy for prescriptions."""
    return active_conditions >= HIGH_RISK_CONDITIONS


def expense_to_income_ratio(lifetime_expenses: Column, yearly_income: Column) -> Column:
    """Measure financial strain as expenses over income. Adding 1 handles zero income."""
    return try_divide(lifetime_expenses, yearly_income + 1.0)
