"""Compare readmission model performance across patient subgroups.

Income and expenses are among the model's features, so it could reinforce existing disparities.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from carelake.ml.features import KEY
from carelake.ml.labels import LABEL
from carelake.ml.metrics import grouped_roc_auc
from carelake.ml.scoring import HIGH_RISK_PROBABILITY
from carelake.session import materialize

MIDDLE_INCOME_USD = 30_000
HIGH_INCOME_USD = 100_000
SUBGROUP_COLUMNS = ["attribute", "subgroup"]


def subgroup_metrics(
    scored_df: DataFrame,
    patient_risk: DataFrame,
    threshold: float = HIGH_RISK_PROBABILITY,
) -> DataFrame:
    """Compute holdout AUC, recall and false positive rate by gender, race and income band.

    ``scored_df`` contains the label and ``probability`` for each held-out patient. A rate is null
    if its denominator is zero.
    """
    income = col("income_usd")
    income_band = (
        when(income >= HIGH_INCOME_USD, "high")
        .when(income >= MIDDLE_INCOME_USD, "middle")
        .when(income.isNotNull(), "low")
    )
    attributes = patient_risk.select(
        KEY, "gender", "race", income_band.alias("income_band")
    )
    patients = materialize(
        scored_df.select(KEY, LABEL, "probability").join(attributes, KEY).drop(KEY)
    )
    subgroups = patients.fillna("unknown").unpivot(
        [LABEL, "probability"], None, *SUBGROUP_COLUMNS
    )

    prediction = (col("probability") >= threshold).cast("int")
    rates = subgroups.groupBy(*SUBGROUP_COLUMNS).agg(
        avg(when(col(LABEL) == 1, prediction)).alias("recall"),
        avg(when(col(LABEL) == 0, prediction)).alias("false_alarm_rate"),
    )
    return grouped_roc_auc(subgroups, SUBGROUP_COLUMNS, "probability", LABEL).join(
        rates, SUBGROUP_COLUMNS
    )
