"""Reports over the payment mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    percentile_approx,
    when,
)

from carelake.functions.numeric import decimal_mean
from carelake.operators.joins import broadcast_if_small
from carelake.operators.ranking import top_k_per_key, top_k_rows
from carelake.session import materialize_with_metrics

AUDIT_QUANTILES = {"p50_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}
# Bounds the rank error of an approximate quantile to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# At or above this amount, a double is no longer guaranteed to preserve cent precision.
INEXACT_AMOUNT_THRESHOLD = 1e13


def top_states_by_mean_payment(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` recipient states with the highest mean payment."""
    states = (
        payments.filter(col("recipient_state").isNotNull())
        .groupBy("recipient_state")
        .agg(
            _count_payment_rows(),
            decimal_mean("payment_amount_usd", scale=2).alias("mean_payment_usd"),
        )
    )
    return top_k_rows(states, [desc("mean_payment_usd"), "recipient_state"], k)


def manufacturer_quarter_spend(payments: DataFrame) -> DataFrame:
    """Aggregate total spend, foreign spend and distinct recipients per manufacturer and quarter."""
    amount = col("payment_amount_usd")
    return payments.groupBy(
        "paying_manufacturer", "payment_year", "payment_quarter"
    ).agg(
        _count_payment_rows(),
        _sum_amount(amount).alias("total_usd"),
        _sum_amount(when(col("is_foreign_recipient"), amount).otherwise(0)).alias(
            "foreign_usd"
        ),
        count_distinct("recipient_npi").alias("recipient_count"),
    )


def top_recipients_per_manufacturer(payments: DataFrame, k: int = 5) -> DataFrame:
    """Return each manufacturer's top ``k`` recipients by total payment amount."""
    group_keys = ["paying_manufacturer", "recipient_npi"]
    totals = (
        payments.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            _count_payment_rows(),
            _sum_amount(col("payment_amount_usd")).alias("total_usd"),
        )
    )
    top_recipients = top_k_per_key(
        totals, ["paying_manufacturer"], [desc("total_usd"), "recipient_npi"], k
    )
    return top_recipients.select(
        "paying_manufacturer", "position", "recipient_npi", "payment_rows", "total_usd"
    )


def escalating_payments(payments: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Find maximal runs of consecutive quarters with rising totals per manufacturer-recipient pair.

    Payments are aggregated by quarter first, so window size does not depend on the payment count.
    """
    group_keys = ["paying_manufacturer", "recipient_npi"]
    quarter, total = col("quarter"), col("total")
    quarterly_totals = (
        payments.filter((col(group_keys[0]) != "") & (col(group_keys[1]) != ""))
        .groupBy(
            *group_keys, expr("payment_year * 4 + payment_quarter - 1").alias("quarter")
        )
        .agg(_sum_amount(col("payment_amount_usd")).alias("total"))
    )
    window = Window.partitionBy(*group_keys).orderBy(quarter)
    is_increasing = (lag(quarter).over(window) == quarter - 1) & (
        lag(total).over(window) < total
    )
    return (
        quarterly_totals.withColumn(
            "start", when(is_increasing, None).otherwise(quarter)
        )
        .withColumn("start", F.max("start").over(window))
        .groupBy(
            *group_keys,
            expr("int(start div 4) AS start_year"),
            expr("start % 4 + 1 AS start_quarter"),
        )
        .agg(
            count("*").cast("int").alias("quarter_count"),
            F.min(total).alias("first_usd"),
            F.max(total).alias("last_usd"),
            _sum_amount(total).alias("total_usd"),
        )
        .filter(col("quarter_count") >= min_quarters)
    )


def approx_quarter_cutoffs(payments: DataFrame) -> DataFrame:
    """Estimate each quarter's median payment and audit cutoffs from one mergeable quantile sketch.

    Every estimate is an actual payment amount from its quarter. The sketch stores doubles, so if an
    estimate is too large to preserve cents, exact amounts are recovered by joining to the payments.
    """
    amount = col("payment_amount_usd")
    quarter_keys = ["payment_year", "payment_quarter"]
    amount_double = amount.cast("double")
    quantiles = percentile_approx(
        amount_double, list(AUDIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates, metrics = materialize_with_metrics(
        payments.groupBy(*quarter_keys).agg(
            _count_payment_rows(),
            *[quantiles[n].alias(name) for n, name in enumerate(AUDIT_QUANTILES)],
        ),
        inexact=count_if(
            greatest(*map(F.abs, AUDIT_QUANTILES)) >= INEXACT_AMOUNT_THRESHOLD
        ),
    )
    if not metrics["inexact"]:
        return estimates.withColumns(
            {n: col(n).cast("decimal(18, 2)") for n in AUDIT_QUANTILES}
        )
    exact_amounts = [
        F.min(when(amount_double == col(name), amount)).alias(name)
        for name in AUDIT_QUANTILES
    ]
    joined = payments.join(broadcast_if_small(estimates), quarter_keys)
    return joined.groupBy(*quarter_keys, "payment_rows").agg(*exact_amounts)


def _count_payment_rows() -> Column:
    return count("*").alias("payment_rows")


def _sum_amount(amount: Column) -> Column:
    return F.sum(amount).cast("decimal(38, 2)")
