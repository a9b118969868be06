"""Post-load profiling of the raw tables. Values are compared exactly, without normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from carelake.functions.casts import safe_decimal
from carelake.functions.numeric import add_to_cents, indicator, safe_ratio
from carelake.ingest.lineage import row_hash
from carelake.operators.ranking import top_k_rows
from carelake.operators.reshape import count_by, union_with_source_tag
from carelake.schemas import (
    RAW_CONDITIONS,
    RAW_LAYOUTS,
    RAW_PATIENTS,
    RAW_PAYMENTS,
    RAW_REPORTS,
    RawLayout,
)
from carelake.session import run_concurrently
from carelake.sources.tables import RawTables
from carelake.storage.lake import Lake

ColumnsByTable = Mapping[RawLayout, Sequence[str]]

# The columns whose nulls are counted after each load.
PROFILED_COLUMNS: ColumnsByTable = {
    RAW_PAYMENTS: (
        "record_id",
        "total_amount_of_payment_usdollars",
        "date_of_payment",
        "covered_recipient_npi",
        "nature_of_payment_or_transfer_of_value",
    ),
    RAW_REPORTS: ("primaryid", "caseid", "event_dt", "sex", "age", "occr_country"),
    RAW_PATIENTS: (),
    RAW_CONDITIONS: (),
}
KEY_COLUMNS: ColumnsByTable = {
    RAW_PAYMENTS: ("record_id", "covered_recipient_npi"),
    RAW_REPORTS: ("primaryid",),
    RAW_PATIENTS: ("id",),
    RAW_CONDITIONS: ("patient", "encounter", "code"),
}
# Matches amounts that need no rounding (at most two decimal places), which is nearly all of them.
CURRENCY_AMOUNT_PATTERN = r"\A-?\d{1,16}+(?:\.\d\d?)?\z"
# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6%.
SKETCH_SIZE_LOG2 = 15


def validate_raw_tables(raw: RawTables, lake: Lake) -> dict[str, DataFrame]:
    """Compute all profiles, write them to the lake's ``profile`` layer and return them by name."""
    payments = raw.read(RAW_PAYMENTS)
    conditions = raw.read(RAW_CONDITIONS)
    profiles = {
        "row_and_null_counts": row_and_null_counts(raw),
        "duplicate_payment_ids": find_duplicate_keys(payments, "record_id"),
        "payments_by_nature": payments_by_nature(payments),
        "report_age_group_counts": value_distribution(raw.read(RAW_REPORTS), "age_grp"),
        "patient_demographics": value_distribution(
            raw.read(RAW_PATIENTS), "gender", "race"
        ),
        "condition_volume": condition_volume(conditions),
        "top_conditions": most_frequent_values(conditions, "description"),
        "lineage_audit": lineage_audit(raw),
    }

    def write_profile(name: str) -> DataFrame:
        table = lake.table("profile", name)
        table.replace(profiles[name])
        return table.read()

    return dict(
        zip(
            profiles, run_concurrently(lake.spark, write_profile, profiles), strict=True
        )
    )


def row_and_null_counts(
    raw: RawTables, columns_by_table: ColumnsByTable = PROFILED_COLUMNS
) -> DataFrame:
    """Run ``profile_nulls`` on each raw table and union the results."""
    profiles = {
        layout.name: profile_nulls(raw.read(layout), columns)
        for layout, columns in columns_by_table.items()
    }
    return union_with_source_tag(profiles, "table_name")


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` and ``null_<column>`` metrics in one scan."""
    totals = df.agg(
        count("*").alias("row_count"),
        *[_null_count(column).alias(f"null_{column}") for column in columns],
    )
    return totals.unpivot([], totals.columns, "metric", "value")


def find_duplicate_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most duplicated values of a column that should be unique."""
    duplicates = count_by(df, key).filter(col("n") > 1)
    return duplicates.orderBy(desc("n"), asc_nulls_last(key)).limit(k)


def value_distribution(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per combination of values, sorted by descending count."""
    return count_by(df, *columns).orderBy(desc("n"), *map(asc_nulls_last, columns))


def most_frequent_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of a column with their ranks."""
    return top_k_rows(count_by(df, column), [desc("n"), asc_nulls_last(column)], k)


def payments_by_nature(raw_payments: DataFrame) -> DataFrame:
    """Count rows and sum valid, unrounded amounts per payment nature, sorted by descending total.

    The total is rounded once. High-precision decimals are slow, so they are used only for the few
    amounts that do not match ``CURRENCY_AMOUNT_PATTERN``. The integer and fractional parts of those
    amounts are summed separately.
    """
    raw_amount = col("amount")
    precise_amount = when(~col("is_plain"), expr(safe_decimal("amount", 37, 21)))
    whole_dollars = precise_amount.cast("bigint").cast("decimal(16, 0)")
    base_amount = when(
        col("is_plain"), raw_amount.try_cast("decimal(18, 2)")
    ).otherwise(whole_dollars)
    fraction_sum = expr(
        "coalesce(sum(fraction) FILTER (WHERE fraction IS NOT NULL), 0)"
    )
    total = add_to_cents(F.sum(base_amount), fraction_sum)
    return (
        raw_payments.selectExpr(
            "nature_of_payment_or_transfer_of_value AS payment_nature",
            "total_amount_of_payment_usdollars AS amount",
        )
        .withColumn("is_plain", raw_amount.rlike(CURRENCY_AMOUNT_PATTERN))
        .withColumn(
            "fraction", (precise_amount - whole_dollars).cast("decimal(21, 21)")
        )
        .groupBy("payment_nature")
        .agg(count("*").alias("payment_count"), total.alias("total_usd"))
        .orderBy(desc_nulls_last("total_usd"), asc_nulls_last("payment_nature"))
    )


def condition_volume(raw_conditions: DataFrame) -> DataFrame:
    """Return one row counting patients, conditions, conditions per patient and active ones."""
    patient_count = count_distinct("patient")
    condition_count = count("*")
    return raw_conditions.agg(
        patient_count.alias("unique_patients"),
        condition_count.alias("total_conditions"),
        safe_ratio(condition_count, patient_count, places=1).alias("avg_per_patient"),
        _null_count("stop_dt").alias("still_active"),
    )


def lineage_audit(raw: RawTables) -> DataFrame:
    """Report each raw table's null hash count, source file count, and earliest and latest load."""
    metrics = [
        _null_count("_row_hash").alias("null_hashes"),
        count_distinct("_source_file").alias("distinct_source_files"),
        F.min("_loaded_at").alias("earliest_load"),
        F.max("_loaded_at").alias("latest_load"),
    ]
    audits = {layout.name: raw.read(layout).agg(*metrics) for layout in RAW_LAYOUTS}
    return union_with_source_tag(audits, "table_name")


def audit_row_hashes(raw: RawTables) -> DataFrame:
    """Count rows per raw table whose stored hash is missing or differs from the recomputed hash.

    A mismatch means that a row was modified after loading, or loaded under different rules.
    Deduplicating by hash is only safe when both counts are 0.
    """
    audits = {
        layout.name: raw.read(layout).agg(
            count("*").alias("row_count"),
            count_if(isnull("_row_hash")).alias("missing_hashes"),
            count_if(col("_row_hash") != row_hash(layout)).alias("wrong_hashes"),
        )
        for layout in RAW_LAYOUTS
    }
    return union_with_source_tag(audits, "table_name")


def approx_key_counts(raw: RawTables, keys: ColumnsByTable = KEY_COLUMNS) -> DataFrame:
    """Return non-null and approximate distinct counts per key column, shuffling only sketches."""

    def build_metrics(column: str) -> Column:
        # Hash each value first, because the sketch ignores empty strings.
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        estimate = hll_sketch_estimate(hll_sketch_agg(value_hash, SKETCH_SIZE_LOG2))
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("filled_rows"),
            least(estimate, count(column)).alias("approx_distinct"),
        )

    counts = {
        layout.name: raw.read(layout).select(
            inline(array(*map(build_metrics, columns)))
        )
        for layout, columns in keys.items()
    }
    return union_with_source_tag(counts, "table_name")


def _null_count(column: str) -> Column:
    """Count nulls. An empty table yields null, not 0, so an empty load does not look clean."""
    return F.sum(indicator(isnull(column)))
