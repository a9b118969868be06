"""Tests for joins, ranking, quantiles and splits against plain Python, including skewed keys."""

import itertools
import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, desc, least, lit, md5

from carelake.operators import joins, ranking, reshape
from carelake.operators.quantiles import exact_quantile
from carelake.operators.sampling import stratified_split
from carelake.session import create_local_dataframe
from tests.helpers import physical_plan, collect_sorted_rows, session_settings


def keys(spark, *values):
    return create_local_dataframe(spark, [[value] for value in values], "key string")


def test_broadcast_if_small_respects_size_threshold(spark, join_strategy):
    joined_df = spark.range(100).join(joins.broadcast_if_small(spark.range(3)), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (
        join_strategy == "broadcast"
    )
    assert collect_sorted_rows(joined_df) == [(0,), (1,), (2,)]


def test_key_set_splits_matched_and_unmatched_rows_without_fanout(spark, join_strategy):
    key_set = joins.KeySet.of(keys(spark, "b", "b", "d", None), "key")
    df = keys(spark, "a", "b", "b", "c", "d", "e", None)
    assert key_set.count == 2
    assert collect_sorted_rows(key_set.matching(df)) == [("b",), ("b",), ("d",)]
    assert collect_sorted_rows(key_set.not_matching(df)) == [
        (None,),
        ("a",),
        ("c",),
        ("e",),
    ]


def test_empty_key_set_matches_no_rows(spark):
    assert (
        collect_sorted_rows(
            joins.KeySet.of(keys(spark), "key").matching(keys(spark, "a", None))
        )
        == []
    )


def test_find_orphan_rows_keeps_duplicates_and_excludes_null_keys(spark, join_strategy):
    child_df = keys(spark, *["hot"] * 50, "known", "Known", None)
    orphans_df = joins.find_orphan_rows(
        child_df, keys(spark, "known", "known", None), "key"
    )
    assert Counter(collect_sorted_rows(orphans_df)) == {("hot",): 50, ("Known",): 1}


def test_find_new_rows_excludes_existing_keys(spark, join_strategy):
    new_df = joins.find_new_rows(
        keys(spark, "a", "m", "z"), keys(spark, "b", "m", "m"), "key"
    )
    assert collect_sorted_rows(new_df) == [("a",), ("z",)]


def test_top_k_limits_skewed_key_before_shuffle(spark):
    df = spark.range(3000).withColumn("key", least("id", lit(1)))
    top_k_df = ranking.top_k_per_key(df, ["key"], [desc("id")], 2)
    pre_shuffle_plan = physical_plan(top_k_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert collect_sorted_rows(top_k_df, "key", "position", "id") == [
        (0, 1, 0),
        (1, 1, 2999),
        (1, 2, 2998),
    ]


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randint(-5, 9)) for n in range(500)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, n int, amount int"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = ranking.with_running_total(
            df, ["n"], col("amount"), "total", by=["g"]
        )
        numbered_df = ranking.with_global_row_number(df, [desc("n")])

    expected = [
        (n, sum(amount for g, _, amount in rows[: n + 1] if g == group))
        for group, n, _ in rows
    ]
    assert collect_sorted_rows(totals_df, "n", "total") == expected
    assert collect_sorted_rows(numbered_df, "n", "position") == [
        (n, 500 - n) for n in range(500)
    ]


@pytest.mark.parametrize("level", ["0", "0.05", "0.95", "1"])
def test_exact_quantile_matches_numpy_interpolation(spark, level):
    rng = Random(2)
    weighted_values = [
        (rng.randint(-500, 500), rng.randint(1, 3)) for _ in range(40)
    ] + [(7, 40)]
    df = create_local_dataframe(
        spark, [*weighted_values, (None, 9)], "value int, copies int"
    )
    values = list(
        itertools.chain(*([value] * weight for value, weight in weighted_values))
    )
    actual = exact_quantile(df, "value", Fraction(level), col("copies"))
    assert float(actual) == pytest.approx(np.quantile(values, float(level)))


def test_exact_quantile_returns_none_for_all_null_input(spark):
    assert (
        exact_quantile(
            create_local_dataframe(spark, [[None]], "x int"), "x", Fraction(1, 2)
        )
        is None
    )


@pytest.mark.parametrize(
    ("size", "share"), [(1, 0.2), (11, 0.2), (11, 0), (11, 1), (90_001, 0.3)]
)
def test_stratified_split_holds_out_exact_fraction_per_label(spark, size, share):
    df = spark.range(size).withColumn("label", (col("id") % 10 == 0).cast("int"))
    split_df = stratified_split(df, "label", "id", share)
    counts = collect_sorted_rows(
        split_df.groupBy("label").agg(count("*"), count_if(col("split") == "test"))
    )
    assert sum(total for _, total, _ in counts) == size
    for _, total, test_count in counts:
        assert test_count == math.ceil(total * Fraction(str(share)))


def test_stratified_split_depends_on_seed_not_partitioning_or_id_order(spark):
    def get_test_ids(df, seed):
        split_df = stratified_split(df, "label", "id", seed=seed)
        return {row.id for row in split_df.filter("split = 'test'").collect()}

    df = spark.range(4000).withColumn("label", lit(0))
    test_ids = get_test_ids(df, 42)
    assert test_ids == get_test_ids(df.orderBy(desc("id")).repartition(3), 42)
    assert len(test_ids & get_test_ids(df, 43)) < 0.3 * len(test_ids)
    assert 0.4 < sum(id_ < 2000 for id_ in test_ids) / len(test_ids) < 0.6


def test_prevent_filter_pushdown_avoids_recomputing_expensive_column(spark):
    df = spark.range(5).withColumn("costly", md5(col("id").cast("string")))
    filtered_df = reshape.prevent_filter_pushdown(df, "costly").filter(
        "costly LIKE 'c%'"
    )
    assert physical_plan(filtered_df).count("md5(") == 1
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.filter("costly LIKE 'c%'")
    )
