"""Tests for shared scratch directories, task retries and concurrent jobs."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count

from carelake.session import (
    CHECKPOINT_SETTING,
    materialize_with_metrics,
    run_concurrently,
    new_scratch_path,
    ensure_shared_folder,
)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: None
    return SimpleNamespace(conf=settings, sparkContext=context)


def with_failing_first_attempts(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_cluster_requires_checkpoint_dir_setting():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(make_fake_cluster_session({}))


def test_scratch_paths_are_unique_and_under_shared_folder():
    session = make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs://shared/jobs/"})
    first = new_scratch_path(session)
    second = new_scratch_path(session)
    assert first != second
    assert first.startswith("hdfs://shared/jobs/carelake-")


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, lake):
    df = with_failing_first_attempts(spark.range(0, 100, numPartitions=2))
    materialized_df, metrics = materialize_with_metrics(df, count=count("*"))
    assert (materialized_df.count(), metrics) == (100, {"count": 100})

    table = lake.table("test", "numbers")
    assert table.append(df) == table.read().count() == 100


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
