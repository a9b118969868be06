"""Tests for tables with atomic commits: plain, keyed and versioned."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import desc, lit

from carelake.session import create_local_dataframe
from carelake.storage import keyed
from carelake.storage.filesystem import MetadataFolder
from carelake.storage.versioned import VersionedTable
from tests.helpers import (
    physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    stopped_before_publishing,
)


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "id string, value int")


def get_data_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_appends_accumulate_and_replace_preserves_reader_snapshots(spark, lake):
    table = lake.table("test", "pairs")
    assert table.append(pairs(spark, ("a", 1), ("a", 1))) == 2
    assert (
        table.append(pairs(spark, ("b", None)).select("value", "id"), label="second")
        == 1
    )
    assert table.holds("second")
    snapshot_df = table.read()
    assert collect_sorted_rows(spark.read.parquet(table.location())) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]

    assert table.replace(pairs(spark)) == 0
    assert collect_sorted_rows(table.read()) == []
    assert snapshot_df.count() == 3
    assert len(table.unused_folders()) == 2


def test_uncommitted_writes_are_not_visible(spark, lake):
    table = lake.table("test", "pairs")
    table.append(pairs(spark, ("a", 1)))
    for write in (table.append, table.replace):
        with stopped_before_publishing("pairs"):
            write(pairs(spark, ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_missing_table_and_schema_mismatch_raise_errors(spark, lake):
    table = lake.table("test", "pairs")
    with pytest.raises(FileNotFoundError, match="pairs"):
        table.read()
    table.create("id string, value bigint")
    with pytest.raises(ValueError, match="bigint"):
        table.append(pairs(spark, ("a", 1)))


def test_log_entry_is_never_overwritten(spark, tmp_path):
    log = MetadataFolder(spark, str(tmp_path))
    log.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        log.publish("1.json", "second")
    assert (log.names(), log.read("1.json")) == (["1.json"], "first")


def test_merge_keeps_highest_precedence_row_per_key_regardless_of_order(
    spark, lake, join_strategy, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_UNCOMPACTED_MERGES", 3)
    table = keyed.KeyedTable(spark, lake.path("best"), "id", [desc("value")])
    rng, max_by_key = Random(8), {}
    for batch_size in (60, 4, 0, 80, 3):
        batch = [
            (str(rng.randrange(40)), rng.randrange(100)) for _ in range(batch_size)
        ]
        table.merge(pairs(spark, *batch))
        for key, value in batch:
            max_by_key[key] = max(value, max_by_key.get(key, value))
        assert collect_sorted_rows(table.read()) == sorted(max_by_key.items())
    assert len(table.batches()) == 2
    assert collect_sorted_rows(table.lookup(pairs(spark, ("7", 0), ("absent", 0)))) == [
        ("7", max_by_key["7"])
    ]


def test_small_merges_and_lookups_avoid_base_rewrite_and_full_scan(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_UNCOMPACTED_MERGES", 2)
    table = keyed.KeyedTable(spark, lake.path("large"), "id")
    base_df = spark.range(400_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS id", "0 AS value"
    )
    table.merge(base_df)
    [base_batch], updated_keys = table.batches(), [row.id for row in base_df.take(3)]
    for key in updated_keys:
        table.merge(pairs(spark, (key, 1)))
    assert table.batches()[0] == base_batch
    assert len(table.batches()) == 2

    matched_df = table.lookup(pairs(spark, *[(key, 0) for key in updated_keys]))
    assert collect_sorted_rows(matched_df) == [(key, 1) for key in sorted(updated_keys)]
    assert 0 < count_scanned_rows(matched_df) < 100_000


def test_merge_defaults_to_last_write_wins(spark, lake):
    table = keyed.KeyedTable(spark, lake.path("latest"), "id")
    table.merge(pairs(spark, ("a", 9), ("b", 9)))
    table.merge(pairs(spark, ("a", None)))
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 9)]
    with pytest.raises(ValueError, match="Compact"):
        table.location()
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(table.location())) == [
        ("a", None),
        ("b", 9),
    ]


@pytest.fixture(scope="module")
def evolved(spark, tmp_path_factory):
    """Write three versions, adding a column before the second and renaming one before the third."""
    table = VersionedTable(spark, str(tmp_path_factory.mktemp("versions") / "evolved"))
    table.create("id string, value int")
    table.append_version(pairs(spark, ("a", 1)), committed_at=datetime(2024, 1, 1))
    table.add_column("flag", "string")
    flagged_df = pairs(spark, ("b", 2), ("b", 2)).withColumn("flag", lit("Y"))
    table.append_version(flagged_df, committed_at=datetime(2024, 2, 1))
    table.rename_column("value", "amount")
    renamed_df = create_local_dataframe(
        spark, [("c", 3, "N")], "id string, amount int, flag string"
    )
    table.append_version(renamed_df, version=5, committed_at=datetime(2024, 3, 1))
    return table


def test_old_rows_are_read_with_current_schema(evolved):
    assert evolved.read().columns == ["id", "amount", "flag"]
    assert collect_sorted_rows(evolved.read()) == [
        ("a", 1, None),
        ("b", 2, "Y"),
        ("b", 2, "Y"),
        ("c", 3, "N"),
    ]


def test_time_travel_returns_historical_rows_and_schema(evolved):
    assert evolved.read_as_of_version(1).columns == ["id", "value"]
    assert evolved.read_as_of_version(4).columns == ["id", "value", "flag"]
    assert [evolved.read_as_of_version(version).count() for version in (0, 1, 4)] == [
        0,
        1,
        3,
    ]


def test_version_at_returns_latest_version_as_of_timestamp(evolved):
    timestamps = [
        datetime(2023, 1, 1),
        datetime(2024, 1, 31),
        datetime(2024, 2, 1),
        datetime.max,
    ]
    assert list(map(evolved.version_at, timestamps)) == [None, 1, 2, 5]
    assert collect_sorted_rows(evolved.read_as_of_time(timestamps[1])) == [("a", 1)]


def test_history_lists_appends_but_not_schema_changes(evolved):
    assert collect_sorted_rows(evolved.history()) == [
        (1, datetime(2024, 1, 1), "append", 1, 1, 2),
        (2, datetime(2024, 2, 1), "append", 2, 3, 3),
        (5, datetime(2024, 3, 1), "append", 1, 4, 3),
    ]


def test_filter_is_pushed_down_and_skips_batches_missing_the_column(evolved):
    filtered_df = evolved.read_where("flag = 'Y'")
    plan = physical_plan(filtered_df)
    assert plan.count("FileScan") == plan.count("EqualTo(flag,Y)") == 2
    assert filtered_df.count() == 2


def test_schema_changes_and_replayed_versions_leave_data_files_unchanged(spark, lake):
    table = VersionedTable(spark, lake.path("versions"))
    with stopped_before_publishing("versions"):
        table.append_version(pairs(spark, ("a", 1)), version=2)
    table.append_version(pairs(spark, ("a", 1)), version=2)
    mtimes_before = get_data_file_mtimes(table)

    table.append_version(pairs(spark, ("a", 1)), version=2)
    table.rename_column("value", "old_value")
    table.add_column("value", "string")

    assert get_data_file_mtimes(table) == mtimes_before
    assert collect_sorted_rows(table.read(), "old_value", "value") == [(1, None)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.append_version(table.read(), version=1)
    with pytest.raises(ValueError, match="Cannot rename"):
        table.rename_column("id", "value")
