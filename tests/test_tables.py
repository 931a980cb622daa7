from __future__ import annotations

from datetime import date

import pytest

from bidtally import Hours
from bidtally.session import run_in_parallel
from bidtally.sources.tables import WriteConflictError
from tests.building import at


@pytest.fixture
def table(warehouse):
    return warehouse.table("readings", "hour", "hour timestamp_ntz, value int")


@pytest.fixture
def rows(spark):
    """Return a factory that builds an (hour, value) DataFrame from a time-to-value mapping."""

    def make_df(readings: dict[str | None, int]):
        tuples = ", ".join(
            f"({f"'{at(time)}'" if time else 'NULL'}, {value})"
            for time, value in readings.items()
        )
        return spark.sql(
            f"SELECT CAST(col1 AS timestamp_ntz) AS hour, col2 AS value FROM VALUES {tuples}"
        )

    return make_df


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_table_is_empty_before_first_write(table, warehouse):
    assert table.read().dtypes == [("hour", "timestamp_ntz"), ("value", "int")]
    assert values(table.read()) == []
    with pytest.raises(LookupError):
        warehouse.read("readings")


def test_replace_preserves_other_partitions_from_same_write(table, warehouse, rows):
    table.replace(rows({"01:00": 1, "02:00": 2, "04-02 01:00": 3, None: 4}))
    table.replace(rows({"02:00": 20}))
    assert values(warehouse.read("readings")) == [1, 3, 4, 20]
    assert values(table.read([at("01:00"), None])) == [1, 4]


def test_replace_with_no_rows_clears_target_partition(table, rows):
    table.replace(rows({"01:00": 1, "02:00": 2}))
    table.replace(rows({"02:00": 0}).limit(0), [at("02:00")])
    assert values(table.read()) == [1]


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    table.replace(rows({"01:00": 1}))
    with pytest.raises(ValueError, match="outside the slices"):
        table.replace(rows({"01:00": 10, "02:00": 20}), [at("01:00")])
    assert values(table.read()) == [1]


def test_overwrite_replaces_all_partitions(table, rows):
    table.replace(rows({"01:00": 1}))
    table.overwrite(rows({"02:00": 2}))
    assert values(table.read()) == [2]


def test_reads_are_isolated_from_uncommitted_and_later_writes(table, rows):
    table.replace(rows({"01:00": 1}))
    staged_write = table.write(rows({"01:00": 10}))
    snapshot_df = table.read()
    table.publish(staged_write, staged_write.slices)
    assert values(snapshot_df) == [1]
    assert values(table.read()) == [10]


def test_writes_conflict_only_on_overlapping_partitions(table, rows):
    base_version = table.latest()
    table.replace(rows({"01:00": 1}))
    table.replace(rows({"02:00": 2}), based_on=base_version)
    with pytest.raises(WriteConflictError):
        table.replace(rows({"01:00": 10}), based_on=base_version)
    assert values(table.read()) == [1, 2]


def test_concurrent_commits_do_not_lose_writes(spark, table, rows):
    staged_writes = run_in_parallel(
        spark, lambda value: table.write(rows({"01:00": value})), range(12)
    )
    run_in_parallel(spark, table.publish, staged_writes, at_once=12)
    assert values(table.read()) == list(range(12))
    assert table.latest().number == 12


def test_append_is_idempotent_for_replayed_batch(table, rows):
    table.append(rows({"01:00": 1}), delivery=0)
    affected_partitions = table.append(rows({"02:00": 2}), delivery=1)
    assert (
        table.append(rows({"02:00": 2}), delivery=1)
        == affected_partitions
        == ["2024-04-01T02:00:00"]
    )
    assert values(table.read()) == [1, 2]


def test_partition_read_prunes_files_from_other_days(table, rows):
    table.replace(rows({"01:00": 1, "04-02 01:00": 2}))
    assert all(
        str(date(2024, 4, 2)) in file
        for file in table.read([at("04-02 01:00")]).inputFiles()
    )


def test_unused_folders_lists_only_unreferenced_directories(table, rows):
    table.replace(rows({"01:00": 1, "02:00": 2, "04-02 01:00": 3}))
    first_write = table.latest().last_write
    table.replace(rows({"02:00": 20, "04-02 01:00": 30}))
    assert table.unused_folders() == [
        f"{table.path}/data/{first_write}/_day=2024-04-02"
    ]


def test_files_and_manifest_entries_scale_with_data_not_task_count_or_time_range(
    spark, warehouse
):
    table = warehouse.table("sparse", "event_hour")
    df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-04-01 02:00' AS event_hour"
    )
    table.replace(df, Hours.between("1970-01-01T00", "2024-04-01T02"))
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 3200
    assert len(table.latest().slices) == 24 + 3
