from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidtally import Hours, Inputs
from bidtally.plans.landing.cycle import land_load_trim_cycle
from bidtally.plans.landing.ingest import ingest_event_files
from bidtally.plans.landing.reports import batch_tag_sql_report
from bidtally.plans.landing.retention import (
    PARTITION_COLUMNS,
    RETENTION_POLICIES,
    RetentionWindow,
    build_drop_partitions_sql,
    trim_statements,
    trim_three_day_tables,
)
from bidtally.sources.schemas import ADSERVER_EVENTS, BEACONS, BID_REQUESTS
from tests.building import adserver_event, at, beacon, bid_request
from tests.comparing import assert_same_rows
from tests.stopping import stopped_in_write_to

RUN_DAY = date(2024, 4, 10)
NEXT_DAY = date(2024, 4, 11)
RETAINED_REQUEST_IDS = [
    "at the cutoff",
    "at the cutoff",
    "loaded late",
    "replayed",
    "untimed",
]
EXPIRED_REQUEST_IDS = ["expired batch", "expired beacon"]


@pytest.fixture
def folder(deliver) -> str:
    beacons = [
        beacon("served", "expired beacon", at("04-07 23:59:59.999999")),
        *[beacon("served", "at the cutoff", at("04-08 00:00"))] * 2,
        beacon("served", "untimed", at("00:00"), event_timestamp=None),
        beacon("served", "replayed", at("00:00"), source_bucket=""),
    ]
    requests = [
        bid_request("expired batch", at("04-07 23:00")),
        bid_request("loaded late", at("00:00"), etl_batch_tag="2024-04-08T00:00:00"),
    ]
    return deliver({BEACONS: beacons, BID_REQUESTS: requests})


def read_stored_request_ids(folder: str) -> list[str]:
    tables = [
        pq.ParquetFile(path).read()
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
        if path.is_file()
    ]
    return sorted(
        filter(
            None,
            (
                row.get("adserver_request_id")
                for table in tables
                for row in table.to_pylist()
            ),
        )
    )


def test_trim_resumes_after_failure_and_leaves_inputs_unchanged(
    spark, folder, warehouse
):
    with stopped_in_write_to("trimmed_adserver_ingest_initial"):
        trim_three_day_tables(spark, folder, warehouse.root, RUN_DAY, 3, NEXT_DAY)
    counts_df = trim_three_day_tables(
        spark, folder, warehouse.root, RUN_DAY, 3, NEXT_DAY
    )
    assert counts_df.groupBy().sum().first()[0] == len(RETAINED_REQUEST_IDS)
    assert read_stored_request_ids(warehouse.root) == RETAINED_REQUEST_IDS
    assert read_stored_request_ids(folder) == sorted(
        RETAINED_REQUEST_IDS + EXPIRED_REQUEST_IDS
    )


def test_persisted_copies_are_trimmed_once_cutoff_is_before_today(
    spark, folder, warehouse, caplog
):
    def trim_and_count(today: date) -> int:
        return (
            trim_three_day_tables(spark, folder, warehouse.root, RUN_DAY, 3, today)
            .groupBy()
            .sum()
            .first()[0]
        )

    assert trim_and_count(date(2024, 4, 8)) == len(
        RETAINED_REQUEST_IDS + EXPIRED_REQUEST_IDS
    )
    assert trim_and_count(NEXT_DAY) == len(RETAINED_REQUEST_IDS)
    (orphaned_dir,) = warehouse.existing(
        "trimmed_beacon_ingest_initial"
    ).unused_folders()
    assert orphaned_dir in caplog.text and read_stored_request_ids(orphaned_dir) == [
        "expired beacon"
    ]


def test_trim_statements_drop_expired_partitions_and_reject_other_partitioning(
    spark, folder, tmp_path
):
    spark.sql(f"CREATE SCHEMA live LOCATION '{tmp_path}/live'")
    for policy in RETENTION_POLICIES:
        classified_df = policy.classify(Inputs.from_folder(spark, folder))
        classified_df.write.partitionBy(*PARTITION_COLUMNS).saveAsTable(
            f"live.{policy.table.name}"
        )
    for statement in trim_statements(spark, "live", RUN_DAY, NEXT_DAY):
        spark.sql(statement)
    assert read_stored_request_ids(f"{tmp_path}/live") == RETAINED_REQUEST_IDS
    assert trim_statements(spark, "live", RUN_DAY, NEXT_DAY) == []

    spark.sql(
        "CREATE TABLE live.by_type USING parquet PARTITIONED BY (kind) AS SELECT 1 AS n, 'click' AS kind"
    )
    with pytest.raises(ValueError, match="partitioned by row_day, is_exempt"):
        build_drop_partitions_sql(
            spark, "live.by_type", RetentionWindow(RUN_DAY, 3, NEXT_DAY)
        )


def test_daily_cycle_resumes_and_preserves_totals_of_trimmed_hours(
    spark, deliver, warehouse, caplog
):
    late_request = bid_request(
        "too late", at("01:00"), etl_batch_tag="2024-04-02T05:00:00"
    )
    folder = deliver(
        {
            BID_REQUESTS: [
                bid_request("r1", at("01:00")),
                late_request,
                bid_request("r2", at("04-02 01:00")),
            ]
        }
    )
    with stopped_in_write_to("daily_cycle_runs", after=1):
        land_load_trim_cycle(spark, folder, warehouse.root, keep_days=1)
    runs_df = (
        land_load_trim_cycle(spark, folder, warehouse.root, keep_days=1)
        .dropna()
        .drop("table_name")
    )
    assert_same_rows(
        runs_df, [(date(2024, 4, 1), 1, 0, 1, 10), (date(2024, 4, 2), 2, 1, 2, 20)]
    )
    assert "1 bid requests of 2024-04-02 are for hours before the cutoff" in caplog.text


def test_expire_deletes_files_written_by_same_run(spark, warehouse):
    table = warehouse.table("landed", "day")
    table.append(
        spark.sql(
            "VALUES (DATE '2024-04-01', 'old'), (DATE '2024-04-02', 'new') t(day, adserver_request_id)"
        )
    )
    table.expire(date(2024, 4, 2))
    assert (
        read_stored_request_ids(warehouse.root) == ["new"] and table.read().count() == 1
    )


def test_batch_report_preserves_existing_view_and_isolates_input_folders(
    spark, deliver, sample_tables
):
    folder = deliver(
        {
            ADSERVER_EVENTS: [
                adserver_event(event_type, "r1", at("01:00"))
                for event_type in ("shown", "hidden")
            ]
        }
    )
    source = f"parquet.`{folder}/{ADSERVER_EVENTS.name}.parquet`"
    spark.sql("CREATE SCHEMA restricted")
    spark.sql(
        f"CREATE VIEW restricted.{ADSERVER_EVENTS.name} AS SELECT * FROM {source} WHERE event_type = 'shown'"
    )
    assert batch_tag_sql_report(spark, folder, "restricted").count() == 1
    assert (
        batch_tag_sql_report(spark, sample_tables).count()
        > batch_tag_sql_report(spark, folder).count()
        == 2
    )


def test_retention_window_requires_at_least_one_day():
    with pytest.raises(ValueError):
        RetentionWindow(RUN_DAY, 0, NEXT_DAY)


def test_ingest_stages_valid_lines_quarantines_invalid_and_overwrites_batches(
    spark, tmp_path, warehouse
):
    def write_event_file(hour: str, lines: list[str]) -> None:
        folder = (
            tmp_path
            / "files"
            / f"event_hour=2024-04-01T{hour}"
            / "event_type=bid-error"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "events.txt").write_text("".join(f"{line}\n" for line in lines))

    def make_line(request_id: str, timestamp: str | None = None) -> str:
        return adserver_event("bid-error", request_id, at("01:05"), timestamp)["src"]

    # Synthetic events, intentionally corrupted.
    invalid_lines = {
        make_line("r1")[:-1]: "malformed",
        "": "malformed",
        make_line("", "bad"): "no_request_id",
        make_line("r1", "bad"): "bad_timestamp",
    }
    write_event_file("01", [make_line("r1"), *invalid_lines])
    write_event_file("02", [make_line("r2")])
    ingest_event_files(spark, str(tmp_path / "files"), warehouse.root)
    assert_same_rows(
        warehouse.read("adserver_quarantine").select("src", "outcome"),
        invalid_lines.items(),
    )

    (tmp_path / "files" / "event_hour=2024-04-01T03").mkdir()
    assert ingest_event_files(
        spark, str(tmp_path / "files"), warehouse.root, Hours([at("03:00")])
    ).isEmpty()

    write_event_file("01", [make_line("r3")] * 2)
    counts_df = ingest_event_files(
        spark,
        str(tmp_path / "files"),
        warehouse.root,
        Hours.between(at("00:00"), at("01:00")),
    )
    assert_same_rows(counts_df, [("2024-04-01T01:00:00", "bid-error", "staged", 2)])
    assert_same_rows(
        warehouse.read("adserver_staging").select("adserver_request_id"),
        [("r2",), ("r3",), ("r3",)],
    )
    assert warehouse.read("adserver_quarantine").isEmpty()
