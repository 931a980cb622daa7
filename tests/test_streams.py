from __future__ import annotations

from datetime import date
from random import Random

import pytest

from bidtally import Hours, Inputs
from bidtally.plans.experiments.sql import EXPERIMENT_ASSIGNMENT_LOAD_SQL
from bidtally.sources.schemas import (
    ADSERVER_EVENTS,
    BEACON_FACT,
    BEACONS,
    BID_FACT,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
)
from bidtally.streaming import sql
from bidtally.streaming.beacons import stream_beacon_dedup, stream_request_beacon_join
from bidtally.streaming.counts import (
    WINDOW_SCHEMA,
    stream_day_readiness,
    stream_hourly_counts,
)
from bidtally.streaming.deliveries import Pace
from bidtally.streaming.loads import (
    stream_deal_performance,
    stream_experiment_assignments,
    stream_late_repair,
)
from tests.building import at, beacon, experiment_event, fact_row
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_rows import EdgeCaseGenerator
from tests.stopping import stopped_in_write_to

STREAMS = {
    "streamed_deal_performance": (
        stream_deal_performance,
        [BID_REQUESTS],
        sql.STREAM_DEAL_PERFORMANCE_SQL,
    ),
    "streamed_experiment_assignments": (
        stream_experiment_assignments,
        [ADSERVER_EVENTS],
        EXPERIMENT_ASSIGNMENT_LOAD_SQL,
    ),
    "streamed_stale_days": (
        stream_late_repair,
        [BID_FACT, BEACON_FACT],
        sql.STREAM_LATE_REPAIR_SQL,
    ),
    "hourly_request_counts": (
        stream_hourly_counts,
        [IMPRESSION_REQUESTS],
        sql.STREAM_HOURLY_COUNTS_SQL,
    ),
    "day_readiness": (
        stream_day_readiness,
        [BEACON_FACT],
        sql.STREAM_DAY_READINESS_SQL,
    ),
    "raw_log_beacons": (stream_beacon_dedup, [BEACONS], sql.STREAM_BEACON_DEDUP_SQL),
    "request_beacon_matches": (
        stream_request_beacon_join,
        [IMPRESSION_REQUESTS, BEACONS],
        sql.STREAM_REQUEST_BEACON_JOIN_SQL,
    ),
}


class CrashBeforeCheckpoint(Pace):
    """Processes a micro-batch in full, then fails before the checkpoint commit so that Spark replays it."""

    def consume(self, stream, table, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        with pytest.raises(Exception, match="stopped by the test"):
            super().consume(stream, table, process_batch_and_fail)
        return table.read()


@pytest.mark.parametrize("target", STREAMS)
def test_result_is_unaffected_by_out_of_order_input_replay_and_write_failure(
    spark, deliver, warehouse, target
):
    run_stream, source_tables, reference_sql = STREAMS[target]
    tables = EdgeCaseGenerator(seed=2).tables()
    for table in source_tables:
        Random(5).shuffle(tables[table])

    def write_input_chunk(index: int) -> None:
        deliver({table: tables[table][index::3] for table in source_tables})

    input_dir = deliver(
        {table: rows for table, rows in tables.items() if table not in source_tables}
    )
    write_input_chunk(0)
    run_stream(spark, input_dir, warehouse.root, CrashBeforeCheckpoint())
    write_input_chunk(1)
    write_input_chunk(2)
    is_rewritten_on_replay = target not in ("raw_log_beacons", "request_beacon_matches")
    with stopped_in_write_to(target, after=int(is_rewritten_on_replay)):
        run_stream(spark, input_dir, warehouse.root, Pace(files_per_delivery=1))
    assert_matches_sql(
        run_stream(spark, input_dir, warehouse.root, Pace(files_per_delivery=1)),
        input_dir,
        reference_sql,
    )


def test_stream_reads_source_partitioned_by_day(spark, odd_tables, tmp_path):
    fact_df = Inputs.from_folder(spark, odd_tables).read(BEACON_FACT)
    fact_df.write.partitionBy("event_day").parquet(
        f"{tmp_path}/{BEACON_FACT.name}.parquet"
    )
    readiness = stream_day_readiness(
        spark, str(tmp_path), pace=Pace(files_per_delivery=4)
    )
    assert_matches_sql(readiness, odd_tables, sql.STREAM_DAY_READINESS_SQL)


def test_stream_rejects_existing_table_without_checkpoint(spark, deliver, warehouse):
    counts_table = warehouse.table(
        "hourly_request_counts", "window_start", WINDOW_SCHEMA
    )
    counts_table.append(counts_table.read())
    with pytest.raises(RuntimeError, match="lost its saved progress"):
        stream_hourly_counts(spark, deliver({}), warehouse.root)


def test_late_assignment_recomputes_subsequent_hours(spark, deliver, warehouse):
    def ingest_and_get_hours(*times: str):
        input_dir = deliver(
            {
                ADSERVER_EVENTS: [
                    experiment_event("r1", at(time), a="g1") for time in times
                ]
            }
        )
        return stream_experiment_assignments(
            spark, input_dir, warehouse.root
        ).selectExpr("hour(experiment_assignment_hour)")

    assert_same_rows(
        ingest_and_get_hours("11:00", "12:00", "13:00", "15:00"), [(11,), (13,), (15,)]
    )
    assert_same_rows(ingest_and_get_hours("10:00"), [(10,), (12,), (15,)])


def test_day_is_released_once_per_threshold_when_all_hours_reach_it(
    spark, deliver, warehouse
):
    def ingest_and_get_releases(hours) -> list:
        input_dir = deliver({BEACON_FACT: [fact_row(hour) for hour in hours]})
        stream_day_readiness(spark, input_dir, warehouse.root, thresholds=[1, 2])
        return warehouse.read("day_releases").collect()

    day = date(2024, 4, 1)
    assert ingest_and_get_releases(Hours.between_days(day)[:-1]) == []
    assert_same_rows(ingest_and_get_releases([at("23:00")]), [(day, 1)])
    assert_same_rows(
        ingest_and_get_releases(Hours.between_days(day)), [(day, 1), (day, 2)]
    )


def test_invalid_beacons_are_quarantined_exactly_once(spark, deliver, warehouse):
    invalid_beacons = [
        beacon(None, "r1", at("01:00")),
        beacon("click", None, at("01:00")),
    ]
    input_dir = deliver(
        {BEACONS: [beacon("click", "r1", at("01:00")), *invalid_beacons]}
    )
    stream_beacon_dedup(spark, input_dir, warehouse.root, CrashBeforeCheckpoint())
    assert stream_beacon_dedup(spark, input_dir, warehouse.root).count() == 1
    quarantined = warehouse.read("beacon_quarantine").select(
        "event_type", "adserver_request_id"
    )
    assert_same_rows(quarantined, [(None, "r1"), ("click", None)])
