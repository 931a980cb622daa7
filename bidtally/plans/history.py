"""Full-history lookups whose cost scales with the hours being loaded.

A load matches a request to its rows in the other logs regardless of their age. Shuffling those logs for every hour
would get more expensive as history grows, and a lookback window would miss matches. The logs are therefore filtered to
the request ids of the hours being loaded before they are deduplicated, aggregated or joined.

The landing tables store request ids inside JSON payloads. To avoid reparsing every payload on each run, the warehouse
maintains a narrow index of request ids by arrival hour, and only the hours with a matching request are scanned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.functions.times import batch_hour
from bidtally.hours import Hours
from bidtally.operators.aggregates import union_by_name, sum_measures
from bidtally.plans.logs import REQUEST_ID, filter_by_hours
from bidtally.session import checkpointed, run_in_parallel
from bidtally.sources.inputs import Inputs
from bidtally.sources.schemas import (
    ADSERVER_EVENTS,
    BEACONS,
    BID_REQUESTS,
    IMPRESSION_REQUESTS,
    REQUEST_BODIES,
    RESPONSES,
    InputTable,
)
from bidtally.sources.tables import Warehouse, collect_slice_keys

# JSON path of the request id in each landing table's payload. The other logs have a request id column.
ID_PATHS = {ADSERVER_EVENTS: "$.data.adserverRequestId", REQUEST_BODIES: "$.id"}

# Logs read by many loads. Bid requests are excluded: loads need only two narrow columns, which are cheaper to reread.
FREQUENTLY_READ_LOGS = (IMPRESSION_REQUESTS, RESPONSES, BEACONS, *ID_PATHS)

REQUEST_INDEX_SCHEMA = "event_hour timestamp_ntz, adserver_request_id string, n_rows bigint, time_hash bigint"


class RequestScopedInputs(Inputs):
    """Inputs that restrict full-log reads to the request ids found in the given logs and hours.

    Reads of specific hours still return all their rows. The ids are checkpointed so Spark knows their size: it filters
    the history with a broadcast semi-join below the broadcast threshold and a shuffle semi-join above it. If a
    ``warehouse`` is given, the landing tables are pruned using the index from ``refresh_request_index``.
    """

    def __init__(
        self,
        inputs: Inputs,
        hours: Hours,
        logs: Iterable[InputTable],
        warehouse: Warehouse | None = None,
    ):
        super().__init__(inputs.spark, self._sifted, inputs.rates)
        ids_df = union_by_name(
            inputs.read(log, hours).select(_request_id_column(log).alias("wanted_id"))
            for log in logs
        )
        self._inputs = inputs
        self._warehouse = warehouse
        self._ids = checkpointed(ids_df.distinct())
        self._copies: dict[InputTable, DataFrame] = {}

    def read(self, table: InputTable, hours: Hours | None = None) -> DataFrame:
        if hours is not None:
            return self._inputs.read(table, hours)
        return self._copies[table] if table in self._copies else super().read(table)

    def sift_once(self) -> RequestScopedInputs:
        """Filter and checkpoint the frequently read logs, so a multi-load run scans and parses each only once."""
        filtered_dfs = run_in_parallel(
            self.spark, lambda log: checkpointed(self.read(log)), FREQUENTLY_READ_LOGS
        )
        self._copies = dict(zip(FREQUENTLY_READ_LOGS, filtered_dfs))
        return self

    def _sifted(self, table: InputTable) -> DataFrame:
        df = self._inputs.read(table)
        if table not in (*FREQUENTLY_READ_LOGS, BID_REQUESTS):
            return df
        if self._warehouse and table in ID_PATHS:
            index_df = refresh_request_index(self._inputs, self._warehouse, table)
            matching_hours = Hours(
                collect_slice_keys(
                    index_df.join(self._ids.toDF(REQUEST_ID), REQUEST_ID, "left_semi"),
                    "event_hour",
                )
            )
            df = df.filter(
                f"{matching_hours.cover('event_hour')} OR event_hour IS NULL"
            )
        # Using explode stops Spark from parsing the payload a second time for the null check on the join key.
        keyed_df = df.withColumn(
            "wanted_id", F.explode(F.array(_request_id_column(table)))
        )
        return keyed_df.join(self._ids, "wanted_id", "left_semi").drop("wanted_id")


class FullHistoryInputs(Inputs):
    """Inputs for loads that need most of the history, where prefiltering would shuffle and copy logs for little gain.

    Each log is deduplicated once, and the result is shared by all loads and checks that read its distinct rows.
    """

    def __init__(self, inputs: Inputs):
        super().__init__(inputs.spark, inputs.read, inputs.rates)
        self._distinct: dict[tuple[str, ...], DataFrame] = {}
        self._storing = Lock()

    def read_distinct(
        self, table: InputTable, hours: Hours | None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        cache_key = (table.name, *columns)
        with self._storing:
            if cache_key not in self._distinct:
                self._distinct[cache_key] = checkpointed(
                    super().read_distinct(table, None, columns)
                )
        return filter_by_hours(self._distinct[cache_key], hours, table.time)


def covers_most_requests(inputs: Inputs, hours: Hours) -> bool:
    """Return whether the given hours contain over half of all impression requests, as in an initial load or backfill."""
    requests_df = inputs.read(IMPRESSION_REQUESTS)
    return requests_df.selectExpr(
        f"2 * count_if({hours.cover(IMPRESSION_REQUESTS.time)}) > count(*)"
    ).first()[0]


def refresh_request_index(
    inputs: Inputs, warehouse: Warehouse, log: InputTable
) -> DataFrame:
    """Update ``<table>_requests`` and return a superset of the landing table's (request id, arrival hour) pairs.

    Landed rows are appended and expired but never updated, so an hour's payloads are parsed only if its row count or
    timestamp hash differs from the index. Concurrent runs each see the pairs from their own input.
    """
    index_table = warehouse.table(
        f"{log.name}_requests", "event_hour", REQUEST_INDEX_SCHEMA
    )
    stored_df = index_table.read()
    measures = ("n_rows", "time_hash")

    def build_index_entries(hours: Hours | None) -> DataFrame:
        return inputs.read(log, hours).select(
            batch_hour("event_hour").alias("event_hour"),
            _request_id_column(log).alias(REQUEST_ID),
            F.expr("1L AS n_rows"),
            F.expr("bigint(hash(event_timestamp)) AS time_hash"),
        )

    signed_df = union_by_name(
        [
            build_index_entries(None),
            stored_df.withColumns({name: -F.col(name) for name in measures}),
        ]
    )
    changes_df = sum_measures(signed_df, ["event_hour"], measures).filter(
        "n_rows <> 0 OR time_hash <> 0"
    )
    if changed_hours := Hours(collect_slice_keys(changes_df.dropna(), "event_hour")):
        refreshed_df = checkpointed(
            sum_measures(
                build_index_entries(changed_hours), ["event_hour", REQUEST_ID], measures
            )
        )
        index_table.replace(refreshed_df, changed_hours)
        return union_by_name([stored_df, refreshed_df])
    return stored_df


def _request_id_column(log: InputTable) -> Column:
    if log in ID_PATHS:
        return F.try_variant_get(F.try_parse_json("src"), ID_PATHS[log], "string")
    return F.col(REQUEST_ID)
