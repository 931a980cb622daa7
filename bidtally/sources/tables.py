"""Versioned Parquet tables with atomic overwrites of hours or days.

Spark's partition overwrite deletes before it renames, leaves a partition in place if it gets no new rows, and lets
concurrent jobs overwrite each other. Instead, a job stages its rows in a new folder and then commits a small,
numbered manifest that maps each *slice* (a logical partition of one hour or day) to the writes that contain it::

    <table>/data/<write>/_day=2024-04-01/*.parquet
    <table>/versions/<number>/version.json

Readers always see a complete version. A commit is a single atomic folder rename, which HDFS and POSIX file
systems support. Files are immutable and are only ever deleted by the run that wrote them.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from bidtally.hours import Hours
from bidtally.session import delete_run_folder, new_run_folder_path, small_tasks
from bidtally.sources.files import Folder

# Slice key for rows with a null time, and the partition folder name that Spark uses for them.
NULL_SLICE_KEY = "none"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Slice = date | str | None


class WriteConflictError(Exception):
    """Another job modified a slice after this job read it. Nothing was committed, so re-read and retry."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but is not visible to readers until it is committed."""

    name: str
    schema: dict
    slices: list[str]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the writes that make up each loaded slice, plus metadata about the last commit."""

    number: int = 0
    slices: dict[str, list[str]] = field(default_factory=dict)
    slice_by: str | None = None
    schema: dict | None = None
    last_write: str | None = None
    last_delivery: int | None = None


def slice_key(value: Slice) -> str:
    """Convert an hour, day or batch tag to its ISO-formatted slice key."""
    return value.isoformat() if isinstance(value, date) else value or NULL_SLICE_KEY


def collect_slice_keys(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct slice keys in ascending order. There is at most one per hour, so the list is small."""
    values_df = (
        df.select(column).distinct().selectExpr(f"replace(string({column}), ' ', 'T')")
    )
    return sorted(slice_key(value) for (value,) in values_df.collect())


class Table:
    """A versioned table, sliced by the hour, day or batch tag in the ``slice_by`` column.

    ``schema`` lets jobs read the table before its first write. ``sort_by`` sorts rows within a slice to enable data
    skipping on those columns. With ``rebalance`` disabled, rows are written by the tasks that computed them, which
    avoids a full shuffle but produces one file per task for each day. ``is_fine`` marks a fine-grained aggregate with
    about as many rows as its input, which is computed under ``small_tasks``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: str,
        schema: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        is_fine: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.slice_by = slice_by
        self.schema = schema
        self.sort_by = sort_by
        self.folder = Folder(spark, path)
        self.rebalance = rebalance
        self.is_fine = is_fine
        self._own_writes: list[StagedWrite] = []

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        return _find_latest_version(self.folder)

    def read(
        self, slices: Iterable[Slice] | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the given slices, or all slices by default. Only the matching day partitions are listed."""
        version = version or self.latest()
        if not version.schema and not self.schema:
            raise LookupError(f"nothing has been written to {self.path}")
        schema = (
            StructType.fromJson(version.schema)
            if version.schema
            else StructType.fromDDL(self.schema)
        )
        keys = (
            version.slices if slices is None else {slice_key(value) for value in slices}
        )
        parts = sorted(
            (write, key) for key in keys for write in version.slices.get(key, ())
        )
        if not parts:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>)) LIMIT 0"
            )
        partition_paths = sorted(
            {f"{self.path}/{_day_partition_path(write, key)}" for write, key in parts}
        )
        slice_type = schema[self.slice_by].dataType.simpleString()
        if slice_type == "date":
            return self.spark.read.schema(schema).parquet(*partition_paths)
        active_ids_sql = ", ".join(
            _slice_write_id_sql(write, _slice_literal(key, slice_type))
            for write, key in parts
        )
        stored_df = self.spark.read.schema(schema.add("_part", "long")).parquet(
            *partition_paths
        )
        return stored_df.filter(f"_part IN ({active_ids_sql})").drop("_part")

    def replace(
        self,
        df: DataFrame,
        slices: Iterable[Slice] | None = None,
        based_on: TableVersion | None = None,
    ) -> list[str]:
        """Overwrite the slices present in ``df`` and return their keys.

        If ``slices`` is given, listed slices without rows are cleared, and rows outside them raise ``ValueError``.
        """
        write = self.write(df)
        if isinstance(slices, Hours) and slices:
            # Days inside the range that have never had any rows need no manifest entries.
            known_hours = Hours(
                key
                for key in (*write.slices, *self.latest().slices)
                if key != NULL_SLICE_KEY
            )
            slices &= Hours.of_days([slices.first, *known_hours.days, slices.last])
        keys = (
            write.slices if slices is None else [slice_key(value) for value in slices]
        )
        if unexpected_keys := set(write.slices).difference(keys):
            raise ValueError(
                f"rows for {self.path} lie outside the slices being replaced: {sorted(unexpected_keys)}"
            )
        self.publish(write, keys, based_on)
        return keys

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        write = self.write(df)
        self.publish(write, replacing=self.latest().slices)

    def append(self, df: DataFrame, delivery: int | None = None) -> list[str]:
        """Append rows and return their slice keys. Replaying the last micro-batch id (``delivery``) adds nothing."""
        latest = self.latest()
        if delivery is not None and delivery == latest.last_delivery:
            return sorted(
                key
                for key, writes in latest.slices.items()
                if latest.last_write in writes
            )
        write = self.write(df)
        self.publish(write, delivery=delivery)
        return write.slices

    def expire(self, cutoff: date) -> None:
        """Remove the days before ``cutoff`` from a table that is sliced by day.

        Files written by this instance are deleted. Files from earlier runs are reported by ``unused_folders``.
        """
        latest = self.latest()
        expired_keys = {
            key
            for key, writes in latest.slices.items()
            if writes and key != NULL_SLICE_KEY and key < str(cutoff)
        }
        if expired_keys:
            self.publish(
                StagedWrite(uuid.uuid4().hex, latest.schema, []),
                expired_keys,
                delivery=latest.last_delivery,
            )
        for write in self._own_writes:
            for key in expired_keys.intersection(write.slices):
                delete_run_folder(
                    self.spark, f"{self.path}/{_day_partition_path(write.name, key)}"
                )

    def write(self, df: DataFrame) -> StagedWrite:
        """Stage rows in a new folder without making them visible to readers."""
        name = uuid.uuid4().hex
        path = f"{self.path}/data/{name}"
        output_df = df.selectExpr(
            "*",
            f"{_slice_write_id_sql(name, self.slice_by)} AS _part",
            f"date({self.slice_by}) AS _day",
        )
        if self.rebalance:
            output_df = output_df.hint("rebalance", "_day")
        with small_tasks(df.sparkSession) if self.is_fine else nullcontext():
            output_df.sortWithinPartitions(
                "_day", self.slice_by, *self.sort_by
            ).write.partitionBy("_day").parquet(path)
        if df.schema[self.slice_by].dataType == DateType():
            keys = sorted(
                day.replace(NULL_PARTITION, NULL_SLICE_KEY)
                for day in self._days_of(name)
            )
        else:
            keys = collect_slice_keys(
                self.spark.read.schema(df.schema).parquet(path), self.slice_by
            )
        write = StagedWrite(name, df.schema.jsonValue(), keys)
        self._own_writes.append(write)
        return write

    def publish(
        self,
        write: StagedWrite,
        replacing: Iterable[str] = (),
        based_on: TableVersion | None = None,
        delivery: int | None = None,
    ) -> None:
        """Commit a staged write, overwriting the slices in ``replacing``.

        For optimistic concurrency control, writes derived from this table pass the version they read as ``based_on``.
        ``WriteConflictError`` is raised if an affected slice has changed since. Changes to other slices never conflict.
        """
        cleared_slices = {key: [] for key in replacing}
        affected_keys = {*cleared_slices, *write.slices}
        while True:
            latest = self.latest()
            if based_on and any(
                latest.slices.get(key) != based_on.slices.get(key)
                for key in affected_keys
            ):
                raise WriteConflictError(self.path)
            slices = latest.slices | cleared_slices
            slices |= {key: [*slices.get(key, ()), write.name] for key in write.slices}
            version = TableVersion(
                latest.number + 1,
                slices,
                self.slice_by,
                write.schema,
                write.name,
                delivery,
            )
            staging_path = f"data/{write.name}/_{write.name}-{version.number}"
            self.folder.create(
                f"{staging_path}/version.json", json.dumps(asdict(version))
            )
            self.folder.rename(staging_path, f"versions/{version.number}")
            if _read_version(self.folder, version.number).last_write == write.name:
                return

    def unused_folders(self) -> list[str]:
        """List data folders that the latest version does not reference. They can be deleted while no job is running."""
        referenced_paths = {
            _day_partition_path(write, key)
            for key, writes in self.latest().slices.items()
            for write in writes
        }
        stored_paths = {
            f"data/{write}/_day={day}"
            for write in self.folder.names("data")
            for day in self._days_of(write)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(stored_paths - referenced_paths)
        ]

    def _days_of(self, write_name: str) -> list[str]:
        return [
            name.removeprefix("_day=")
            for name in self.folder.names(f"data/{write_name}")
            if name.startswith("_day=")
        ]


class Warehouse:
    """The root folder of the jobs' output tables.

    If ``root`` is omitted, a new folder under the cluster's shared folder is used for a trial run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark, self.is_trial = spark, not root
        self.root = root or new_run_folder_path(spark)

    def table(
        self,
        name: str,
        slice_by: str,
        schema: str | None = None,
        sort_by: Sequence[str] = (),
        **options: bool,
    ) -> Table:
        """Return the named table, which need not exist yet. ``options`` are passed to ``Table``."""
        return Table(
            self.spark, f"{self.root}/{name}", slice_by, schema, sort_by, **options
        )

    def existing(self, name: str) -> Table:
        """Return an existing table, taking its slice column from the latest version."""
        return self.table(
            name,
            _find_latest_version(Folder(self.spark, f"{self.root}/{name}")).slice_by,
        )

    def read(self, name: str, slices: Iterable[Slice] | None = None) -> DataFrame:
        """Read the latest version of an existing table."""
        return self.existing(name).read(slices)


def _read_version(table_folder: Folder, number: int) -> TableVersion:
    return (
        TableVersion(**json.loads(table_folder.read(f"versions/{number}/version.json")))
        if number
        else TableVersion()
    )


def _find_latest_version(table_folder: Folder) -> TableVersion:
    """Find the latest version by binary search. Version numbers are contiguous, so no folder listing is needed."""
    upper_bound = 1
    while table_folder.exists(f"versions/{upper_bound}"):
        upper_bound *= 2
    first_missing = bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2 + 1,
        key=lambda number: not table_folder.exists(f"versions/{number}"),
    )
    return _read_version(table_folder, first_missing - 1)


def _day_partition_path(write_name: str, key: str) -> str:
    return f"data/{write_name}/_day={NULL_PARTITION if key == NULL_SLICE_KEY else key.split('T')[0]}"


def _slice_literal(key: str, slice_type: str) -> str:
    return "NULL" if key == NULL_SLICE_KEY else f"CAST('{key}' AS {slice_type})"


def _slice_write_id_sql(write_name: str, slice_value: str) -> str:
    """Build the SQL for a hash that identifies one slice of one write. Readers use it to skip overwritten hours."""
    return f"xxhash64('{write_name}', {slice_value})"
