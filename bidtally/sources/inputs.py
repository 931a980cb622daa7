"""Read input tables from Parquet files, from catalog tables or views, or as streams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate, SampleRates
from bidtally.functions.times import day_end, day_start
from bidtally.hours import Hours, last_hour_of_day, midnight
from bidtally.sources.files import Folder
from bidtally.sources.schemas import INPUT_TABLES, InputTable


class Inputs:
    """The input tables of one run. Each is opened once, so a load and its check read the same files.

    ``rates`` holds the inverse sample rates: the number of requests that each logged request represents.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[InputTable], DataFrame],
        rate: Rate = LOG_SAMPLE_RATE,
    ):
        self.spark = spark
        self.rates = SampleRates.of(rate)
        self._open = cache(open_table)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        """Return ``source`` if it is already an ``Inputs`` instance; otherwise treat it as a folder path."""
        return source if isinstance(source, cls) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from ``<folder>/<name>.parquet`` files or folders, using the declared schemas."""
        return cls(
            spark,
            lambda table: spark.read.schema(table.schema).parquet(
                _table_path(folder, table)
            ),
        )

    @classmethod
    def from_namespace(cls, spark: SparkSession, namespace: str) -> Inputs:
        """Create inputs from the tables or views of a catalog namespace, such as a production or sandbox schema."""
        return cls(spark, lambda table: spark.table(f"{namespace}.{table.name}"))

    def read(self, table: InputTable, hours: Hours | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given hours."""
        df = self._open(INPUT_TABLES[table.name])
        if hours is None or table.time is None:
            return df
        if table.day and hours:
            # TIMESTAMP_NTZ filters are not pushed down to Parquet, but a date filter prunes partitions and row groups.
            # Pad the range because a row within an hour of midnight may have the adjacent day's date.
            df = df.filter(_day_range_predicate(table, hours.padded(1, 1)))
        return df.filter(hours.cover(table.time))

    def read_distinct(
        self, table: InputTable, hours: Hours | None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the given columns and deduplicate the rows. ``columns`` must include the table's time column."""
        return self.read(table, hours).selectExpr(*columns).distinct()

    def read_by_day(self, table: InputTable, hours: Hours | None = None) -> DataFrame:
        """Read a table for jobs that keep daily totals, assigning each row to the date in its day column.

        An hour that falls on a different date is clamped to the nearest hour of that day. This puts every row in
        exactly one run for its day, regardless of how the hours are split across runs.
        """
        is_day_mismatch = F.expr(f"(date({table.time}) <> {table.day}) IS TRUE")
        if hours is not None and not any(
            hour in (midnight(hour), last_hour_of_day(hour)) for hour in hours
        ):
            return self.read(table, hours).filter(~is_day_mismatch)
        clamped_time = F.least(
            F.greatest(table.time, day_start(table.day)), day_end(table.day)
        )
        df = self.read(table).withColumn(
            table.time,
            F.when(is_day_mismatch, clamped_time).otherwise(F.col(table.time)),
        )
        if hours is None:
            return df
        return df.filter(_day_range_predicate(table, hours)).filter(
            hours.cover(table.time)
        )

    def within(self, hours: Hours) -> Inputs:
        """Return a copy of these inputs filtered to the given hours."""
        return Inputs(self.spark, lambda table: self.read(table, hours), self.rates)

    def sampled_at(self, rate: Rate) -> Inputs:
        """Return a copy of these inputs with a different inverse sample rate, which may vary over time."""
        return Inputs(self.spark, self._open, rate)

    def with_table(self, table: InputTable, df: DataFrame) -> Inputs:
        """Return a copy of these inputs with one table replaced by ``df``, such as the output of an upstream load."""
        return Inputs(
            self.spark,
            lambda requested: df if requested == table else self._open(requested),
            self.rates,
        )

    def span(self, *tables: InputTable) -> Hours:
        """Return every hour from the earliest to the latest row across the given tables."""
        min_time, max_time = (
            self._times(tables).agg(F.min("time"), F.max("time")).first()
        )
        return Hours.between(min_time, max_time) if min_time else Hours()

    def busy_span(self, *tables: InputTable) -> Hours:
        """Return the ``span`` excluding days with no rows in any table, so an outlier date adds only its own day."""
        daily_bounds = (
            self._times(tables)
            .groupBy(F.to_date("time"))
            .agg(F.min("time"), F.max("time"))
            .dropna()
            .collect()
        )
        if not daily_bounds:
            return Hours()
        dates, min_times, max_times = zip(*daily_bounds)
        return Hours.of_days(dates) & Hours.between(min(min_times), max(max_times))

    def _times(self, tables: Iterable[InputTable]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self.read(table).selectExpr(f"{table.time} AS time") for table in tables),
        )


Source = str | Inputs


def read_stream(
    spark: SparkSession,
    folder: str,
    table: InputTable,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's files with the declared schema. By default, each micro-batch includes all new files."""
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not Folder(spark, folder).is_file(f"{table.name}.parquet"):
        return reader.parquet(_table_path(folder, table))
    # Spark can only stream a single file if its path is a glob pattern.
    escaped_folder = re.sub(r"([{}\[\]*?\\])", r"\\\1", folder)
    return reader.parquet(f"{escaped_folder}/{{{table.name}.parquet}}")


def create_access_views(
    spark: SparkSession,
    folder: str,
    namespace: str,
    tables: Iterable[InputTable] = INPUT_TABLES.values(),
) -> None:
    """Create a SQL view ``<namespace>.<table>`` for each table in a folder. Existing views are left unchanged."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}")
    for table in tables:
        quoted_path = _quote_identifier(_table_path(folder, table))
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_quote_identifier(namespace)}.{table.name} AS SELECT * FROM parquet.{quoted_path}"
        )


def _day_range_predicate(table: InputTable, hours: Hours) -> str:
    return f"{table.day} BETWEEN DATE '{hours.first.date()}' AND DATE '{hours.last.date()}' OR {table.day} IS NULL"


def _table_path(folder: str, table: InputTable) -> str:
    return f"{folder}/{table.name}.parquet"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
