"""Shared load logic: compute a table's hourly or daily partitions, overwrite them, and validate the written rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidtally.functions.sampling import LOG_SAMPLE_RATE, Rate
from bidtally.hours import Hours
from bidtally.operators.checks import WARNING, Check, enforce_checks, reconcile_totals
from bidtally.plans.history import RequestScopedInputs, FullHistoryInputs
from bidtally.session import scratch_space
from bidtally.sources.inputs import Inputs, Source
from bidtally.sources.schemas import InputTable
from bidtally.sources.tables import Table, Warehouse

HOURLY = "event_hour"
DAILY = "event_day"

Query = Callable[[Inputs, Hours | None], DataFrame]


def make_totals_query(log_query: Query, *measures: str) -> Query:
    """Build a source totals query that selects the given measures from an hourly log."""
    return lambda inputs, hours: log_query(inputs, hours).select(HOURLY, *measures)


@dataclass(frozen=True)
class TableLoad:
    """A warehouse table, the query that computes it, and the data quality check on its written rows.

    ``grain`` is the hour or day partition column; partitions are overwritten in full. ``source_totals`` is a simpler
    query that computes some of the table's measures per hour or day directly from the source, for reconciliation.
    Alternatively, ``violations`` finds invalid rows in the table itself. For queries that look up requests across all
    history, ``requests_from`` is the log that supplies the request ids. ``is_scaled`` marks counts that are scaled up
    from a sample and rounded.
    """

    name: str
    grain: str
    query: Query
    source_totals: Query | None = None
    violations: Callable[[DataFrame], DataFrame] | None = None
    severity: str = WARNING
    requests_from: InputTable | None = None
    is_scaled: bool = False

    def table(self, warehouse: Warehouse) -> Table:
        """Return the target table of this load."""
        return warehouse.table(self.name, self.grain, rebalance=False)

    def whole_periods(self, hours: Hours | None) -> Hours | None:
        """Return the given hours, expanded to full days for a daily table."""
        return Hours.of_days(hours.days) if hours and self.grain == DAILY else hours

    def slices(self, hours: Hours | None) -> Sequence[date] | None:
        """Return the partitions that a run overwrites: hours, or days for a daily table."""
        return hours.days if hours is not None and self.grain == DAILY else hours

    def narrowed(
        self, inputs: Inputs, hours: Hours | None, warehouse: Warehouse | None = None
    ) -> Inputs:
        """Return the inputs with history filtered to the requests needed for the given hours."""
        if (
            hours is None
            or not self.requests_from
            or isinstance(inputs, RequestScopedInputs | FullHistoryInputs)
        ):
            return inputs
        return RequestScopedInputs(inputs, hours, [self.requests_from], warehouse)

    def rows(self, inputs: Inputs, hours: Hours | None = None) -> DataFrame:
        """Compute the table's rows for the given hours from the inputs."""
        return self.query(self.narrowed(inputs, hours), hours)

    def write(
        self, inputs: Inputs, warehouse: Warehouse, hours: Hours | None = None
    ) -> list[str]:
        """Overwrite the partitions for the given hours, or all partitions in the inputs, and return their keys.

        A requested partition with no rows is cleared.
        """
        return self.table(warehouse).replace(
            self.rows(inputs, hours), self.slices(hours)
        )

    def read(self, warehouse: Warehouse, hours: Hours | None = None) -> DataFrame:
        """Read the stored partitions that cover the given hours."""
        return self.table(warehouse).read(self.slices(hours))

    def check(
        self, inputs: Inputs, stored_df: DataFrame, hours: Hours | None = None
    ) -> Check | None:
        """Build the data quality check for the rows stored for the given hours, if this load defines one."""
        if self.violations:
            return Check(self.name, self.severity, self.violations(stored_df))
        if self.source_totals:
            source_df = self.source_totals(self.narrowed(inputs, hours), hours)
            measures = [name for name in source_df.columns if name != self.grain]
            tolerance = inputs.rates.rounding_error if self.is_scaled else 0
            return Check(
                self.name,
                self.severity,
                reconcile_totals(
                    source_df, stored_df, [self.grain], measures, tolerance
                ),
            )
        return None

    def run(
        self, inputs: Inputs, warehouse: Warehouse, hours: Hours | None = None
    ) -> DataFrame:
        """Write and validate the full partitions that cover the given hours, and return the stored rows."""
        hours = self.whole_periods(hours)
        with scratch_space(inputs.spark):
            inputs = self.narrowed(inputs, hours, warehouse)
            stored_df = self.table(warehouse).read(self.write(inputs, warehouse, hours))
            if check := self.check(inputs, stored_df, hours):
                enforce_checks([check], self.grain)
        return stored_df

    def run_from(
        self,
        spark: SparkSession,
        source: Source,
        warehouse: str | None,
        hours: Hours | None,
        rate: Rate = LOG_SAMPLE_RATE,
    ) -> DataFrame:
        """Build the inputs and warehouse from entry point arguments and call ``run``."""
        return self.run(
            Inputs.of(spark, source).sampled_at(rate),
            Warehouse(spark, warehouse),
            hours,
        )
