"""Extrapolation of sampled logs to total traffic, and deterministic user sampling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtally.hours import to_utc_hour

# Inverse sample rate: the logs and landing tables contain 1 in N requests.
LOG_SAMPLE_RATE = 10

Number = int | float | Decimal


class SampleRates:
    """Effective-dated inverse sample rates for the bid-request log.

    ``initial`` applies until the first entry in ``changes``, which maps a run hour to the rate effective from then on.
    """

    def __init__(
        self,
        initial: Number = LOG_SAMPLE_RATE,
        changes: Mapping[datetime | str, Number] | None = None,
    ):
        self.initial = _normalize_rate(initial)
        self.changes = sorted(
            (to_utc_hour(start), _normalize_rate(rate))
            for start, rate in (changes or {}).items()
        )
        rates = [self.initial, *(rate for _, rate in self.changes)]
        if not all(rate.is_finite() and rate > 0 for rate in rates):
            raise ValueError("inverse sample rates must be finite and above 0")
        self.are_whole = all(rate == rate.to_integral_value() for rate in rates)
        # Upper bound on the relative rounding error of a scaled count.
        self.rounding_error = 0 if self.are_whole else 0.5 / float(min(rates))

    @classmethod
    def of(cls, rate: Rate) -> SampleRates:
        """Wrap a number as a constant rate, or return a ``SampleRates`` instance unchanged."""
        return rate if isinstance(rate, cls) else cls(rate)

    def at(self, run_hour: datetime) -> Decimal:
        """Return the rate in effect at ``run_hour``."""
        return next(
            (rate for start, rate in reversed(self.changes) if start <= run_hour),
            self.initial,
        )

    def sql(self, run_hour: str) -> str:
        """Build a SQL expression for the rate in effect at ``run_hour``, which is itself a SQL expression."""
        cases = [
            f"WHEN {run_hour} >= TIMESTAMP_NTZ '{start}' THEN {rate:f}"
            for start, rate in reversed(self.changes)
        ]
        return (
            f"CASE {' '.join(cases)} ELSE {self.initial:f} END"
            if cases
            else f"{self.initial:f}"
        )

    def weight(self, hour: str) -> str:
        """Build a SQL expression for a row's sampling weight at ``hour``, cast to a type that sums exactly."""
        return f"CAST({self.sql(hour)} AS {'bigint' if self.are_whole else 'decimal(28,8)'})"

    def scale(self, count: str, run_hour: str) -> Column:
        """Multiply sampled counts by the rate at ``run_hour`` using exact arithmetic, then round half up."""
        return F.expr(f"bigint(round({count} * {self.sql(run_hour)}))")


Rate = Number | SampleRates


def _normalize_rate(rate: Number) -> Decimal:
    """Convert a rate to a ``Decimal`` without trailing zeros, so whole-number rates use integer multiplication."""
    return Decimal(str(rate)).normalize()


def round_weighted_count(weight_sum: str) -> Column:
    """Round a sum of sampling weights half up to a bigint."""
    return F.expr(f"bigint(round({weight_sum}))")


def is_in_sample(identifier: Column | str, modulus: int) -> Column:
    """Check whether an ID is in a deterministic 1-in-N sample: the first 32 bits of its MD5 are divisible by N."""
    return (
        F.conv(F.substring(F.md5(identifier), 1, 8), 16, 10).cast("bigint") % modulus
        == 0
    )
