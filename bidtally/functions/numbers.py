"""Exact sums and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse data types for monetary amounts, in dollars.
REVENUE_TYPE = "decimal(16,5)"
BID_AMOUNT_TYPE = "decimal(20,10)"


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Return the exact sum of a group, cast to ``data_type``. Nulls are ignored and an empty sum is 0."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns as doubles, returning null when the divisor is 0."""
    return F.expr(f"try_divide(double({dividend}), double({divisor}))")
