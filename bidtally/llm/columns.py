"""Column expressions and small DataFrame transforms shared by several operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.llm.words import ALPHANUMERIC_PATTERN


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def split_alphanumeric_words(text: Column) -> Column:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters. Null text yields an empty array."""
    return find_all_matches(
        F.translate(text, ascii_uppercase, ascii_lowercase), ALPHANUMERIC_PATTERN
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one ``(start, end)`` span. The spans must be sorted by start."""

    def accumulate(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        newly_covered = max_end - F.greatest(acc.reach, span.start)
        return F.struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reach")
        )

    return F.aggregate(
        spans, F.expr("named_struct('total', 0L, 'reach', 0L)"), accumulate
    ).total


def stable_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by key hash, so the result does not depend on partitioning."""
    return df.orderBy(F.xxhash64(key), key).limit(size)
