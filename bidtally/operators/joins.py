"""Joins and unnesting.

Only the bounded list of hot keys has a broadcast hint; Spark broadcasts any other side automatically if it is below the
session's threshold. Callers pre-aggregate large inputs, which reduces a hot key to its distinct groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.functions.payloads import parse_json_payload
from bidtally.operators.aggregates import NUM_SALTS

# A key gets one salt bucket per this many rows.
MATCHES_PER_SALT = 16

# Maximum number of hot keys to salt. Any other key has too small a share of the rows to cause a straggler task.
MAX_HOT_KEYS = 50_000


def enrich_with_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], defaults: Mapping[str, str]
) -> DataFrame:
    """Left-join a lookup table, filling its unmatched or null columns from ``defaults`` where one is given."""
    return df.join(lookup_df, list(on), "left").fillna(
        {name: defaults[name] for name in lookup_df.columns if name in defaults}
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_in: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting keys that may be skewed on both sides.

    Spark detects skewed partitions by input size, so it misses two moderate groups whose join output is huge. For each
    key that is frequent in ``hot_in`` (default: ``right_df``), the left rows are distributed across salts and only the
    matching right rows are replicated, once per salt. The salt is a hash of the ``spread_by`` columns (default: all).

    ``combine`` pre-aggregates the left side, reusing the join's shuffle. It must group by the join keys,
    ``spread_by`` and the ``salt`` column.
    """
    grouped = (right_df if hot_in is None else hot_in).groupBy(*on)
    salt_counts_df = grouped.agg(
        F.expr(f"int(least(count(*) DIV {MATCHES_PER_SALT}, {NUM_SALTS})) AS salts")
    )
    hot_keys_df = F.broadcast(
        salt_counts_df.filter("salts > 1")
        .orderBy(F.desc("salts"), *on)
        .limit(MAX_HOT_KEYS)
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salt = F.pmod(
        F.hash(*(spread_by or left_df.columns)),
        F.expr(f"IF({has_null_key}, {NUM_SALTS}, nvl(salts, 1))"),
    )
    salted_df = (
        left_df.join(hot_keys_df, list(on), "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    if combine:
        salted_df = combine(salted_df.repartition(*on, "salt"))
    replicated_df = right_df.join(hot_keys_df, list(on), "left").withColumn(
        "salt", F.expr("explode(sequence(0, nvl(salts, 1) - 1))")
    )
    return salted_df.join(replicated_df.drop("salts"), [*on, "salt"], how).drop("salt")


def wide_join(
    base_df: DataFrame, right_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join DataFrames that are each already aggregated by ``key``, so that the joins reuse their partitioning."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), right_dfs, base_df)


def exclude_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not in ``existing_df``, using a null-safe anti join."""
    join_condition = " AND ".join(f"incoming.{key} <=> stored.{key}" for key in keys)
    return incoming_df.alias("incoming").join(
        existing_df.alias("stored"), F.expr(join_condition), "left_anti"
    )


def with_parsed_payload(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse the scanned column ``json_col`` into a ``payload`` column with the given schema, null if malformed.

    The value is wrapped in a generator because Spark would inline a plain expression into each downstream filter and
    parse the JSON again.
    """
    return df.withColumn(
        "payload", F.explode(F.array(parse_json_payload(json_col, schema)))
    )
