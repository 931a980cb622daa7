"""Aggregations. Each applies partial aggregation before its shuffle, so a hot key emits one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The number of salt buckets that a hot key is spread across.
NUM_SALTS = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Iterable[str], *extra_aggs: Column
) -> DataFrame:
    """Compute exact sums per key, preserving each measure's data type, followed by any extra aggregates.

    Nulls are skipped and an empty sum is 0.
    """
    dtypes = dict(df.dtypes)
    sums = [
        F.expr(f"CAST(coalesce(sum({name}), 0) AS {dtypes[name]}) AS {name}")
        for name in measures
    ]
    return df.groupBy(*keys).agg(*sums, *extra_aggs)


def align_facts(fact_dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the measures of several fact tables into one row for each key found in any of them.

    All non-key columns are measures, and default to 0 where their fact table lacks the key. One union and one shuffle
    replace a chain of full outer joins, and null keys match each other.
    """
    unioned_df = union_by_name(fact_dfs)
    return sum_measures(
        unioned_df, keys, [name for name in unioned_df.columns if name not in keys]
    )


def deduplicate_with_flags(
    df: DataFrame, keys: Sequence[str], flag_cols: Iterable[str]
) -> DataFrame:
    """Deduplicate by key, setting each flag to true if it is true on any of the key's rows and to false otherwise."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"bool_or({flag} IS TRUE) AS {flag}") for flag in flag_cols)
    )


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each key with the ``order_by`` columns of its first row, sorted by those columns with nulls last."""
    sort_key = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in order_by)
    first_rows_df = df.groupBy(key).agg(F.expr(f"min(struct({sort_key})) AS first_row"))
    return first_rows_df.selectExpr(key, *(f"first_row.{name}" for name in order_by))


def collect_sorted_set(column: Column | str) -> Column:
    """Collect a group's distinct non-null values in ascending order. For low-cardinality columns, such as labels."""
    return F.sort_array(F.collect_set(column))


def with_group_aggregate(
    df: DataFrame, key: str, aggregate: Column, salt_by: str
) -> DataFrame:
    """Add a per-group aggregate to each row, like a window function but without shuffling a whole group to one task.

    Rows are salted by the ``salt_by`` column, and each group's result is replicated once per salt that it uses.
    """
    salted_df = df.withColumn("salt", F.expr(f"pmod(xxhash64({salt_by}), {NUM_SALTS})"))
    aggregated_df = salted_df.groupBy(key).agg(
        aggregate, F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def preview_distinct(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Cast each column to string and return its ``n`` smallest distinct non-null values, in a single scan."""
    strings_df = df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
    values_df = (
        strings_df.unpivot([], list(columns), "column_name", "column_value")
        .dropna()
        .distinct()
    )
    ranked_df = top_n_per_group(
        values_df, ["column_name"], ["column_value"], n, "value_rank"
    )
    return ranked_df.select("column_name", "value_rank", "column_value")
