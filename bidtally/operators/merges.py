"""Merge operations that compute a table's new rows from its existing rows and a delta."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.functions.times import batch_tag, batch_tag_to_hour
from bidtally.hours import to_utc_hour
from bidtally.operators.aggregates import sum_measures
from bidtally.sources.tables import Table, TableVersion

BATCH_TAG_COLUMN = "etl_batch_tag"


def merge_additive(
    existing_df: DataFrame,
    delta_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Upsert a delta of one or more new batches into existing totals. Both must be unique by key and batch tag.

    Matched keys are summed and take the latest batch tag, new keys are inserted, and all other rows are unchanged.
    If ``null_safe`` is false, keys are compared with SQL ``=`` semantics: a key containing a null never matches, so
    each batch inserts a new row for it.
    """
    unioned_df = existing_df.selectExpr("*", "0 AS side").unionByName(
        delta_df.selectExpr("*", "1 AS side")
    )
    is_matchable = (
        "true" if null_safe else " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    unioned_df = unioned_df.withColumn(
        "kept_apart",
        F.expr(f"IF({is_matchable}, NULL, concat(side, {BATCH_TAG_COLUMN}))"),
    )
    merged_df = sum_measures(
        unioned_df,
        [*keys, "kept_apart"],
        measures,
        F.max(batch_tag_to_hour(BATCH_TAG_COLUMN)).alias("latest_hour"),
    )
    return merged_df.withColumn(BATCH_TAG_COLUMN, batch_tag("latest_hour")).selectExpr(
        BATCH_TAG_COLUMN, *keys, *measures
    )


def get_high_water_mark(table: Table, version: TableVersion) -> datetime | None:
    """Return the hour of the latest batch tag in a table of daily totals, or ``None`` if the table is empty.

    Only the last day's partition is read, since it holds the latest tag.
    """
    days = [day for day, writes in version.slices.items() if writes]
    return (
        to_utc_hour(
            table.read([max(days)], version).agg(F.max(BATCH_TAG_COLUMN)).first()[0]
        )
        if days
        else None
    )


def get_latest_revisions(
    df: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Return the row with the highest revision for each key, unchanged, including any null values."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct("*"), revision_col).alias("latest"))
        .select("latest.*")
    )
