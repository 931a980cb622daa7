"""Day-over-day retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtally.functions.numbers import safe_divide
from bidtally.operators.aggregates import sum_measures


def compute_entity_retention(
    df: DataFrame, entity_cols: Sequence[str], day_col: str, measure: str
) -> DataFrame:
    """Compare each entity's daily measure with the previous day's, where it has rows on either day.

    Adds ``previous_<measure>``, ``retention_ratio``, and the flags ``is_active`` and ``was_active``. Each row is
    exploded to its own day and the next, so one aggregation replaces a full outer self-join.
    """
    previous_col = f"previous_{measure}"
    exploded_df = df.selectExpr(
        day_col, *entity_cols, measure, "explode(array(0, 1)) AS days_later"
    ).selectExpr(
        f"date_add({day_col}, days_later) AS {day_col}",
        *entity_cols,
        "days_later",
        f"IF(days_later = 0, {measure}, NULL) AS {measure}",
        f"IF(days_later = 1, {measure}, NULL) AS {previous_col}",
    )
    activity_flags = F.expr("min(days_later) = 0 AS is_active"), F.expr(
        "max(days_later) = 1 AS was_active"
    )
    totals_df = sum_measures(
        exploded_df, [day_col, *entity_cols], [measure, previous_col], *activity_flags
    )
    return totals_df.withColumn("retention_ratio", safe_divide(measure, previous_col))


def with_retention_status(
    retention_df: DataFrame,
    entity_cols: Sequence[str],
    day_col: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Label the output of ``compute_entity_retention`` as new, retained, churned or returned.

    If ``retention_df`` covers only some days, pass ``history`` to supply each entity's first active day. It is
    aggregated to one row per entity before the join.
    """
    status_expr = f"""CASE WHEN {day_col} = first_active_day THEN 'new' WHEN NOT is_active THEN 'churned'
                      WHEN was_active THEN 'retained' ELSE 'returned' END AS status"""
    join_key = F.struct(*entity_cols).alias("entity")
    first_active_df = (
        (retention_df if history is None else history)
        .groupBy(*entity_cols)
        .agg(F.min(day_col).alias("first_active_day"))
    )
    joined_df = retention_df.select("*", join_key).join(
        first_active_df.select(join_key, "first_active_day"), "entity"
    )
    return joined_df.selectExpr(day_col, *entity_cols, "first_active_day", status_expr)
