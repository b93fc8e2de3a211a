"""Funnel counting by cohort (creation day) and by event date, plus calendar densification.

The two ways of counting must never be mixed: a cohort credits every stage a
lead ever reached to its creation day; the event view counts each stage on
the day it happened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.columns import count_when
from adfunnel.operators.joins import day_spine


def cohort_counts(df: DataFrame, keys: Sequence[str | Column], measures: dict[str, Column]) -> DataFrame:
    """Group by ``keys`` and count rows satisfying each predicate of ``measures``.

    ``df`` must hold one row per lead; a predicate of ``F.lit(True)`` counts leads.
    """
    return df.groupBy(*keys).agg(*[count_when(p).alias(n) for n, p in measures.items()])


def stage_events(df: DataFrame, stages: dict[str, Column], keep: Sequence[str] = (),
                 day_col: str = "day", stage_col: str = "stage") -> DataFrame:
    """Unpivot per-lead stage days into (keep..., stage, day) rows in one pass; NULL days vanish."""
    arr = F.array(*[F.struct(F.lit(s).alias(stage_col), d.cast("date").alias(day_col))
                    for s, d in stages.items()])
    return (df.select(*keep, F.inline(arr))
            .where(F.col(day_col).isNotNull()))


def event_counts(events: DataFrame, keys: Sequence[str], stages: dict[str, str],
                 stage_col: str = "stage") -> DataFrame:
    """One count column per stage: ``{output_name: stage_value}``."""
    return events.groupBy(*keys).agg(
        *[count_when(F.col(stage_col) == v).alias(n) for n, v in stages.items()])


def densify_days(df: DataFrame, start, end_inclusive, fill: Sequence[str], day_col: str = "day",
                 key_values: Sequence[dict] | None = None) -> DataFrame:
    """Left-join ``df`` onto a day spine, filling ``fill`` with 0.

    ``key_values`` (a short literal list such as the two experiment arms)
    multiplies every spine day by those key rows. The spine is bounded by
    the calendar and the literal list, not by the data.
    """
    spine = day_spine(df.sparkSession, start, end_inclusive, day_col)
    key_cols: list[str] = []
    if key_values:
        key_cols = list(key_values[0].keys())
        arr = F.array(*[F.struct(*[F.lit(kv[k]).alias(k) for k in key_cols]) for kv in key_values])
        spine = spine.select(day_col, F.inline(arr))
    join_keys = [day_col] + [k for k in key_cols if k in df.columns]
    out = spine.join(df, join_keys, "left")
    return out.select(day_col, *key_cols, *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in fill else F.col(c)
                                            for c in df.columns if c not in join_keys])
