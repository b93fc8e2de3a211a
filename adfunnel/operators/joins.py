"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 200_000


# ... or whose optimizer size estimate (from the scanned files) is at most this many bytes.
BROADCAST_MAX_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (scanned file sizes, no job run), if available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES, bounded_by: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven small; otherwise leave the join to a shuffle.

    First the optimizer's estimate (the scanned files' bytes, the figure
    Spark's own broadcast threshold uses), with a threshold well below the
    memory of a task; when that is too large or unknown, a bounded
    ``limit(max_rows + 1).count()`` decides. ``bounded_by`` is an input that
    ``df`` cannot outgrow (the raw table it filters or collapses); its plain
    scan is much cheaper to estimate than ``df``'s whole plan.
    """
    size = estimated_bytes(bounded_by if bounded_by is not None else df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate ``totals`` to every row of ``df``.

    ``totals`` runs once as a scalar subquery whose value every task
    receives, so no join (and no pairing of rows) is involved.
    """
    packed = totals.select(F.struct(*totals.columns).alias("_t")).scalar()
    return df.select("*", packed.alias("_t")).select(*df.columns, "_t.*")


def grid(left: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Every row of ``left`` paired with every distinct value of ``labels[column]``, in the plan.

    The distinct values are gathered into one sorted array by a scalar
    subquery and exploded on each row, so no value passes through the
    driver and no join is planned. Meant for short label sets (channels,
    arms), whose size is fixed by rules rather than by the data.
    """
    vals = labels.agg(F.array_sort(F.collect_set(column))).scalar()
    return left.select(*left.columns, F.explode(vals).alias(column))


def day_spine(spark, start, end_inclusive, name: str = "day") -> DataFrame:
    """One row per day in [start, end_inclusive]; empty when start > end."""
    from adfunnel.functions.columns import to_day

    s, e = to_day(start), to_day(end_inclusive)
    n = (e - s).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(s).alias(name))
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))
