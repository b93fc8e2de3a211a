"""Guarded writes of published outputs and merged tables.

A published output is a store with one table (``adfunnel.sources.store``): a write becomes
visible by an atomic commit, and a failed guard leaves the previous copy as it was.
Merges replace only the days that they change. Per-day outputs are written
once, by a staged rename. Nothing that an earlier call wrote is ever
removed; only a call's own staging folder is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.sources.store import Store, file_system

_ROWS = "rows"


class _TooFewRows(RuntimeError):
    """A guarded write refused its input."""


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same call."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def versions(spark: SparkSession, target: str) -> list[int]:
    """Committed version numbers of the output ``target``."""
    return Store(spark, target).versions()


def read_published(spark: SparkSession, target: str, schema, fmt: str = "parquet", days: list | None = None) -> DataFrame:
    """The current published copy, or some days of a merged table; an empty frame of ``schema`` when nothing was published."""
    return Store(spark, target).read(_ROWS, schema, days, fmt)


def publish_snapshot(df: DataFrame, target: str, min_rows: int = 1, fmt: str = "parquet") -> tuple[bool, int]:
    """Publish ``df`` as the next version of ``target`` when it has at least ``min_rows`` rows.

    Returns (published, rows). The row count is observed during the staged
    write itself, so the guard costs no extra pass over the data.
    """
    n = 0
    try:
        with Store(df.sparkSession, target).change() as change:
            n = change.write(_ROWS, df, fmt=fmt)["n"]
            change.notes.pop("digest", None)
            if n < min_rows:
                raise _TooFewRows
    except _TooFewRows:
        return False, n
    return True, n


def published(df: DataFrame, target: str, min_rows: int = 0) -> DataFrame:
    """Publish ``df`` and return the current published copy, so that reading it computes nothing again."""
    publish_snapshot(df, target, min_rows)
    return read_published(df.sparkSession, target, df.schema)


def content_digest(columns: list[str]):
    """An aggregate that is equal for equal rows in any order, and differs when a row is altered or repeated."""
    row = [x for c in columns for x in (F.col(c), F.col(c).isNull())]  # the hash passes over nulls
    total = lambda *values: F.coalesce(F.sum(F.xxhash64(*values).cast("decimal(38,0)")), F.lit(0)).cast("string")
    return F.concat_ws("/", F.count(F.lit(1)), total(*row), total(F.lit(1), *row))


def export_if_changed(df: DataFrame, target: str, fmt: str = "json") -> tuple[bool, int]:
    """Write ``df`` as the next feed version only when its rows differ from the current feed.

    The rows are computed once: a digest of their content is taken while they are
    written, and the copy is dropped when the current version has the same one. Each
    version exported keeps its digest; one published otherwise is read once for it.
    """
    store, digest = Store(df.sparkSession, target), content_digest(df.columns)
    with store.change() as change:
        before = change.notes.get("digest")
        if change.base and before is None:
            before = store.read(_ROWS, df.schema, fmt=fmt, version=change.base).agg(digest).first()[0]
        seen = change.write(_ROWS, df, fmt=fmt, digest=digest)
        change.notes["digest"] = seen["digest"]
        changed = seen["digest"] != before
        if not changed:
            change.withdraw()
    return changed, seen["n"]


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless ``path`` already exists; True when this call wrote it.

    The rows land in a private staging folder beside ``path`` and are renamed
    into place, so ``path`` appears whole or not at all, and a replay of the
    same batch or day finds it present and writes nothing. Nothing already
    at ``path`` is ever touched.
    """
    spark = df.sparkSession
    fs, dst = file_system(spark, path)
    if fs.exists(dst):
        return False
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").format(fmt).save(staging)
    _, src = file_system(spark, staging)
    if fs.exists(dst) or not fs.rename(src, dst):
        _delete_own(spark, staging)
        return False
    return True


def upsert_by_key(updates: DataFrame, target: str, key: list[str], order_col: str,
                  partition_col: str = "day") -> DataFrame:
    """Idempotent merge of ``updates`` into the table ``target``; returns the merged table.

    Per key the row with the greatest ``order_col`` wins, whether it was
    already stored or arrives now, so applying a batch twice, or batches out
    of order, gives the same table. Only the days (values of ``partition_col``, which is
    part of the key) that ``updates`` has are read, and only those with a new row are
    written; all others keep their files. One commit shows all of them at once, and a batch that changes nothing
    commits nothing. A writer that was overtaken by another gets a ``Conflict`` and can try again.
    """
    spark, cols = updates.sparkSession, updates.columns
    order = [order_col, *[c for c in cols if c not in key and c != order_col]]
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    store = Store(spark, target)
    with store.change() as change:
        touched = [row[0] for row in updates.select(partition_col).distinct().collect()]  # bounded by the calendar
        current = store.read(_ROWS, updates.schema, touched, version=change.base).select(*cols)
        merged = current.unionByName(updates).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*cols)
        changed = [row[0] for row in merged.exceptAll(current).select(partition_col).distinct().collect()]
        if changed:
            change.write(_ROWS, merged.where(_is_in(partition_col, changed)), partition_col)
    return store.read(_ROWS, updates.schema).select(*cols)


def _is_in(column: str, values: list):
    """Whether ``column`` has one of ``values``, null included."""
    found = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(None in values))


def carry_columns(fresh: DataFrame, previous: DataFrame | None, key: list[str], cols: list[str]) -> DataFrame:
    """Copy hand-entered ``cols`` from the previous snapshot onto ``fresh`` rows by ``key``.

    Keys absent from ``fresh`` disappear; fresh keys absent before get NULL.
    """
    if previous is None:
        return fresh.select(*fresh.columns, *[F.lit(None).alias(c) for c in cols if c not in fresh.columns])
    prev = previous.groupBy(*key).agg(*[F.max(c).alias(c) for c in cols])
    base = fresh.drop(*[c for c in cols if c in fresh.columns])
    return base.join(prev, key, "left")
