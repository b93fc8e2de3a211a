"""Each query with a SQL statement beside its code must return the same rows as DuckDB."""

from __future__ import annotations

import glob
import os
from pathlib import Path

import duckdb
import pytest

import adfunnel
from adfunnel.operators.dictionary import DictionaryTooShort
from adfunnel.plans import channel, cohort, experiment, flagship, leads, quality, reconcile, spend
from adfunnel.streaming import restatements, stage_counts
from tests.compare import same_rows

SQL_FILES = {p.stem: p for p in Path(adfunnel.__file__).parent.glob("*/sql/*.sql")}
MODULES = [channel, cohort, experiment, flagship, leads, quality, reconcile, spend, stage_counts, restatements,
           ]
NAMES = sorted(SQL_FILES)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise LookupError(name)


def duck(base: str, sql: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(f).stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


# Alerts only fire on the largest tables, so their statements are also compared there.
LARGE = {"alert_backtest", "channel_drift_alerts", "ad_contribution_alerts", "spike_alerts", "missing_price_alert_run", "alert_digest",
         }
CASES = [(n, d) for n in NAMES for d in ["sf0.01", "odd"] + (["sf0.1"] if n in LARGE else [])]


@pytest.mark.parametrize("name,dataset", CASES)
def test_matches_sql(spark, root, name, dataset):
    base = os.path.join(root, dataset)
    cols, expected = duck(base, SQL_FILES[name].read_text())
    try:
        df = job(name)(spark, base)
        got_cols = df.columns
        got = [tuple(r) for r in df.collect()]
    except DictionaryTooShort:
        assert len(expected) < 20
        return
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    ok, msg = same_rows(got, [tuple(r) for r in expected])
    assert ok, msg
