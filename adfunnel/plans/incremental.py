"""The cohort report's lead half, kept up to date from newly arrived rows.

A load changes the report only through its own leads: each leaves the key that it counted
under so far and enters the one that it belongs to now. So a refresh looks up the kept copies of
these leads, adds up the differences by report key, and rewrites the days that have any.
The lead rows, the report, and the record of what changed are committed together.

The dictionary labels leads when they are loaded. After an edit of the dictionary, build
the report anew, by applying the loads to a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators.leads import dedupe_leads
from adfunnel.plans.cohort import AS_OF, COHORT_SOURCES, COUNT_COLUMNS, KEYS, START, cohort_leads, reached_stages
from adfunnel.session import materialize
from adfunnel.sources.kept import KeptTables
from adfunnel.sources.store import Store

REPORT = "day date, source_id int, platform string, campaign string, sub_source string, " + ", ".join(
    f"{c} bigint" for c in COUNT_COLUMNS)


def refresh_cohort_report(store: Store, load: int, rows: DataFrame, dictionary: DataFrame, start=START, as_of=AS_OF,
                          sources=COHORT_SOURCES, buckets: int | None = None) -> bool:
    """Bring the report in ``store`` up to date with the new lead ``rows`` of ``load``; False when that load was there already."""
    with store.change() as change:
        if str(load) in change.tables.get("leads", {}):
            return False
        kept = KeptTables(store, buckets)
        new = materialize(dedupe_leads(rows), "load")
        # Only the load is shuffled: the kept copies are met in their buckets.
        old = dedupe_leads(kept.read("leads", change.base).join(new.select("lead_id"), "lead_id", "left_semi"))
        now = dedupe_leads(old.unionByName(new))
        moves = cohort_leads(old, dictionary, start, as_of, sources).withColumn("by", F.lit(-1)).unionByName(
            cohort_leads(now, dictionary, start, as_of, sources).withColumn("by", F.lit(1)))
        differences = moves.groupBy(*KEYS).agg(*[
            F.coalesce(F.sum(F.when(reached, F.col("by"))), F.lit(0)).alias(c) for c, reached in reached_stages().items()])
        differences = materialize(differences.where(_any_count()).select("*", F.lit(True).alias("changed")), "differences")

        days = [row.day for row in differences.select("day").distinct().collect()]  # bounded by the calendar
        before = store.read("report", REPORT, days, version=change.base).withColumn("changed", F.lit(False))
        after = materialize(before.unionByName(differences).groupBy(*KEYS).agg(
            *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.max("changed").alias("changed")), "report-days")
        change.write("report", after.where(_any_count()).drop("changed"), "day", days)
        change.write("changes", after.where("changed").select(F.lit(load).cast("int").alias("load"), *KEYS, *COUNT_COLUMNS), "load")
        kept.add(change, load, "leads", new)
    return True


def _any_count():
    return F.greatest(*[F.abs(F.col(c)) for c in COUNT_COLUMNS]) > 0


def read_report(store: Store) -> DataFrame:
    """The report as of the last load."""
    return store.read("report", REPORT)


def read_changes(store: Store) -> DataFrame:
    """Per load, the counts of every report key that it changed; all are 0 where a key has no leads left."""
    return store.read("changes", "load int, " + REPORT)


def refreshed_changes(spark: SparkSession, target: str, loads: dict[int, DataFrame], dictionary: DataFrame) -> DataFrame:
    """Apply ``loads`` in order to the store in ``target`` and return what each of them changed."""
    store = Store(spark, target)
    for load, rows in sorted(loads.items()):
        refresh_cohort_report(store, load, rows, dictionary)
    return read_changes(store)
