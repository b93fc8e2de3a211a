"""Lead-level jobs: dedupe, milestones, repeats, identity groups, stage lags and weekday baselines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, local_day, to_day
from adfunnel.functions.rules import token_channel
from adfunnel.operators import leads as ld
from adfunnel.operators import credit, lag_sketches, maturity
from adfunnel.sources.tables import Tables


def dedupe_leads(spark: SparkSession, base: str) -> DataFrame:
    """One row per lead id, the most complete snapshot."""
    return ld.dedupe_leads(Tables(spark, base).leads)


def lead_milestones(spark: SparkSession, base: str, country: str | None = None) -> DataFrame:
    """Official assignment and close milestones per lead."""
    t = Tables(spark, base)
    return ld.lead_milestones(t.leads, t.assignments, t.status_log, country)


def repeat_leads(spark: SparkSession, base: str, lookback_days: int = 180) -> DataFrame:
    """Leads whose phone produced another lead 1 to ``lookback_days`` days earlier."""
    return ld.repeat_flags(ld.dedupe_leads(Tables(spark, base).leads), lookback_days)


def lead_identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Leads grouped by shared phone or e-mail, transitively."""
    return ld.identity_components(ld.dedupe_leads(Tables(spark, base).leads))


def _lags(leads: DataFrame, from_col: str, to_col: str) -> DataFrame:
    d = ld.dedupe_leads(leads).where(F.col(from_col).isNotNull() & F.col(to_col).isNotNull())
    return d.select("*", F.datediff(local_day(to_col), local_day(from_col)).alias("lag"))


def stage_lag(spark: SparkSession, base: str, from_col: str = "created_at", to_col: str = "closed_at") -> DataFrame:
    """Exact median and 90th percentile of days between two stages per source.

    ``percentile`` keeps a count per distinct lag, and lags are bounded by
    the calendar, so each group's state stays small.
    """
    lags = _lags(Tables(spark, base).leads, from_col, to_col)
    agg = lags.groupBy("source_id").agg(F.count("*").alias("n"),
                                        F.percentile(F.col("lag"), [0.5, 0.9]).alias("_p"))
    return agg.select("source_id", "n", F.col("_p")[0].cast("double").alias("p50"),
                      F.col("_p")[1].cast("double").alias("p90"))


def stage_lag_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 of creation-to-close days per campaign tag (rank error <= n / accuracy)."""
    lags = _lags(Tables(spark, base).leads, "created_at", "closed_at")
    agg = lags.groupBy("campaign_tag").agg(
        F.count("*").alias("n"), F.percentile_approx(F.col("lag"), [0.5, 0.9], accuracy).alias("_p"))
    return agg.select("campaign_tag", "n", F.col("_p")[0].cast("double").alias("p50"),
                      F.col("_p")[1].cast("double").alias("p90"))


def sales_cycle_trend(spark: SparkSession, base: str, first="2025-04-01", last="2026-04-30", days: int = 90) -> DataFrame:
    """Median and 90th percentile of days from qualification to close over the ``days`` days up to each day, per source.

    The sketches behind it, one per close day and source, are published as
    ``summaries/sales_cycle``; any other period can be answered from them.
    """
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import publish_snapshot, read_published

    sketches = lag_sketches.lag_sketches(ld.dedupe_leads(Tables(spark, base).leads), "first_qualified_at", "closed_at")
    target = output_path(spark, base, "summaries", "sales_cycle")
    publish_snapshot(sketches, target, 0)
    stored = read_published(spark, target, sketches.schema)
    return lag_sketches.trailing_lags(stored, first, last, days, {"p50": 0.5, "p90": 0.9}).withColumnRenamed("n", "closes")


def same_weekday_baseline(spark: SparkSession, base: str, start="2026-04-01", end="2026-04-30") -> DataFrame:
    """Each day's leads per channel against the same weekday one week earlier.

    Channels come from a fixed token cascade, so the grid of days by
    channels is bounded by the calendar and the rules.
    """
    lo, hi = to_day(start), to_day(end)
    day = local_day("created_at")
    lds = ld.dedupe_leads(Tables(spark, base).leads).where(
        F.col("campaign_tag").isNotNull() & day.between(F.lit(lo - _dt.timedelta(days=7)), F.lit(hi)))
    counts = lds.groupBy(day.alias("day"), token_channel("campaign_tag").alias("channel")).agg(
        F.count("*").alias("n"))
    from adfunnel.operators.joins import day_spine, grid

    cells = grid(day_spine(spark, lo, hi), counts, "channel")
    prev = counts.select(F.date_add("day", 7).alias("day"), "channel", F.col("n").alias("week_before"))
    j = cells.join(counts, ["day", "channel"], "left").join(prev, ["day", "channel"], "left")
    leads = F.coalesce("n", F.lit(0)).cast("long")
    wb = F.coalesce("week_before", F.lit(0)).cast("long")
    return j.select("day", "channel", leads.alias("leads"), wb.alias("week_before"), (leads - wb).alias("change"),
                    F.try_divide(leads.cast("double"), wb.cast("double")).alias("ratio"))


def cohort_maturity(spark: SparkSession, base: str, as_of="2026-05-01") -> DataFrame:
    """How far each monthly lead cohort had come at every age in complete months before ``as_of``."""
    t = Tables(spark, base)
    return maturity.cohort_maturity(t.leads, t.assignments, t.status_log, as_date(as_of))


def close_forecast(spark: SparkSession, base: str, as_of="2026-05-01") -> DataFrame:
    """Closes that each monthly cohort can still expect, from how older cohorts of its source went on."""
    return maturity.close_forecast(cohort_maturity(spark, base, as_of))


def campaign_credit(spark: SparkSession, base: str, lookback_days: int = 180) -> DataFrame:
    """Closes credited to every campaign that brought the person."""
    from adfunnel.session import materialize

    t = Tables(spark, base)
    # Written once, since both the persons and the touches are made from them.
    leads = materialize(ld.dedupe_leads(t.leads).select("lead_id", "created_at", "campaign_tag", "phone", "email"), "credit-leads")
    return credit.campaign_credit(leads, ld.identity_components(leads), ld.close_times(t.status_log), lookback_days)


def milestone_source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Assignments and closes dated on the lead row against the official logs, per month and source."""
    t = Tables(spark, base)
    return maturity.milestone_source_audit(t.leads, t.assignments, t.status_log)
