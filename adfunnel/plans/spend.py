"""Spend-side jobs: segments, currency conversion, rates, KPIs, the dictionary and spend ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.columns import ratio
from adfunnel.operators import dictionary as dc
from adfunnel.operators import spend as sp
from adfunnel.operators import spend_checks
from adfunnel.plans.flagship import monthly_rates
from adfunnel.sources import json_feeds, rejects, sheets
from adfunnel.sources.tables import Tables


def spend_segments(spark: SparkSession, base: str, start="2025-01-01", as_of="2026-05-01") -> DataFrame:
    """Daily trusted spend per business segment."""
    t = Tables(spark, base)
    return sp.spend_segments(t.ad_spend, t.campaign_dict, start, as_of)


def convert_local_spend(spark: SparkSession, base: str) -> DataFrame:
    """Hand-loaded local spend converted to USD rows; rows that cannot convert are dropped."""
    return sp.convert_local_spend(Tables(spark, base).manual_spend)


def monthly_fx(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean of usable daily MXN-per-USD rates."""
    return monthly_rates(Tables(spark, base).fx_daily)


def collapse_dictionary(spark: SparkSession, base: str, key: str = "campaign_tag") -> DataFrame:
    """One dictionary row per key, chosen by a total order."""
    return dc.collapse_dictionary(Tables(spark, base).campaign_dict, key)


def load_dictionary(spark: SparkSession, base: str, min_rows: int = 20) -> DataFrame:
    """Cleaned dictionary; raises when fewer than ``min_rows`` rows remain."""
    return dc.load_dictionary(Tables(spark, base).campaign_dict, min_rows)


def period_kpis(spark: SparkSession, base: str, grain: str = "week", start="2025-01-01",
                as_of="2026-05-01") -> DataFrame:
    """Cohort-report volumes and costs rolled up to day, week, month, quarter or year."""
    from adfunnel.plans.cohort import cohort_lead_rows, cohort_spend_rows

    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    keys = ["source_id", "sub_source", "platform", "campaign"]
    s = cohort_spend_rows(spark, base, start, as_of).select(
        "day", *keys, "spend", "impressions", "clicks",
        *[F.lit(0).cast("long").alias(c) for c in ("created", "qualified", "assigned", "appointments", "closes")])
    le = cohort_lead_rows(spark, base, start, as_of).select(
        "day", *keys, F.lit(0).cast("decimal(38,2)").alias("spend"), F.lit(0).cast("long").alias("impressions"),
        F.lit(0).cast("long").alias("clicks"), "created", "qualified", "assigned", "appointments", "closes")
    u = s.unionByName(le).withColumn("period", F.date_trunc(grain, "day").cast("date"))
    measures = ["spend", "impressions", "clicks", "created", "qualified", "assigned", "appointments", "closes"]
    g = u.groupBy("period", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    return g.select(
        "period", *keys, F.col("spend").cast("decimal(38,2)"),
        *[F.col(m).cast("long") for m in measures[1:]],
        F.try_divide(F.col("spend").cast("double") * 1000.0, F.col("impressions").cast("double")).alias("cpm"),
        ratio("spend", "clicks").alias("cpc"), ratio("clicks", "impressions").alias("ctr"),
        ratio("created", "clicks").alias("click_to_lead"), ratio("spend", "created").alias("cpl"),
        ratio("spend", "qualified").alias("cpql"), ratio("spend", "closes").alias("cost_per_close"))


def ingest_quality_extract(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the spreadsheet missing-price extracts."""
    return sheets.ingest_quality_extract(Tables(spark, base).sheet_cells)


def ingest_experiment_extract(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the first usable experiment extract among the candidate bodies."""
    return sheets.ingest_experiment_extract(Tables(spark, base).sheet_cells)


def unpivot_targets(spark: SparkSession, base: str, min_rows: int = 20) -> DataFrame:
    """Flat planning targets by period type, period bounds and segment."""
    return sheets.unpivot_targets(Tables(spark, base).sheet_cells, min_rows)


def manual_spend_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the hand-loaded spend batches into a day-partitioned table keyed by (day, campaign).

    Every distinct ``loaded_at`` is one batch. The merge keeps, per key, the
    row with the greatest ``loaded_at``, so applying all batches in one merge
    gives the same table as applying them one by one in load order, and
    re-applying any of them changes nothing.
    """
    from adfunnel.session import output_path, work_path
    from adfunnel.sources.sinks import upsert_by_key

    target = target or work_path(spark, "tables", "manual_spend_daily", fresh=True)
    cols = ["day", "campaign", "platform", "campaign_norm", "spend_local", "fx_rate", "clicks", "impressions",
            "loaded_at", "loaded_by", "product", "medium", "acquisition_channel"]
    batch = Tables(spark, base).manual_spend.select(*cols)
    return upsert_by_key(batch, target, ["day", "campaign"], "loaded_at").select(*cols)


class NoReadings(RuntimeError):
    """No insight reading could be parsed; nothing was written."""


def refresh_insight_spend(latest: DataFrame, target: str) -> DataFrame:
    """Publish the daily insight spend as the next version of ``target``, keeping hand-entered rates.

    Days no longer delivered disappear; a campaign's day still present keeps
    the ``fx_rate`` typed into its row of the previous version.
    """
    from adfunnel.sources.sinks import publish_snapshot, read_published, versions

    spark = latest.sparkSession
    if latest.isEmpty():
        raise NoReadings("no insight reading parsed; the daily spend table was left as it was")
    from adfunnel.sources.sinks import carry_columns

    prev = None
    if versions(spark, target):
        schema = T.StructType(list(latest.schema.fields) + [T.StructField("fx_rate", T.DecimalType(38, 9))])
        prev = read_published(spark, target, schema)
    daily = carry_columns(latest, prev, ["campaign_id", "day"], ["fx_rate"])
    publish_snapshot(daily.select(*latest.columns, F.col("fx_rate").cast("decimal(38,9)")), target, 1)
    return daily


def ad_insights_spend_refresh(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One spend row per campaign and day from drifting insight readings; newest reading wins; upserted."""
    from adfunnel.session import output_path, work_path

    latest = json_feeds.latest_readings(json_feeds.parse_insights(Tables(spark, base).ad_insights))
    refresh_insight_spend(latest, target or output_path(spark, base, "tables", "insight_spend_daily"))
    return latest


def _publish(df: DataFrame, base: str, *name: str) -> DataFrame:
    """Publish a report or its companion, also when it has no rows; returns the published copy."""
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import published

    return published(df, output_path(df.sparkSession, base, *name))


def unreadable_values(spark: SparkSession, base: str) -> DataFrame:
    """How many values of the spreadsheets, insight readings and deals were read as zero or dropped, by field and reason.

    Each of them is published with its place as ``rejects/values``.
    """
    t = Tables(spark, base)
    found = _publish(rejects.unreadable_values(t.sheet_cells, t.ad_insights, t.crm_deals), base, "rejects", "values")
    return found.groupBy("feed", "field", "reason").agg(F.count(F.lit(1)).alias("occurrences"))


def complete_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """USD spend of all platforms, hand-loaded where a connector lacks a day.

    The newest hand-loaded rows that have no value in USD are published as
    ``rejects/manual_spend``, so that missing spend can be seen.
    """
    t = Tables(spark, base)
    newest = spend_checks.newest_loads(t.manual_spend)
    _publish(spend_checks.unconvertible(newest), base, "rejects", "manual_spend")
    return spend_checks.complete_daily_spend(t.ad_spend, newest)


def insight_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How the ad platform corrected each campaign-day after its first reading.

    The days of history that a load must repeat, the longest time any corrected
    day took to settle, are published as ``reports/insight_reload_window``.
    """
    rows = _publish(spend_checks.insight_restatements(json_feeds.parse_insights(Tables(spark, base).ad_insights)), base,
                    "reports", "insight_restatements")
    _publish(rows.where("restatements > 0").agg(F.max("settled_after").alias("reload_days")), base,
             "reports", "insight_reload_window")
    return rows


def local_total_acceptance(spark: SparkSession, base: str, tolerance: float = 0.005) -> DataFrame:
    """Whether each monthly local-currency total equals USD spend times the exchange rate.

    One overall flag, true when all rows pass, is published as ``reports/local_total_accepted``.
    """
    t = Tables(spark, base)
    rows = _publish(spend_checks.local_total_acceptance(t.regional_spend, monthly_rates(t.fx_daily), tolerance), base,
                    "reports", "local_totals")
    _publish(rows.agg((F.count_if(~F.col("pass")) == 0).alias("accepted")), base, "reports", "local_total_accepted")
    return rows


def unmapped_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Campaign names and lead tags that the dictionary cannot classify, with the key they probably meant."""
    t = Tables(spark, base)
    return spend_checks.unmapped_campaigns(t.ad_spend, t.leads, t.campaign_dict)
