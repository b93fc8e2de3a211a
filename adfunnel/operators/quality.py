"""Lead quality: which leads arrive without an asking price, by channel, campaign and ad."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.columns import count_when, local_day, pct_2dp, ratio, to_day
from adfunnel.functions.rules import contains_any, legacy_channel, legacy_source, token_channel
from adfunnel.operators.joins import grid, with_totals
from adfunnel.operators.leads import restrict_to

NO_AD = "(no ad)"


def deal_flags(deals: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per lead, or per lead of ``ids``: (lead_id, priced, ad).

    A deal belongs to a lead when its text id, trimmed, is all digits. The
    lead is priced when any of its deals has an asking price; its ad is that
    of its first deal by (priced first, smallest deal id), trimmed, with ''
    or NULL spelled ``(no ad)``. Aggregating deals to one row per lead before
    the join keeps a lead with two deals from being counted twice.
    """
    tid = F.trim(F.col("lead_id"))
    valid = deals.where(tid.rlike("^[0-9]+$")).select(
        F.expr("try_cast(trim(lead_id) AS BIGINT)").alias("lead_id"),
        "deal_id", "ask_price", "ad")
    if ids is not None:
        valid = restrict_to(valid, ids)
    agg = (valid.where(F.col("lead_id").isNotNull()).groupBy("lead_id")
           .agg(F.max(F.col("ask_price").isNotNull()).alias("priced"),
                F.min_by(F.col("ad"), F.struct(F.col("ask_price").isNull(), F.col("deal_id"))).alias("ad")))
    ad = F.trim(F.col("ad"))
    return agg.select("lead_id", "priced",
                      F.when(ad.isNull() | (ad == ""), F.lit(NO_AD)).otherwise(ad).alias("ad"))


def _attach_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    flags = deal_flags(deals)
    return (leads.join(flags, "lead_id", "left")
            .withColumn("priced", F.coalesce("priced", F.lit(False)))
            .withColumn("ad", F.coalesce("ad", F.lit(NO_AD))))


def quality_lead_rows(leads: DataFrame, deals: DataFrame, as_of, days: int = 90,
                      exclude_tokens=("pricecheck",)) -> DataFrame:
    """Per-lead rows of the ad-level quality report (legacy channel cascade).

    ``leads`` must already be deduplicated. Leads created on local days
    [as_of - days, as_of] with a tag that contains none of
    ``exclude_tokens``; the 'Other' channel is dropped.
    """
    as_of = to_day(as_of)
    day = local_day("created_at")
    base = (leads.select("lead_id", "campaign_tag", "created_at")
            .where((day >= F.lit(as_of - _dt.timedelta(days=days))) & (day <= F.lit(as_of)))
            .where(F.col("campaign_tag").isNotNull() & ~contains_any("campaign_tag", list(exclude_tokens)))
            .select("lead_id", day.alias("day"),
                    legacy_channel("campaign_tag").alias("channel"),
                    legacy_source("campaign_tag").alias("source"),
                    F.col("campaign_tag").alias("campaign"))
            .where(F.col("channel") != "Other"))
    return _attach_deals(base, deals).select(
        "lead_id", "day", "channel", "source", "campaign", "ad", F.col("priced").alias("has_price"))


def quality_by_ad(leads: DataFrame, deals: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Daily missing-price counts per (day, channel, source, campaign, ad)."""
    rows = quality_lead_rows(leads, deals, as_of, days)
    agg = rows.groupBy("day", "channel", "source", "campaign", "ad").agg(
        F.count("*").alias("leads"), count_when(F.col("has_price")).alias("with_price"))
    return agg.select("day", "channel", "source", "campaign", "ad", "leads", "with_price",
                      (F.col("leads") - F.col("with_price")).alias("without_price"),
                      pct_2dp(F.col("leads") - F.col("with_price"), "leads").alias("pct_without_price"))


def quality_by_channel(leads: DataFrame, deals: DataFrame, as_of, days: int = 90, source_id: int = 3,
                       exclude_tokens=("pricecheck", "-org-", "organic", "reactivate")) -> DataFrame:
    """Web-source counts per (day, channel) by the token cascade, with assigned and qualified splits.

    Days [as_of - days, as_of): the current, incomplete day is left out.
    """
    as_of = to_day(as_of)
    day = local_day("created_at")
    base = (leads.where((F.col("source_id") == source_id)
                        & (day >= F.lit(as_of - _dt.timedelta(days=days))) & (day < F.lit(as_of))
                        & F.col("campaign_tag").isNotNull()
                        & ~contains_any("campaign_tag", list(exclude_tokens)))
            .select("lead_id", day.alias("day"), token_channel("campaign_tag").alias("channel"),
                    F.col("first_assigned_at").isNotNull().alias("assigned"),
                    F.col("first_qualified_at").isNotNull().alias("qualified"))
            .where(F.col("channel") != "Other"))
    rows = _attach_deals(base, deals)
    agg = rows.groupBy("day", "channel").agg(
        F.count("*").alias("leads"),
        count_when(F.col("priced")).alias("with_price"),
        count_when(F.col("assigned") & F.col("priced")).alias("assigned_with_price"),
        count_when(F.col("assigned") & ~F.col("priced")).alias("assigned_without_price"),
        count_when(F.col("qualified")).alias("qualified"))
    wo = F.col("leads") - F.col("with_price")
    return agg.select("day", "channel", "leads", "with_price", wo.alias("without_price"),
                      pct_2dp(wo, "leads").alias("pct_without_price"),
                      "assigned_with_price", "assigned_without_price", "qualified",
                      pct_2dp("qualified", "leads").alias("pct_qualified"))


def channel_health(quality: DataFrame, warn: float = 15, critical: float = 30) -> DataFrame:
    """Missing share per channel, rounded to 2 dp, then banded (strictly above each bound)."""
    agg = quality.groupBy("channel").agg(F.sum("leads").cast("long").alias("leads"),
                                         F.sum("without_price").cast("long").alias("without_price"))
    pct = pct_2dp("without_price", "leads")
    return agg.select("channel", "leads", "without_price", pct.alias("pct_without_price")).withColumn(
        "band", F.when(F.col("pct_without_price") > critical, "critical")
        .when(F.col("pct_without_price") > warn, "warning").otherwise("good"))


def channel_series(quality: DataFrame) -> DataFrame:
    """Observed days crossed with observed channels; absent cells are 0.

    The channel labels come from a fixed cascade, so the grid is bounded by
    the calendar and the rules, not by the data.
    """
    agg = quality.groupBy("day", "channel").agg(F.sum("leads").cast("long").alias("leads"),
                                                F.sum("without_price").cast("long").alias("without_price"))
    cells = grid(quality.select("day").distinct(), quality, "channel")
    out = cells.join(agg, ["day", "channel"], "left")
    leads = F.coalesce("leads", F.lit(0)).cast("long")
    wo = F.coalesce("without_price", F.lit(0)).cast("long")
    return out.select("day", "channel", leads.alias("leads"), wo.alias("without_price"),
                      F.coalesce(pct_2dp(wo, leads), F.lit(0.0)).alias("pct_without_price"))


def channel_mix(quality: DataFrame) -> DataFrame:
    """Each channel's leads and missing leads with its fraction of the totals."""
    agg = quality.groupBy("channel").agg(F.sum("leads").cast("long").alias("leads"),
                                         F.sum("without_price").cast("long").alias("without_price"))
    # The grand totals are a one-row aggregate, shipped to every task.
    tot = agg.agg(F.sum("leads").alias("_tl"), F.sum("without_price").alias("_tw"))
    return (with_totals(agg, tot)
            .select("channel", "leads", "without_price",
                    ratio("leads", "_tl").alias("lead_share"),
                    ratio("without_price", "_tw").alias("missing_share")))


def best_worst_channel(health: DataFrame, threshold: float = 30) -> DataFrame:
    """Channel with the lowest missing share; the highest only when above ``threshold``."""
    key = F.struct("pct_without_price", "channel")
    agg = health.agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    above = F.col("hi.pct_without_price") > threshold
    return agg.select(F.col("lo.channel").alias("best_channel"),
                      F.col("lo.pct_without_price").alias("best_pct"),
                      F.when(above, F.col("hi.channel")).alias("worst_channel"),
                      F.when(above, F.col("hi.pct_without_price")).alias("worst_pct"))
