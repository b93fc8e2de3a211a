"""Missing-asking-price reports and alert jobs over a folder of tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import to_day
from adfunnel.operators import alerts as al
from adfunnel.operators import quality as q
from adfunnel.operators.leads import dedupe_leads
from adfunnel.sources.tables import Tables

AS_OF = "2026-05-01"


def _quality_rows(spark: SparkSession, base: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    t = Tables(spark, base)
    return q.quality_by_ad(dedupe_leads(t.leads), t.crm_deals, as_of, days)


def quality_by_ad(spark: SparkSession, base: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Daily missing-price counts per legacy channel, source, campaign and ad; today included."""
    return _quality_rows(spark, base, as_of, days)


def quality_by_channel(spark: SparkSession, base: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Web-source missing-price counts per day and token channel, with assigned and qualified splits."""
    t = Tables(spark, base)
    return q.quality_by_channel(dedupe_leads(t.leads), t.crm_deals, as_of, days)


def lead_drilldown(spark: SparkSession, base: str, start="2026-04-24", end="2026-04-30", channel="Meta",
                   source="Web", campaigns=None, as_of=AS_OF, days: int = 90) -> DataFrame:
    """The leads behind one slice of the ad-level quality report, as that report assigns them."""
    t = Tables(spark, base)
    rows = q.quality_lead_rows(dedupe_leads(t.leads), t.crm_deals, as_of, days)
    rows = rows.where(F.col("day").between(F.lit(to_day(start)), F.lit(to_day(end)))
                      & (F.col("channel") == channel) & (F.col("source") == source))
    if campaigns:
        rows = rows.where(F.col("campaign").isin(*campaigns))
    return rows


def channel_health(spark: SparkSession, base: str, as_of=AS_OF, warn: float = 15, critical: float = 30) -> DataFrame:
    """Missing-price share per channel with a good / warning / critical band."""
    return q.channel_health(_quality_rows(spark, base, as_of), warn, critical)


def channel_series(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Day-by-channel matrix of leads, missing leads and missing share; absent cells are 0."""
    return q.channel_series(_quality_rows(spark, base, as_of))


def channel_mix(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Each channel's leads and missing leads with its fraction of all of them."""
    return q.channel_mix(_quality_rows(spark, base, as_of))


def best_worst_channel(spark: SparkSession, base: str, as_of=AS_OF, threshold: float = 30) -> DataFrame:
    """Lowest-share channel, and the highest only above ``threshold``."""
    return q.best_worst_channel(q.channel_health(_quality_rows(spark, base, as_of)), threshold)


def channel_drift_alerts(spark: SparkSession, base: str, as_of=AS_OF,
                         cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """Channels whose last-7-day missing share rose against their previous 21 days."""
    p = al.period_rows(_quality_rows(spark, base, as_of), [as_of], cfg)
    return al.drift_alerts(p, cfg).drop("as_of")


def ad_contribution_alerts(spark: SparkSession, base: str, as_of=AS_OF,
                           cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """Ads with a high missing share and enough weight in their channel."""
    p = al.period_rows(_quality_rows(spark, base, as_of), [as_of], cfg)
    return al.ad_alerts(p, cfg).select("channel", "ad", "campaign", "recent_leads", "recent_rate", "share",
                                       "base_share", "contribution", "is_new")


def spike_alerts(spark: SparkSession, base: str, as_of=AS_OF, low: float = 25, high: float = 70) -> DataFrame:
    """Channels whose daily missing share jumped from low to very high on the latest day."""
    return al.spike_alerts(_quality_rows(spark, base, as_of), low, high)


def feed_freshness(spark: SparkSession, base: str, as_of=AS_OF,
                   feeds=("facebook", "google", "tiktok", "bing", "newchannel")) -> DataFrame:
    """Spend feeds whose latest day is before yesterday, or which are empty."""
    return al.feed_freshness(Tables(spark, base).ad_spend, as_of, feeds)


def alerts_with_novelty(spark: SparkSession, base: str, as_of_days: list,
                        cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """Alerts of each evaluation day, marked new when absent the day before.

    The previous day's run is recomputed in the same job (its quality rows
    do not depend on when the report runs), so the result is the same
    whether that run happened or not.
    """
    days = sorted({to_day(d) for d in as_of_days})
    with_prev = sorted(set(days) | {d - _dt.timedelta(days=1) for d in days})
    lo = with_prev[0] - _dt.timedelta(days=cfg.recent_days + cfg.base_days)
    horizon = (days[-1] - lo).days
    rows = _quality_rows(spark, base, days[-1], horizon)
    return al.mark_new(al.current_alerts(rows, with_prev, cfg)).where(F.col("as_of").isin(*days))


def alert_backtest(spark: SparkSession, base: str, first="2025-01-29", last=AS_OF, cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """The alert rules replayed on every day from ``first`` to ``last`` at several thresholds."""
    span = (to_day(last) - to_day(first)).days + cfg.recent_days + cfg.base_days
    return al.backtest(_quality_rows(spark, base, last, span), first, last, cfg=cfg)


def missing_price_alert_run(spark: SparkSession, base: str, as_of=AS_OF, force: bool = False,
                            state_path: str | None = None, outbox_path: str | None = None,
                            cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """Daily alert job: current alerts marked new, state replaced, one digest row to the outbox.

    The day's alert keys are published as a new version of that day's state
    (a forced run leaves the state untouched); the digest row is written to
    the outbox once per run date, so a rerun of the same day adds nothing.
    """
    from adfunnel.session import materialize, output_path
    from adfunnel.sources.sinks import publish_snapshot, write_once

    as_of = to_day(as_of)
    cur = materialize(alerts_with_novelty(spark, base, [as_of], cfg), "alerts")
    result = cur.select("type", "channel", "ad", "recent_rate", "base_rate", "is_new")
    state_path = state_path or output_path(spark, base, "alerts", "state")
    outbox_path = outbox_path or output_path(spark, base, "alerts", "outbox")
    if not force:
        # The day's alert keys become the next version of that day's state.
        publish_snapshot(cur.select("type", "channel", "ad"), f"{state_path}/day={as_of.isoformat()}", 0)
    digest = al.alert_digest(cur, feed_freshness(spark, base, as_of), as_of, force)
    write_once(digest.drop("as_of"), f"{outbox_path}/as_of={as_of.isoformat()}")
    return result


def alert_digest(spark: SparkSession, base: str, as_of=AS_OF, force: bool = False, outbox_path: str | None = None,
                 cfg: al.AlertConfig = al.AlertConfig()) -> DataFrame:
    """Whether today's run notifies, with alert counts and channels; written to the outbox once per date."""
    from adfunnel.session import materialize, output_path
    from adfunnel.sources.sinks import write_once

    as_of = to_day(as_of)
    cur = alerts_with_novelty(spark, base, [as_of], cfg)
    digest = materialize(al.alert_digest(cur, feed_freshness(spark, base, as_of), as_of, force), "alert-digest")
    outbox_path = outbox_path or output_path(spark, base, "alerts", "digests")
    write_once(digest.drop("as_of"), f"{outbox_path}/as_of={as_of.isoformat()}")
    return digest
