"""Channel economics: benchmark, cost verdicts, one channel's daily series and scorecard."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, count_when, decimal_ratio, local_day, to_day
from adfunnel.functions.rules import contains_any, token_channel
from adfunnel.operators.funnel import densify_days, event_counts, stage_events
from adfunnel.operators.leads import close_times, dedupe_leads, first_assignment
from adfunnel.operators.spend import convert_local_spend, lookup_dictionary
from adfunnel.operators.spend_checks import newest_loads
from adfunnel.sources.tables import Tables

SPEND_EXCLUDE = ("leadads", "leadform", "-lfr-", "messenger")
SERIES_COLUMNS = ["created", "qualified", "assigned", "appointments", "closes"]


def cost_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """round(num / den, scale) computed on exact decimals; NULL on a zero or NULL divisor."""
    return F.round(decimal_ratio(num, den), scale).cast("double")


def cost_verdict(cost: Column, qualified: Column, good: float, expected: float, min_qualified: int = 5) -> Column:
    """'success' below good, 'expected' up to expected, else 'failure'; NULL under min_qualified or no cost."""
    return (F.when((qualified < min_qualified) | cost.isNull(), F.lit(None).cast("string"))
            .when(cost < good, "success").when(cost <= expected, "expected").otherwise("failure"))


def assigned_ids(assignments: DataFrame) -> DataFrame:
    """Lead ids with any assignment row (any country, any day)."""
    return assignments.select("lead_id").distinct().withColumn("has_assignment", F.lit(True))


def channel_benchmark_df(leads: DataFrame, spend: DataFrame, assignments: DataFrame, start, end,
                         source_id: int = 3) -> DataFrame:
    """Cohort cost per lead, qualified lead and assigned lead per web channel (Brand and Other dropped)."""
    lo, hi = as_date(start), as_date(end)
    s = (spend.where(F.col("day").between(lo, hi) & ~contains_any("campaign", list(SPEND_EXCLUDE)))
         .groupBy(token_channel("campaign", brand_first=True).alias("channel"))
         .agg(F.sum("spend").cast("decimal(38,4)").alias("spend")))
    day = local_day("created_at")
    lds = dedupe_leads(leads).where(day.between(lo, hi) & (F.col("source_id") == source_id))
    lds = lds.join(assigned_ids(assignments), "lead_id", "left")
    le = lds.groupBy(token_channel("campaign_tag", brand_first=True).alias("channel")).agg(
        F.count("*").alias("leads"), count_when(F.col("priced_at").isNotNull()).alias("qualified"),
        count_when(F.col("has_assignment")).alias("assigned"))
    j = s.join(le, "channel").where(~F.col("channel").isin("Brand", "Other"))
    return j.select("channel", "spend", "leads", "qualified", "assigned",
                    cost_ratio("spend", "leads").alias("cpl"), cost_ratio("spend", "qualified").alias("cpql"),
                    cost_ratio("spend", "assigned").alias("cpla"))


def channel_benchmark(spark: SparkSession, base: str, start="2026-01-01", end="2026-04-30") -> DataFrame:
    """Cohort cost per lead, qualified and assigned lead for each web paid channel."""
    t = Tables(spark, base)
    return channel_benchmark_df(t.leads, t.ad_spend, t.assignments, start, end)


def channel_cost_verdict(spark: SparkSession, base: str, good: float = 51, expected: float = 71,
                         min_qualified: int = 5, start="2026-01-01", end="2026-04-30") -> DataFrame:
    """Band each web channel's cost per qualified lead."""
    b = channel_benchmark(spark, base, start, end)
    return b.select("channel", "qualified", "cpql",
                    cost_verdict(F.col("cpql"), F.col("qualified"), good, expected, min_qualified).alias("verdict"))


def _channel_leads(leads: DataFrame, token: str) -> DataFrame:
    return dedupe_leads(leads).where(F.lower(F.col("campaign_tag")).contains(token.lower()))


def channel_cohort_series(spark: SparkSession, base: str, token="newchannel", start="2026-01-15",
                          as_of="2026-05-01") -> DataFrame:
    """One channel's zero-filled daily cohort funnel from ``start`` through today."""
    t = Tables(spark, base)
    day = local_day("created_at")
    lds = _channel_leads(t.leads, token).where(day.between(as_date(start), as_date(as_of)))
    closed = t.status_log.where(F.col("status") == "closed").select("lead_id").distinct() \
        .withColumn("has_close", F.lit(True))
    lds = lds.join(assigned_ids(t.assignments), "lead_id", "left").join(closed, "lead_id", "left")
    agg = lds.groupBy(day.alias("day")).agg(
        F.count("*").alias("created"), count_when(F.col("first_qualified_at").isNotNull()).alias("qualified"),
        count_when(F.col("has_assignment")).alias("assigned"),
        count_when(F.col("appointment_at").isNotNull()).alias("appointments"),
        count_when(F.col("has_close")).alias("closes"))
    out = densify_days(agg, start, as_of, SERIES_COLUMNS)
    return out.select("day", *[F.col(c).cast("long") for c in SERIES_COLUMNS])


def channel_event_series_df(leads: DataFrame, assignments: DataFrame, status_log: DataFrame, token: str,
                            start, as_of, organic="organic_referral", test_mail="qa.example",
                            test_ids=()) -> DataFrame:
    """One channel's daily funnel by event date, without test or organic leads."""
    lds = _channel_leads(leads, token)
    keep = (F.col("utm_source").isNull() | (F.col("utm_source") != organic)) & \
        (F.col("email").isNull() | ~F.lower(F.col("email")).contains(test_mail))
    lds = lds.where(keep)
    if test_ids:
        lds = lds.where(~F.col("lead_id").isin(*test_ids))
    lds = (lds.join(first_assignment(assignments), "lead_id", "left")
           .join(close_times(status_log), "lead_id", "left"))
    ev = stage_events(lds, {"created": local_day("created_at"), "qualified": local_day("priced_at"),
                            "assigned": F.col("assigned_day"), "appointment": local_day("appointment_at"),
                            "closed": local_day("first_close_at")})
    ev = ev.where(F.col("day").between(as_date(start), as_date(as_of)))
    agg = event_counts(ev, ["day"], {"created": "created", "qualified": "qualified", "assigned": "assigned",
                                     "appointments": "appointment", "closes": "closed"})
    out = densify_days(agg, start, as_of, SERIES_COLUMNS)
    return out.select("day", *[F.col(c).cast("long") for c in SERIES_COLUMNS])


def channel_event_series(spark: SparkSession, base: str, token="newchannel", start="2026-01-15",
                         as_of="2026-05-01", publish_to: str | None = None) -> DataFrame:
    """One channel's zero-filled daily funnel by event date; published only when it has a row."""
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import published

    t = Tables(spark, base)
    series = channel_event_series_df(t.leads, t.assignments, t.status_log, token, start, as_of)
    return published(series, publish_to or output_path(spark, base, "published", "channel_event_series"), 1)


def publish_event_series(spark: SparkSession, base: str, min_rows: int = 1, target: str | None = None) -> DataFrame:
    """Publish the channel event series only when it has ``min_rows`` rows; return the published copy."""
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import published

    t = Tables(spark, base)
    series = channel_event_series_df(t.leads, t.assignments, t.status_log, "newchannel", "2026-01-15",
                                     "2026-05-01")
    return published(series, target or output_path(spark, base, "published", "channel_event_series_guarded"), min_rows)


def platform_funnel(spark: SparkSession, base: str, platform="Google", source_id=3, start="2026-04-01",
                    end="2026-04-30") -> DataFrame:
    """Daily and total cohort counts for one dictionary platform and original source id."""
    t = Tables(spark, base)
    day = local_day("created_at")
    lds = dedupe_leads(t.leads).where((F.col("source_id") == source_id)
                                      & day.between(as_date(start), as_date(end)))
    lds = lookup_dictionary(lds, t.campaign_dict, "campaign_tag", "campaign_tag")
    lds = lds.where(F.lower(F.col("d_platform")) == platform.lower())
    daily = lds.groupBy(day.alias("day")).agg(
        F.count("*").alias("created"), count_when(F.col("first_qualified_at").isNotNull()).alias("qualified"),
        count_when(F.col("first_assigned_at").isNotNull()).alias("assigned"),
        count_when(F.col("appointment_at").isNotNull()).alias("appointments"))
    # A total of its own, since a rollup of no rows has none.
    total = daily.agg(F.lit(None).cast("date").alias("day"),
                      *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in daily.columns[1:]])
    return daily.unionByName(total)


def channel_scorecard(spark: SparkSession, base: str, token="newchannel", start="2026-01-15",
                      as_of="2026-05-01") -> DataFrame:
    """Daily scorecard of one channel: spend, cohort funnel and five ratios.

    Spend prefers the connector feed: on a day where the connector has any
    row its whole day wins over the hand-loaded rows (converted to USD), of
    which the newest load of a campaign's day counts; one that has no value in
    USD isn't replaced by an older one.
    Leads are labelled by the dictionary medium, else 'Conversion' or
    'Traffic' by name token, else 'unclassified'; the funnel is by creation
    day and label. Days with spend but no leads, or the reverse, keep NULL
    on the missing side. The day's spend sits on every label row of that
    day, so sum it per day, not per row.
    """
    t = Tables(spark, base)
    lo, hi = as_date(start), as_date(as_of)
    conn = (t.ad_spend.where(F.lower(F.col("campaign")).contains(token) & F.col("day").between(lo, hi))
            .groupBy("day").agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                                F.sum("impressions").alias("impressions"))
            .withColumn("spend_source", F.lit("connector")))
    man = (convert_local_spend(newest_loads(t.manual_spend.where(F.lower(F.col("campaign")).contains(token))))
           .where(F.col("day").between(lo, hi))
           .groupBy("day").agg(F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
                               F.sum("impressions").alias("impressions"))
           .withColumn("spend_source", F.lit("manual")))
    man = man.join(conn.select("day"), "day", "left_anti")
    spend = conn.unionByName(man).select("day", F.col("spend").cast("decimal(38,4)").alias("spend"),
                                         "clicks", "impressions", "spend_source")
    day = local_day("created_at")
    lds = _channel_leads(t.leads, token).where(day.between(lo, hi))
    lds = lookup_dictionary(lds, t.campaign_dict, "campaign_tag", "campaign_tag")
    n = F.lower(F.col("campaign_tag"))
    label = F.coalesce(F.when(F.col("d_medium") != "", F.col("d_medium")),
                       F.when(n.contains("conv"), "Conversion").when(n.contains("traf"), "Traffic"),
                       F.lit("unclassified"))
    closed = t.status_log.where(F.col("status") == "closed").select("lead_id").distinct() \
        .withColumn("has_close", F.lit(True))
    lds = lds.join(assigned_ids(t.assignments), "lead_id", "left").join(closed, "lead_id", "left")
    funnel = lds.groupBy(day.alias("day"), label.alias("label")).agg(
        F.count("*").alias("created"), count_when(F.col("first_qualified_at").isNotNull()).alias("qualified"),
        count_when(F.col("has_assignment")).alias("assigned"),
        count_when(F.col("appointment_at").isNotNull()).alias("appointments"),
        count_when(F.col("has_close")).alias("closes"))
    j = spend.join(funnel, "day", "full")
    return j.select("day", "label", "spend_source", "spend", "clicks", "impressions",
                    *SERIES_COLUMNS,
                    cost_ratio("spend", "created").alias("cpl"), cost_ratio("spend", "qualified").alias("cpql"),
                    cost_ratio("spend", "assigned").alias("cpla"),
                    cost_ratio("spend", "appointments").alias("cost_per_appointment"),
                    F.round(F.try_divide(F.col("clicks").cast("double"), F.col("impressions")), 4).alias("ctr"),
                    F.round(F.try_divide(F.col("qualified").cast("double"), F.col("created")), 4)
                    .alias("qualified_rate"))


def channel_evaluation(spark: SparkSession, base: str, as_of="2026-05-01", start="2026-01-01",
                       good: float = 51, expected: float = 71, trailing_days: int = 7,
                       trial: str = "newchannel") -> DataFrame:
    """Lifetime against trailing-week costs per web channel, plus the blended mix ('All').

    Campaigns whose name holds ``trial`` are the channel under trial, a row of
    its own ('Trial') beside the established ones. ``needed_for_expected`` is
    the next figure for the expected threshold in place of the good one.

    needed_qualified_per_100_clicks = 100 x CPC / good: how many qualified
    leads a hundred clicks must bring for the cost per qualified lead to
    meet the good threshold.
    """
    t = Tables(spark, base)
    end = to_day(as_of) - _dt.timedelta(days=1)
    recent_lo = to_day(as_of) - _dt.timedelta(days=trailing_days)
    lo, hi = as_date(start), F.lit(end)
    channel = lambda name: F.when(F.lower(F.col(name)).contains(trial), "Trial").otherwise(
        token_channel(name, brand_first=True))
    s = (t.ad_spend.where(F.col("day").between(lo, hi) & ~contains_any("campaign", list(SPEND_EXCLUDE)))
         .select(channel("campaign").alias("channel"), "spend", "clicks",
                 (F.col("day") >= F.lit(recent_lo)).alias("recent")))
    day = local_day("created_at")
    lds = dedupe_leads(t.leads).where(day.between(lo, hi) & (F.col("source_id") == 3))
    lds = lds.join(assigned_ids(t.assignments), "lead_id", "left")
    lds = lds.select(channel("campaign_tag").alias("channel"), F.col("has_assignment").alias("a"),
                     F.col("priced_at").isNotNull().alias("q"), (day >= F.lit(recent_lo)).alias("recent"))
    sa = s.where(~F.col("channel").isin("Brand", "Other")).rollup("channel").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"),
        F.sum(F.when(F.col("recent"), F.col("spend"))).alias("spend_7d"),
        F.sum(F.when(F.col("recent"), F.col("clicks"))).alias("clicks_7d"))
    la = lds.where(~F.col("channel").isin("Brand", "Other")).rollup("channel").agg(
        F.count("*").alias("leads"), count_when(F.col("q")).alias("qualified"), count_when(F.col("a")).alias("assigned"),
        count_when(F.col("recent")).alias("leads_7d"), count_when(F.col("recent") & F.col("q")).alias("qualified_7d"))
    key = F.coalesce(F.col("channel"), F.lit("All"))
    j = sa.select(key.alias("channel"), *[c for c in sa.columns if c != "channel"]).join(
        la.select(key.alias("channel"), *[c for c in la.columns if c != "channel"]), "channel", "full")
    cpc = cost_ratio("spend", "clicks", 4)
    return j.select(
        "channel", F.col("spend").cast("decimal(38,4)").alias("spend"), "clicks", "leads", "qualified",
        "assigned", cost_ratio("spend", "leads").alias("cpl"), cost_ratio("spend", "qualified").alias("cpql"),
        cost_ratio("spend", "assigned").alias("cpla"),
        F.col("spend_7d").cast("decimal(38,4)").alias("spend_7d"), "leads_7d", "qualified_7d",
        cost_ratio("spend_7d", "leads_7d").alias("cpl_7d"), cost_ratio("spend_7d", "qualified_7d").alias("cpql_7d"),
        cpc.alias("cpc"), F.round(cpc * 100.0 / good, 2).alias("needed_qualified_per_100_clicks"),
        F.round(cpc * 100.0 / expected, 2).alias("needed_for_expected"))
