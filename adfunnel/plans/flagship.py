"""Flagship refresh: event-date funnel and spend by six marketing keys.

Keys are (day, segment, sub_source, platform, campaign, medium). Spend rows
and funnel rows are unioned with zero padding and re-summed, so spend and
leads of the same campaign and day meet on one row (NULL keys included).
Every stage is counted on the day it happened, so an old lead that closes
today counts today; leads are therefore not pruned by creation date.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, blank_to_null, local_day
from adfunnel.operators.dictionary import clean_dictionary, load_dictionary
from adfunnel.operators.funnel import event_counts, stage_events
from adfunnel.operators.leads import close_times, dedupe_leads, first_assignment
from adfunnel.operators.spend import NO_CAMPAIGN, NO_SUB_SOURCE, lookup_dictionary, spend_campaign, spend_segment
from adfunnel.plans.cohort import lead_sub_source, reattributed_source
from adfunnel.sources.tables import Tables

START, AS_OF = "2025-01-01", "2026-05-01"
LEAD_SOURCES = (3, 7, 47, 35, 39, 46)
# Spend segments as the flagship names them (the rest keep the generic label).
SPEND_LABELS = {"Web": "Web Paid", "Valuation": "Valuation Paid"}
# Canonical spelling of known platforms, keyed by lower-cased name.
PLATFORM_ALIASES = {"google": "Google", "facebook": "Facebook", "bing": "Bing", "tiktok": "TikTok",
                    "newchannel": "Newchannel"}
NO_PLATFORM = "(no platform)"
KEYS = ["day", "segment", "sub_source", "platform", "campaign", "medium"]
STAGES = {"created": "created", "qualified": "qualified", "assigned": "assigned",
          "appointments": "appointment", "closes": "closed"}
MEASURES = ["created", "qualified", "assigned", "appointments", "closes", "spend", "impressions", "clicks"]


def normalize_platform(p: Column) -> Column:
    """Canonical casing for known platforms, a placeholder for blanks, others unchanged."""
    k = F.lower(F.coalesce(p, F.lit("")))
    expr = F.when(k == "", F.lit(NO_PLATFORM))
    for low, canon in PLATFORM_ALIASES.items():
        expr = expr.when(k == low, F.lit(canon))
    return expr.otherwise(p)


def reactivated_leads(deals: DataFrame, token: str = "reactivate",
                      countries=("mx", "mexico", "méxico")) -> DataFrame:
    """Distinct lead ids with a deal of a reactivation campaign in the country."""
    return (deals.where(F.lower(F.trim("country")).isin(*countries)
                        & F.lower(F.col("utm_campaign")).contains(token))
            .select(F.col("lead_id").try_cast("bigint").alias("lead_id"))
            .where(F.col("lead_id").isNotNull()).distinct()
            .withColumn("reactivated", F.lit(True)))


def lead_segment(fid: Column, channel: Column, is_paid: Column, reactivated: Column) -> Column:
    return (F.when(reactivated, "Loop")
            .when(channel == "BRAND", "Brand")
            .when(channel == "LISTINGS", "Listings")
            .when(fid == 3, F.when(is_paid, "Web Paid").otherwise("Web Direct"))
            .when(fid == 7, F.when(is_paid, "Valuation Paid").otherwise("Valuation Direct"))
            .when(fid == 47, "Lead Forms").when(fid == 39, "Brokers").when(fid == 35, "Commercial")
            .when(fid == 46, "Listings").otherwise("Other"))


def paid_media_daily_df(leads: DataFrame, spend: DataFrame, dictionary: DataFrame, deals: DataFrame,
                        assignments: DataFrame, status_log: DataFrame, start=START, as_of=AS_OF,
                        assign_country: str | None = "mexico") -> DataFrame:
    """The flagship report as one lazy plan."""
    lo, hi = as_date(start), as_date(as_of)

    # Spend rows: segment by reactivation token, dictionary, acquisition channel, name patterns.
    s = spend.where((F.col("day") >= lo) & (F.col("day") < hi)).select(
        "day", "platform", "campaign", "campaign_norm", "acquisition_channel", "spend", "clicks", "impressions")
    s = lookup_dictionary(s, dictionary, "campaign", "campaign")
    spend_rows = s.select(
        "day", spend_segment(F.col("campaign"), F.col("d_channel"), F.col("acquisition_channel"),
                             SPEND_LABELS).alias("segment"),
        F.coalesce(blank_to_null("d_medium"), F.lit(NO_SUB_SOURCE)).alias("sub_source"),
        "platform", spend_campaign().alias("campaign"), F.lit("Paid").alias("medium"),
        *[F.lit(0).cast("long").alias(c) for c in ("created", "qualified", "assigned", "appointments", "closes")],
        F.coalesce("spend", F.lit(0)).cast("decimal(38,4)").alias("spend"),
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"))

    # Lead rows: one per lead, official milestones joined after each log is reduced to one row per lead.
    lds = dedupe_leads(leads).where(F.col("source_id").isin(*LEAD_SOURCES) & F.col("lead_id").isNotNull())
    lds = lookup_dictionary(lds, dictionary, "campaign_tag", "campaign_tag")
    lds = (lds.join(first_assignment(assignments, assign_country, country_ci=True), "lead_id", "left")
           .join(close_times(status_log), "lead_id", "left")
           .join(reactivated_leads(deals), "lead_id", "left"))
    fid = reattributed_source(zero_brand=False)
    is_paid = F.coalesce((F.col("d_media") == "Paid") | F.col("d_medium").like("% Paid"), F.lit(False))
    labelled = lds.select(
        lead_segment(fid, F.col("d_channel"), is_paid, F.coalesce("reactivated", F.lit(False))).alias("segment"),
        F.when(is_paid | (fid == 47) | (F.col("d_channel") == "BRAND"), "Paid").otherwise("Organic").alias("medium"),
        F.col("d_platform").alias("platform"),
        F.coalesce("d_campaign", F.lit(NO_CAMPAIGN)).alias("campaign"),
        lead_sub_source(untagged_default="Other").alias("sub_source"),
        local_day("created_at").alias("d_created"), local_day("priced_at").alias("d_qualified"),
        F.col("assigned_day").alias("d_assigned"), local_day("appointment_at").alias("d_appointment"),
        local_day("first_close_at").alias("d_closed"))
    ev = stage_events(labelled, {"created": F.col("d_created"), "qualified": F.col("d_qualified"),
                                 "assigned": F.col("d_assigned"), "appointment": F.col("d_appointment"),
                                 "closed": F.col("d_closed")},
                      keep=["segment", "medium", "platform", "campaign", "sub_source"])
    ev = ev.where((F.col("day") >= lo) & (F.col("day") < hi))
    funnel_rows = event_counts(ev, KEYS, STAGES).select(
        *KEYS, *[F.col(c).cast("long") for c in STAGES],
        F.lit(0).cast("decimal(38,4)").alias("spend"), F.lit(0).cast("long").alias("impressions"),
        F.lit(0).cast("long").alias("clicks"))

    both = spend_rows.unionByName(funnel_rows).withColumn("platform", normalize_platform(F.col("platform")))
    out = both.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in MEASURES])
    return out.select(*KEYS, *[F.col(c).cast("long") for c in STAGES],
                      F.round("spend", 2).cast("decimal(38,2)").alias("spend"),
                      F.col("impressions").cast("long"), F.col("clicks").cast("long"))


def paid_media_daily(spark: SparkSession, base: str, start=START, as_of=AS_OF) -> DataFrame:
    """Flagship event-date report over the tables in ``base``."""
    t = Tables(spark, base)
    return paid_media_daily_df(t.leads, t.ad_spend, t.campaign_dict, t.crm_deals, t.assignments, t.status_log,
                               start, as_of)


def monthly_rates(fx: DataFrame) -> DataFrame:
    """Monthly mean of usable MXN-per-USD rates (NULL and 0 ignored; repeated days count twice)."""
    ok = fx.where(F.col("rate").isNotNull() & (F.col("rate") != 0))
    return ok.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.round(F.avg("rate"), 4).cast("double").alias("rate"), F.count("*").alias("days"))


def manifest_row(spend_rows: DataFrame, lead_rows: DataFrame, dictionary_rows: int,
                 warnings: list[str]) -> DataFrame:
    """One-row run manifest, computed in a single pass over both halves of a report."""
    both = (spend_rows.select("day", F.lit(True).alias("_spend"))
            .unionByName(lead_rows.select("day", F.lit(False).alias("_spend"))))
    return both.agg(
        F.count("*").alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_if("_spend").alias("spend_rows"), F.count_if(~F.col("_spend")).alias("lead_rows"),
    ).select("rows", "first_day", "last_day", F.col("spend_rows").cast("long"), F.col("lead_rows").cast("long"),
             F.lit(dictionary_rows).cast("long").alias("dictionary_rows"),
             F.array(*[F.lit(w) for w in sorted(warnings)]).cast("array<string>").alias("warnings"))


def _side_table_warnings(t: Tables) -> tuple[list[str], DataFrame | None, DataFrame | None]:
    """Targets and monthly rates, each None with a warning when its table is missing, unreadable or too short."""
    from adfunnel.sources.sheets import TooFewRows, unpivot_targets

    warnings: list[str] = []
    targets = fx = None
    try:
        targets = unpivot_targets(t.sheet_cells, min_rows=20)
    except (TooFewRows, PySparkException):
        warnings.append("targets")
    try:
        fx = monthly_rates(t.fx_daily)
        if fx.isEmpty():
            warnings.append("fx")
    except PySparkException:
        fx = None
        warnings.append("fx")
    return warnings, targets, fx


def refresh_manifest(spark: SparkSession, base: str, out: str | None = None, start=START,
                     as_of=AS_OF) -> DataFrame:
    """Manifest of the cohort report run, written beside the published report."""
    from adfunnel.plans.cohort import cohort_lead_rows, cohort_spend_rows
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import published

    t = Tables(spark, base)
    # The manifest reports the dictionary size; refusing a short dictionary is the refresh's guard.
    dict_rows = clean_dictionary(t.campaign_dict).count()
    warnings, _, _ = _side_table_warnings(t)
    m = manifest_row(cohort_spend_rows(spark, base, start, as_of), cohort_lead_rows(spark, base, start, as_of),
                     dict_rows, warnings)
    out = out or output_path(spark, base, "feeds", "paid_media_cohort")
    return published(m, out + "/manifest", 1)


def paid_media_daily_refresh(spark: SparkSession, base: str, out: str | None = None, min_rows: int = 1000,
                             start=START, as_of=AS_OF, dictionary_min_rows: int = 20) -> DataFrame:
    """Scheduled refresh: report published only when large enough, plus targets, monthly rates and manifest.

    A failing optional input (targets, rates) is recorded as a warning and
    never stops the run. Returns the published report.
    """
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import publish_snapshot, read_published

    t = Tables(spark, base)
    out = out or output_path(spark, base, "published", "paid_media_daily")
    dictionary = load_dictionary(t.campaign_dict, dictionary_min_rows)
    report = paid_media_daily_df(t.leads, t.ad_spend, dictionary, t.crm_deals, t.assignments, t.status_log,
                                 start, as_of)
    publish_snapshot(report, out + "/report", min_rows)
    warnings, targets, fx = _side_table_warnings(t)
    if targets is not None:
        publish_snapshot(targets, out + "/targets", 1)
    if fx is not None:
        publish_snapshot(fx, out + "/fx", 0)
    published = read_published(spark, out + "/report", report.schema)
    manifest = published.agg(
        F.count("*").alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_if(F.col("spend") != 0).cast("long").alias("spend_rows"),
        F.count_if(F.col("created") > 0).cast("long").alias("lead_rows")
    ).select("*", F.lit(dictionary.count()).cast("long").alias("dictionary_rows"),
             F.array(*[F.lit(w) for w in sorted(warnings)]).cast("array<string>").alias("warnings"))
    publish_snapshot(manifest, out + "/manifest", 1)
    return published


# Plan segments -> flagship segments they are measured against.
TARGET_SEGMENTS = {"Paid Web": ["Web Paid"], "Lead Forms": ["Lead Forms"],
                   "Valuation": ["Valuation Paid", "Valuation Direct"], "Brand": ["Brand"], "Loop": ["Loop"]}


def targets_vs_actuals(spark: SparkSession, base: str, as_of=AS_OF, start=START) -> DataFrame:
    """Planned assigned leads and spend (MXN) per period and segment against flagship actuals.

    Actual spend is converted to MXN with the month's mean rate, and is NULL
    for a period with spend in a month that has no rate. The daily
    actuals are first reduced to (day, plan segment), a table bounded by the
    calendar, and each target period is expanded to its days, so the range
    condition becomes an equi-join.
    """
    from adfunnel.sources.sheets import unpivot_targets

    t = Tables(spark, base)
    targets = unpivot_targets(t.sheet_cells, min_rows=1)
    report = paid_media_daily(spark, base, start, as_of)
    seg_map = F.create_map(*[x for plan, segs in TARGET_SEGMENTS.items() for s in segs
                             for x in (F.lit(s), F.lit(plan))])
    fx = monthly_rates(t.fx_daily)
    daily = (report.withColumn("plan_segment", seg_map[F.col("segment")])
             .where(F.col("plan_segment").isNotNull())
             .groupBy("day", "plan_segment").agg(F.sum("assigned").alias("assigned"), F.sum("spend").alias("spend"))
             .withColumn("month", F.date_format("day", "yyyy-MM"))
             .join(fx.select("month", "rate"), "month", "left")
             .select("day", F.col("plan_segment").alias("segment"), "assigned",
                     (F.col("spend") * F.col("rate")).alias("spend_mxn"),
                     (F.col("rate").isNull() & (F.col("spend") != 0)).alias("no_rate")))
    lim = as_date(as_of)
    last = F.least("period_to", F.date_sub(lim, 1))
    # sequence() counts down when start > end, so periods not yet begun get no days.
    days = F.when(F.col("period_from") <= last, F.sequence("period_from", last))
    exp = targets.select("*", F.explode_outer(days).alias("day"))
    j = exp.join(daily, ["day", "segment"], "left")
    out = j.groupBy("period_type", "period_from", "period_to", "segment", "assigned_target", "spend_target").agg(
        F.coalesce(F.sum("assigned"), F.lit(0)).cast("long").alias("assigned_actual"),
        F.when(~F.coalesce(F.max("no_rate"), F.lit(False)), F.round(F.coalesce(F.sum("spend_mxn"), F.lit(0)), 0).cast("long"))
        .alias("spend_actual_mxn"),
        F.count("day").alias("elapsed_days"))
    days_total = F.datediff("period_to", "period_from") + 1
    return out.select(
        "period_type", "period_from", "period_to", "segment", "assigned_target", "assigned_actual",
        F.round(F.try_divide(F.col("assigned_actual") * 100.0, F.col("assigned_target")), 2).alias("assigned_pct"),
        "spend_target", "spend_actual_mxn",
        F.round(F.try_divide(F.col("spend_actual_mxn") * 100.0, F.col("spend_target")), 2).alias("spend_pct"),
        F.round(F.col("elapsed_days") * 100.0 / days_total, 2).alias("elapsed_pct"))
