"""Two-arm campaign experiment: dense daily table, readout, verdicts, weekly and running costs.

Every readout is a small query over the daily table. Pass ``daily``, the copy that
``experiment_daily_refresh`` published, to several readouts, so that it is computed once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, count_when, local_day, to_day
from adfunnel.operators.funnel import densify_days, stage_events
from adfunnel.operators.leads import close_times, dedupe_leads, first_assignment, leads_where, repeat_flags, restrict_to
from adfunnel.operators.quality import deal_flags
from adfunnel.plans.channel import cost_verdict
from adfunnel.session import materialize
from adfunnel.sources.tables import Tables

ARMS = {"A": "FB_Web_Conv_MX_TrialA", "B": "acme-web-mta-mx-trialb"}
START, AS_OF = "2026-03-01", "2026-05-01"
READOUT_START, LEARNING_DAYS = "2026-03-02", 7
MEDIA = ["spend", "impressions", "clicks"]
CREATION_COUNTS = ["leads", "out_of_zone", "repeats", "with_price"]
EVENT_COUNTS = {"qualified": "qualified", "qualified_broad": "qualified_broad",
                "qualified_broad_only": "qualified_broad_only", "assigned": "assigned",
                "appointments": "appointment", "closes": "closed"}
DAILY_COLUMNS = ["day", "arm", "campaign", *MEDIA, *CREATION_COUNTS, *EVENT_COUNTS]


def _arm_of(campaign: Column, arms: dict[str, str]) -> Column:
    expr = None
    for arm, name in arms.items():
        expr = F.when(campaign == name, F.lit(arm)) if expr is None else expr.when(campaign == name, F.lit(arm))
    return expr


def _history(leads: DataFrame, targets: DataFrame) -> DataFrame:
    """The deduplicated leads that have a phone of ``targets``."""
    phones = targets.where("phone <> ''").select("phone")
    return restrict_to(dedupe_leads(restrict_to(leads, restrict_to(leads, phones, "phone"))), phones, "phone")


def experiment_daily_df(leads: DataFrame, spend: DataFrame, deals: DataFrame, assignments: DataFrame,
                        status_log: DataFrame, arms: dict[str, str] = ARMS, start=START, as_of=AS_OF,
                        lookback_days: int = 180) -> DataFrame:
    """Dense day x arm table of media measures and funnel counts.

    Arm filters stay literal ``IN`` lists. The leads of the arms are written
    first; they are few, so every other table is cut down to them before it is shuffled: deals and logs
    by lead id, and the history behind the repeat flags by phone. The creation-day measures
    travel as the 'created' stage, so the arm leads feed a single aggregate.
    """
    names = list(arms.values())
    media = (spend.where(F.col("campaign").isin(*names) & (F.col("day") >= as_date(start)) & (F.col("day") < as_date(as_of)))
             .groupBy("day", _arm_of(F.col("campaign"), arms).alias("arm"))
             .agg(F.sum(F.coalesce("spend", F.lit(0))).cast("decimal(38,4)").alias("spend"),
                  F.sum(F.coalesce("impressions", F.lit(0))).cast("long").alias("impressions"),
                  F.sum(F.coalesce("clicks", F.lit(0))).cast("long").alias("clicks")))

    lds = materialize(leads_where(leads, F.col("campaign_tag").isin(*names) & (local_day("created_at") >= as_date(start)))
                      .withColumn("arm", _arm_of(F.col("campaign_tag"), arms)), "arm-leads")
    reps = repeat_flags(_history(leads, lds), lookback_days, targets=lds).select("lead_id", "is_repeat")
    lds = (lds.join(reps, "lead_id", "left")
           .join(deal_flags(deals, lds).select("lead_id", "priced"), "lead_id", "left")
           .join(first_assignment(restrict_to(assignments, lds)), "lead_id", "left")
           .join(close_times(restrict_to(status_log, lds)), "lead_id", "left"))
    # Creation-day measures ride along as the 'created' stage, so one aggregate counts everything.
    broad = F.least(local_day("priced_at"), local_day("first_qualified_at"))
    ev = stage_events(lds, {
        "created": local_day("created_at"), "qualified": local_day("priced_at"), "qualified_broad": broad,
        "qualified_broad_only": F.when(F.col("priced_at").isNull(), broad),
        "assigned": F.col("assigned_day"), "appointment": local_day("appointment_at"),
        "closed": local_day("first_close_at")}, keep=["arm", "in_zone", "is_repeat", "priced"])
    created = F.col("stage") == "created"
    counts = ev.groupBy("day", "arm").agg(
        count_when(created).alias("leads"), count_when(created & (F.col("in_zone") == 0)).alias("out_of_zone"),
        count_when(created & F.col("is_repeat")).alias("repeats"),
        count_when(created & F.col("priced")).alias("with_price"),
        *[count_when(F.col("stage") == v).alias(n) for n, v in EVENT_COUNTS.items()])

    end = to_day(as_of) - _dt.timedelta(days=1)
    keys = [{"arm": a, "campaign": n} for a, n in arms.items()]
    dense = densify_days(media, start, end, MEDIA, key_values=keys)
    dense = dense.join(counts, ["day", "arm"], "left")
    return dense.select("day", "arm", "campaign", F.col("spend").cast("decimal(38,4)"),
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ["impressions", "clicks", *CREATION_COUNTS, *EVENT_COUNTS]])


def experiment_daily(spark: SparkSession, base: str, arms: dict[str, str] = ARMS, start=START,
                     as_of=AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return experiment_daily_df(t.leads, t.ad_spend, t.crm_deals, t.assignments, t.status_log, arms, start, as_of)


def experiment_daily_refresh(spark: SparkSession, base: str, target: str | None = None,
                             arms: dict[str, str] = ARMS, start=START, as_of=AS_OF) -> DataFrame:
    """Compute the daily experiment table and publish it when it has a row; returns the published copy."""
    from adfunnel.session import output_path
    from adfunnel.sources.sinks import publish_snapshot, read_published

    daily = experiment_daily(spark, base, arms, start, as_of)
    target = target or output_path(spark, base, "published", "experiment_daily")
    publish_snapshot(daily, target, 1)
    return read_published(spark, target, daily.schema)


def arm_totals(daily: DataFrame, readout_start=READOUT_START, learning_days: int = LEARNING_DAYS) -> DataFrame:
    """Sum every measure per arm from the end of the learning period on."""
    eff = to_day(readout_start) + _dt.timedelta(days=learning_days)
    measures = [c for c in daily.columns if c not in ("day", "arm", "campaign")]
    return daily.where(F.col("day") >= F.lit(eff)).groupBy("arm").agg(*[F.sum(c).alias(c) for c in measures])


# (metric, kind, lower_is_better): kind is 'volume', 'cost' or 'rate'.
READOUT_METRICS = [
    ("spend", "volume", False), ("clicks", "volume", False), ("leads", "volume", False),
    ("qualified", "volume", False), ("qualified_broad", "volume", False),
    ("qualified_broad_only", "volume", False), ("assigned", "volume", False),
    ("appointments", "volume", False), ("closes", "volume", False),
    ("cpl", "cost", True), ("cpql", "cost", True), ("cpql_broad", "cost", True),
    ("qualified_rate", "rate", False), ("price_rate", "rate", False),
    ("repeat_rate", "rate", True), ("out_of_zone_rate", "rate", True),
]


def _div(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def readout(totals: DataFrame, a: str = "A", b: str = "B") -> DataFrame:
    """Sixteen metrics side by side with relative difference and winner (no significance test)."""
    m = totals.select(
        "arm", F.col("spend").cast("double").alias("spend"),
        *[F.col(c).cast("double").alias(c) for c in ["clicks", "leads", "qualified", "qualified_broad",
                                                     "qualified_broad_only", "assigned", "appointments", "closes"]],
        _div("spend", "leads").alias("cpl"), _div("spend", "qualified").alias("cpql"),
        _div("spend", "qualified_broad").alias("cpql_broad"), _div("qualified", "leads").alias("qualified_rate"),
        _div("with_price", "leads").alias("price_rate"), _div("repeats", "leads").alias("repeat_rate"),
        _div("out_of_zone", "leads").alias("out_of_zone_rate"))
    long = m.select("arm", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.lit(i).alias("ord"), F.col(name).alias("value"))
        for i, (name, _, _) in enumerate(READOUT_METRICS)])))
    wide = long.groupBy("metric", "ord").agg(
        F.max(F.when(F.col("arm") == a, F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("arm") == b, F.col("value"))).alias("value_b"))
    no_diff = [n for n in ("spend", "clicks")]
    lower = [n for n, _, lo in READOUT_METRICS if lo]
    judged = [n for n, kind, _ in READOUT_METRICS if kind in ("cost", "rate")]
    diff = F.when(F.col("metric").isin(*no_diff) | (F.col("value_b") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("value_a") - F.col("value_b")) / F.abs(F.col("value_b")))
    wide = wide.withColumn("diff", diff)
    a_wins = F.when(F.col("metric").isin(*lower), F.col("diff") < 0).otherwise(F.col("diff") > 0)
    winner = F.when(F.col("metric").isin(*judged) & (F.abs("diff") >= 0.005),
                    F.when(a_wins, F.lit(a)).otherwise(F.lit(b)))
    return wide.select("metric", "value_a", "value_b", "diff", winner.alias("winner"), "ord") \
        .orderBy("ord").drop("ord")


def experiment_readout(spark: SparkSession, base: str, daily: DataFrame | None = None) -> DataFrame:
    """Readout of both arms after the learning period."""
    return readout(arm_totals(daily or experiment_daily(spark, base)))


def experiment_verdict(spark: SparkSession, base: str, good: float = 72, expected: float = 91,
                       min_qualified: int = 5, daily: DataFrame | None = None) -> DataFrame:
    """Band each arm's cost per qualified lead against the good and expected thresholds."""
    tot = arm_totals(daily or experiment_daily(spark, base))
    cpql = _div("spend", "qualified")
    return tot.select("arm", F.col("qualified").cast("long"), cpql.alias("cpql"),
                      cost_verdict(cpql, F.col("qualified"), good, expected, min_qualified).alias("verdict"))


def weekly_rollup(daily: DataFrame, start=READOUT_START, arms=("A", "B")) -> DataFrame:
    """Monday-start weeks per arm; an arm missing from a week shows zeros."""
    d = daily.where(F.col("day") >= as_date(start)).withColumn("week", F.date_trunc("week", "day").cast("date"))
    agg = d.groupBy("week", "arm").agg(F.sum("spend").alias("spend"), F.sum("leads").alias("leads"),
                                       F.sum("qualified").alias("qualified"))
    grid = d.select("week").distinct().select("week", F.explode(F.array(*[F.lit(a) for a in arms])).alias("arm"))
    j = grid.join(agg, ["week", "arm"], "left")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(38,4)")
    q = F.coalesce("qualified", F.lit(0)).cast("long")
    return j.select("week", "arm", spend.alias("spend"), F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
                    q.alias("qualified"), F.try_divide(spend.cast("double"), q.cast("double")).alias("cpql"))


def weekly_arm_rollup(spark: SparkSession, base: str, daily: DataFrame | None = None) -> DataFrame:
    return weekly_rollup(daily or experiment_daily(spark, base))


def running_cost(daily: DataFrame, start=READOUT_START) -> DataFrame:
    """Running spend over running qualified leads per arm; NULL until the first qualified lead.

    The window is per arm over days, a table bounded by the calendar.
    """
    w = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = daily.where(F.col("day") >= as_date(start))
    out = d.select("day", "arm", F.sum("spend").over(w).cast("decimal(38,4)").alias("cum_spend"),
                   F.sum("qualified").over(w).cast("long").alias("cum_qualified"))
    return out.withColumn("cum_cpql", F.try_divide(F.col("cum_spend").cast("double"),
                                                   F.col("cum_qualified").cast("double")))


def cumulative_cost(spark: SparkSession, base: str, daily: DataFrame | None = None) -> DataFrame:
    return running_cost(daily or experiment_daily(spark, base))
