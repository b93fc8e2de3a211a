"""Completeness of spend: gaps filled by hand, restated readings, local totals and unmapped campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import UNTAGGED_VALUES, local_day, month_key, platform_key, ratio
from adfunnel.operators.dictionary import clean_dictionary
from adfunnel.operators.leads import dedupe_leads
from adfunnel.operators.spend import convert_local_spend
from adfunnel.sources.json_feeds import LOCAL_OFFSET_SECONDS

MONEY = "decimal(38,4)"


def newest_loads(manual: DataFrame) -> DataFrame:
    """The newest hand-loaded row of each day and campaign."""
    newest = Window.partitionBy("day", "campaign").orderBy(F.desc("loaded_at"))
    return manual.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def unconvertible(manual: DataFrame) -> DataFrame:
    """Hand-loaded rows without an amount or a positive rate, which have no value in USD."""
    return manual.where(F.col("spend_local").isNull() | ~F.coalesce(F.col("fx_rate") > 0, F.lit(False)))


def complete_daily_spend(spend: DataFrame, newest: DataFrame) -> DataFrame:
    """Connector spend, and ``newest`` hand-loaded spend on the days that a platform's connector lacks.

    Both feeds are summed by campaign before a window looks for connector rows of
    the same day and platform, so only aggregated rows are sorted.
    """
    columns = ["day", platform_key("platform").alias("platform"), "campaign", "spend", "clicks", "impressions"]
    feeds = spend.select(*columns, F.lit("connector").alias("origin")).unionByName(
        convert_local_spend(newest).select(*columns, F.lit("manual").alias("origin")))
    summed = feeds.groupBy("day", "platform", "campaign", "origin").agg(
        F.sum("spend").cast(MONEY).alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    first = F.min("origin").over(Window.partitionBy("day", "platform"))  # 'connector' sorts before 'manual'
    return summed.withColumn("_first", first).where(F.col("origin") == F.col("_first")).select(
        "day", "platform", "campaign", "spend", "clicks", "impressions", "origin")


def insight_restatements(readings: DataFrame) -> DataFrame:
    """First and last spend of each campaign-day, how often it was corrected and after how many days it settled."""
    key = ["campaign_id", "day"]
    once = readings.where(F.col("spend_local").isNotNull()).select(*key, "read_at", F.col("spend_local").alias("spend")).distinct()
    order = Window.partitionBy(*key).orderBy("read_at", "spend")
    steps = once.withColumn("restates", F.coalesce(F.col("spend") != F.lag("spend").over(order), F.lit(False)))
    at = F.struct("read_at", "spend")
    settled = F.coalesce(F.max(F.when(F.col("restates"), F.col("read_at"))), F.min("read_at"))
    local = F.date_add(F.lit("1970-01-01").cast("date"),
                       F.floor((F.unix_seconds(settled) + LOCAL_OFFSET_SECONDS) / 86400).cast("int"))
    return steps.groupBy(*key).agg(
        F.count("*").alias("readings"), F.min_by("spend", at).alias("first_spend"), F.max_by("spend", at).alias("last_spend"),
        F.count_if("restates").alias("restatements"), local.alias("_settled"),
    ).select(*key, "readings", "first_spend", "last_spend", "restatements", ratio("last_spend", "first_spend").alias("factor"),
             F.datediff("_settled", "day").alias("settled_after"))


def local_total_acceptance(regional: DataFrame, rates: DataFrame, tolerance: float) -> DataFrame:
    """Monthly local-currency totals against USD spend at the month's mean rate."""
    totals = regional.groupBy("country", month_key("day").alias("month"), F.lower(F.trim("platform")).alias("platform")).agg(
        F.sum("spend").cast(MONEY).alias("spend"), F.sum("amount_mxn").cast(MONEY).alias("local_total"))
    gap = ratio("local_total", "expected") - 1
    return totals.join(rates.select("month", "rate"), "month", "left") \
        .withColumn("expected", F.col("spend").cast("double") * F.col("rate")).select(
            "country", "month", "platform", "rate", "spend", "local_total", "expected", gap.alias("rel_gap"),
            F.coalesce(F.abs(gap) <= tolerance, F.lit(False)).alias("pass"))


def _one_shorter(text: Column) -> Column:
    """A text and all texts that lack one of its characters: texts one edit apart share one of these."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    shorter = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), cut))
    return F.array_distinct(F.concat(F.array(text), F.coalesce(shorter, F.array().cast("array<string>"))))


def unmapped_campaigns(spend: DataFrame, leads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Campaign names and lead tags without a dictionary key, with the nearest key at most one edit away.

    Candidates come from an equality join on shortened spellings, so names are
    never compared with the whole dictionary.
    """
    usable = F.col("name").isNotNull() & ~F.col("name").isin(*UNTAGGED_VALUES)
    paid = spend.groupBy(F.col("campaign").alias("name")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("spend").cast(MONEY).alias("spend"),
        F.lit(None).cast("long").alias("leads")).select(F.lit("spend").alias("side"), "*")
    created = local_day("created_at")
    tagged = dedupe_leads(leads).groupBy(F.col("campaign_tag").alias("name")).agg(
        F.min(created).alias("first_day"), F.max(created).alias("last_day"), F.lit(None).cast(MONEY).alias("spend"),
        F.count("*").alias("leads")).select(F.lit("leads").alias("side"), "*")
    words = clean_dictionary(dictionary)
    keys = words.select(F.lit("spend").alias("side"), F.col("campaign").alias("name")).union(
        words.select(F.lit("leads"), "campaign_tag")).where("name is not null").distinct()
    unmapped = paid.unionByName(tagged).where(usable).join(keys, ["side", "name"], "left_anti")
    plain = F.lower(F.trim("name"))
    near = unmapped.select("*", plain.alias("_plain"), F.explode(_one_shorter(plain)).alias("_part")).join(
        keys.select("side", F.col("name").alias("_key"), plain.alias("_key_plain"), F.explode(_one_shorter(plain)).alias("_part")),
        ["side", "_part"], "left")
    edits = F.levenshtein("_plain", "_key_plain")
    best = F.min(F.when(edits <= 1, F.struct(edits.alias("edits"), F.col("_key").alias("key"))))
    return near.groupBy("side", "name", "first_day", "last_day", "spend", "leads").agg(best.alias("_best")).select(
        "side", "name", "first_day", "last_day", "spend", "leads", F.col("_best.key").alias("near_key"))
