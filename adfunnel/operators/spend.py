"""Spend attribution, segmentation and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.columns import blank_to_null, col, first_match, sum_zero
from adfunnel.functions.rules import channel_source_id, name_segment
from adfunnel.operators.dictionary import collapse_dictionary
from adfunnel.operators.joins import broadcast_if_small

NO_CAMPAIGN = "(no campaign)"
NO_SUB_SOURCE = "(no sub-source)"

# Dictionary channel -> spend segment, and acquisition channel -> segment.
DICT_CHANNEL_SEGMENTS = {"WEB": "Web", "BRAND": "Brand", "VALUATION": "Valuation",
                         "LEAD FORMS": "Lead Forms", "LISTINGS": "Listings"}
ACQUISITION_SEGMENTS = {"Valuation": "Valuation", "Lead Form": "Lead Forms", "Web": "Web"}
REACTIVATION_TOKEN = "reactivate"


def spend_campaign(campaign: str | Column = "campaign", norm: str | Column = "campaign_norm") -> Column:
    """Campaign name, else the normalized name, else a placeholder; '' counts as missing."""
    return F.coalesce(blank_to_null(col(campaign)), blank_to_null(col(norm)), F.lit(NO_CAMPAIGN))


def lookup_dictionary(df: DataFrame, dictionary: DataFrame, on: str, key: str,
                      prefix: str = "d_") -> DataFrame:
    """Left-join the collapsed dictionary (one row per ``key``) on ``df[on]``; dictionary columns get ``prefix``.

    The collapsed dictionary is broadcast after a size check.
    """
    d = collapse_dictionary(dictionary, key)
    d = d.select(F.col("key").alias("_dkey"),
                 *[F.col(c).alias(prefix + c) for c in ("campaign_tag", "campaign", "channel", "medium",
                                                        "platform", "media")])
    d = broadcast_if_small(d, bounded_by=dictionary)
    return df.join(d, df[on] == d["_dkey"], "left").drop("_dkey")


def cohort_spend_rows(spend: DataFrame, dictionary: DataFrame, start, as_of,
                      platforms=("Google", "Facebook", "Bing")) -> DataFrame:
    """Spend half of the cohort report, attributed through the dictionary by campaign name."""
    from adfunnel.functions.columns import as_date

    s = spend.where((F.col("day") >= as_date(start)) & (F.col("day") < as_date(as_of))
                    & F.col("platform").isin(*platforms))
    s = s.select("day", "platform", "campaign", "campaign_norm", "spend", "clicks", "impressions")
    j = lookup_dictionary(s, dictionary, "campaign", "campaign")
    j = j.select("day", channel_source_id("d_channel").alias("source_id"), "platform",
                 spend_campaign().alias("campaign"),
                 F.coalesce(blank_to_null("d_medium"), F.lit(NO_SUB_SOURCE)).alias("sub_source"),
                 "impressions", "clicks", "spend")
    return j.groupBy("day", "source_id", "platform", "campaign", "sub_source").agg(
        sum_zero("impressions").cast("long").alias("impressions"),
        sum_zero("clicks").cast("long").alias("clicks"),
        F.round(sum_zero("spend"), 2).cast("decimal(38,2)").alias("spend"))


def spend_segment(name: Column, channel: Column, acquisition: Column,
                  labels: dict[str, str] | None = None) -> Column:
    """Business segment of a spend row: reactivation, dictionary channel, acquisition channel, name patterns."""
    labels = labels or {}

    def lab(x: str) -> str:
        return labels.get(x, x)

    n = F.lower(name)
    rules = [(n.contains(REACTIVATION_TOKEN), lab("Loop"))]
    rules += [(channel == k, lab(v)) for k, v in DICT_CHANNEL_SEGMENTS.items()]
    rules += [(acquisition == k, lab(v)) for k, v in ACQUISITION_SEGMENTS.items()]
    rules += [(pred, lab(label)) for pred, label in name_segment(name)]
    return first_match(rules, lab("Other"))


def spend_segments(spend: DataFrame, dictionary: DataFrame, start, as_of) -> DataFrame:
    """Daily trusted spend per business segment."""
    from adfunnel.functions.columns import as_date

    s = spend.where((F.col("day") >= as_date(start)) & (F.col("day") < as_date(as_of))).select(
        "day", "campaign", "acquisition_channel", "spend", "clicks", "impressions")
    j = lookup_dictionary(s, dictionary, "campaign", "campaign")
    seg = spend_segment(F.col("campaign"), F.col("d_channel"), F.col("acquisition_channel"))
    return j.groupBy("day", seg.alias("segment")).agg(
        F.sum("spend").cast("decimal(38,4)").alias("spend"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"))


def convert_local_spend(manual: DataFrame) -> DataFrame:
    """Local-currency spend to USD rows; rows without a day, amount or positive rate are dropped."""
    ok = manual.where(F.col("day").isNotNull() & F.col("spend_local").isNotNull() & (F.col("fx_rate") > 0))
    usd = F.round(F.col("spend_local").cast("decimal(24,9)") / F.col("fx_rate").cast("decimal(24,9)"), 2).cast("decimal(18,2)")
    return ok.select("day", "platform", "campaign", "loaded_at", usd.alias("spend"),
                     F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
                     F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"))
