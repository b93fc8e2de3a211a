"""Credit for closes among all campaigns that brought a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import is_untagged, local_day

UNTAGGED = "(untagged)"


def campaign_credit(leads: DataFrame, persons: DataFrame, closed: DataFrame, lookback_days: int = 180, max_leads: int = 20) -> DataFrame:
    """Per campaign: closes whose own lead it brought, closes whose first touch it was, and its share in all closes.

    ``leads`` are deduplicated, ``persons`` groups them (``identity_components``), and ``closed`` has the ids of closed leads. A close's
    touches are its lead and the person's earlier leads of the last ``lookback_days`` days. Groups of more than
    ``max_leads`` leads come from placeholder contacts, so each of their leads is a person of its own; that also
    bounds the touches looked at per close.
    """
    tag = F.when(is_untagged("campaign_tag"), UNTAGGED).otherwise(F.col("campaign_tag"))
    alone = F.when(F.col("component_size") > max_leads, F.col("lead_id"))
    rows = (leads.join(persons, "lead_id").join(closed.select("lead_id", F.lit(True).alias("closed")), "lead_id", "left")
            .select("lead_id", "created_at", "closed", "component_id", alone.alias("alone"),
                    F.struct(local_day("created_at").alias("day"), tag.alias("campaign")).alias("touch")))
    earlier = Window.partitionBy("component_id", "alone").orderBy("created_at", "lead_id").rowsBetween(1 - max_leads, 0)
    closes = rows.withColumn("touches", F.collect_list("touch").over(earlier)).where("closed").select(
        "touch", F.filter("touches", lambda t: F.datediff(F.col("touch.day"), t["day"]) <= lookback_days).alias("touches"))
    credit = closes.select(F.posexplode("touches").alias("place", "t"), F.size("touches").alias("n"))
    return credit.groupBy(F.col("t.campaign").alias("campaign")).agg(
        F.count_if(F.col("place") == F.col("n") - 1).alias("last_touch"), F.count_if(F.col("place") == 0).alias("first_touch"),
        F.sum(1 / F.col("n")).alias("shared"))
