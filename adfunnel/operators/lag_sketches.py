"""Days between two stages as mergeable sketches, one per day and source.

A quantile sketch holds a bounded sample of the values it saw and merges with others, so
any period's median comes from the stored sketches of its days, without reading a lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.columns import as_date, local_day

# Values that a sketch keeps per level: ranks are within 0.4% of the number of values.
ACCURACY = 1000


def lag_sketches(leads: DataFrame, from_col: str, to_col: str, keys: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """(day, keys, n, sketch) over deduplicated ``leads``: days from one stage to the other, by the day of the latter."""
    day = local_day(to_col)
    lags = leads.select(day.alias("day"), *keys, F.datediff(day, local_day(from_col)).cast("long").alias("lag")).where("lag is not null")
    return lags.groupBy("day", *keys).agg(F.count("lag").alias("n"), F.kll_sketch_agg_bigint("lag", ACCURACY).alias("sketch"))


def trailing_lags(sketches: DataFrame, first, last, days: int, quantiles: dict[str, float], keys: tuple[str, ...] = ("source_id",)) -> DataFrame:
    """(day, keys, n, and each of ``quantiles``) over the ``days`` days up to every day from ``first`` to ``last``.

    A sketch is copied to the days that it counts for and merged again before the shuffle; there are as
    many as days and keys, whatever the number of leads.
    """
    since, until = F.greatest("day", as_date(first)), F.least(F.date_add("day", days - 1), as_date(last))
    copies = sketches.where(since <= until).withColumn("day", F.explode(F.sequence(since, until)))
    merged = copies.groupBy("day", *keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", ACCURACY).alias("sketch"))
    return merged.select("day", *keys, "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()])
