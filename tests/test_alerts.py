"""Alert thresholds on hand-built quality rows."""

import datetime as dt
from adfunnel.operators.quality import best_worst_channel, channel_health

AS_OF = dt.date(2026, 5, 1)
SCHEMA = ("day date, channel string, source string, campaign string, ad string, leads bigint, "
          "with_price bigint, without_price bigint, pct_without_price double")


def q(days_before, channel, leads, without, ad="ad_1", campaign="c1", source="Web"):
    return (AS_OF - dt.timedelta(days=days_before), channel, source, campaign, ad, leads, leads - without, without,
            None)


def test_health_bands_and_best_worst(spark):
    rows = [q(1, "A", 100, 15), q(1, "B", 100, 30), q(1, "C", 1000, 301)]
    df = spark.createDataFrame(rows, SCHEMA)
    h = {r.channel: r.band for r in channel_health(df).collect()}
    assert h == {"A": "good", "B": "warning", "C": "critical"}
    bw = best_worst_channel(channel_health(df), 30).first()
    assert (bw.best_channel, bw.worst_channel, bw.worst_pct) == ("A", "C", 30.1)
