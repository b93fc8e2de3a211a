"""Streams must equal the batch result, across micro-batches, replays and restarts."""

import os

from pyspark.sql import functions as F

from adfunnel.sources.json_feeds import latest_readings, parse_insights
from adfunnel.sources.tables import Tables
from adfunnel.streaming import restatements, stage_counts


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one after another, to act as arriving data."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("append").parquet(folder)


def test_stage_counts_stream_equals_batch_after_restart(spark, root, scratch):
    leads = Tables(spark, os.path.join(root, "odd")).leads
    src = scratch + "/src"
    _split(leads.union(leads.limit(50)), src, 4)
    work = scratch + "/w"
    q = stage_counts.start_stage_counts(spark, src, work + "/counts", work + "/ck", max_files_per_trigger=1)
    q.awaitTermination()
    _split(leads.limit(30), src, 2)  # repeated rows arriving late
    q = stage_counts.start_stage_counts(spark, src, work + "/counts", work + "/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = stage_counts.read_stage_counts(spark, work + "/counts")
    want = stage_counts.batch_stage_counts(leads)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _batches(spark, root, scratch, job, name):
    """In how many batches ``job`` read a table of three small files."""
    _split(getattr(Tables(spark, os.path.join(root, "sf0.001")), name), f"{scratch}/{name}.parquet", 3)
    assert job(spark, scratch, scratch + "/w").count() > 0
    return len([f for f in os.listdir(scratch + "/w/checkpoint/commits") if f.isdigit()])


def test_small_lead_files_are_counted_in_one_batch(spark, root, scratch):
    assert _batches(spark, root, scratch, stage_counts.stream_stage_counts, "leads") == 1


def test_small_insight_files_are_merged_in_one_batch(spark, root, scratch):
    assert _batches(spark, root, scratch, restatements.stream_spend_restatements, "ad_insights") == 1


def test_restatements_keep_newest_reading(spark, root, scratch):
    raw = Tables(spark, os.path.join(root, "sf0.01")).ad_insights
    src = scratch + "/src"
    # The newest third of the readings lands first and the oldest last: older readings must not win.
    lo, hi = _cuts(raw)
    for part in (raw.where(F.col("read_at") >= hi), raw.where((F.col("read_at") >= lo) & (F.col("read_at") < hi)),
                 raw.where(F.col("read_at") < lo)):
        part.coalesce(1).write.mode("append").parquet(src)
    work = scratch + "/w"
    q = restatements.start_restatements(spark, src, work + "/daily", work + "/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = restatements.read_daily_spend(spark, work + "/daily")
    want = latest_readings(parse_insights(raw))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _cuts(raw):
    secs = raw.select(F.unix_micros("read_at").alias("u"))
    a, b = secs.approxQuantile("u", [1 / 3, 2 / 3], 0.0)
    return (F.timestamp_micros(F.lit(int(a))), F.timestamp_micros(F.lit(int(b))))
