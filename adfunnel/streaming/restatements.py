"""Apply insight readings as they land; the newest reading of a campaign-day wins.

Each micro-batch is parsed with the batch parser, reduced to its newest
reading per (campaign_id, day), and merged into a day-partitioned table with
"greatest read_at wins". The merge is idempotent and order-free, so a
replayed batch changes nothing and an older reading arriving late never
overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import materialize
from adfunnel.sources.json_feeds import latest_readings, parse_insights
from adfunnel.sources.sinks import read_published, upsert_by_key
from adfunnel.sources.tables import SCHEMAS, stream_path
from adfunnel.streaming.batches import BATCH_BYTES, limited

KEY = ["campaign_id", "day"]
READING_SCHEMA = ("campaign_id string, day date, campaign_name string, spend_local decimal(18,4), "
                  "clicks bigint, impressions bigint, read_at timestamp")


def apply_readings(raw: DataFrame, target: str) -> None:
    """Merge one batch of raw insight rows into ``target``."""
    # Written once: the merge reads it several times, and would parse the payloads each time.
    upsert_by_key(materialize(latest_readings(parse_insights(raw)), "readings"), target, KEY, "read_at")


def start_restatements(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       file_glob: str = "*.parquet", max_bytes_per_trigger: int | None = None):
    reader = limited(spark.readStream.schema(SCHEMAS["ad_insights"]).option("pathGlobFilter", file_glob), max_files_per_trigger, max_bytes_per_trigger)
    w = (reader.parquet(source_dir).writeStream
         .foreachBatch(lambda batch, _id: apply_readings(batch, target))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def read_daily_spend(spark: SparkSession, target: str) -> DataFrame:
    """The current version of the daily spend table (empty before the first batch)."""
    schema = spark.createDataFrame([], READING_SCHEMA).schema
    return read_published(spark, target, schema).select(*schema.names)


def stream_spend_restatements(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Run the restatement stream over the insight files of ``base``; return the daily spend table."""
    from adfunnel.session import work_path
    work = work or work_path(spark, "streams", "restatements", fresh=True)
    q = start_restatements(spark, stream_path(base, "ad_insights"), work + "/daily", work + "/checkpoint",
                           max_bytes_per_trigger=BATCH_BYTES)
    q.awaitTermination()
    return read_daily_spend(spark, work + "/daily")
