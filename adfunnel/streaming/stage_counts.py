"""Daily funnel stage counts kept current as lead rows arrive on a stream.

Each lead row becomes (lead_id, stage, local day) events for its non-NULL
stage times, and a lead counts on the earliest day of a stage. The stream's state
knows, per lead, the stage days of every batch that had it, without a
watermark, so late rows are never dropped. When a batch moves the earliest day, it takes
the lead from the old day's count and adds it to the new one's. These corrections are merged
into a small table of counts, in one commit with the batch's number, so that a replayed batch
changes nothing and reading the counts scans no events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.columns import local_day, month_key
from adfunnel.operators.funnel import stage_events
from adfunnel.session import materialize
from adfunnel.sources.store import Store
from adfunnel.sources.tables import SCHEMAS, stream_path
from adfunnel.streaming.batches import BATCH_BYTES, limited, settings

STAGE_TIMES = {"created": "created_at", "qualified": "priced_at", "assigned": "first_assigned_at",
               "appointment": "appointment_at", "closed": "closed_at"}


def lead_events(leads: DataFrame) -> DataFrame:
    """(lead_id, stage, day) for every non-NULL stage time of each row."""
    return stage_events(leads, {s: local_day(c) for s, c in STAGE_TIMES.items()}, keep=["lead_id"])


def counts_from_first_days(first_days: DataFrame) -> DataFrame:
    """(day, stage, leads) from (lead_id, stage, day) rows, taking the earliest day per key."""
    first = first_days.groupBy("lead_id", "stage").agg(F.min("day").alias("day"))
    return first.groupBy("day", "stage").agg(F.count("*").alias("leads"))


def batch_stage_counts(leads: DataFrame) -> DataFrame:
    """The same counts over a table read at once."""
    return counts_from_first_days(lead_events(leads))


# State per lead outgrows memory, so it is kept in RocksDB, on disk, with one bound for all of an executor's stores.
STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def start_stage_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       file_glob: str = "*.parquet", max_bytes_per_trigger: int | None = None):
    """Start the stream over the Parquet lead files in ``source_dir``; returns the StreamingQuery."""
    reader = limited(spark.readStream.schema(SCHEMAS["leads"]).option("pathGlobFilter", file_glob), max_files_per_trigger, max_bytes_per_trigger)
    # The time of a batch is the same in all its rows, and again when it is replayed.
    rows = reader.parquet(source_dir).withColumn("arrived", F.current_timestamp())
    stages = [local_day(c).alias(s) for s, c in STAGE_TIMES.items()]
    seen = rows.groupBy("lead_id").agg(F.collect_set(F.struct("arrived", *stages)).alias("seen"))
    w = (seen.writeStream.outputMode("update").foreachBatch(lambda batch, number: apply_corrections(batch, number, target))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with settings(spark, STATE_CONF):  # the stream keeps the settings that it was started with
        return w.start()


def corrections(updated: DataFrame) -> DataFrame:
    """(day, stage, leads): what the newest batch adds to the counts, and takes from them.

    ``updated`` has the leads that the batch had rows of, with the stage days of all their rows ``seen`` (arrived, created, ...).
    """
    newest = updated.select("seen", F.array_max("seen.arrived").alias("newest"))
    both = newest.select("seen", F.filter("seen", lambda row: row["arrived"] < F.col("newest")).alias("before"))
    firsts = both.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.array_min(f"seen.{s}").alias("now"), F.array_min(f"before.{s}").alias("old")) for s in STAGE_TIMES])))
    moved = firsts.where("now is not null and (old is null or now < old)")
    changes = F.array(F.struct(F.col("now").alias("day"), F.lit(1).alias("by")), F.struct(F.col("old").alias("day"), F.lit(-1).alias("by")))
    return moved.select("stage", F.inline(changes)).where("day is not null").groupBy("day", "stage").agg(F.sum("by").alias("leads")).where("leads <> 0")


def apply_corrections(updated: DataFrame, batch: int, target: str) -> None:
    """Merge a batch's corrections into the counts in ``target``, rewriting the months that they touch."""
    store = Store(updated.sparkSession, target)
    with store.change() as change:
        if change.notes.get("batch", -1) >= batch:
            return
        change.notes["batch"] = batch
        month = month_key("day").alias("month")
        found = materialize(corrections(updated).select(month, "day", "stage", "leads"), "corrections")
        months = [row.month for row in found.select("month").distinct().collect()]  # bounded by the calendar
        counts = store.read("counts", found.schema, months, version=change.base).unionByName(found)
        counts = counts.groupBy("month", "day", "stage").agg(F.sum("leads").alias("leads")).where("leads > 0")
        change.write("counts", counts, "month", months)


def read_stage_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current counts."""
    return Store(spark, target).read("counts", "day date, stage string, leads bigint")


def stream_stage_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Run the stream over the lead files of ``base`` to completion and return the daily stage counts."""
    from adfunnel.session import work_path
    work = work or work_path(spark, "streams", "stage_counts", fresh=True)
    q = start_stage_counts(spark, stream_path(base, "leads"), work + "/counts", work + "/checkpoint",
                           max_bytes_per_trigger=BATCH_BYTES)
    q.awaitTermination()
    return read_stage_counts(spark, work + "/counts")
