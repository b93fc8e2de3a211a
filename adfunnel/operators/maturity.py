"""How lead cohorts ripen, and where the lead table and the official logs disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import count_when, local_day, month_key, ratio
from adfunnel.operators.leads import close_times, dedupe_leads


def _with_log_days(leads: DataFrame, assignments: DataFrame, status_log: DataFrame) -> DataFrame:
    """Deduplicated leads with ``log_assigned`` and ``log_closed``, the first days of both stages in the logs."""
    assigned = assignments.groupBy("lead_id").agg(F.min("day").alias("log_assigned"))
    closed = close_times(status_log).select("lead_id", local_day("first_close_at").alias("log_closed"))
    return dedupe_leads(leads).join(assigned, "lead_id", "left").join(closed, "lead_id", "left")


def _months(day: Column) -> Column:
    """Calendar months since year 0, so that ages are differences."""
    return F.year(day) * 12 + F.month(day)


def cohort_maturity(leads: DataFrame, assignments: DataFrame, status_log: DataFrame, as_of: Column) -> DataFrame:
    """Leads of each month and source that reached a stage by each age in complete months.

    A lead counts once, at the age at which it reached a stage; running sums over
    the few ages of a cohort do the rest. So the logs and leads are read once, and
    what is summed up is bounded by the calendar.
    """
    created = local_day("created_at")
    stages = {"qualified": local_day("priced_at"), "assigned": F.col("log_assigned"), "closes": F.col("log_closed")}
    rows = _with_log_days(leads, assignments, status_log).select(
        F.trunc(created, "month").alias("cohort_month"), "source_id",
        F.explode(F.array(
            F.struct(F.lit("leads").alias("stage"), F.lit(0).alias("age")),
            *[F.struct(F.lit(s).alias("stage"), F.when(d.isNotNull(), F.greatest(_months(d) - _months(created), F.lit(0))).alias("age"))
              for s, d in stages.items()])).alias("s"))
    names = ["leads", *stages]
    last_age = _months(as_of) - 1 - _months(F.col("cohort_month"))
    reached = rows.where(F.col("s.age") <= last_age).groupBy("cohort_month", "source_id", "s.age").agg(
        *[count_when(F.col("s.stage") == n).alias(n) for n in names])
    ages = F.when(F.col("age") == 0, F.sequence(F.lit(0), last_age)).otherwise(F.array("age"))
    spread = reached.select("cohort_month", "source_id", F.col("age").alias("own"), *names, F.explode(ages).alias("age"))
    dense = spread.groupBy("cohort_month", "source_id", "age").agg(
        *[F.sum(F.when(F.col("own") == F.col("age"), F.col(n)).otherwise(0)).alias(n) for n in names])
    so_far = Window.partitionBy("cohort_month", "source_id").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("cohort_month", "source_id", "age", *[F.sum(n).over(so_far).alias(n) for n in names]).withColumn(
        "close_rate", ratio("closes", "leads"))


def close_forecast(maturity: DataFrame, last_age: int = 12) -> DataFrame:
    """Closes that each cohort of ``cohort_maturity`` has now, and those expected by ``last_age``.

    A source's closes per lead at an age are those of all its cohorts that have come that far. What is still ahead of a
    cohort is added up from them, so one without any close yet still gets what is usual for its source.
    """
    cohort = ["cohort_month", "source_id"]
    gained = F.col("closes") - F.lag("closes").over(Window.partitionBy(*cohort).orderBy("age"))
    gains = maturity.withColumn("gained", gained).where(F.col("age").between(1, last_age)).groupBy("source_id", "age").agg(
        ratio(F.sum("gained"), F.sum("leads")).alias("gain"))
    gains = gains.groupBy(F.col("source_id").alias("of")).agg(F.collect_list(F.struct("age", "gain")).alias("gains"))
    now = maturity.groupBy(*cohort).agg(F.max("age").alias("age"), F.max_by("leads", "age").alias("leads"), F.max_by("closes", "age").alias("closes"))
    ahead = F.aggregate(F.filter("gains", lambda g: g["age"] > F.col("age")), F.lit(0.0), lambda total, g: total + g["gain"])
    return now.join(gains, F.col("source_id").eqNullSafe(F.col("of")), "left").select(
        *cohort, "age", "leads", "closes", (F.col("closes") + F.col("leads") * F.coalesce(ahead, F.lit(0.0))).alias("expected_closes")
    ).withColumn("expected_rate", ratio("expected_closes", "leads"))


def milestone_source_audit(leads: DataFrame, assignments: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per stage, month and source: leads dated on the lead row, in the log, on both and on one side only."""
    stage = lambda name, row, log: F.struct(F.lit(name).alias("stage"), local_day(row).alias("row_day"), F.col(log).alias("log_day"))
    rows = _with_log_days(leads, assignments, status_log).select("source_id", F.explode(F.array(
        stage("assigned", "first_assigned_at", "log_assigned"), stage("closed", "closed_at", "log_closed"))).alias("s"))
    row_month, log_month = month_key("row_day"), month_key("log_day")
    rows = rows.select("source_id", "s.*").select(
        "*", F.explode(F.array_distinct(F.array_compact(F.array(row_month, log_month)))).alias("month"))
    on_row, in_log = row_month == F.col("month"), log_month == F.col("month")
    return rows.groupBy("stage", "month", "source_id").agg(
        count_when(on_row).alias("on_lead_row"), count_when(in_log).alias("in_log"),
        count_when(F.col("row_day") == F.col("log_day")).alias("same_day"),
        count_when(on_row & F.col("log_day").isNull()).alias("lead_row_only"),
        count_when(in_log & F.col("row_day").isNull()).alias("log_only"),
    ).withColumn("excess", ratio("on_lead_row", "in_log") - 1)
