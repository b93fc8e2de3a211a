"""Lead-level operators: dedupe, milestones, repeat flags and identity groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import local_day
from adfunnel.operators.joins import broadcast_if_small

STAGE_COLUMNS = ["first_qualified_at", "priced_at", "first_assigned_at", "appointment_at", "closed_at"]
LEAD_COLUMNS = ["lead_id", "created_at", "source_id", "campaign_tag", "first_qualified_at", "priced_at",
                "first_assigned_at", "appointment_at", "closed_at", "in_zone", "phone", "email", "utm_source"]

# Tie-break order among snapshots of one lead, after "most stages filled".
_SNAPSHOT_ORDER = ["closed_at", "appointment_at", "first_assigned_at", "priced_at", "first_qualified_at",
                   "created_at", "campaign_tag", "phone", "email", "utm_source", "source_id", "in_zone"]


def dedupe_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id: the most complete snapshot by a total order.

    Most non-NULL stage times first, then the greatest of each column in
    ``_SNAPSHOT_ORDER`` with NULL lowest. Rows still tied are identical, so
    the choice cannot change the result. ``row_number() = 1`` lets Spark apply
    its window group limit before the shuffle on ``lead_id``.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in STAGE_COLUMNS)
    order = [F.col("_filled").desc()] + [F.col(c).desc_nulls_last() for c in _SNAPSHOT_ORDER]
    w = Window.partitionBy("lead_id").orderBy(*order)
    return (leads.withColumn("_filled", filled)
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .select(*LEAD_COLUMNS))


def restrict_to(rows: DataFrame, ids: DataFrame, key: str = "lead_id") -> DataFrame:
    """The ``rows`` whose ``key`` is among ``ids``; they are picked before any shuffle if the ids are few."""
    return rows.join(broadcast_if_small(ids.select(key).distinct()), key, "left_semi")


def leads_where(leads: DataFrame, condition: Column) -> DataFrame:
    """Like ``dedupe_leads(leads).where(condition)``, but only leads that may meet the condition are deduplicated.

    A lead may meet it in an outdated copy alone, so all copies of a lead with any such copy
    are compared, and the one that counts is asked again.
    """
    return dedupe_leads(restrict_to(leads, leads.where(condition))).where(condition)


def first_assignment(assignments: DataFrame, country: str | None = None,
                     country_ci: bool = False) -> DataFrame:
    """(lead_id, assigned_day, assignment_days): earliest and number of distinct assignment days.

    ``country`` keeps only rows of that country (exact, or case- and
    space-insensitive with ``country_ci``); NULL keeps every row.
    """
    a = assignments
    if country is not None:
        c = F.lower(F.trim(F.col("country"))) if country_ci else F.col("country")
        a = a.where(c == (country.strip().lower() if country_ci else country))
    days = a.select("lead_id", "day").distinct()
    return days.groupBy("lead_id").agg(F.min("day").alias("assigned_day"),
                                       F.count("*").alias("assignment_days"))


def close_times(status_log: DataFrame, closed_value: str = "closed") -> DataFrame:
    """(lead_id, first_close_at, last_close_at) over rows whose status is exactly ``closed_value``."""
    return (status_log.where(F.col("status") == closed_value)
            .groupBy("lead_id")
            .agg(F.min("changed_at").alias("first_close_at"), F.max("changed_at").alias("last_close_at")))


def lead_milestones(leads: DataFrame, assignments: DataFrame, status_log: DataFrame,
                    country: str | None = None) -> DataFrame:
    """Official milestones per distinct lead id; log rows of unknown ids are ignored.

    Both logs are reduced to one row per lead before joining, so the joins
    never fan out.
    """
    ids = leads.select("lead_id").distinct()
    asg = first_assignment(assignments, country)
    cls = close_times(status_log)
    out = ids.join(asg, "lead_id", "left").join(cls, "lead_id", "left")
    return out.select(
        "lead_id",
        F.col("assigned_day").alias("first_assigned_day"),
        F.coalesce(F.col("assignment_days"), F.lit(0)).cast("long").alias("assignment_days"),
        "first_close_at", "last_close_at")


def repeat_flags(leads: DataFrame, lookback_days: int = 180, targets: DataFrame | None = None) -> DataFrame:
    """(lead_id, created_day, is_repeat) for deduplicated ``leads``.

    A lead repeats when another lead with the same phone (exact, not NULL or
    '') was created 1 to ``lookback_days`` days earlier. Since a lead has one
    creation day, "another lead on an earlier day" is the same as "the
    phone's previous distinct creation day is within the lookback", so the
    range self-join becomes a ``lag`` over distinct (phone, day) pairs. That
    pair table is at most one row per phone and day, so even a placeholder
    phone shared by a third of all leads stays small in its window.

    ``leads`` is the history the phones are looked up in; ``targets``
    (deduplicated leads, default ``leads``) are the leads that get a flag.
    """
    base = leads.select("lead_id", "phone", local_day("created_at").alias("created_day"))
    flag_rows = base if targets is None else targets.select(
        "lead_id", "phone", local_day("created_at").alias("created_day"))
    has_phone = F.col("phone").isNotNull() & (F.col("phone") != "")
    pairs = base.where(has_phone).select("phone", "created_day").distinct()
    w = Window.partitionBy("phone").orderBy("created_day")
    flagged = (pairs.withColumn("_prev", F.lag("created_day").over(w))
               .select("phone", "created_day",
                       (F.col("_prev").isNotNull()
                        & (F.datediff("created_day", "_prev") <= lookback_days)).alias("is_repeat")))
    return (flag_rows.join(flagged, ["phone", "created_day"], "left")
            .select("lead_id", "created_day", F.coalesce("is_repeat", F.lit(False)).alias("is_repeat")))


def identity_components(leads: DataFrame) -> DataFrame:
    """(lead_id, component_id, component_size) over phone and e-mail links.

    Leads sharing a trimmed non-empty phone, or a trimmed lower-cased
    non-empty e-mail, are linked; components are closed transitively. The
    smallest lead id of a component labels it. Most phones and e-mails belong to
    one lead and link nothing, so only those of several leads go on, each as the
    smallest lead id that has it. (Two of them with the same smallest lead are in one component anyway.)
    Labels propagate as a distributed min-label fixpoint over these (lead, key) edges: each round is one
    aggregate per key and one per lead, both with map-side partial
    aggregation, so a key shared by many leads never lands whole in one task.
    Each round also lets a lead take the label of its label (pointer
    jumping), which is always a lead of the same component, so long chains
    collapse in logarithmically many rounds. The nodes, the edges and every
    round's labels are written as Parquet under the shared checkpoint folder,
    which cuts the lineage and computes each of them once. So are the minima per
    key and the group sizes: a join between written tables shuffles both sides
    for itself, so adaptive execution can split a key with very many leads.
    """
    from adfunnel.session import materialize

    phone = F.trim(F.col("phone"))
    email = F.lower(F.trim(F.col("email")))
    nodes = materialize(leads.select("lead_id", phone.alias("p"), email.alias("e")), "identity-nodes")
    named = (nodes.where(F.col("p") != "").select("lead_id", F.concat(F.lit("p:"), "p").alias("k"))
             .unionByName(nodes.where(F.col("e") != "").select("lead_id", F.concat(F.lit("e:"), "e").alias("k"))))
    shared = materialize(named.groupBy("k").agg(F.min("lead_id").alias("key"), F.max("lead_id").alias("last"))
                         .where("key < last").select("k", "key"), "identity-shared")
    edges = materialize(named.join(shared, "k").select("lead_id", "key").distinct(), "identity-edges")
    # Start from the smallest lead of each key, which is the first propagation round done once.
    labels = materialize(edges.groupBy("lead_id").agg(F.min("key").alias("label")), "identity-labels")
    while True:
        key_min = materialize(edges.join(labels, "lead_id").groupBy("key").agg(F.min("label").alias("kl")), "identity-keys")
        lead_min = edges.join(key_min, "key").groupBy("lead_id").agg(F.min("kl").alias("nl"))
        jump = labels.select(F.col("lead_id").alias("label"), F.col("label").alias("jl"))
        step = (labels.join(lead_min, "lead_id").join(jump, "label")
                .select("lead_id", "label", F.least("label", "nl", "jl").alias("nlab")))
        new = materialize(step.select("lead_id", F.col("nlab").alias("label"),
                                      (F.col("nlab") < F.col("label")).alias("_changed")), "identity-labels")
        labels = new.select("lead_id", "label")
        if new.where("_changed").limit(1).count() == 0:
            break
    sizes = materialize(labels.groupBy("label").agg(F.count("*").alias("component_size")), "identity-sizes")
    groups = labels.join(sizes, "label")
    return (nodes.select("lead_id").join(groups, "lead_id", "left")
            .select("lead_id", F.coalesce("label", "lead_id").alias("component_id"),
                    F.coalesce("component_size", F.lit(1)).cast("long").alias("component_size")))
