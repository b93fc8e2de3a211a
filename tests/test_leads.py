"""Lead dedupe, repeat detection and identity groups against brute-force versions."""

import datetime as dt
import os
import random

from adfunnel.operators.leads import dedupe_leads, identity_components, repeat_flags
from adfunnel.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 1, 1, 9, 0)


def lead(lead_id, day_offset, phone=None, email=None, source=3, tag="t", priced=None, closed=None):
    return (lead_id, T0 + dt.timedelta(days=day_offset), source, tag, None, priced, None, None, closed, 1,
            phone, email, None)


def leads_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["leads"])


def test_dedupe_keeps_most_complete_snapshot(spark):
    rows = [lead(1, 0, phone="a"), lead(1, 0, phone="a", priced=T0), lead(1, 0, phone="a", priced=T0),
            lead(2, 1), lead(2, 1)]
    out = {r.lead_id: r for r in dedupe_leads(leads_df(spark, rows)).collect()}
    assert len(out) == 2
    assert out[1].priced_at == T0


def test_repeat_boundaries(spark):
    rows = [lead(1, 0, phone="p"), lead(2, 0, phone="p"), lead(3, 1, phone="p"), lead(4, 182, phone="p"),
            lead(10, 0, phone="q"), lead(11, 180, phone="q", source=7), lead(12, 361, phone="q"),
            lead(20, 0, phone=""), lead(21, 5, phone=""), lead(30, 0), lead(31, 2)]
    got = {r.lead_id: r.is_repeat for r in repeat_flags(leads_df(spark, rows)).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 10: False, 11: True, 12: False,
                   20: False, 21: False, 30: False, 31: False}


def test_repeat_flags_equal_range_join(spark):
    rnd = random.Random(5)
    rows = [lead(i, rnd.randrange(0, 400), phone=rnd.choice(["a", "b", "c", "", None, "d"])) for i in range(400)]
    df = leads_df(spark, rows)
    got = {r.lead_id: r.is_repeat for r in repeat_flags(df, 30).collect()}
    want = {}
    for i, a in enumerate(rows):
        want[a[0]] = bool(a[10]) and any(
            b[0] != a[0] and b[10] == a[10] and 1 <= (a[1].date() - b[1].date()).days <= 30 for b in rows)
    assert got == want


def test_identity_components_equal_union_find(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        phone = rnd.choice([None, "", f" {rnd.randrange(60)}", str(rnd.randrange(60))])
        email = rnd.choice([None, "", f"U{rnd.randrange(80)}@x.test ", f"u{rnd.randrange(80)}@x.test"])
        rows.append(lead(1000 + i, i % 20, phone=phone, email=email))
    got = {r.lead_id: (r.component_id, r.component_size) for r in identity_components(leads_df(spark, rows)).collect()}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for r in rows:
        keys = []
        if r[10] is not None and r[10].strip():
            keys.append("p" + r[10].strip())
        if r[11] is not None and r[11].strip():
            keys.append("e" + r[11].strip().lower())
        for k in keys:
            if k in seen:
                a, b = find(seen[k]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == want


def test_contacts_of_a_single_lead_take_no_part_in_the_search(spark, monkeypatch):
    from adfunnel import session

    write, rows = session.materialize, {}

    def counted(df, label):
        out = write(df, label)
        rows.setdefault(label, out.count())
        return out

    monkeypatch.setattr(session, "materialize", counted)
    # Made-up contacts: only the first two leads share one.
    found = identity_components(leads_df(spark, [lead(i, 0, phone=str(max(i, 2)), email=f"{i}@x.test") for i in range(1, 41)]))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 2), (2, 1, 2), *((i, i, 1) for i in range(3, 41))}
    assert rows["identity-nodes"] == 40 and rows["identity-edges"] == rows["identity-labels"] == 2


def test_credit_deduplicates_the_leads_once(spark, root):
    from adfunnel.plans.leads import campaign_credit

    plan = campaign_credit(spark, os.path.join(root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "status_log.parquet" in plan and "leads.parquet" not in plan


def test_leads_picked_before_they_are_deduplicated(spark, root):
    from pyspark.sql import functions as F

    from adfunnel.operators.leads import leads_where
    from adfunnel.plans.experiment import _history

    leads = Tables(spark, os.path.join(root, "sf0.01")).leads
    whole = dedupe_leads(leads)
    for condition in (F.col("closed_at").isNull(), F.col("campaign_tag").like("FB%"), F.col("phone") == "x"):
        got, want = leads_where(leads, condition), whole.where(condition)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    targets = whole.where("campaign_tag like 'FB%' and day(created_at) = 3")
    want = whole.join(targets.where("phone <> ''").select("phone").distinct(), "phone", "left_semi").select(*whole.columns)
    got = _history(leads, targets).select(*whole.columns)
    assert got.count() < whole.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
