"""Spreadsheet extracts landed as long-form cells (sheet, row, col, value).

Each sheet is re-assembled into records with a header lookup: the header row
is joined to the cells by column number and the cells of a record are folded
back together with one grouped aggregate. All parsing is built-in expressions
(``try_to_date``, ``try_cast``, ``regexp_*``), never a per-row Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUALITY_SHEETS = ("quality_daily", "quality_ads")
QUALITY_FIELDS = ["day", "channel", "source", "leads", "with_price", "without_price", "pct_without_price",
                  "campaign", "ad"]
EXPERIMENT_CANDIDATES = ("experiment_html", "experiment_empty", "experiment_csv")
EXPERIMENT_COUNTS = ["impressions", "clicks", "leads", "out_of_zone", "repeats", "with_price", "qualified",
                     "qualified_broad", "qualified_broad_only", "assigned", "appointments", "closes"]
PLAN_SHEETS = {"plan_assigned": "assigned", "plan_spend": "spend"}
# Section names of the planning cross-tabs (column A) and the period type they start.
PLAN_SECTIONS = {"Annual": "year", "Quarterly": "quarter", "Monthly": "month", "Weekly": "week"}


class TooFewRows(RuntimeError):
    """A guarded extract produced fewer rows than required."""


def locale_number(text: Column) -> Column:
    """Number whose last '.' or ',' is the decimal mark; other separators are dropped.

    '1.293,71' and '1,293.71' are both 1293.71. Returns a double, NULL when
    the text is not a number.
    """
    s = F.trim(text)
    has_mark = s.rlike(r"[.,]")
    int_part = F.regexp_replace(F.regexp_extract(s, r"^(.*)[.,]([^.,]*)$", 1), r"[.,]", "")
    frac = F.regexp_extract(s, r"^(.*)[.,]([^.,]*)$", 2)
    joined = F.when(has_mark, F.concat(int_part, F.lit("."), frac)).otherwise(s)
    ok = joined.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, joined.cast("double"))


def _headers(cells: DataFrame) -> DataFrame:
    return (cells.where(F.col("row") == 1)
            .select("sheet", "col", F.lower(F.trim("value")).alias("field")))


def sheet_records(cells: DataFrame, fields: list[str]) -> DataFrame:
    """One row per (sheet, row > 1) with one string column per wanted header field."""
    h = _headers(cells).where(F.col("field").isin(*fields))
    body = cells.where(F.col("row") > 1).join(h, ["sheet", "col"])
    return body.groupBy("sheet", "row").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields])


def quality_day() -> Column:
    """The day of a missing-price record, written day first; NULL when it isn't valid."""
    return F.when(F.trim("day").rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.expr("try_to_date(trim(day), 'd/M/yyyy')"))


def ingest_quality_extract(cells: DataFrame, sheets=QUALITY_SHEETS) -> DataFrame:
    """Typed missing-price extract rows: day-first dates, locale decimals, bad counts as 0."""
    c = cells.where(F.col("sheet").isin(*sheets))
    r = sheet_records(c, QUALITY_FIELDS)

    def count(name: str) -> Column:
        return F.coalesce(locale_number(F.col(name)).cast("long"), F.lit(0)).cast("long")

    out = r.select("sheet", F.col("row").cast("int"), quality_day().alias("day"), "channel", "source", "campaign", "ad",
                   count("leads").alias("leads"), count("with_price").alias("with_price"),
                   count("without_price").alias("without_price"),
                   F.coalesce(locale_number(F.col("pct_without_price")), F.lit(0.0)).alias("pct_without_price"))
    return out.where(F.col("day").isNotNull())


def plain_number(text: Column) -> Column:
    """Number whose decimal mark is a point; NULL when the text is not one."""
    v = F.trim(text)
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), v.cast("double"))


def experiment_day() -> Column:
    """The day of an experiment record, written as an ISO date; NULL when it isn't valid."""
    return F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.expr("try_to_date(day, 'yyyy-MM-dd')"))


def _integral(text: Column) -> Column:
    """bigint of numeric text when it has no fractional part ('1234.0' -> 1234); otherwise 0."""
    num = plain_number(text)
    return F.when(num.isNotNull() & (num == F.floor(num)), num.cast("long")).otherwise(F.lit(0)).cast("long")


def ingest_experiment_extract(cells: DataFrame, candidates=EXPERIMENT_CANDIDATES) -> DataFrame:
    """Rows of the first candidate extract that is not an HTML page and has ISO-dated rows."""
    fields = ["day", "arm", "campaign", "spend"] + EXPERIMENT_COUNTS
    c = cells.where(F.col("sheet").isin(*candidates))
    rank = F.array_position(F.array(*[F.lit(x) for x in candidates]), F.col("sheet"))
    low = F.lower(F.trim("value"))
    html = (c.groupBy("sheet").agg(F.max(low.startswith("<!doctype") | low.startswith("<html")).alias("html")))
    recs = sheet_records(c, fields).where(experiment_day().isNotNull())
    usable = (recs.select("sheet").distinct().join(html, "sheet").where(~F.col("html"))
              .select("sheet", rank.alias("_rank")))
    chosen = usable.agg(F.min_by("sheet", "_rank").alias("sheet"))
    out = recs.join(chosen, "sheet")
    return out.select(F.col("sheet").alias("candidate"), F.to_date("day").alias("day"), "arm", "campaign",
                      F.coalesce(plain_number(F.col("spend")), F.lit(0.0)).alias("spend"),
                      *[_integral(F.col(n)).alias(n) for n in EXPERIMENT_COUNTS])


def unpivot_targets(cells: DataFrame, min_rows: int = 20, sheets: dict[str, str] | None = None,
                    sections: dict[str, str] | None = None) -> DataFrame:
    """Flatten the planning cross-tabs into (period_type, period_from, period_to, segment) targets.

    Target columns have a segment in row 1 and exactly 'Target' in row 2.
    Column A text that is not a number opens a section; an unknown section
    clears it until the next known one (forward fill with a sentinel).
    Assigned targets round to integers, spend targets are thousands and are
    multiplied by 1000 before rounding; zero or non-numeric cells are
    skipped; for a repeated period the later row wins.
    """
    sheets = sheets or PLAN_SHEETS
    sections = sections or PLAN_SECTIONS
    c = cells.where(F.col("sheet").isin(*sheets.keys()))
    v = F.trim("value")
    r1 = c.where((F.col("row") == 1) & (v != "")).select("sheet", "col", v.alias("segment"))
    r2 = c.where((F.col("row") == 2) & (v == "Target")).select("sheet", "col")
    target_cols = r1.join(r2, ["sheet", "col"])

    # Section per row: known name, sentinel for unknown text, NULL for numbers or blanks.
    a = c.where((F.col("row") >= 3) & (F.col("col") == 1))
    is_num = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    sec = None
    for name, ptype in sections.items():
        sec = F.when(v == name, F.lit(ptype)) if sec is None else sec.when(v == name, F.lit(ptype))
    sec = sec.when(is_num | (v == ""), F.lit(None)).otherwise(F.lit("-"))
    marks = a.select("sheet", "row", sec.alias("mark"))
    rows = c.where(F.col("row") >= 3).select("sheet", "row").distinct()
    w = Window.partitionBy("sheet").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.join(marks, ["sheet", "row"], "left")
            .withColumn("period_type", F.last("mark", ignorenulls=True).over(w))
            .where(F.col("period_type").isNotNull() & (F.col("period_type") != "-")))

    def date_at(col_no: int, name: str) -> DataFrame:
        d = c.where(F.col("col") == col_no).select(
            "sheet", "row", F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                   F.expr("try_to_date(trim(value), 'yyyy-MM-dd')")).alias(name))
        return d.where(F.col(name).isNotNull())

    periods = rows.join(date_at(3, "period_from"), ["sheet", "row"]).join(date_at(5, "period_to"), ["sheet", "row"])
    num = F.when(is_num, v.cast("decimal(38,9)"))
    vals = (c.join(target_cols, ["sheet", "col"])
            .select("sheet", "row", "segment", num.alias("v"))
            .where(F.col("v").isNotNull() & (F.col("v") != 0)))
    measure = F.create_map(*[x for k, m in sheets.items() for x in (F.lit(k), F.lit(m))])[F.col("sheet")]
    scaled = F.when(measure == "spend", F.col("v") * 1000).otherwise(F.col("v"))
    j = (vals.join(periods, ["sheet", "row"])
         .select("period_type", "period_from", "period_to", "segment", "row", measure.alias("measure"),
                 F.round(scaled, 0).cast("long").alias("value")))
    out = j.groupBy("period_type", "period_from", "period_to", "segment").agg(
        F.max_by(F.when(F.col("measure") == "assigned", F.col("value")),
                 F.when(F.col("measure") == "assigned", F.col("row"))).alias("assigned_target"),
        F.max_by(F.when(F.col("measure") == "spend", F.col("value")),
                 F.when(F.col("measure") == "spend", F.col("row"))).alias("spend_target"))
    n = out.count()
    if n < min_rows:
        raise TooFewRows(f"planning targets produced {n} rows, fewer than {min_rows}")
    return out
