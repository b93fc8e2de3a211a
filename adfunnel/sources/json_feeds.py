"""JSON inputs: dictionary documents, landed query-result pages and ad-platform insight readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.operators.dictionary import DICT_COLUMNS

# Offset of the reporting zone (UTC-6) used to turn an epoch into a local day.
LOCAL_OFFSET_SECONDS = -6 * 3600

_DICT_ARRAY = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in DICT_COLUMNS]))


def dictionary_from_json(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Expand JSON arrays of dictionary entries into one row per entry; a missing key gives NULL."""
    return docs.select(F.inline(F.from_json(F.col(doc_col), _DICT_ARRAY))).select(*DICT_COLUMNS)


_PAGE = T.StructType([
    T.StructField("schema", T.StructType([T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])))])),
    T.StructField("rows", T.ArrayType(T.StructType([T.StructField("f", T.ArrayType(T.StructType([
        T.StructField("v", T.StringType())])))]))),
])


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def decode_result_pages(pages: DataFrame, schema: T.StructType, page_col: str = "page") -> DataFrame:
    """Positional string cells of result pages -> typed rows with the columns of ``schema``.

    Each cell is found by its column's position in the page's own field list,
    so pages may order fields differently; text that does not convert gives NULL.
    """
    p = pages.select(F.from_json(F.col(page_col), _PAGE).alias("p"))
    p = p.select(F.transform("p.schema.fields", lambda f: f["name"]).alias("_names"),
                 F.explode("p.rows").alias("_r"))
    cols = []
    for field in schema.fields:
        pos = F.array_position("_names", F.lit(field.name)).cast("int")
        cell = F.when(pos > 0, F.element_at(F.col("_r.f"), pos)["v"])
        cols.append(_typed(cell, field.dataType).alias(field.name))
    return p.select(*cols)


def _field(value: Column, dotted: str) -> Column:
    """Text of field ``a.b``: dotted key 'a.b', nested a -> b, last segment 'b', then underscore key 'a_b'."""
    last = dotted.rsplit(".", 1)[1]
    return F.coalesce(*[_text_at(value, p) for p in (f"$['{dotted}']", "$." + dotted, "$." + last, "$." + dotted.replace(".", "_"))])


def _text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def _insight_day(text: Column) -> Column:
    """ISO date prefix; 10- or 13-digit epoch as a local date; else an English date like 'Apr 3, 2026'."""
    t = F.trim(text)
    iso = F.regexp_extract(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    secs = (F.when(t.rlike(r"^[0-9]{10}$"), t.cast("long"))
            .when(t.rlike(r"^[0-9]{13}$"), F.floor(t.cast("long") / 1000)))
    epoch_day = F.date_add(F.lit("1970-01-01").cast("date"),
                           F.floor((secs + LOCAL_OFFSET_SECONDS) / 86400).cast("int"))
    english = F.try_to_date(t, "MMM d, yyyy")
    return (F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
            .when(secs.isNotNull(), epoch_day)
            .otherwise(english))


def read_payloads(raw: DataFrame) -> DataFrame:
    """``raw`` with what its payloads say: ``is_object``, ``day``, and the texts ``campaign_id``, ``campaign_name``,
    ``spend``, ``clicks`` and ``impressions``, all NULL where nothing was found.

    A payload is parsed once, into a variant. It comes out of a generator, so that no
    filter or column above it makes Spark parse it again.
    """
    parsed = raw.select("*", F.explode(F.array(F.try_parse_json("payload"))).alias("_v"))
    v = F.col("_v")
    found = F.when(v.isNotNull() & F.ltrim("payload").startswith("{"), v)
    day = F.coalesce(_insight_day(_field(v, "metadata.readable_time")),
                     *[_insight_day(_text_at(v, "$." + key)) for key in ("readable_time", "date", "day")])
    return parsed.select(*raw.columns, found.isNotNull().alias("is_object"), F.when(found.isNotNull(), day).alias("day"),
                         *[_field(v, "campaign." + key).alias(name) for key, name in (
                             ("id", "campaign_id"), ("name", "campaign_name"), ("spend", "spend"), ("clicks", "clicks"),
                             ("impressions", "impressions"))])


def parse_insights(raw: DataFrame) -> DataFrame:
    """Typed insight readings (campaign_id, campaign_name, day, spend_local, clicks, impressions, read_at).

    Payloads that are not JSON objects are dropped, as are readings without
    a day; readings without a campaign name are kept.
    """
    return read_payloads(raw).where(F.col("day").isNotNull()).select(
        "campaign_id", "day", "campaign_name", insight_amount("spend").alias("spend_local"),
        *[F.trim(c).try_cast("decimal(38,4)").cast("long").alias(c) for c in ("clicks", "impressions")], "read_at")


def insight_amount(text: str) -> Column:
    return F.trim(text).try_cast("decimal(18,4)")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per (campaign_id, day) the reading with the greatest read_at (whole row)."""
    cols = [c for c in readings.columns if c not in ("campaign_id", "day")]
    order = F.struct("read_at", *[c for c in cols if c != "read_at"])
    agg = readings.groupBy("campaign_id", "day").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return agg.select("campaign_id", "day", *[F.col("_r." + c).alias(c) for c in cols]).select(
        "campaign_id", "day", "campaign_name", "spend_local", "clicks", "impressions", "read_at")
