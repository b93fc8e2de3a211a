"""Declared schemas of the input tables and typed scans.

Schemas are declared, never inferred, so that a drifting file fails loudly
instead of silently changing a type. Column pruning and filter pushdown reach
the Parquet scan because every report selects and filters lazily on top of
these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
D, TS, NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "leads": _schema(
        ("lead_id", L), ("created_at", NTZ), ("source_id", I), ("campaign_tag", S),
        ("first_qualified_at", NTZ), ("priced_at", NTZ), ("first_assigned_at", NTZ),
        ("appointment_at", NTZ), ("closed_at", NTZ), ("in_zone", I), ("phone", S),
        ("email", S), ("utm_source", S)),
    "crm_deals": _schema(
        ("deal_id", L), ("lead_id", S), ("ask_price", MONEY), ("ad", S),
        ("utm_campaign", S), ("country", S)),
    "assignments": _schema(("lead_id", L), ("day", D), ("country", S)),
    "status_log": _schema(("lead_id", L), ("changed_at", NTZ), ("status", S)),
    "campaign_dict": _schema(
        ("campaign_tag", S), ("campaign", S), ("channel", S), ("medium", S),
        ("platform", S), ("media", S)),
    "ad_spend": _schema(
        ("day", D), ("platform", S), ("campaign", S), ("campaign_norm", S), ("spend", MONEY),
        ("clicks", L), ("impressions", L), ("acquisition_channel", S), ("product", S),
        ("category", S), ("format", S), ("format_v2", S), ("objective", S), ("medium", S)),
    "regional_spend": _schema(
        ("country", S), ("day", D), ("campaign_norm", S), ("spend", MONEY), ("clicks", L),
        ("impressions", L), ("platform", S), ("category", S), ("product", S), ("medium", S),
        ("campaign", S), ("format", S), ("format_v2", S), ("acquisition_channel", S),
        ("objective", S), ("region_code", S), ("region", S), ("campaign_region", S),
        ("allocation_source", S), ("area_id", L), ("area", S), ("original_amount", MONEY),
        ("currency", S), ("amount_usd", MONEY), ("amount_cop", MONEY), ("amount_mxn", MONEY)),
    "platform_totals": _schema(
        ("platform", S), ("account_id", S), ("month", S), ("spend", MONEY),
        ("impressions", L), ("clicks", L), ("origin", S)),
    "fx_daily": _schema(("day", D), ("rate", T.DecimalType(18, 6))),
    "manual_spend": _schema(
        ("day", D), ("platform", S), ("campaign", S), ("campaign_norm", S),
        ("spend_local", T.DecimalType(38, 9)), ("fx_rate", T.DecimalType(38, 9)),
        ("clicks", L), ("impressions", L), ("loaded_at", TS), ("loaded_by", S),
        ("product", S), ("medium", S), ("acquisition_channel", S)),
    "ad_insights": _schema(("read_at", TS), ("payload", S)),
    "sheet_cells": _schema(("sheet", S), ("row", I), ("col", I), ("value", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Pattern for a stream over one table, be it a single file or a folder of part files."""
    return table_path(base, name) + "*"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, base).leads``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
