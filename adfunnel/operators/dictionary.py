"""Campaign dictionary: cleaning, size guard and one row per key.

The dictionary is hand-kept, so tags can be listed twice with conflicting
labels. Collapsing picks one whole row per key by a total order, which makes
every report deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.columns import blank_to_null

DICT_COLUMNS = ["campaign_tag", "campaign", "channel", "medium", "platform", "media"]


class DictionaryTooShort(RuntimeError):
    """The cleaned dictionary has fewer rows than the guard allows."""


def clean_dictionary(raw: DataFrame) -> DataFrame:
    """'' becomes NULL in every column; rows lacking both keys are dropped."""
    cleaned = raw.select([blank_to_null(F.col(c)).alias(c) for c in DICT_COLUMNS])
    return cleaned.where(F.col("campaign_tag").isNotNull() | F.col("campaign").isNotNull())


def load_dictionary(raw: DataFrame, min_rows: int = 50) -> DataFrame:
    """Clean the dictionary and refuse it when fewer than ``min_rows`` rows remain.

    Repeated rows are kept. The guard counts the cleaned rows (a small,
    fixed-size table) before anything downstream reads it.
    """
    cleaned = clean_dictionary(raw)
    n = cleaned.count()
    if n < min_rows:
        raise DictionaryTooShort(f"dictionary has {n} usable rows, fewer than {min_rows}")
    return cleaned


def collapse_dictionary(raw: DataFrame, key: str = "campaign_tag") -> DataFrame:
    """One row per non-NULL ``key``: the least row by (channel, medium, platform, media, other key).

    Strings compare by code point with NULL lowest. Returns ``key`` plus the
    six cleaned columns.
    """
    other = "campaign" if key == "campaign_tag" else "campaign_tag"
    cleaned = clean_dictionary(raw).where(F.col(key).isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ("channel", "medium", "platform", "media", other)]
    w = Window.partitionBy(key).orderBy(*order)
    return (cleaned.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(F.col(key).alias("key"), *DICT_COLUMNS))
