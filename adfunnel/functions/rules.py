"""Classification cascades for campaigns, channels and segments.

Every cascade is first-match-wins and is built as one ``CASE WHEN`` chain, so
it runs inside generated code. Tokens and labels are configuration values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.functions.columns import col, first_match

# Legacy channel cascade: case-sensitive LIKE patterns on the raw campaign tag
# ('_' is a LIKE wildcard, so 'FBX...' matches 'FB_%').
LEGACY_CHANNEL_PATTERNS = [
    ("Meta", ["FB_%"]),
    ("Google Demand Gen", ["%gdg%"]),
    ("Google P Max", ["%performance_max%"]),
    ("Google Search", ["%sem%", "bing_%"]),
]
LEGACY_LEADFORM_PATTERN = "FB_%LeadAds%"

# Newer channel cascade on the lower-cased tag: (label, prefixes, substrings, LIKE patterns).
TOKEN_CHANNEL_RULES = [
    ("Meta", ["fb_"], ["-mta-"], []),
    ("TikTok", [], ["tiktok", "-tka-"], []),
    ("Demand Gen", [], ["gdg"], []),
    ("P Max", [], ["gpm"], ["%performance_max%"]),
    ("Search", ["bing_"], ["gsr", "sem", "-gga-"], []),
]

# Segment patterns on the lower-cased campaign name, tried after the dictionary
# and the acquisition channel.
NAME_SEGMENT_PATTERNS = [
    ("Valuation", r"hmt|(^|[_-])hm([_-]|$)"),
    ("Lead Forms", r"lead ?ads|lead ?form|lfr"),
    ("Web", r"_sem_|performance_max|conversion|youtube"),
]

# Dictionary channel -> native source id.
CHANNEL_SOURCE_IDS = {"WEB": 3, "VALUATION": 7, "LEAD FORMS": 47}
# Dictionary channels whose tagged leads lose their source id (set to 0).
ZEROED_CHANNELS = ("BRAND", "LISTINGS")
# Default sub-source of untagged leads by original source id.
UNTAGGED_SUB_SOURCES = {47: "Lead Forms Paid", 3: "Web Direct", 7: "Valuation Direct"}


def legacy_channel(tag: str | Column) -> Column:
    c = col(tag)
    rules = []
    for label, pats in LEGACY_CHANNEL_PATTERNS:
        pred = None
        for p in pats:
            pred = c.like(p) if pred is None else (pred | c.like(p))
        rules.append((pred, label))
    return first_match(rules, "Other")


def legacy_source(tag: str | Column) -> Column:
    return F.when(col(tag).like(LEGACY_LEADFORM_PATTERN), F.lit("LeadForm")).otherwise(F.lit("Web"))


def token_channel(tag: str | Column, brand_first: bool = False) -> Column:
    """Channel by tokens of the lower-cased tag; optionally 'Brand' first."""
    n = F.lower(col(tag))
    rules = []
    if brand_first:
        rules.append((n.contains("brand"), "Brand"))
    for label, prefixes, subs, likes in TOKEN_CHANNEL_RULES:
        preds = ([n.startswith(p) for p in prefixes] + [n.contains(s) for s in subs]
                 + [n.like(p) for p in likes])
        pred = preds[0]
        for p in preds[1:]:
            pred = pred | p
        rules.append((pred, label))
    return first_match(rules, "Other")


def contains_any(text: str | Column, tokens: list[str]) -> Column:
    """True when lower(text) contains any token; NULL text gives NULL."""
    n = F.lower(col(text))
    pred = F.lit(False)
    for t in tokens:
        pred = pred | n.contains(t)
    return pred


def channel_source_id(channel: str | Column, default: Column | int = 0) -> Column:
    c = col(channel)
    expr = None
    for ch, sid in CHANNEL_SOURCE_IDS.items():
        expr = F.when(c == ch, F.lit(sid)) if expr is None else expr.when(c == ch, F.lit(sid))
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default).cast("int")


def untagged_sub_source(source_id: str | Column, default: str | None = None) -> Column:
    s = col(source_id)
    expr = None
    for sid, label in UNTAGGED_SUB_SOURCES.items():
        expr = F.when(s == sid, F.lit(label)) if expr is None else expr.when(s == sid, F.lit(label))
    return expr.otherwise(F.lit(default))


def name_segment(name: str | Column) -> list[tuple[Column, str]]:
    n = F.lower(col(name))
    return [(n.rlike(rx), label) for label, rx in NAME_SEGMENT_PATTERNS]
