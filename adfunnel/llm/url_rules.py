"""Allow and block rules for URLs, applied by a sort-merge range join.

A host's labels in reverse order turn "this host and all its subdomains" into a
range of sorted keys. URLs and rules are dealt to ranges of keys and sorted
together; one sweep over a range keeps the rules whose hosts enclose the present key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.stages import table

_LAST = "\U0010ffff"
_SWEEP = "bucket int, key string, url int, id long, host string, path string, verdict string"


def host_key(host: str) -> str:
    """Sort key of a host: ``a.example.org`` becomes ``org.example.a.``, a prefix of its subdomains' keys."""
    return ".".join(reversed(host.split("."))) + "." if host else ""


def _deal(bounds: list[str]):
    """Assign URLs to a range of keys, and rules to every range they reach into."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for url, ident, salt, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = host_key(host)
                low, high = bisect_left(bounds, key), bisect_right(bounds, key if url else key + _LAST)
                # A host that fills several ranges is spread over them.
                for bucket in [low + salt % (high - low + 1)] if url else range(low, high + 1):
                    out.append((bucket, key, url, ident, host, path, verdict))
            columns = list(zip(*out, strict=True)) or [()] * 7
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  names=["bucket", "key", "url", "id", "host", "path", "verdict"])

    return run


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by bucket, key and kind (rules first), find each URL's longest rule."""
    stack: list[tuple[str, str, dict[str, str]]] = []  # key, host, and verdicts by path
    current = None
    for batch in batches:
        out = []
        for bucket, key, url, ident, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != current:
                stack, current = [], bucket
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                stack[-1][2].setdefault(path, verdict)
                continue
            rule = None
            for _, owner, paths in reversed(stack):
                lengths = sorted({len(p) for p in paths}, reverse=True)
                fit = next((path[:n] for n in lengths if n <= len(path) and path[:n] in paths), None)
                if fit is not None:
                    rule = (owner + fit, paths[fit])
                    break
            out.append((ident, host, path, *(rule or (None, None))))
        columns = list(zip(*out, strict=True)) or [()] * 5
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.string()] * 4, strict=True)],
                              names=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` has (host, path, verdict). A rule fits its host and all subdomains
    where the URL's path starts with the rule's; the longest host wins, then the
    longest path, and of two equal rules the smaller verdict (``allow``). Without
    a fitting rule, ``rule`` is null and the verdict ``default``. A null URL, or one without ``://``,
    has an empty host and path.
    """
    spark = pages.sparkSession
    part = lambda k: F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select(F.lit(1).alias("url"), F.col(id_col).cast("long").alias("id"),
                        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).cast("int").alias("salt"),
                        F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"),
                        F.lit(None).cast("string").alias("verdict"))
    wanted = rules.select(F.lit(0).alias("url"), F.lit(0).cast("long").alias("id"), F.lit(0).alias("salt"),
                          F.translate("host", upper, lower).alias("host"), "path", "verdict").dropna()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bounds of the ranges come from a fixed number of hosts per range, drawn by hash.
    drawn = sorted(host_key(r.host) for r in urls.select("host", F.xxhash64("id", "salt").alias("h"))
                   .orderBy("h").limit(20 * ranges).collect())
    bounds = [drawn[len(drawn) * k // ranges] for k in range(1, ranges)] if drawn else []
    return urls.union(wanted).mapInArrow(_deal(bounds), _SWEEP).repartition(ranges, "bucket") \
        .sortWithinPartitions("bucket", "key", "url", "path", "verdict") \
        .mapInArrow(_sweep, "id long, host string, path string, rule string, verdict string") \
        .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


#: Host, path and verdict of the site's standing rules.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page under the standing rules."""
    return judge_urls(table(spark, base, "pages"), spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"))
