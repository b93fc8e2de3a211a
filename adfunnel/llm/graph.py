"""Connected components of large graphs as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Each round first ties every node's larger neighbours to the smallest node
    around it, then does the same with its smaller ones, until the links form
    stars around each component's smallest node. The number of links never
    grows, and links are kept as a table between rounds, so no group of nodes
    meets in one task: the minimum of a node is an aggregate with partial sums,
    and the join back has a plain shuffle on both sides, which adaptive
    execution can split. It is asked for, since the size of a compressed table
    tells little about the memory that its broadcast would take. Links of a node with itself, nulls and repeats are ignored.
    """
    edges = Stage(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(),
                  "links")
    before = None
    while True:
        both = edges.df.select(F.col("v").alias("x"), F.col("u").alias("y")).union(edges.df.select("u", "v"))
        least = Stage(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")), "least")
        # Each larger neighbour y of x is tied to the smallest node around x.
        large = Stage(both.where("y > x").join(least.df.hint("merge"), "x").select(F.col("y").alias("v"), F.col("m").alias("u"))
                      .distinct(), "large")
        least.discard()
        # Each node v and its smaller neighbours are tied to the smallest of these.
        least = Stage(large.df.groupBy("v").agg(F.min("u").alias("m"), F.count(F.lit(1)).alias("n")), "least")
        small = Stage(large.df.join(least.df.where("n > 1").hint("merge"), "v").where("u <> m").select(F.col("u").alias("v"),
                                                                                      F.col("m").alias("u"))
                      .union(least.df.select("v", F.col("m").alias("u"))).distinct(), "small")
        large.discard()
        least.discard()
        edges.discard()
        edges = small
        state = edges.df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.df.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.union(edges.df.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
