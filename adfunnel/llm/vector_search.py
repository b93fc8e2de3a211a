"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors lie in ranges of ids, cut into blocks. A block knows the largest and
smallest value of every component (term), which bounds the score of any vector in
it. A query visits blocks from the highest bound down and stops when a bound falls
below its k-th best score, so blocks that can't matter are never scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage, table

BLOCK = 128


def _pack(rows: int):
    """Gather vectors, in the order they come, into rows of up to ``rows`` ids and a matrix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                lists = piece.column(1)
                lists = lists.cast(pa.large_list(pa.float64()))
                size = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(size), max(size.max(initial=0), 1)), dtype=np.float64)
                matrix[np.arange(matrix.shape[1]) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                yield pa.record_batch([pa.array([piece.column(0).to_numpy().tobytes()], pa.binary()),
                                       pa.array([matrix.tobytes()], pa.binary())], names=["ids", "matrix"])

    return run


def _unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype=np.int64)
    return ids, np.frombuffer(matrix, dtype=np.float64).reshape(len(ids), -1)


def best_in_blocks(ids: np.ndarray, matrix: np.ndarray, query: int, vector: np.ndarray, bounds: np.ndarray,
                   k: int) -> list[tuple[int, int]]:
    """The k best (score, id) for one query, scoring blocks in order of their bounds while they can still matter."""
    best: list[tuple[int, int]] = []
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < -best[-1][0]:
            break
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        scores, own = matrix[part] @ vector, ids[part]
        keep = own != query
        if len(best) == k:
            keep &= scores >= -best[-1][0]
        best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores[keep], own[keep], strict=True)])[:k]
    return [(-s, i) for s, i in best]


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                   vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id_col, score): for every row of ``queries``, the k rows of ``vectors`` with the largest score.

    Vectors hold whole numbers whose inner products stay below 2^53; a shorter
    vector counts as filled up with zeros. Ties go to the smaller id, a row never
    finds its own id, and rows with a null id or vector take no part. A repeated
    row of ``queries`` counts once; rows with one id and different vectors are
    ranked each for itself. The queries meet the vectors in packs of rows, so no
    row is copied per query.
    """
    rows = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) \
        .dropna()
    packs = Stage(rows(vectors).repartitionByRange(F.col("id")).sortWithinPartitions("id")
                  .mapInArrow(_pack(64 * BLOCK), "ids binary, matrix binary")
                  .withColumn("pack", F.monotonically_increasing_id()), "vectors")
    asked = rows(queries).repartition(F.col("id")).dropDuplicates(["id", "v"]).mapInArrow(_pack(1024), "ids binary, matrix binary") \
        .select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    # A query pack goes to each pack of vectors, by number.
    numbers = packs.df.agg(F.collect_list("pack").alias("packs"))
    met = asked.join(F.broadcast(numbers)).withColumn("pack", F.explode("packs")).drop("packs").join(packs.df, "pack")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, matrix = _unpack(row["ids"], row["matrix"])
                query_ids, wanted = _unpack(row["query_ids"], row["query_matrix"])
                width = max(matrix.shape[1], wanted.shape[1])
                matrix = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
                wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
                edges = np.arange(0, len(ids), BLOCK)
                most, least = np.maximum.reduceat(matrix, edges), np.minimum.reduceat(matrix, edges)
                bounds = np.maximum(wanted, 0) @ most.T + np.minimum(wanted, 0) @ least.T
                out = [(int(q), crc32(np.trim_zeros(vector, "b").tobytes()), i, s)
                       for q, vector, bound in zip(query_ids, wanted, bounds, strict=True)
                       for s, i in best_in_blocks(ids, matrix, int(q), vector, bound, k)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*out, strict=True)) or [()] * 4],
                                      names=["query_id", "query_crc32", "id", "score"])

    found = met.select("ids", "matrix", "query_ids", "query_matrix") \
        .mapInArrow(score, "query_id long, query_crc32 long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id", "query_crc32").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by inner products of components in steps of 1/256.

    Vectors that are null, or hold a null or a component that isn't finite, take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table(spark, base, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e")) \
        .where(F.col("e").isNotNull() & F.forall("e", finite)) \
        .select("vec_id", F.transform("e", lambda x: F.floor(x * 256)).alias("vector"))
    return top_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0))
