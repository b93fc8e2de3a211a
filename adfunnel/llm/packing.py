"""Packing documents into training sequences of a fixed number of tokens.

A grouping genetic algorithm works on whole sequences: a crossover puts another
solution's best-filled sequences into this one, drops the sequences that would hold
a document twice, and best-fits the documents displaced. Documents are dealt to
shards; several islands evolve their own solutions of a shard and pass the best
one on to the next island between rounds.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage, table
from adfunnel.llm.words import text_slices

_PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The token sequence of every row, cut where it is longer than ``capacity``.

    Returns (id, piece, start, length, ids_crc32). A sequence ends with
    ``end_id``, which is all that a null or empty text has. Cut sequences have
    pieces of ``capacity`` tokens; only the first may be shorter. ``tokenizer``
    is a file of BPE ranks that every executor can read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from adfunnel.llm.tokens import Tokenizer

        encoder = Tokenizer(tokenizer)
        for batch in text_slices(batches):
            ids, first = encoder.encode(batch.column("text"))
            ends = first[1:] + np.arange(1, len(first))
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            size = np.diff(ends, prepend=0)
            count = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            stop = size[doc] - (count[doc] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            raw, base = ids.tobytes(), (ends - size)[doc]
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((base + start).tolist(), (base + stop).tolist(), strict=True)]
            yield pa.record_batch([batch.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                                   pa.array(stop - start), pa.array(crc, pa.int64())],
                                  names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, _PIECES)


Bins = list[list[int]]


def best_fit(sizes: list[int], items: list[int], bins: Bins, capacity: int) -> Bins:
    """Put ``items``, in their order, each into the fullest of ``bins`` that has room, or into a new one."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free = 0  # bit s is set if a bin has s free tokens
    for b, members in enumerate(bins):
        left = capacity - sum([sizes[i] for i in members])
        room[left].append(b)
        free |= 1 << left
    for item in items:
        size = sizes[item]
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        room[left - size].append(b)
        free |= 1 << (left - size)
    return bins


def quality(sizes: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Smaller is better: the number of bins, then how unevenly they are filled."""
    return len(bins), -sum([(sum([sizes[i] for i in b]) / capacity) ** 2 for b in bins])


def crossover(sizes: list[int], receiver: Bins, donor: Bins, capacity: int, random: Random) -> Bins:
    """``receiver`` with some of the best-filled bins of ``donor``, its displaced items best-fitted again."""
    filled = [b for b in donor if sum([sizes[i] for i in b]) * 100 >= capacity * 98]
    injected = random.sample(filled, random.randint(1, max(1, len(filled) // 2))) if filled else []
    present = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in receiver:
        if present.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in present]
    # The emptiest bins give up their items too, which is how the number of bins can fall.
    kept.sort(key=lambda b: sum([sizes[i] for i in b]))
    loose = len(kept) // 20 + 1
    displaced += [i for b in kept[:loose] for i in b]
    displaced.sort(key=sizes.__getitem__, reverse=True)
    return best_fit(sizes, displaced, [list(b) for b in injected + kept[loose:]], capacity)


def evolve(sizes: list[int], start: list[Bins], capacity: int, seed: int, population: int = 4, generations: int = 8) -> Bins:
    """The best solution after some generations; ``start`` gives first solutions, the rest are made here.

    Stops early when the number of bins meets its lower bound.
    """
    random, items = Random(seed), list(range(len(sizes)))
    bound = max(-(-sum(sizes) // capacity), sum(1 for s in sizes if 2 * s > capacity))
    people = list(start)
    while len(people) < population:
        noise = 0.15 * len(people)
        order = sorted(items, key=lambda i: -sizes[i] * (1 + noise * (random.random() - 0.5)))
        people.append(best_fit(sizes, order, [], capacity))
        if len(people[-1]) == bound:
            return people[-1]
    people.sort(key=lambda b: quality(sizes, b, capacity))
    for _ in range(generations):
        if len(people[0]) == bound:
            break
        a, b = random.sample(range(population), 2)
        child = crossover(sizes, people[min(a, b)], people[max(a, b)], capacity, random)
        if quality(sizes, child, capacity) < quality(sizes, people[-1], capacity):
            people[-1] = child
            people.sort(key=lambda x: quality(sizes, x, capacity))
    return people[0]


def pack_pieces(pieces: DataFrame, capacity: int = 1024, shard_items: int = 4000, islands: int = 2, rounds: int = 2) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in a sequence of at most ``capacity`` tokens.

    ``pieces`` has id, piece and length (1 to ``capacity``), and keeps its other
    columns. Pieces that fill a sequence need no search. The others are dealt
    at random to shards of about ``shard_items``, so no length or source gathers in one.
    """
    if not 1 <= capacity <= 1 << 20:
        raise ValueError("capacity must lie between 1 and 1,048,576")
    part = pieces.where(F.col("length") < capacity)
    shards = max(1, -(-part.count() // shard_items))
    dealt = part.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    # One row per shard: its lengths in a fixed order, and the members in that order.
    members = Stage(dealt.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("length", "id", "piece", "start", "ids_crc32")))
                                               .alias("members")), "shards")
    state = members.df.select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                              F.col("members.length").alias("sizes"), F.lit(None).cast("array<array<int>>").alias("own"),
                              F.lit(None).cast("array<array<int>>").alias("guest"))

    def search(turn: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                start = [x for x in (row["own"], row["guest"]) if x is not None]
                best = evolve(row["sizes"], start, capacity, seed=(row["shard"] * islands + row["island"]) * rounds + turn)
                yield pa.record_batch([pa.array([row["shard"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                                       pa.array([best], pa.list_(pa.list_(pa.int32())))], names=["shard", "island", "own"])

        return run

    done = None
    for turn in range(rounds):
        done = Stage(state.repartition(shards * islands, "shard", "island")
                     .mapInArrow(search(turn), "shard long, island int, own array<array<int>>"), "islands")
        # The best solution of each island goes to the next one.
        guests = done.df.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("own").alias("guest"))
        state = members.df.select("shard", F.col("members.length").alias("sizes")).join(done.df, "shard") \
            .join(guests, ["shard", "island"]).select("shard", "island", "sizes", "own", "guest")
    best = done.df.groupBy("shard").agg(F.min_by("own", F.struct(F.size("own"), "island")).alias("bins"))
    places = best.select("shard", F.posexplode("bins").alias("bin", "items")) \
        .select("shard", "bin", F.posexplode("items").alias("turn", "item"))
    piece = members.df.select("shard", F.posexplode("members").alias("item", "m")).select("shard", "item", "m.*")
    before = F.sum("length").over(Window.partitionBy("shard", "bin").orderBy("turn")) - F.col("length")
    packed = piece.join(places, ["shard", "item"]).select(
        "id", "piece", "start", "length", "ids_crc32", F.col("shard") * (1 << 24) + F.col("bin"), before)
    full = pieces.where(F.col("length") == capacity).select(
        "id", "piece", "start", "length", "ids_crc32", -1 - F.monotonically_increasing_id(), F.lit(0).cast("long"))
    return packed.union(full).toDF("id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens."""
    pieces = Stage(token_pieces(docs, tokenizer, capacity, id_col=id_col, text_col=text_col), "pieces")
    return pack_pieces(pieces.df, capacity).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The file of BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, base, "documents"), default_tokenizer())
