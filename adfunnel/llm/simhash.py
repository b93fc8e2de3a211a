"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint is the majority vote, bit by bit, of the hashes of a text's word
shingles. To find all pairs within a few bits, the bits are dealt to groups that
hold correlated bits, each group gets its own number of allowed differences, and
a pair is compared only if it agrees well enough in some group. With m groups and
thresholds that add up to ``max_bits - m + 1`` no pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.graph import connected_components
from adfunnel.llm.stages import Stage, table
from adfunnel.llm.words import BLANK, Words, text_slices

BITS = 64


def _votes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many shingles have each bit set, and the number of shingles."""
    words = Words(texts, lower=True)
    count = np.diff(words.first)
    votes = np.zeros((len(texts), BITS), dtype=np.int64)
    # A text with fewer words than a shingle has one shingle: all its words.
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    if not len(words):
        return votes, shingles
    buf, start, end = words.spaced()
    owner = np.repeat(np.arange(len(texts)), shingles)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = words.first[owner] + rank
    last = np.minimum(first + shingle, words.first[owner + 1]) - 1
    raw, digest = buf.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(start[first].tolist(), end[last].tolist(), strict=True)),
                         dtype=np.uint64, count=len(owner))
    filled = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes[filled] = np.add.reduceat(bits, np.searchsorted(owner, filled), axis=0, dtype=np.int32)
    return votes, shingles


def _pieces(text: bytes, shingle: int, max_bytes: int) -> Iterator[pa.Array]:
    """``text`` in pieces of whole words that together have its shingles, each once."""
    at = stop = 0
    while stop < len(text):
        stop += max_bytes
        while stop < len(text) and not BLANK[text[stop]]:
            stop += 1
        piece = pa.array([text[at:stop].decode()], pa.large_string())
        start = Words(piece).start
        if len(start) >= shingle:
            yield piece
            # The next piece starts with this one's last words, one fewer than a shingle has.
            at = at + int(start[len(start) - shingle + 1]) if shingle > 1 else stop
        elif stop >= len(text) and at == 0:
            yield piece


def fingerprint_texts(texts: pa.Array, shingle: int, max_bytes: int = 2 << 20) -> np.ndarray:
    """64-bit fingerprints of a column of texts, as signed integers; a text beyond ``max_bytes`` is read in pieces."""
    size = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    long = np.flatnonzero(size > max_bytes)
    votes, shingles = _votes(pc.if_else(pa.array(size > max_bytes), "", texts) if len(long) else texts, shingle)
    for i in long.tolist():
        for piece in _pieces(texts[i].as_buffer().to_pybytes(), shingle, max_bytes):
            more, n = _votes(piece, shingle)
            votes[i] += more[0]
            shingles[i] += n[0]
    major = votes * 2 > shingles[:, None]
    return np.packbits(major, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a null text, or one without words, has fingerprint zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("id"), pa.array(fingerprint_texts(batch.column("text"), shingle))],
                                  names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How often each pair of bits is set together over all fingerprints, and the number of fingerprints."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1).astype(np.float64)
            total, n = total + bits.T @ bits, n + len(bits)
        cells = np.append(total.ravel(), n).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], names=["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows:
        cells[cell] = n
    return cells[:-1].reshape(BITS, BITS), int(cells[-1])


def group_bits(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Deal the bits (0 is the highest) to equal groups, each time adding the bit most correlated with the last one."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        group = [min(left, key=lambda b: (spread[b], b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (correlation[group[-1], b], -b)))
            left.discard(group[-1])
        out.append(group)
    return out


def agreement(together: np.ndarray, n: int, group: list[int], most: int) -> np.ndarray:
    """Estimated chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a group.

    The group's bits are taken as a chain in which each depends on the one before.
    """
    share = np.diag(together) / max(n, 1)
    same = share ** 2 + (1 - share) ** 2
    ways = np.zeros((most + 2, 2))  # by differing bits so far (the last row: too many) and whether the last differs
    ways[0, 0], ways[1, 1] = same[group[0]], 1 - same[group[0]]
    for a, b in zip(group, group[1:]):
        both = together[a, b] / max(n, 1)
        table_ = np.array([both, share[a] - both, share[b] - both, 1 - share[a] - share[b] + both])
        agree = float((np.maximum(table_, 0) ** 2).sum())
        stay = min(1.0, agree / max(same[a], 1e-12))
        back = min(1.0, max(0.0, same[b] - agree) / max(1 - same[a], 1e-12))
        new = np.zeros_like(ways)
        new[:, 0] = ways[:, 0] * stay + ways[:, 1] * back
        new[1:, 1] = (ways[:, 0] * (1 - stay) + ways[:, 1] * (1 - back))[:-1]
        ways = new
    return np.cumsum(ways.sum(axis=1))[:most + 1]


def allocate(costs: np.ndarray, total: int) -> list[int]:
    """Thresholds (-1 and up) adding up to ``total`` at the least cost; ``costs[g][t + 1]`` is that of t in group g."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for k, more in enumerate(row):
                option = (cost + float(more), [*chosen, k - 1])
                if used + k - 1 not in step or option < step[used + k - 1]:
                    step[used + k - 1] = option
        best = step
    return best[total][1]


def plan_search(prints: DataFrame, max_bits: int, groups: int) -> list[tuple[int, list[int]]]:
    """For each group of bits in use: its mask and the bit patterns to probe (as signed integers)."""
    together, n = bit_statistics(prints)
    members = group_bits(together, n, groups)
    costs = np.zeros((groups, max_bits + 2))
    for g, group in enumerate(members):
        chance = agreement(together, n, group, max_bits)
        probes = np.cumsum([comb(len(group), t) for t in range(max_bits + 1)])
        costs[g, 1:] = n * (1.0 + probes) + chance * n * n
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    out = []
    for group, most in zip(members, allocate(costs, max_bits - groups + 1), strict=True):
        bits = [1 << (BITS - 1 - b) for b in group]
        flips = [signed(sum(c)) for k in range(most + 1) for c in combinations(bits, k)]
        if flips:
            out.append((signed(sum(bits)), flips))
    return out


def similar_fingerprints(prints: DataFrame, max_bits: int = 3, groups: int = 2) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row (id, fingerprint) per distinct fingerprint. Every pair is found, perhaps more than once.
    """
    if not 0 <= max_bits < BITS or not 1 <= groups <= max_bits + 1:
        raise ValueError("max_bits must lie between 0 and 63, groups between 1 and max_bits + 1")
    index = probes = None
    for g, (mask, flips) in enumerate(plan_search(prints, max_bits, groups)):
        part = prints.select(F.lit(g).alias("g"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"),
                             "id", "fingerprint")
        flip = part.select("g", F.explode(F.lit(flips).cast("array<long>")).alias("flip"), "key", "id", "fingerprint") \
            .select("g", F.col("key").bitwiseXOR(F.col("flip")).alias("key"), F.col("id").alias("id2"),
                    F.col("fingerprint").alias("fingerprint2"))
        index = part if index is None else index.union(part)
        probes = flip if probes is None else probes.union(flip)
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2"))) <= max_bits
    # Spark takes the probes to be as small as the table they are made from, and would broadcast them through the driver.
    return index.join(probes.hint("merge"), ["g", "key"]).where((F.col("fingerprint") < F.col("fingerprint2")) & near) \
        .select(F.col("id").alias("a"), F.col("id2").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, groups: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint as 16 hex digits, component_id) of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id that links reach. Rows with equal
    fingerprints are joined first, so that copies cost one row in the search.
    Repeated rows stay; an empty table gives an empty result.
    """
    prints = Stage(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = Stage(prints.df.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    components = connected_components(similar_fingerprints(distinct.df, max_bits, groups))
    classes = Stage(distinct.df.join(components.withColumnRenamed("node", "id").hint("merge"), "id", "left")
                    .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "classes")
    distinct.discard()
    return prints.df.join(classes.df.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of three words, at most three bits apart."""
    return near_duplicates(table(spark, base, "documents"))
