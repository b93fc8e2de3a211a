"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

A word is drawn from the restaurant of its context, the word before it. A context's
restaurant seats each occurrence of a word at a table serving it; every table is a
customer of the restaurant that all contexts share as their parent, whose own
parent is the uniform distribution over the vocabulary and one unknown word. The
numbers of tables are sampled by Gibbs sweeps, and a text's probability is that of
its words averaged over the samples.

Contexts are hashed to a fixed number of restaurants, so their totals stay small
enough to share. Everything else lies in buckets by word: a bucket holds all
occurrences of its words, seats them and prices them. The few words that are a
sizeable share of the corpus are spread over buckets by context, and their totals
are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.blocks import pack, unpack
from adfunnel.llm.stages import Stage, table
from adfunnel.llm.words import Words, mix, text_slices

CONTEXTS = 1 << 16
# 56 bits tell words apart: among ten million, two are equal with a chance below 0.1%.
_HASH_BITS = ~np.uint64(0xFF)
END = np.uint64(0x5BD1E9955BD1E900)  # stands for a text's end, and for the context of its first word
_COMMON = 5000  # a word is common if it makes up more than one in so many tokens of a slice of texts
_BUCKET_TOKENS = 1_800_000
_SLICE = 4096
_DEAL_BYTES = 6 << 20  # of text in a slice: a larger slice names each of its words once for more tokens
_BASE_STEPS, _SCORE_STEPS = 2.0 ** 22, 2.0 ** 12  # per unit of log10


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by an end; with each token's context and text."""
    words = Words(texts, lower=True)
    hashes = np.insert(words.hashes() & _HASH_BITS, words.first[1:], END)
    size = np.diff(words.first) + 1
    before = np.concatenate([[END], hashes[:-1]])  # the token before a text's first word is an end
    return hashes, (mix(before) >> np.uint64(48)).astype(np.uint16), np.repeat(np.arange(len(size)), size)


def _steps(values: np.ndarray, kind: type) -> np.ndarray:
    """Each value less the one before it: small numbers, where values ascend."""
    return np.diff(values.astype(kind), prepend=kind(0))


def _laps(values: np.ndarray, size: int) -> np.ndarray:
    """Numbers below ``size`` as steps forward, past the end to the start: small where they mostly ascend."""
    return (np.diff(values.astype(np.int64), prepend=0) % max(size, 1)).astype(np.uint32)


def _from_laps(steps: np.ndarray, size: int) -> np.ndarray:
    """The numbers given to ``_laps``."""
    return (np.cumsum(steps, dtype=np.int64) % max(size, 1)).astype(np.uint32)


def common_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the words that may be a large share of the training texts, in order; ``_COMMON`` of them at most."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=3 << 20):
            word, count = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            often = count * _COMMON > count.sum()
            yield pa.record_batch([pa.array(word[often].view(np.int64)), pa.array(count[often])], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "word").limit(_COMMON).collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def deal_tokens(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """The tokens of ``docs`` (id, text, train) by bucket: per slice of texts, its words with their contexts and texts."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, part = shared.value, TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, max_bytes=_DEAL_BYTES)):
            word, context, text = tokens(batch.column("text"))
            place = word
            if len(frequent):
                spread = frequent[np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)] == word
                place = np.where(spread, mix(word ^ mix(context.astype(np.uint64) + np.uint64(1))), word)
            bucket = ((place >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            order = np.lexsort((word, bucket))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            train = batch.column("train").to_numpy(zero_copy_only=False)
            home = np.zeros(len(ids), np.int32)  # one of a text's buckets carries its id, the others a 0
            home[text] = bucket
            out = []
            for k in np.flatnonzero(np.diff(edges)):
                chosen = order[edges[k]:edges[k + 1]]
                mine = word[chosen]
                first = np.flatnonzero(np.concatenate([[True], mine[1:] != mine[:-1]]))
                present, owner = np.unique(text[chosen], return_inverse=True)
                out.append((int(k), pack(np.diff(mine[first], prepend=np.uint64(0))), pack(np.diff(first, append=len(mine)).astype(np.uint32)),
                            pack(context[chosen]), pack(_laps(owner, len(present))), pack(_steps(present, np.uint32)),
                            pack(np.where(home[present] == k, ids[present], 0).astype(np.int64)),
                            pack(train[present].astype(np.uint8))))
            columns = list(zip(*out, strict=True))
            yield pa.record_batch([pa.array([part << 32 | number] * len(out), pa.int64()), pa.array(columns[0], pa.int32()),
                                   *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                  names=["slice", "bucket", "words", "runs", "contexts", "owners", "texts", "ids", "train"])

    return docs.mapInArrow(run, "slice long, bucket int, words binary, runs binary, contexts binary, owners binary, "
                                "texts binary, ids binary, train binary")


def _gather(group: pa.Table) -> pa.Table:
    """One row for a bucket: its words, the contexts of each with their training counts, and the tokens' texts."""
    read = lambda name, kind: [unpack(x, kind) for x in group.column(name).to_pylist()]
    words, at = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in read("words", np.uint64)]), return_inverse=True)
    texts = [np.cumsum(x, dtype=np.uint32) for x in read("texts", np.uint32)]
    ids = read("ids", np.int64)
    shift = np.cumsum([0] + [len(x) for x in texts[:-1]])
    owner = np.concatenate([_from_laps(x, len(t)) + s
                            for x, t, s in zip(read("owners", np.uint32), texts, shift.astype(np.uint32), strict=True)])
    pair = np.repeat(at, np.concatenate(read("runs", np.uint32))).astype(np.uint64) << np.uint64(16) | np.concatenate(
        read("contexts", np.uint16))
    order = np.argsort(pair, kind="stable")
    pair, owner = pair[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    train = np.concatenate(read("train", np.uint8))
    count = np.add.reduceat(train[owner], first, dtype=np.uint32)
    row = {"words": words, "pairs": np.bincount(pair[first] >> np.uint64(16)).astype(np.uint32),
           "contexts": (pair[first] & np.uint64(0xFFFF)).astype(np.uint16), "counts": count,
           "sizes": np.diff(first, append=len(pair)).astype(np.uint32), "owners": _laps(owner, len(train)),
           "slices": np.repeat(np.array(group.column("slice").to_pylist(), np.int64), [len(x) for x in texts]),
           "texts": np.concatenate(texts), "ids": np.concatenate(ids)}
    return pa.table({"bucket": group.column("bucket")[:1], **{k: pa.array([pack(v)], pa.binary()) for k, v in row.items()}})


_KINDS = {"words": np.uint64, "pairs": np.uint32, "contexts": np.uint16, "counts": np.uint32, "sizes": np.uint32,
          "owners": np.uint32, "slices": np.int64, "texts": np.uint32, "ids": np.int64}


def add_up(vectors: DataFrame) -> np.ndarray:
    """Sum of the vectors in column ``vector`` (packed 64-bit integers of one length), added slice by slice."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for row in (x for batch in batches for x in batch.column(0).to_pylist()):
            vector = unpack(row, np.int64)
            total = vector if total is None else total + vector
        if total is not None:
            parts = [total[i:i + _SLICE] for i in range(0, len(total), _SLICE)]
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([pack(p) for p in parts], pa.binary())],
                                  names=["part", "vector"])

    def merge(group: pa.Table) -> pa.Table:
        total = sum(unpack(x, np.int64) for x in group.column("vector").to_pylist())
        return pa.table({"part": group.column("part")[:1], "vector": pa.array([pack(total)], pa.binary())})

    schema = "part int, vector binary"
    rows = vectors.mapInArrow(cut, schema).groupBy("part").applyInArrow(merge, schema).collect()
    return np.concatenate([unpack(r.vector, np.int64) for r in sorted(rows, key=lambda r: r.part)]) if rows else np.zeros(0, np.int64)


def stirling(discount: float, most: int = 32) -> np.ndarray:
    """Generalised Stirling numbers: the weight of seating c customers at t tables, in cell [c, t]."""
    out = np.zeros((most + 1, most + 1))
    out[1, 1] = 1
    for c in range(1, most):
        t = np.arange(1, c + 2)
        out[c + 1, 1:c + 2] = out[c, :c + 1] + (c - discount * t) * out[c, 1:c + 2]
    return out


def seat(customers: np.ndarray, open_weight: np.ndarray, discount: float, weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample the number of tables for each dish given everything else.

    ``open_weight`` is the weight of opening a table for the dish. Up to the size
    of ``weights`` the draw is exact; a dish with more customers seats the rest in
    groups that grow by an eighth.
    """
    most = len(weights) - 1
    tables = np.minimum(customers, 1).astype(np.int64)
    small = np.minimum(customers, most)
    order = np.argsort(small, kind="stable")
    edges = np.searchsorted(small[order], np.arange(2, most + 2))
    for c, a, b in zip(range(2, most + 1), edges[:-1], edges[1:], strict=True):
        for i in range(a, b, 1 << 16):
            chosen = order[i:min(b, i + (1 << 16))]
            chance = np.cumsum(weights[c, 1:c + 1] * open_weight[chosen, None] ** np.arange(c), axis=1)
            tables[chosen] = 1 + (chance < rng.random(len(chosen))[:, None] * chance[:, -1:]).sum(axis=1)
    left = np.flatnonzero(customers > most)
    seated = np.full(len(left), most, np.int64)
    while len(left):
        group = np.minimum(np.maximum(seated // 8, 1), customers[left] - seated)
        weight = open_weight[left]
        tables[left] += rng.binomial(group, weight / (weight + seated - discount * tables[left]))
        seated += group
        more = seated < customers[left]
        left, seated = left[more], seated[more]
    return tables


@dataclass
class Totals:
    """What all buckets share: sizes of the corpus and of each context's restaurant, and the common words' totals."""

    common: np.ndarray
    tokens: int
    vocabulary: int
    customers: np.ndarray  # per context
    types: np.ndarray  # per context: different words
    common_count: np.ndarray
    common_types: np.ndarray
    discount: float
    root_discount: float
    samples: list[dict] = field(default_factory=list)  # per sample: tables by context, the parent's totals, common words' tables
    strength: float = 1.0


class _Bucket:
    """A bucket's words and their contexts, with Gibbs sweeps over the number of tables."""

    def __init__(self, row: dict, common: np.ndarray):
        for name, kind in _KINDS.items():
            setattr(self, name, unpack(row[name], kind))
        self.counts = self.counts.astype(np.int64)
        self.owners = _from_laps(self.owners, len(self.ids))
        self.word = np.repeat(np.arange(len(self.words)), self.pairs)
        at = np.minimum(np.searchsorted(common, self.words), max(len(common) - 1, 0))
        self.common = np.where(common[at] == self.words, at, -1) if len(common) else np.full(len(self.words), -1)
        self.rare = self.common < 0

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words)).astype(np.int64)

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        """Sums per common word."""
        return np.bincount(self.common[~self.rare], values[~self.rare], size).astype(np.int64)[:size]

    def statistics(self, size: int) -> np.ndarray:
        known, count = self.counts > 0, self.per_word(self.counts)
        types = self.per_word(known)
        return np.concatenate([np.bincount(self.contexts, self.counts, CONTEXTS).astype(np.int64),
                               np.bincount(self.contexts[known], minlength=CONTEXTS), self.spread(count, size), self.spread(types, size),
                               [count.sum(), np.count_nonzero(count[self.rare]), np.count_nonzero(self.counts == 1),
                                np.count_nonzero(self.counts == 2), np.count_nonzero(types[self.rare] == 1),
                                np.count_nonzero(types[self.rare] == 2)]])

    def sweeps(self, totals: Totals, seed: int, samples: int, burn_in: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables per pair, and customers and tables per word in the parent restaurant, after each sweep that counts."""
        rng = np.random.default_rng(seed)
        own, root = stirling(totals.discount), stirling(totals.root_discount)
        tables = np.minimum(self.counts, 1)
        all_customers, uniform = max(int(totals.types.sum()), 1), 1 / (totals.vocabulary + 1)
        root_weight = (totals.strength + totals.root_discount * totals.vocabulary) * uniform
        context_weight = totals.strength + totals.discount * totals.types[self.contexts]
        for sweep in range(burn_in + samples):
            customers = self.per_word(tables)
            customers[~self.rare] = totals.common_types[self.common[~self.rare]]
            root_tables = seat(customers, np.full(len(customers), root_weight), totals.root_discount, root, rng)
            parent = (customers - totals.root_discount * root_tables + root_weight) / (all_customers + totals.strength)
            tables = seat(self.counts, context_weight * parent[self.word], totals.discount, own, rng)
            if sweep >= burn_in:
                yield tables, self.per_word(tables), root_tables


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def score_texts(docs: DataFrame, train: Column, samples: int = 2, burn_in: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``, learning from those where ``train`` holds.

    Returns one row per row: id_col, n_tokens, n_known (tokens whose word occurs
    in training), train_tokens, base_score (log10 probability under smoothed word
    counts) and score (log10 probability under the model). A null text is empty: its
    only token is the end. Without training rows, every word is unknown and both scores are 0.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    buckets = int(1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * _BUCKET_TOKENS))
    common = common_words(rows.where("train"))
    kept = "bucket int, " + ", ".join(f"{k} binary" for k in _KINDS)
    store = Stage(deal_tokens(rows, common, buckets)
                  .groupBy("bucket").applyInArrow(_gather, kept), "buckets")
    size = len(common)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())

    def statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            yield pa.record_batch([pa.array([pack(_Bucket(row, common).statistics(size))], pa.binary())], names=["vector"])

    found = add_up(store.df.mapInArrow(statistics, "vector binary"))
    if not len(found):
        found = np.zeros(2 * CONTEXTS + 2 * size + 6, np.int64)
    customers, types, common_count, common_types, last = np.split(found, np.cumsum([CONTEXTS, CONTEXTS, size, size]))
    totals = Totals(common, int(last[0]), int(last[1]) + int(np.count_nonzero(common_count)), customers, types, common_count,
                    common_types, _discount(last[2], last[3]), _discount(last[4], last[5]))
    first = spark.sparkContext.broadcast(totals)

    def seating(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            bucket, out = _Bucket(row, first.value.common), []
            for tables, guests, root_tables in bucket.sweeps(first.value, row["bucket"], samples, burn_in):
                out += [np.bincount(bucket.contexts, tables, CONTEXTS).astype(np.int64), bucket.spread(guests, size),
                        [guests.sum(), root_tables[bucket.rare].sum()]]
            yield pa.record_batch([pa.array([pack(np.concatenate(out))], pa.binary())], names=["vector"])

    found = add_up(store.df.mapInArrow(seating, "vector binary"))
    rng = np.random.default_rng(0)
    for part in np.split(found, samples) if len(found) else []:
        tables, guests, (all_guests, root_tables) = np.split(part, [CONTEXTS, CONTEXTS + size])
        weight = (totals.strength + totals.root_discount * totals.vocabulary) / (totals.vocabulary + 1)
        own = seat(guests, np.full(size, weight), totals.root_discount, stirling(totals.root_discount), rng)
        totals.samples.append({"tables": tables, "common": guests - totals.root_discount * own, "guests": int(all_guests),
                               "root_tables": int(root_tables + own.sum())})
    final = spark.sparkContext.broadcast(totals)

    def price(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = final.value
        for row in each(batches):
            bucket = _Bucket(row, t.common)
            count = bucket.per_word(bucket.counts)
            count[~bucket.rare] = t.common_count[bucket.common[~bucket.rare]]
            chance = np.zeros(len(bucket.counts))
            for sample, (tables, guests, root_tables) in zip(t.samples, bucket.sweeps(t, row["bucket"], samples, burn_in), strict=True):
                seated = guests - t.root_discount * root_tables
                seated[~bucket.rare] = sample["common"][bucket.common[~bucket.rare]]
                new = (t.strength + t.root_discount * sample["root_tables"]) / (t.vocabulary + 1)
                parent = (seated + new) / (sample["guests"] + t.strength)
                back = t.strength + t.discount * sample["tables"][bucket.contexts]
                chance += (bucket.counts - t.discount * tables + back * parent[bucket.word]) / (t.customers[bucket.contexts] + t.strength)
            token = np.repeat(np.arange(len(bucket.counts), dtype=np.int32), bucket.sizes)
            word, n = bucket.word[token], len(bucket.ids)
            add = lambda values, owners=bucket.owners, n=n: np.bincount(owners, values, n)
            base = np.log10((count + 0.1) / (t.tokens + 0.1 * (t.vocabulary + 1)))
            sums = [add(None), add((count > 0)[word]), add(base[word]), add(np.log10(chance / samples)[token])]
            edges = np.flatnonzero(np.diff(bucket.slices, prepend=-1))
            parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], n], strict=True)]
            # A text has a share in most buckets, so shares travel in few bytes: logarithms in steps of a fixed size.
            shares = [sums[0].astype(np.uint32), sums[1].astype(np.uint32), np.rint(sums[2] * -_BASE_STEPS).astype(np.int64),
                      np.rint(sums[3] * -_SCORE_STEPS).astype(np.int64)]
            yield pa.record_batch([pa.array(bucket.slices[edges]), pa.array([pack(_steps(bucket.texts[p], np.uint32)) for p in parts], pa.binary()),
                                   *[pa.array([pack(c[p]) for p in parts], pa.binary()) for c in (bucket.ids, *shares)]],
                                  names=["slice", "texts", "ids", "n", "known", "base", "score"])

    def collect(group: pa.Table) -> pa.Table:
        read = lambda name, kind: [unpack(x, kind) for x in group.column(name).to_pylist()]
        texts = np.concatenate([np.cumsum(x, dtype=np.uint32) for x in read("texts", np.uint32)])
        present, at = np.unique(texts, return_inverse=True)
        ids = np.zeros(len(present), np.int64)
        np.add.at(ids, at, np.concatenate(read("ids", np.int64)))
        add = lambda name, kind: np.bincount(at, np.concatenate(read(name, kind)))
        return pa.table({"id": ids, "n_tokens": add("n", np.uint32).astype(np.int64),
                         "n_known": add("known", np.uint32).astype(np.int64), "base_score": add("base", np.int64) / -_BASE_STEPS,
                         "score": add("score", np.int64) / -_SCORE_STEPS})

    return store.df.mapInArrow(price, "slice long, texts binary, ids binary, n binary, known binary, base binary, score binary") \
        .groupBy("slice").applyInArrow(collect, "id long, n_tokens long, n_known long, base_score double, score double") \
        .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
                "base_score", "score")


def held_out(id_col: str = "doc_id", folds: int = 10) -> Column:
    """Whether a row is kept from training: the checksum of its id falls in the first of ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document under a model of nine tenths of them."""
    scores = score_texts(table(spark, base, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
