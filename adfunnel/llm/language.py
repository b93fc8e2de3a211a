"""Language identification by a convolutional network over the bytes of a text.

Filters of several widths slide over a window of bytes; the strongest response of
each filter feeds a softmax over the languages. Training is plain numpy on a
bounded sample of labelled windows; prediction runs the network over every window
of every text and adds up the log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.llm.stages import table
from adfunnel.llm.words import LOWER, text_slices

WIDTHS = (2, 3, 4, 5)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Byte embeddings, one filter bank per width, and the softmax layer. Byte 0 pads a window."""

    labels: list[str]
    window: int
    embedding: np.ndarray  # 256 x depth
    filters: list[np.ndarray]  # width * depth x filters
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Strongest response per filter; with the stacked inputs and the winning positions, for training."""
        n, depth = windows.shape[1], self.embedding.shape[1]
        x = self.embedding[np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))]
        best, stacks, places = [], [], []
        for width, bank in zip(WIDTHS, self.filters, strict=True):
            stack = np.concatenate([x[:, k:k + n] for k in range(width)], axis=2)
            response = (stack.reshape(-1, width * depth) @ bank).reshape(len(windows), n, -1)
            stacks.append(stack)
            places.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.concatenate(best, axis=1), stacks, places

    def log_probabilities(self, windows: np.ndarray, block: int = 16) -> np.ndarray:
        """Log probability of each label for each window, in blocks whose responses fit the processor's cache.

        What a byte adds to each filter's response at each place in the filter
        is looked up: with 256 bytes, that costs less than the products.
        """
        depth, widest = self.embedding.shape[1], max(WIDTHS)
        joined = np.concatenate([np.pad(bank, ((0, widest * depth - len(bank)), (0, 0))) for bank in self.filters], axis=1)
        adds = [self.embedding @ joined[k * depth:(k + 1) * depth] for k in range(widest)]
        padded = np.pad(windows, ((0, 0), (0, widest - 1)))
        hidden = np.empty((len(windows), joined.shape[1]), dtype=np.float32)
        for i in range(0, len(windows), block):
            flat = np.append(padded[i:i + block].ravel(), np.zeros(widest - 1, np.uint8))
            n = len(flat) - widest + 1
            response = adds[0].take(flat[:n], axis=0)
            for k in range(1, widest):
                response += adds[k].take(flat[k:k + n], axis=0)
            response = response.reshape(-1, padded.shape[1], joined.shape[1])[:, :windows.shape[1]]
            while response.shape[1] > 1:  # the maximum over positions, halving them each time
                half = (response.shape[1] + 1) // 2
                response = np.maximum(response[:, :half], response[:, -half:])
            hidden[i:i + block] = response[:, 0]
        return _log_softmax(np.maximum(hidden + self.bias, 0) @ self.weights + self.offset)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes as rows of ``window`` bytes, the last row of a text padded with 0; and each row's text."""
    size = np.diff(offsets)
    rows = -(-size // window)
    owner = np.repeat(np.arange(len(size)), rows)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    start = offsets[:-1][owner] + rank * window
    at = start[:, None] + np.arange(window)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))], 0).astype(np.uint8), owner


def train(windows: np.ndarray, target: np.ndarray, labels: list[str], filters: int = 8, depth: int = 8,
          epochs: int = 6, batch: int = 64, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit a network by Adam on cross-entropy in which every label weighs the same."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    hidden = filters * len(WIDTHS)
    net = ByteNetwork(labels, windows.shape[1], normal(256, depth, scale=0.5),
                      [normal(w * depth, filters, scale=(w * depth) ** -0.5) for w in WIDTHS],
                      np.zeros(hidden, np.float32), normal(hidden, len(labels), scale=0.1),
                      np.zeros(len(labels), np.float32))
    share = np.bincount(target, minlength=len(labels)) / max(len(target), 1)
    weight = (1 / np.maximum(share * np.count_nonzero(share), 1e-9)).astype(np.float32)
    padded = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
    parts = [net.embedding, *net.filters, net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            x, y = windows[chosen], target[chosen]
            best, stacks, places = net.pooled(x)
            active = np.maximum(best + net.bias, 0)
            error = np.exp(_log_softmax(active @ net.weights + net.offset))
            error[np.arange(len(y)), y] -= 1
            error *= weight[y][:, None] / len(y)
            back = (error @ net.weights.T) * (active > 0)
            embedding, banks = np.zeros_like(net.embedding), []
            for w, bank, stack, place, slope in zip(WIDTHS, net.filters, stacks, places,
                                                    np.split(back, len(WIDTHS), axis=1), strict=True):
                rows = np.arange(len(y))[:, None]
                banks.append(np.einsum("bfd,bf->df", stack[rows, place], slope))
                pull = np.einsum("bf,df->bfd", slope, bank).reshape(len(y), filters, w, depth)
                np.add.at(embedding, padded[chosen][rows[:, :, None], place[:, :, None] + np.arange(w)], pull)
            step += 1
            pace = rate * (1 - step / (epochs * -(-len(windows) // batch) + 1))
            grads = [embedding, *banks, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for p, g, m, v in zip(parts, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def sample_texts(labelled: DataFrame, cuts: Column, label_texts: int, text_col: str, label_col: str) -> list[tuple[str, list[str]]]:
    """(label, cuts) of up to ``label_texts`` different texts of each label, those with the smallest hashes."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull() & (F.length(text_col) > 0)) \
        .select(F.col(label_col).alias("label"), F.xxhash64(text_col, F.lit("sample")).alias("h"), cuts.alias("cuts"))
    # Copies don't count, or a label with one text in very many copies would lose its other texts to the thinning.
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("h").alias("n")).collect()
    large = {r.label: 4 * label_texts / r.n - 1 for r in sizes if r.n > 2 * label_texts}
    if large:  # the hashes below which about twice as many texts lie as are wanted
        limits = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        rows = rows.where(F.col("h") / 2.0**63 <= F.coalesce(limits[F.col("label")], F.lit(1.0)))
    found: dict[str, list[tuple[int, list[str]]]] = {}
    for r in rows.dropDuplicates(["label", "h"]).collect():
        found.setdefault(r.label, []).append((r.h, r.cuts))
    return [(label, cut) for label in sorted(found) for _, cut in sorted(found[label])[:label_texts]]


def fit_language_model(labelled: DataFrame, label_texts: int = 1000, window: int = 128,
                       text_col: str = "text", label_col: str = "lang") -> ByteNetwork:
    """Train on windows drawn from ``labelled``; rows without a text or a label don't count.

    Every label is learned, however rare: from up to ``label_texts`` different
    texts of it, with four windows from random places of each. What reaches the
    driver grows with the number of labels and not with that of texts.
    """
    place = lambda k: F.pmod(F.xxhash64(text_col, F.lit(k)), F.greatest(F.length(text_col) - window // 2, F.lit(1))) + 1
    cuts = F.array(*[F.col(text_col).substr(place(k).cast("int"), F.lit(window)) for k in range(4)])
    rows = sample_texts(labelled, cuts, label_texts, text_col, label_col)
    labels = sorted({label for label, _ in rows})
    if not labels:
        return ByteNetwork([], window, np.zeros((256, 0), np.float32), [], *[np.zeros(0, np.float32)] * 3)
    data = np.zeros((4 * len(rows), window), dtype=np.uint8)
    for i, piece in enumerate(c for _, pieces in rows for c in pieces):
        raw = np.frombuffer(piece.encode()[:window], dtype=np.uint8)
        data[i, :len(raw)] = LOWER[raw]
    return train(data, np.repeat([labels.index(label) for label, _ in rows], 4), labels)


def identify_languages(docs: DataFrame, net: ByteNetwork, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with lang_pred, the likeliest label, and score, its probability.

    The whole text counts, window by window; the score is that of an average
    window. A null text, or one without any letter, is ``und`` with score 0, as
    is every text when the network has no labels. Columns of ``docs`` that are
    called lang_pred or score are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches, text_col, max_bytes=2 << 20):
            readable = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            texts = batch.column(text_col).fill_null("").cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            known = readable & bool(model.labels)
            if known.any():
                data = LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
                windows, owner = cut_windows(data, offsets - offsets[0], model.window)
                size = np.count_nonzero(windows, axis=1).astype(np.float64)
                total = np.zeros((len(texts), len(model.labels)))
                np.add.at(total, owner, model.log_probabilities(windows) * size[:, None])
                mean = total[known] / np.maximum(np.bincount(owner, size, len(texts))[known, None], 1)
                best[known], score[known] = mean.argmax(axis=1), np.exp(_log_softmax(mean)).max(axis=1)
            names = [model.labels[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.record_batch([*[batch.column(c) for c in keep], pa.array(names, pa.string()), pa.array(score)],
                                  names=[*keep, "lang_pred", "score"])

    columns = keep if text_col in keep else [*keep, text_col]
    schema = T.StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*columns, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has a letter")).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: the checksum of its id falls in the first of ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, with a fifth of the documents kept from training."""
    docs = table(spark, base, "documents")
    net = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, net, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
