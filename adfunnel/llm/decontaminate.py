"""Documents that quote benchmark items, found by spaced seeds.

A seed mask names the positions of a short run of words that must agree; the
positions between are ignored, so a passage is still found when some of its words
were replaced. The masks' hashes of the benchmark are joined with those at every
position of every document, and each hit is checked word by word around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.stages import table
from adfunnel.llm.words import Words, mix, text_slices

#: Word positions that must agree. In any 13 words with up to two replaced, at least one mask fits somewhere.
MASKS = ((0, 1, 2, 3, 6, 8), (0, 5, 6, 7, 9, 10), (0, 3, 4, 5, 8, 9))

#: So many words of a short quote may be replaced.
REPLACED = 2

_PREFILTER_BITS = 22


def _seeds(words: Words, hashes: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of a mask's placements within single texts."""
    n = len(hashes) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(words.doc[:n] == words.doc[mask[-1]:])
    total = np.zeros(n, dtype=np.uint64)
    for k in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return whole, mix(total[whole])


def chain_ends(at: np.ndarray, seeds: np.ndarray, doc: np.ndarray, span: int) -> np.ndarray:
    """Which seeds to look at where a text repeats itself within ``span`` words: the first and the last of equal ones.

    Seeds between them would only find the same words again at every other shift. Text
    that follows or precedes the repetition is aligned by its last or first seed.
    """
    order = np.lexsort((at, seeds))
    near = (np.diff(seeds[order]) == 0) & (np.diff(at[order]) <= span) & (np.diff(doc[order]) == 0)
    inner = np.concatenate([[False], near]) & np.concatenate([near, [False]]) if len(at) else near
    keep = np.ones(len(at), dtype=bool)
    keep[order[inner]] = False
    return keep


def passage(equal: np.ndarray, min_words: int) -> tuple[int, int] | None:
    """Begin and end of the quoted passage among aligned words, given which of them are equal; None if there is none.

    It is the stretch with most equal words, where a replaced word costs as much
    as three equal ones earn. If that has fewer than ``min_words`` of them, the
    passage grows instead from the ``min_words + 1`` aligned words that differ
    least, if at most ``REPLACED`` of them differ.
    """
    height = np.concatenate([[0], np.cumsum(np.where(equal, 1, -3))])
    end = int(np.argmax(height - np.minimum.accumulate(height)))
    begin = int(np.argmin(height[:end + 1]))
    if np.count_nonzero(equal[begin:end]) >= min_words:
        return begin, end
    size = min_words + 1
    before = np.concatenate([[0], np.cumsum(equal)])
    inside = before[size:] - before[:-size]
    if inside.max(initial=0) < size - REPLACED:
        return None
    at = int(np.argmax(inside))
    begin, end = int(np.argmin(height[:at + 1])), at + size + int(np.argmax(height[at + size:]))
    same = begin + np.flatnonzero(equal[begin:end])
    return int(same[0]), int(same[-1]) + 1


class SeedIndex:
    """Word hashes of benchmark items and, per mask, their seeds in sorted order."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()), lower=True)
        self.ids, self.first, self.words = ids, words.first, words.hashes()
        self.masks = []
        for mask in MASKS:
            at, seeds = _seeds(words, self.words, mask)
            ends = chain_ends(at, seeds, words.doc[at], mask[-1] + 1)
            at, seeds = at[ends], seeds[ends]
            order = np.argsort(seeds, kind="stable")
            seen = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
            seen[seeds >> np.uint64(64 - _PREFILTER_BITS)] = True
            self.masks.append((mask, seeds[order], at[order], words.doc[at[order]], seen))

    def overlaps(self, texts: pa.Array, min_words: int) -> list[tuple[int, int, int, int, int, int]]:
        """(text, item, first word in the text, first in the item, words, equal words) of each quoted passage."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        found = []
        for mask, seeds, at, item, seen in self.masks:
            where, probe = _seeds(words, hashes, mask)
            maybe = np.flatnonzero(seen[probe >> np.uint64(64 - _PREFILTER_BITS)])
            where, probe = where[maybe], probe[maybe]
            ends = chain_ends(where, probe, words.doc[where], mask[-1] + 1)
            where, probe = where[ends], probe[ends]
            low, high = np.searchsorted(seeds, probe), np.searchsorted(seeds, probe, side="right")
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(where, count)
            found.append(np.stack([words.doc[place], item[entry], place - at[entry]], axis=1))
        out = []
        for doc, item, shift in np.unique(np.concatenate(found), axis=0).tolist():
            # Item word k lies on text word k + shift; compare where both exist.
            start = max(self.first[item], words.first[doc] - shift)
            stop = min(self.first[item + 1], words.first[doc + 1] - shift)
            equal = self.words[start:stop] == hashes[start + shift:stop + shift]
            if span := passage(equal, min_words):
                begin, end = span
                out.append((doc, item, int(start + begin + shift - words.first[doc]), int(start + begin - self.first[item]),
                            end - begin, int(equal[begin:end].sum())))
        return out


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 12, max_index_words: int = 500_000,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``docs`` that repeat a benchmark item, some replaced words allowed.

    Returns (id_col, item_id, doc_start, item_start, n_words, n_matched), one row
    per document, item and alignment with at least ``min_words`` equal words, or
    with ``min_words + 1`` words of which at most two were replaced; at least
    three of four words of a passage are equal. Case (A to Z) and white space
    don't count. Null or short texts, on either side, match nothing. Where a text
    repeats itself every few words, only the alignments at the repetition's ends count.

    ``benchmark`` (item_id, text) is a query set, usually tiny. It is sent to the
    executors in blocks of about ``max_index_words`` words; a larger one takes
    more blocks, each of which passes over the documents once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * max_index_words)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(*shared.value)
            for batch in text_slices(batches):
                hits = index.overlaps(batch.column("text"), min_words)
                columns = [list(c) for c in zip(*hits, strict=True)] or [[]] * 6
                yield pa.record_batch([batch.column("id").take(pa.array(columns[0], pa.int64())),
                                       pa.array([index.ids[i] for i in columns[1]], pa.int64()),
                                       *[pa.array(c, pa.int32()) for c in columns[2:]]],
                                      names=["id", "item_id", "doc_start", "item_start", "n_words", "n_matched"])

        part = source.mapInArrow(run, "id long, item_id long, doc_start int, item_start int, n_words int, n_matched int")
        result = part if result is None else result.union(part)
    return result.withColumnRenamed("id", id_col)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 12) -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item; all columns stay."""
    return docs.join(benchmark_overlaps(docs, benchmark, min_words).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*docs.columns)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item."""
    return benchmark_overlaps(table(spark, base, "documents"), table(spark, base, "benchmark"))
