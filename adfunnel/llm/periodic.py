"""Runs of words that repeat with a fixed period, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words, equal names for equal
stretches; a name of one length is a pair of names of half that length. Where a
stretch of ``size`` words occurs again up to ``size`` words later, and its
neighbours do so at the same distance, these places form an arithmetic
progression, and the distance is the period of a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from adfunnel.llm.words import Words, mix, text_slices

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


def find_runs(words: Words, min_words: int = 6, min_times: int = 4) -> np.ndarray:
    """Every run in the texts of ``words`` as a row (text, start, length, period), sorted.

    A run is a stretch with smallest period q, at least ``min_words`` words and
    ``min_times`` times q long, that can't be extended.
    """
    if min_times < 3:
        raise ValueError("a run must hold its period three times or more")
    longest = int(np.diff(words.first).max(initial=0))
    place = np.arange(len(words))
    name = words.hashes() ^ mix(words.doc.astype(np.uint64) + np.uint64(1))  # equal words of two texts differ
    found, size = [], 1
    while len(place) and size < 2 * max(longest // min_times, 1):
        order = np.argsort(name, kind="stable")
        at, again = place[order], np.diff(name[order]) == 0
        found.append(_progressions(at[:-1][again], np.diff(at)[again], size))
        # Only stretches that occur twice can be half of a longer one that does.
        number = np.concatenate([[0], np.cumsum(~again)]) if len(at) else at
        twice = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        numbers = np.full(len(words) + size, -1, dtype=np.int64)
        numbers[at[twice]] = number[twice]
        place = np.flatnonzero(numbers[:-size] >= 0)
        place = place[numbers[place + size] >= 0]
        place = place[words.doc[place] == words.doc[place + size]]
        name = numbers[place] * (len(words) + 1) + numbers[place + size]
        size *= 2
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    long = length >= np.maximum(min_words, min_times * period)
    text = words.doc[start[long]]
    runs = np.stack([text, start[long] - words.first[text], length[long], period[long]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _progressions(at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Starts, lengths and periods of the runs shown by stretches of ``size`` words that occur again ``distance`` later.

    Each distance counts for the smallest size that isn't below it, so no run is found
    twice. A stretch as long as the period can't occur again any sooner inside the run;
    so a progression begins with the run's first word, and ends when the later of
    its last two stretches reaches the run's last word.
    """
    near = (distance <= size) & (2 * distance > size)
    at, distance = at[near], distance[near]
    order = np.argsort(at)
    at, distance = at[order], distance[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(distance) != 0)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]]) - 1
    if not len(at):
        return np.zeros((3, 0), np.int64)
    return np.stack([at[first], at[last] - at[first] + size + distance[first], distance[first]])


def collapse_periodic_runs(docs: DataFrame, min_words: int = 6, min_times: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) by start and period, and the text without repetition.

    A word goes if some run holds it after that run's first period; the words left
    are joined by single spaces. Starts count the words of the text as given, from 0.
    All columns stay, but one named ``runs`` is replaced. A null text becomes an empty one without runs;
    repeated rows are judged one by one; an empty table stays empty. Texts are taken a few
    megabytes at a time, a longer one alone: it needs about ten times its own size.
    """
    docs = docs.drop("runs")
    schema = StructType([*docs.schema, StructField("runs", ArrayType(RUN))])

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            words = Words(part.column(text_col))
            runs = find_runs(words, min_words, min_times)
            first = words.first[runs[:, 0]] + runs[:, 1]
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edge, first + runs[:, 3], 1)
            np.add.at(edge, first + runs[:, 2], -1)
            text = words.joined(np.cumsum(edge[:-1]) == 0)
            offsets = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            names = part.schema.names
            yield pa.record_batch([*[text if name == text_col else part.column(name) for name in names],
                                   pa.ListArray.from_arrays(pa.array(offsets), items)], names=[*names, "runs"])

    return docs.mapInArrow(collapse, schema)
