"""Words of many texts at once: boundaries and 64-bit hashes as numpy arrays over the texts' UTF-8 bytes.

A word is a longest run of bytes other than space and the control characters
9 to 13. All of those are single bytes in UTF-8, so words can be found, lower-cased
(A to Z only) and hashed without decoding a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice hold about ``max_bytes``; a longer text gets its own slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hash_spans(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``buf[start[i]:end[i]]`` for each i, taken eight bytes at a time."""
    padded = np.concatenate([buf, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(buf) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left, at = end - start, start
    out = mix(left.astype(np.uint64) * np.uint64(_FACTOR) ^ (lanes[at] & _LOW_BYTES[np.minimum(left, 8)]))
    rest = np.flatnonzero(left > 8)
    left, at = left[rest], at[rest]
    while len(rest):
        left, at = left - 8, at + 8
        out[rest] = mix(out[rest] * np.uint64(_FACTOR) ^ (lanes[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = left > 8
        rest, left, at = rest[more], left[more], at[more]
    return out


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start[0], start[0] + 1, ... up to size[0] of them, then those from start[1], and so on."""
    return np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)


class Words:
    """Word boundaries over a column of texts (a null text has no words).

    ``buf`` holds the texts' bytes end to end; word i is ``buf[start[i]:end[i]]``
    and belongs to text ``doc[i]``; the words of text d are ``first[d]:first[d + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        base = self.offsets[0]
        self.offsets = self.offsets - base
        size = int(self.offsets[-1])
        self.buf = np.frombuffer(data, dtype=np.uint8)[base:base + size] if size else np.zeros(0, np.uint8)
        if lower:
            self.buf = LOWER[self.buf]
        blank = BLANK[self.buf]
        edge = np.ones(size + 1, dtype=bool)  # a blank or the border of a text before byte i
        edge[1:] = blank
        edge[self.offsets] = True
        self.start = np.flatnonzero(~blank & edge[:-1])
        edge[:-1] = blank  # the same after byte i - 1
        edge[self.offsets] = True
        self.end = np.flatnonzero(~blank & edge[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.buf, self.start, self.end)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of every run of ``size`` consecutive words within one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        whole = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        total = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(_FACTOR) + hashes[k:k + n]
        return whole, mix(total[whole])

    def spaced(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words joined by single spaces: bytes, and each word's new start and end.

        The byte after a word's last is a space in the new bytes, also after a text's last word.
        """
        size = self.end - self.start
        end = np.cumsum(size + 1) - 1
        start = end - size
        out = np.full(int(end[-1]) + 1 if len(end) else 0, 32, dtype=np.uint8)
        target = np.ones(len(out), dtype=bool)
        target[end] = False
        out[target] = self.buf[~BLANK[self.buf]]
        return out, start, end

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words for which ``kept`` is true, joined by single spaces."""
        data, start, end = self.spaced()
        at = np.flatnonzero(kept)
        size = end[at] - start[at] + 1  # with the space behind
        size[np.flatnonzero(np.diff(self.doc[at], append=-1))] -= 1
        texts = len(self.offsets) - 1
        offsets = np.concatenate([[0], np.cumsum(np.bincount(self.doc[at], size, texts))]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets.tobytes()),
                                                                pa.py_buffer(data[ragged(start[at], size)].tobytes())]).cast(pa.string())
