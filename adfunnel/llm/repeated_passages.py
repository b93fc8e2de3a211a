"""Passages that repeat an earlier document word for word, found by fixed-block anchors.

Every document is cut into short blocks of words that don't overlap; they are the
index. Every run of as many words, at any place of any document, probes it. A
passage of twice a block's length less one holds a whole block wherever it
starts, so no repeat of that length is missed. Hits are then extended: the
windows of full length around them are compared between documents, and windows
that overlap join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.blocks import (by_block, bucket_edges, open_block, pack, pack_sorted, store_blocks, unpack, unpack_sorted)
from adfunnel.llm.stages import Stage, table
from adfunnel.llm.words import Words, ragged

_BUCKET_WORDS = 2_000_000
_NO_ID = np.iinfo(np.int64).max
_CUT = np.uint64(0xFFFFFFFFFFFF0000)  # an anchor's hash needs 48 bits: what it finds is compared in full later


def _group_min(inverse: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    out = np.full(groups, _NO_ID, np.int64)
    np.minimum.at(out, inverse, values)
    return out


class _Block:
    """The words of a block of documents and the hashes of its anchors and windows."""

    def __init__(self, data: bytes, id_col: str, text_col: str, window: int):
        self.rows, self.window, self.anchor = open_block(data), window, (window + 1) // 2
        self.words = Words(self.rows.column(text_col))
        self.hashes = self.words.hashes()
        ids = self.rows.column(id_col).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.owner = ids[self.words.doc]
        self.probe_at, probes = self.words.windows(self.hashes, self.anchor)
        self.probes, self.probe = np.unique(probes & _CUT, return_inverse=True)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct probe: whether it is an index block somewhere, and whether several documents have it."""
        indexed = np.zeros(len(self.probes), dtype=bool)
        place = self.probe_at - self.words.first[self.words.doc[self.probe_at]]
        indexed[self.probe[place % self.anchor == 0]] = True
        owner = self.owner[self.probe_at]
        some = np.zeros(len(self.probes), np.int64)
        some[self.probe] = owner
        several = np.zeros(len(self.probes), dtype=bool)
        several[self.probe[some[self.probe] != owner]] = True
        return indexed, several

    def windows(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of the windows that hold an anchor shared between documents."""
        hit = np.zeros(len(self.words) + 1, dtype=np.int64)
        hit[self.probe_at] = _answer_bits(answers, len(self.probes))[self.probe]
        before = np.concatenate([[0], np.cumsum(hit)])
        at, hashes = self.words.windows(self.hashes, self.window)
        near = before[at + self.window - self.anchor + 1] > before[at]
        return at[near], hashes[near]


def _answer_bits(answers: list[dict] | None, total: int) -> np.ndarray:
    """One bit per distinct hash of a block, from its buckets' answers in order."""
    out, at = np.zeros(total, dtype=bool), 0
    for part in answers or []:
        size = int.from_bytes(part["answer"][:4], "little")
        out[at:at + size] = np.unpackbits(np.frombuffer(part["answer"][4:], np.uint8), count=size)
        at += size
    return out


def _answers(blocks: list[int], bucket: int, sizes: list[int], bits: np.ndarray) -> pa.Table:
    ends = np.cumsum(sizes)
    packed = [n.to_bytes(4, "little") + np.packbits(bits[e - n:e]).tobytes() for n, e in zip(sizes, ends.tolist(), strict=True)]
    return pa.table({"block": pa.array(blocks, pa.int64()), "bucket": pa.array([bucket] * len(blocks), pa.int32()),
                     "answer": pa.array(packed, pa.binary())})


def _shared_anchors(group: pa.Table) -> pa.Table:
    """Which hashes are an index block in some document and occur in another one."""
    hashes = [unpack_sorted(x) for x in group.column("hashes").to_pylist()]
    sizes = [len(x) for x in hashes]
    flags = np.concatenate([unpack(x, np.uint8) for x in group.column("flags").to_pylist()])
    distinct, inverse, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    indexed, several = np.zeros(len(distinct), dtype=bool), count > 1
    indexed[inverse[flags & 1 > 0]] = True
    several[inverse[flags & 2 > 0]] = True
    return _answers(group.column("block").to_pylist(), group.column("bucket")[0].as_py(), sizes, (indexed & several)[inverse])


def _earlier_windows(group: pa.Table) -> pa.Table:
    """Which hashes occur in a document with a smaller id than any that the asking block has."""
    hashes = [unpack_sorted(x) for x in group.column("hashes").to_pylist()]
    owner = np.concatenate([unpack(x, np.int64) for x in group.column("flags").to_pylist()])
    distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    return _answers(group.column("block").to_pylist(), group.column("bucket")[0].as_py(), [len(x) for x in hashes],
                    _group_min(inverse, owner, len(distinct))[inverse] < owner)


def remove_repeated_passages(docs: DataFrame, window: int = 13, layout: bool = True, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` without the words that repeat a document of a smaller id.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller id. All runs are judged on the texts as given. With
    ``layout``, a word goes with the white space before it and all else stays as
    it is; without, the words left are joined by single spaces. All columns stay, and ``n_words``
    (words given) and ``n_removed`` are added, replacing columns of these names. A null text
    becomes an empty one; rows with equal ids don't remove each other's words, and
    a null id counts as the largest.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    docs = docs.drop("n_words", "n_removed")
    store = store_blocks(docs, text_col)
    buckets = 1 + (store.df.agg(F.sum("bytes")).first()[0] or 0) // (6 * _BUCKET_WORDS)
    question = "block long, bucket int, hashes binary, flags binary"

    def ask(number: int, hashes: np.ndarray, flags: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = bucket_edges(hashes, buckets)
        cuts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        yield pa.record_batch([pa.array([number] * len(cuts), pa.int64()), pa.array([k for k, _ in cuts], pa.int32()),
                               pa.array([pack_sorted(hashes[c]) for _, c in cuts], pa.binary()),
                               pa.array([pack(flags[c]) for _, c in cuts], pa.binary())], names=["block", "bucket", "hashes", "flags"])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())

    def ask_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            block = _Block(row["rows"], id_col, text_col, window)
            indexed, several = block.anchors()
            yield from ask(row["block"], block.probes, indexed + np.uint8(2) * several)

    def ask_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            block = _Block(row["rows"], id_col, text_col, window)
            at, hashes = block.windows(row["anchors"])
            distinct, inverse = np.unique(hashes, return_inverse=True)
            yield from ask(row["block"], distinct, _group_min(inverse, block.owner[at], len(distinct)))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            block = _Block(row["rows"], id_col, text_col, window)
            at, hashes = block.windows(row["anchors"])
            distinct, inverse = np.unique(hashes, return_inverse=True)
            owner = block.owner[at]
            repeats = at[_answer_bits(row["answers"], len(distinct))[inverse] | (owner > _group_min(inverse, owner, len(distinct))[inverse])]
            edge = np.zeros(len(block.words) + 1, dtype=np.int64)
            edge[repeats] += 1
            np.add.at(edge, repeats + window, -1)
            yield _without(block, np.cumsum(edge[:-1]) > 0, layout, text_col)

    answer = "block long, bucket int, answer binary"
    anchors = Stage(by_block(store.df.select("block", "rows").mapInArrow(ask_anchors, question)
                             .groupBy("bucket").applyInArrow(_shared_anchors, answer))
                    .withColumnRenamed("answers", "anchors"), "anchors")
    asked = store.df.select("block", "rows").join(anchors.df, "block", "left")
    windows = Stage(by_block(asked.mapInArrow(ask_windows, question).groupBy("bucket").applyInArrow(_earlier_windows, answer)), "windows")
    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    return asked.join(windows.df, "block", "left").mapInArrow(remove, schema)


def _without(block: _Block, gone: np.ndarray, layout: bool, text_col: str) -> pa.RecordBatch:
    """The block's rows with the texts that are left when the words in ``gone`` go."""
    words, docs = block.words, len(block.rows)
    total, kept = np.diff(words.first), np.flatnonzero(~gone)
    if layout:
        start = np.concatenate([[0], words.end[:-1]])
        filled = np.flatnonzero(total)
        start[words.first[filled]] = words.offsets[filled]
        edge = np.zeros(len(words.buf) + 1, dtype=np.int8)
        np.add.at(edge, start[gone], 1)
        np.add.at(edge, words.end[gone], -1)
        stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
        text = words.buf[stays]
        offsets = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
    else:
        data, start, end = words.spaced()
        size = end[kept] - start[kept] + 1  # with the space behind
        size[np.flatnonzero(np.diff(words.doc[kept], append=-1))] -= 1
        text = data[ragged(start[kept], size)]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(words.doc[kept], size, docs).astype(np.int64))])
    array = pa.Array.from_buffers(pa.large_string(), docs, [None, pa.py_buffer(offsets.astype(np.int64).tobytes()),
                                                            pa.py_buffer(text.tobytes())]).cast(pa.string())
    names = [*block.rows.schema.names, "n_words", "n_removed"]
    columns = [array if name == text_col else block.rows.column(name) for name in block.rows.schema.names]
    return pa.record_batch([*columns, pa.array(total), pa.array(total - np.bincount(words.doc[kept], minlength=docs))], names=names)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the text that is left."""
    rows = remove_repeated_passages(table(spark, base, "documents").select("doc_id", "text"), layout=False)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
