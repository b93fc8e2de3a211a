"""Tables kept as large blocks of rows, for steps that work on whole numpy arrays.

A block is a few megabytes of a table's rows in one binary cell. Steps that compare
values across blocks send each block's distinct hashes to buckets by range of hash,
and get back an answer per hash; so a value held by very many rows costs a bucket
one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.stages import Stage
from adfunnel.llm.words import text_slices


def store_blocks(rows: DataFrame, text_col: str = "text", max_bytes: int = 6 << 20, level: int = 1) -> Stage:
    """Write ``rows`` as a table of blocks: block number, size of the texts in bytes, and the rows with all columns.

    ``level`` is that of the compression; higher ones suit blocks that are read or moved several times.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
        for piece in text_slices(batches, text_col, max_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, piece.schema, options=options) as writer:
                writer.write_batch(piece)
            yield pa.record_batch([pa.array([piece.column(text_col).nbytes], pa.int64()),
                                   pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["bytes", "rows"])

    return Stage(rows.mapInArrow(run, "bytes long, rows binary").withColumn("block", F.monotonically_increasing_id()), "blocks")


def open_block(data: bytes) -> pa.RecordBatch:
    """The rows of a block."""
    with pa.ipc.open_stream(data) as reader:
        return reader.read_next_batch()


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; equal high bytes cost next to nothing."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers given to ``pack``."""
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, -1).T).reshape(-1).view(kind)


def pack_sorted(values: np.ndarray) -> bytes:
    """``pack`` for ascending unsigned 64-bit numbers."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """The numbers given to ``pack_sorted``."""
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of hashes begins in a sorted array, and its end."""
    bounds = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def by_block(answers: DataFrame) -> DataFrame:
    """(block, answers): the bucket answers of each block, a list of (bucket, answer)."""
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias("answers"))
