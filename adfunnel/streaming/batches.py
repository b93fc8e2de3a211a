"""How much a stream over files reads at once, and the settings that it starts with."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.readwriter import DataStreamReader

# Every micro-batch costs some seconds, however small it is. So a backlog is read in batches of this size, not file by file.
BATCH_BYTES = 1 << 30


def limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """``reader`` with at most so many files, or bytes of files, in a micro-batch; Spark takes one of the two limits."""
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Apply session settings within a ``with`` block and put back the old ones."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
