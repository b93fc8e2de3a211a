"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Skip capturing a Python call site for every DataFrame call; it only enriches error messages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "adfunnel",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, else one under the warehouse.

    Executors write there and read each other's files, so it is never a
    machine-local temporary folder. A session without the setting gets
    ``<spark.sql.warehouse.dir>/_checkpoints``, which every executor of a
    cluster can reach as well.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key not in _ROOTS:
        root = spark.conf.get("spark.checkpoint.dir", None)
        root = (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        _ROOTS[key] = root
    return _ROOTS[key]


_ROOTS: dict[str, str] = {}


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` appends a unique run id."""
    segs = [checkpoint_root(spark), "adfunnel", *parts]
    if fresh:
        segs.append("run-" + uuid.uuid4().hex[:12])
    return "/".join(segs)


def output_path(spark: SparkSession, base: str, *parts: str) -> str:
    """Default place of a job's output: one folder per job and input folder, the same in every run."""
    return work_path(spark, *parts, "input-" + hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12])


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared folder and return a scan of it.

    Cuts the lineage like ``checkpoint()`` but stays columnar, and the upstream
    plan runs exactly once. Each call writes a fresh folder of its own.
    """
    path = work_path(df.sparkSession, "stages", label, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
