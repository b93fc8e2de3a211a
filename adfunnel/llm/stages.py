"""Intermediate tables of multi-step jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import work_path

# Frees a write's shuffle files as soon as the write ends: nothing reads them again.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stage:
    """A table written once as Parquet; ``df`` scans it and ``discard`` removes it when nothing needs it any more.

    Writing cuts the lineage, so a lost executor costs a re-read of shared
    files and not a repeat of the steps before.
    """

    def __init__(self, df: DataFrame, label: str):
        spark = df.sparkSession
        self.spark = spark
        self.path = work_path(spark, "llm", label, fresh=True)
        before = spark.conf.get(_CLEANUP, None)
        spark.conf.set(_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(self.path)
        finally:
            if before is None:
                spark.conf.unset(_CLEANUP)
            else:
                spark.conf.set(_CLEANUP, before)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Remove the table that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
