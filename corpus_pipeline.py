"""From raw documents to packed training sequences, as a chain of Spark stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, in the same columns; the last returns the sequences. Every stage's result is
written as a table before the next begins, so lost executors cost one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import decontaminate, language, packing, repeated_passages, simhash
from adfunnel.llm.stages import Stage, table


def readable(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language: those without any letter, which the language network rejects, go."""
    net = language.fit_language_model(docs)
    if not net.labels:  # no document names its language, so the network can't tell any text from one without letters
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify_languages(docs, net).where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages of 13 words or more that repeat an earlier document."""
    left = repeated_passages.remove_repeated_passages(docs, window=13)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, base, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", readable),
    ("near duplicates", distinct),
    ("repeated passages", without_repeats),
    ("benchmark passages", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``."""
    docs, last = table(spark, base, "documents"), None
    for name, stage in STAGES:
        done = Stage(stage(spark, docs, base), name.replace(" ", "-"))
        if last is not None:
            last.discard()
        docs, last = done.df, done
    return docs
