"""Prepare a corpus for training: five stages from raw documents to a mixed sample.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before kept
and ``root`` holds the other tables, and returns documents again.  ``run`` writes each
stage's result to the shared folder and reads it back, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontaminate import find_items
from revlens.llm.mixture import mix_sources
from revlens.llm.ngram_join import jaccard_components
from revlens.llm.passages import cut_passages, document_key
from revlens.llm.toxicity import score_severity
from revlens.session import scratch_path
from revlens.sources.tables import table_path


def by_key(docs: DataFrame) -> DataFrame:
    """The texts with their ``document_key()`` for an id: other texts may carry the same doc_id, or none."""
    return docs.select(document_key().alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key isn't among the ids of ``found``."""
    name = max(docs.columns, key=len) + "_"  # longer than any name in use
    gone = found.select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, document_key() == F.col(name), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that aren't toxic."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    labels = docs.select("doc_id", document_key().alias("key")).join(labels, "doc_id").select(F.col("key").alias("doc_id"), "toxic").distinct()
    return without(docs, score_severity(by_key(docs), labels).where("toxic"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least key, which names the group."""
    kept = without(docs, jaccard_components(spark, by_key(docs)).where("doc_id <> component_id"))
    # rows that repeat an id are copies too, unless their texts differ
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that another document keeps; a document of which no word is left goes."""
    return cut_passages(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without(docs, find_items(by_key(docs), spark.read.parquet(table_path(root, "benchmark"))))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """How many words of each document the mix by source weights takes."""
    return mix_sources(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns the last one's result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
