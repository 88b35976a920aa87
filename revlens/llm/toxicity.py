"""Grade how toxic a text is, by ordinal regression on sparse text features.

Features are the words of a text and their first four and six bytes, hashed into a
fixed number of cells; each counts once in a document.  A cumulative-link model has
one weight for each cell and a threshold for each step of severity:
``P(grade > k) = sigmoid(w.x - threshold[k])``.  Its sum over k is the expected severity.

Labels only say toxic or not.  The grades to learn from split the toxic documents by
how dense they are in words that hardly occur elsewhere.  The model is fitted on at
most ``sample_rows`` labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import Words, mix, slices
from revlens.sources.tables import table_path

CELLS = 1 << 22
GRADES = 3
USED = 4096  # cells that get a weight: those that tell the classes apart best
TOXIC = 0.5  # expected severity from which a document counts as toxic


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each word (three columns), the text it stands in, and each text's word count."""
    words = Words(column)
    start, length = words.starts, words.ends - words.starts
    data = np.concatenate([words.data, np.zeros(8, np.uint8)])
    code, cells = np.zeros(len(start), np.uint64), []
    for i in range(6):
        code = code << np.uint64(8) | np.where(i < length, data[start + i], 0).astype(np.uint64)
        if i in (3, 5):
            cells.append(mix(code + np.uint64(i)))
    cells = (np.stack([words.hashes(), *cells], axis=1) & np.uint64(CELLS - 1)).astype(np.int64)
    counts = np.diff(words.first)
    return cells, np.repeat(np.arange(len(counts)), counts), counts


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        cells, _, counts = features(batch.column("text"))
        each = [np.unique(part, return_counts=True) for part in np.split(cells, np.cumsum(counts)[:-1])]
        yield pa.record_batch({
            "toxic": batch.column("toxic"), "n_words": pa.array(counts, pa.int64()),
            "cells": pa.array([c for c, _ in each], pa.list_(pa.int64())),
            "times": pa.array([n for _, n in each], pa.list_(pa.int64()))})


def fit_cumulative_link(cell: np.ndarray, row: np.ndarray, grade: np.ndarray, width: int,
                        rounds: int = 300, shrink: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for binary features given as (row, cell) pairs, by gradient descent with momentum."""
    n = len(grade)
    above = (grade[:, None] > np.arange(GRADES)).astype(float)
    start = np.log((1 - above.mean(0) + 1 / n) / (above.mean(0) + 1 / n))
    theta = np.concatenate([np.zeros(width), np.maximum.accumulate(start + np.arange(GRADES) * 1e-3)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    cut = np.arange(GRADES + 1)
    for t in range(1, rounds + 1):
        score = np.bincount(row, theta[cell], minlength=n)
        p = 1 / (1 + np.exp(-np.clip(score[:, None] - theta[width:], -30, 30)))
        full = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        slope = np.hstack([np.zeros((n, 1)), p * (1 - p), np.zeros((n, 1))])
        at = np.arange(n)
        likely = np.maximum(full[at, grade] - full[at, grade + 1], 1e-9)
        rise, fall = slope[at, grade] / likely, slope[at, grade + 1] / likely
        by_row = rise - fall  # of the log likelihood by the score
        gradient = np.concatenate([np.bincount(cell, by_row[row], minlength=width) - shrink * n * theta[:width],
                                   [(fall[grade + 1 == k] if k else fall[:0]).sum() - rise[grade == k].sum() for k in cut[1:]]]) / n
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        theta[width:] = np.maximum.accumulate(theta[width:])  # thresholds stay in order
    return theta[:width], theta[width:]


def _fit(sample: pa.Table) -> pa.Table:
    toxic = sample.column("toxic").to_numpy() > 0
    lists = sample.column("cells").combine_chunks()
    cell = lists.flatten().to_numpy()
    times = sample.column("times").combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    n, bad = len(toxic), int(toxic.sum())
    if not 0 < bad < n:
        return pa.table({"cell": pa.array([], pa.int64()), "weight": pa.array([], pa.float64())})
    with_bad = np.bincount(cell[toxic[row]], minlength=CELLS)
    with_good = np.bincount(cell[~toxic[row]], minlength=CELLS)
    # chi-square of each cell against the classes, for cells that more than a few documents have
    seen = with_bad + with_good
    gap = with_bad - seen * bad / n
    apart = np.where((seen >= 5) & (gap > 0), gap ** 2 / np.maximum(seen * (bad / n) * (1 - bad / n) * (1 - seen / (n + 1)), 1e-9), 0)
    used = np.flatnonzero(apart > 10.8)  # one chance in a thousand for a cell without a meaning
    used = np.sort(used[np.argsort(-apart[used], kind="stable")[:USED]])
    place = np.full(CELLS, -1)
    place[used] = np.arange(len(used))
    marks = (with_bad >= 0.9 * seen)[cell] & (place[cell] >= 0)
    dense = np.bincount(row[marks], times[marks], minlength=n) / np.maximum(sample.column("n_words").to_numpy(), 1)
    grade = np.where(toxic, 1 + np.searchsorted(np.quantile(dense[toxic], np.arange(1, GRADES) / GRADES), dense), 0)
    kept = place[cell] >= 0
    weights, thresholds = fit_cumulative_link(place[cell[kept]], row[kept], np.minimum(grade, GRADES), len(used))
    return pa.table({"cell": pa.array(np.concatenate([used, -1 - np.arange(GRADES)])), "weight": pa.array(np.concatenate([weights, thresholds]))})


def _score(cells: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CELLS, np.float32)
        table[cells] = weights
        for batch in slices(batches, "text"):
            found, row, counts = features(batch.column("text"))
            hit = table[found] != 0
            pairs = np.unique((row[:, None] * CELLS + found)[hit])  # a feature counts once in a text
            score = np.bincount(pairs // CELLS, table[pairs % CELLS], minlength=len(counts))
            above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
            severity = above[:, np.isfinite(thresholds)].sum(axis=1) * (counts > 0)
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names if c != "text"}, "severity": pa.array(severity)})
    return run


def score_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """Expected severity, 0 to 3, of ``docs`` (doc_id, text): doc_id, severity and toxic.

    ``labels`` (doc_id, toxic) name documents to learn from; the ``sample_rows`` first by a
    hash of their id are used, null labels and null texts aside.  Without labels of both kinds every
    severity is 0, as is that of a text without words.  Each row is scored by itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = known.join(texts.where("text is not null").select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    sample = texts.join(F.broadcast(chosen), "doc_id").where("text is not null").select("toxic", "text")  # bounded by sample_rows
    sample = sample.mapInArrow(_sample_features, "toxic int, n_words long, cells array<long>, times array<long>")
    model = sample.groupBy().applyInArrow(_fit, "cell long, weight double").toPandas()
    weights, thresholds = model[model.cell >= 0], model[model.cell < 0].sort_values("cell", ascending=False)
    scale = thresholds.weight.to_numpy() if len(thresholds) else np.full(GRADES, np.inf)
    scored = texts.mapInArrow(_score(weights.cell.to_numpy(), weights.weight.to_numpy(), scale), "doc_id long, severity double")
    return scored.withColumn("toxic", F.col("severity") >= TOXIC)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of all documents, learned from the labelled ones."""
    return score_severity(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
