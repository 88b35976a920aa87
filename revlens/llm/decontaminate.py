"""Find benchmark items in documents, exact or with a few edits.

Texts are compared with A-Z in lower case and runs of white space as one space.  An
item of m bytes that occurs with at most k edits shares at least m - q + 1 - k*q of its
q-grams with that place, all within k diagonals (q-gram lemma).  So shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach the bound are
aligned.  The items are looked up by every task; a benchmark over ``part_bytes`` is
taken in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import Words, mix, slices
from revlens.sources.tables import table_path

# Bytes of a q-gram, at most 8 to fit a 64-bit number.  Short items need shorter ones to share any within their edits.
GRAMS = (8, 5, 3, 2, 1)
FILTER = 1 << 22


class Plain:
    """A string column as bytes with single spaces; ``place`` maps them back, ``first`` bounds the texts."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        after_gap = np.ones(len(words.gap), bool)
        after_gap[1:] = words.gap[:-1]
        opens = words.offsets[:-1]
        after_gap[opens[opens < len(after_gap)]] = True
        self.place = np.flatnonzero(~(words.gap & after_gap))
        self.data = np.where(words.gap, np.uint8(32), words.data)[self.place]
        self.first = np.searchsorted(self.place, words.offsets)
        self.start_char = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        self.offsets = words.offsets

    def grams(self, q: int) -> tuple[np.ndarray, np.ndarray]:
        """The q-grams that lie within one text, and where they start."""
        if len(self.data) < q:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        code, width = self.data.astype(np.uint64), 1
        while width < q:
            step = min(width, q - width)
            code, width = code[:-step] | code[step:] << np.uint64(8 * step), width + step
        inside = np.ones(len(code), bool)
        for b in range(1, q):
            edge = self.first[1:-1] - b
            inside[edge[(edge >= 0) & (edge < len(code))]] = False
        at = np.flatnonzero(inside)
        return code[at], at

    def stands_alone(self, text: int, start: int, end: int) -> bool:
        """Whether a stretch of a text neither starts nor ends within a word."""
        return (start == self.first[text] or self.data[start - 1] == 32) and (end == self.first[text + 1] or self.data[end] == 32)


def edits_to_fit(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Least edits that turn the item into some stretch of the text: (edits, start, end), or null over ``most``."""
    found = text.tobytes().find(item.tobytes())
    if found >= 0:
        return 0, found, found + len(item)
    n = len(text)
    cost, origin, steps = np.zeros(n + 1, np.int64), np.arange(n + 1), np.arange(n + 1)
    for i, letter in enumerate(item, 1):
        change = np.concatenate([[i], cost[:-1] + (text != letter)])
        skip = cost + 1
        best = np.minimum(change, skip)
        source = np.where(change <= skip, np.concatenate([[0], origin[:-1]]), origin)
        # a run of inserted bytes: the least of best[j] + (i - j) to the left
        packed = np.minimum.accumulate((best - steps) * (n + 1) + steps)
        left = packed % (n + 1)
        cost, origin = best[left] + steps - left, source[left]
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def _find(ids: list, texts: list[str], percent: int, q: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Plain(pa.array(texts, pa.string()))
        size = np.diff(items.first)
        edits = size * percent // 100
        bound = size - q + 1 - edits * q
        gram, at = items.grams(q)
        order = np.argsort(gram, kind="stable")
        gram, at = gram[order], at[order]
        item = np.searchsorted(items.first, at, "right") - 1
        place = at - items.first[item]
        maybe = np.zeros(FILTER, bool)
        maybe[(mix(gram) & np.uint64(FILTER - 1)).astype(np.int64)] = True
        for batch in slices(batches, "text"):
            docs = Plain(batch.column("text"))
            code, pos = docs.grams(q)
            hit = maybe[(mix(code) & np.uint64(FILTER - 1)).astype(np.int64)]
            code, pos = code[hit], pos[hit]
            low, high = np.searchsorted(gram, code, "left"), np.searchsorted(gram, code, "right")
            times = high - low
            which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
            pos, of = np.repeat(pos, times), item[which]
            width = edits[of] + 1
            band = (pos - place[which]) // width  # bands reach over two widths, so each diagonal lies in two
            bands = len(docs.data) + 4
            keys, count = np.unique(np.concatenate([of * bands + band + 2, of * bands + band + 1]), return_counts=True)
            enough = count >= bound[keys // bands]
            rows = {}
            for key in keys[enough].tolist():
                i, diagonal = key // bands, (key % bands - 2) * int(edits[key // bands] + 1)
                k, m = int(edits[i]), int(size[i])
                middle = min(max(diagonal + k + m // 2, 0), len(docs.data) - 1)
                doc = int(np.searchsorted(docs.first, middle, "right")) - 1
                a, b = max(diagonal - k, int(docs.first[doc])), min(diagonal + 3 * k + 2 + m, int(docs.first[doc + 1]))
                fit = edits_to_fit(items.data[items.first[i]: items.first[i + 1]], docs.data[a:b], k) if b > a else None
                if fit and (k or docs.stands_alone(doc, a + fit[1], a + fit[2])):
                    char = docs.start_char
                    span = [int(char[docs.place[x]] - char[docs.offsets[doc]]) for x in (a + fit[1], a + max(fit[2] - 1, 0))]
                    rows[doc, i, span[0]] = min(rows.get((doc, i, span[0]), (k + 1, 0)), (fit[0], span[1] + 1))
            doc_ids = batch.column("doc_id")
            yield pa.record_batch({
                "doc_id": doc_ids.take(pa.array([d for d, _, _ in rows], pa.int64())),
                "item_id": pa.array([ids[i] for _, i, _ in rows], pa.int64()),
                "start": pa.array([s for _, _, s in rows], pa.int64()),
                "end": pa.array([e for _, e in rows.values()], pa.int64()),
                "edits": pa.array([e for e, _ in rows.values()], pa.int64())})
    return run


def find_items(docs: DataFrame, benchmark: DataFrame, percent: int = 10, part_bytes: int = 32 << 20) -> DataFrame:
    """Places of ``benchmark`` items (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, item_id, start and end (characters of the text) and edits, one row
    for each place with at most ``percent`` edits by length.  Null and empty texts and items match nothing, and an
    item too short for an edit matches exactly, as whole words.  Repeated rows are each searched.  Items are taken by the
    length of their q-grams, each length in passes of about ``part_bytes``.
    """
    plain = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain.alias("text")).where("text <> ''").distinct()
    size = F.octet_length("text")
    edits = F.floor(size * percent / 100)
    items = items.withColumn("q", F.coalesce(*[F.when(q * (edits + 1) <= size, q) for q in GRAMS]))
    totals = items.groupBy("q").agg(F.sum(size)).collect()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for q, total in sorted(totals) or [(GRAMS[0], 0)]:
        parts = max(1, -(-total // part_bytes))
        for part in range(parts):  # each holds about part_bytes, whatever the size of the benchmark
            rows = items.where((F.col("q") == q) & (F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)).orderBy("item_id", "text").collect()
            found.append(texts.mapInArrow(_find([r["item_id"] for r in rows], [r["text"] for r in rows], percent, q),
                                          "doc_id long, item_id long, start long, end long, edits long"))
    return reduce(DataFrame.unionAll, found)


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents, with up to 10% edits."""
    return find_items(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
