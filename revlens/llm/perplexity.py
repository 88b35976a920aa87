"""Rate text quality by its perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, one for each
language.  Tasks count n-grams of the trusted texts and Spark adds them up.  The
distinct n-grams of the corpus get their probabilities by joins with the counts, sharded
by n-gram, one order after another.  Documents then sum up the logarithms of their
n-grams against one shard of probabilities after another, each of at most
``shard_rows`` rows, so no task ever holds more of the model than that.

A document is kept if its perplexity is within a quantile of the trusted documents in its
language, with some slack because the model knows those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import slices, string_buffers
from revlens.session import shared_dir
from revlens.sources.tables import table_path

ORDER = 4  # bytes of an n-gram: its code is a number of 32 bits


def codes(data: np.ndarray) -> np.ndarray:
    """Code of every run of four bytes; the last byte is the lowest."""
    d = data.astype(np.uint32)
    pairs = d[:-1] << np.uint32(8) | d[1:]
    return pairs[:-2] << np.uint32(16) | pairs[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and language the n-grams with their counts in trusted and in all texts."""
    total: dict[str, list] = {}

    def add(lang: str, code: np.ndarray, trusted: np.ndarray, everywhere: np.ndarray) -> None:
        parts = total.setdefault(lang, [])
        parts.append((code, trusted, everywhere))
        if len(parts) > 8:
            total[lang] = [merge(parts)]

    def merge(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return code, *(np.bincount(where, np.concatenate([p[i] for p in parts]), minlength=len(code)) for i in (1, 2))

    for batch in slices(batches, "text"):
        data, offsets = string_buffers(batch.column("text"))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        langs = np.array(batch.column("lang").to_pylist())
        for lang in set(langs):
            for good in (False, True):
                rows = np.flatnonzero((langs == lang) & (trusted == good))
                grams = [codes(data[offsets[r]: offsets[r + 1]]) for r in rows if offsets[r + 1] - offsets[r] >= ORDER]
                if grams:
                    code, n = np.unique(np.concatenate(grams), return_counts=True)
                    add(lang, code, n * good, n)
    for lang, parts in total.items():
        code, good, _ = merge(parts)
        yield pa.record_batch({"lang": pa.array([lang] * len(code)), "gram": pa.array(code.astype(np.int64)), "n": pa.array(good.astype(np.int64))})


def kneser_ney(grams: DataFrame) -> DataFrame:
    """Probabilities of ``grams`` (lang, gram, n), n the count in trusted text, which may be 0.

    Lower orders count in how many different ways an n-gram is continued to the left.  Discounts
    for counts of one, two and more come from the counts of counts of each order and language.
    """
    rows = grams.select("lang", "gram").withColumn("p", F.lit(1 / 256))
    counts = {ORDER: grams.where("n > 0").select("lang", F.col("gram").alias("g"), F.col("n").alias("c"))}
    for k in range(ORDER - 1, 0, -1):
        mask = F.lit((1 << 8 * k) - 1)
        counts[k] = counts[k + 1].groupBy("lang", F.col("g").bitwiseAND(mask).alias("g")).agg(F.count("*").alias("c"))
    for k in range(1, ORDER + 1):
        seen = counts[k]
        having = [F.count_if(F.col("c") == i).cast("double") for i in (1, 2, 3, 4)]
        of = seen.groupBy("lang").agg(*[h.alias(f"n{i}") for i, h in enumerate(having, 1)])
        y = F.coalesce(F.try_divide("n1", F.col("n1") + 2 * F.col("n2")), F.lit(0.5))
        cut = [F.least(F.greatest(F.coalesce(i - (i + 1) * y * F.try_divide(f"n{i + 1}", f"n{i}"), F.lit(0.5 * i)), F.lit(0.1)), F.lit(i - 0.05)) for i in (1, 2, 3)]
        of = of.select("lang", *[c.alias(f"d{i}") for i, c in enumerate(cut, 1)])
        discount = F.when(F.col("c") == 1, F.col("d1")).when(F.col("c") == 2, F.col("d2")).otherwise(F.col("d3"))
        seen = seen.join(F.broadcast(of), "lang").withColumn("d", discount)  # one row for each language
        context = (seen.groupBy("lang", F.shiftright("g", 8).alias("h"))
                   .agg(F.sum("c").alias("all"), F.sum("d").alias("freed")))
        rows = rows.withColumn("g", F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))).withColumn("h", F.shiftright("g", 8))
        rows = rows.join(seen.select("lang", "g", (F.col("c") - F.col("d")).alias("kept")), ["lang", "g"], "left").join(context, ["lang", "h"], "left")
        p = F.when(F.col("all").isNull(), F.col("p")).otherwise((F.coalesce("kept", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("all"))
        rows = rows.select("lang", "gram", p.alias("p"))
    return rows


def _sum_logs(shard: dict[str, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = string_buffers(batch.column("text"))
            logs = batch.column("logs").to_numpy().copy()
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                if lang in shard and offsets[i + 1] - offsets[i] >= ORDER:
                    known, log = shard[lang]
                    code = codes(data[offsets[i]: offsets[i + 1]])
                    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                    logs[i] += log[at][known[at] == code].sum()
            columns = {c: batch.column(c) for c in batch.schema.names}
            yield pa.record_batch({**columns, "logs": pa.array(logs)})
    return run


def rate_perplexity(spark: SparkSession, docs: DataFrame, labels: DataFrame, quantile: float = 0.99,
                    slack: float = 1.1, shard_rows: int = 2_000_000) -> DataFrame:
    """Perplexity of ``docs`` (doc_id, text, lang) by byte: doc_id, lang, perplexity, threshold and kept.

    Trusted are the documents that ``labels`` (doc_id, quality) give quality 1.  A text of fewer
    than four bytes, or null, has no perplexity and isn't kept.  A null language is one of
    its own (an empty string).  Without trusted text in a language all its documents are kept.
    """
    shared_dir(spark)
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("trusted", F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    # labels grow with the corpus, so this join is planned as a shuffle at every size
    marked = texts.join(trusted.hint("merge"), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    grams = marked.select("lang", "text", "trusted").mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    model = kneser_ney(grams).select("lang", "gram", F.log("p").alias("log")).checkpoint()

    scored = texts.withColumn("logs", F.lit(0.0))
    shards = max(1, -(-model.count() // shard_rows))
    for i in range(shards):
        rows = model.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == i).toArrow()
        part = {}
        langs = np.array(rows.column("lang").to_pylist())
        gram, log = rows.column("gram").to_numpy(), rows.column("log").to_numpy()
        for lang in set(langs):
            of = np.flatnonzero(langs == lang)
            of = of[np.argsort(gram[of])]
            part[lang] = (gram[of].astype(np.uint32), log[of])
        scored = scored.mapInArrow(_sum_logs(part), "doc_id long, lang string, text string, logs double")
    runs = F.octet_length("text") - (ORDER - 1)
    rated = scored.select("doc_id", "lang", F.when(runs > 0, F.exp(-F.col("logs") / runs)).alias("perplexity")).checkpoint()
    limits = rated.join(trusted, "doc_id").groupBy("lang").agg((slack * F.percentile_approx("perplexity", quantile, 10000)).alias("threshold"))
    return rated.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold",
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept"))


def run_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity verdicts on all documents, by a model of those labelled as good."""
    return rate_perplexity(spark, spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
