"""Tell the language of web pages by fusing four kinds of evidence.

* the main text, by byte trigrams of each language (naive Bayes, tempered: neighbouring
  trigrams aren't independent);
* the language that the markup declares;
* the suffix of the host (its last label);
* the host's own prior, smoothed towards its domain's and that towards the suffix's.

What a declaration or a place in the hierarchy says is counted over all pages, grouped by the
language that their text alone gives.  All evidence then adds up as logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.style_tree import branches
from revlens.llm.text import slices, string_buffers
from revlens.session import shared_dir
from revlens.sources.tables import table_path

CELLS = 1 << 16  # for hashed trigrams
TEMPER = 0.2  # weight of a trigram's logarithm
SMOOTH = 5.0  # pages that a parent's prior counts for


def cells(data: np.ndarray) -> np.ndarray:
    """Cell of every run of three bytes, with A-Z in lower case."""
    d = (data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)).astype(np.uint32)
    return ((d[:-2] * np.uint32(40503) + d[1:-1] * np.uint32(2531) + d[2:] * np.uint32(158)) & np.uint32(CELLS - 1)).astype(np.int64)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        data, offsets = string_buffers(batch.column("text"))
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            if offsets[i + 1] - offsets[i] > 2:
                counts.setdefault(lang, np.zeros(CELLS, np.int64))
                counts[lang] += np.bincount(cells(data[offsets[i]: offsets[i + 1]]), minlength=CELLS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.record_batch({"lang": pa.array([lang] * len(used)), "cell": pa.array(used), "n": pa.array(n[used])})


def _read_pages(logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            scores = []
            for html in batch.column("html").to_pylist():
                parts = branches(html)
                kinds = {k for _, k, _, _ in parts}
                text = "\n".join(t for _, k, t, _ in parts if k == ("main" if "main" in kinds else "open"))
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                total = logs[:, cells(data)].sum(axis=1) * TEMPER if len(data) > 2 else np.zeros(len(logs))
                scores.append(total - total.max(initial=-np.inf))
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names if c != "html"},
                                   "text_logs": pa.array(scores, pa.list_(pa.float64()))})
    return run


def identify_languages(spark: SparkSession, pages: DataFrame, docs: DataFrame, sample_texts: int = 1250) -> DataFrame:
    """Language of ``pages`` (page_id, url, html): page_id, lang, confidence, declared and text_lang.

    The text model learns from at most ``sample_texts`` different texts for each language of ``docs`` (text, lang),
    the first by a hash of the text.  A page without text has a null ``text_lang`` and rests on its other evidence; one without
    any gets the most common language.  A null url has no host.  Without labelled documents, ``lang`` is null.
    """
    shared_dir(spark)
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = known.select("lang", "key").distinct().withColumn("place", first).where(F.col("place") <= sample_texts).drop("place")
    sample = known.join(chosen, ["lang", "key"]).groupBy("lang", "key").agg(F.first("text").alias("text")).select("lang", "text")
    counts = sample.mapInArrow(_train, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), CELLS), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(dtype=int), counts["cell"]] += counts["n"]
    logs = np.log(table / table.sum(axis=1, keepdims=True))

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:]*://([^/?#:]*)", 1), F.lit("")))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                        F.col("html").cast("string").alias("html"))
    rows = rows.mapInArrow(_read_pages(logs), "page_id long, host string, declared string, text_logs array<double>")
    names = F.array(*map(F.lit, langs)) if langs else F.array().cast("array<string>")
    rows = rows.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    rows = rows.withColumn("text_lang", F.get(names, (F.array_position("text_logs", F.array_max("text_logs")) - 1).cast("int")))
    rows = rows.withColumn("sure", (F.size(F.array_distinct("text_logs")) > 1).cast("int"))
    rows = rows.withColumn("text_lang", F.when((F.col("sure") == 1) | (F.size(names) == 1), F.col("text_lang"))).checkpoint()

    if not langs:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"), "declared", "text_lang")
    tally = F.array(*[F.coalesce(F.sum(F.when(F.col("text_lang") == x, F.col("sure"))), F.lit(0)) for x in langs])
    overall = rows.agg(tally).first()[0]  # one number for each language
    overall = F.array(*[F.lit((n + 1) / (sum(overall) + len(langs))) for n in overall])
    prior = overall
    for place in ("suffix", "domain", "host"):  # each place's shares are drawn to those of the wider one
        rows = rows.join(rows.groupBy(place).agg(tally.alias(f"n_{place}")), place)
        total = F.aggregate(f"n_{place}", F.lit(0).cast("long"), lambda a, n: a + n)
        rows = rows.withColumn(f"p_{place}", F.zip_with(f"n_{place}", prior, lambda n, p: (n + SMOOTH * p) / (total + SMOOTH)))
        prior = F.col(f"p_{place}")
    # how likely a language is to be declared like this, up to a factor that all languages share
    rows = rows.join(rows.groupBy("declared").agg(tally.alias("n_declared")), "declared")
    said = F.zip_with("n_declared", overall, lambda n, p: (n + 1) / p)
    fused = F.zip_with(F.zip_with("text_logs", prior, lambda t, p: t + F.log(p)), said, lambda t, s: t + F.log(s))
    rows = rows.withColumn("fused", fused)
    best = F.array_max("fused")
    weight = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    return rows.select("page_id", F.get(names, (F.array_position("fused", best) - 1).cast("int")).alias("lang"), (1 / weight).alias("confidence"), "declared", "text_lang")


def run_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all pages, with text models from the documents."""
    return identify_languages(spark, spark.read.parquet(table_path(root, "pages")), spark.read.parquet(table_path(root, "documents")))
