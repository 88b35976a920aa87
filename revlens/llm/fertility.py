"""Quality rules from how a public tokenizer takes a text.

Text in a language that the vocabulary knows splits into long tokens, few of them
single bytes, in a varied mix.  Each document gets characters per token, the share
of byte-fallback tokens and the entropy of its tokens as a share of the most that
so many tokens can have.  Every language has its own bands for the three, drawn
around the middle half of all its distinct texts; a document outside one is rejected.
Plain counts of words, symbols, repeated lines and repeated passages come along, and
two fixed rules on them go first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import Words, slices, windows
from revlens.session import shared_dir
from revlens.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
RUN = 8  # words of a passage that counts as repeated
# The least spread that the middle half counts with, so that many near copies don't close a band:
# three times as much to either side of the middle holds nearly all ordinary texts of a language.
MEASURES = {"chars_per_token": 0.15, "byte_share": 0.01, "entropy": 0.1}
COLUMNS = ("doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double")


def repeat_words(hashes: np.ndarray) -> int:
    """Words that lie in a run of eight words found at least twice."""
    runs = windows(hashes, RUN)
    if len(runs) < 2:
        return 0
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + RUN, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def dup_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def entropy_share(tokens: np.ndarray) -> float | None:
    """Entropy of the tokens over the most that so many tokens can have; null for fewer than two."""
    if len(tokens) < 2:
        return None
    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return float(-(share * np.log(share)).sum() / np.log(len(tokens)))


def _measure(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        single = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
        symbol = np.zeros(256, np.int64)
        symbol[list(SYMBOLS.encode())] = 1
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), fold=False)
            hashes = words.hashes()
            inside = np.concatenate([[0], np.cumsum(~words.gap & (words.data & 0xC0 != 0x80))])[words.offsets]
            symbols = np.concatenate([[0], np.cumsum(symbol[words.data])])[words.offsets]
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [np.array(t, np.int64) for t in pieces.encode(texts, num_threads=1)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "text_key": batch.column("text_key"),
                "n_words": np.diff(words.first), "word_chars": np.diff(inside), "n_symbols": np.diff(symbols),
                "n_dup_lines": pa.array([dup_lines(t) for t in texts], pa.int64()),
                "n_repeat_words": pa.array([repeat_words(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], pa.int64()),
                "n_tokens": pa.array([len(t) for t in tokens], pa.int64()),
                "chars_per_token": pa.array([len(x) / len(t) if len(t) else None for x, t in zip(texts, tokens)], pa.float64()),
                "byte_share": pa.array([float(single[t].mean()) if len(t) else None for t in tokens], pa.float64()),
                "entropy": pa.array([entropy_share(t) for t in tokens], pa.float64())})
    return run


def fertility_verdicts(spark: SparkSession, docs: DataFrame, model_file: str, width: float = 3.0) -> DataFrame:
    """Measure ``docs`` (doc_id, text, lang) and decide which to keep.

    A band reaches ``width`` times the middle half's spread beyond it on either side,
    per language over all distinct texts that pass the fixed rules (fewer than 20 words, or
    over 30% of the words in repeated passages, fails).  A null language has bands of
    its own.  A null or empty text has zero counts, null measures and fails.
    """
    shared_dir(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    rows = docs.mapInArrow(_measure(model), COLUMNS)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).checkpoint()
    quarters = [F.percentile_approx(m, [0.25, 0.75], 10000).alias(f"{m}_mid") for m in MEASURES]
    texts = rows.where("not base_failed").select("lang", "text_key", *MEASURES).distinct()
    bands = texts.groupBy(F.col("lang").alias("band_lang")).agg(*quarters)
    judged = rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    inside = ~F.col("base_failed")
    for m, least in MEASURES.items():
        low, high = F.col(f"{m}_mid")[0], F.col(f"{m}_mid")[1]
        reach = width * F.greatest(high - low, F.lit(least))
        inside &= F.coalesce(F.col(m).between(low - reach, high + reach), F.lit(True))
    return judged.withColumn("kept", inside).drop("text_key", "band_lang", *[f"{m}_mid" for m in MEASURES])


def run_fertility_verdicts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Quality verdicts on all documents with the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    judged = fertility_verdicts(spark, spark.read.parquet(table_path(root, "documents")), model_file)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "lang", "n_tokens", *MEASURES)
