"""Stages of the corpus pipeline on documents that share an id or have none.  All texts are made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import drop_benchmark_leaks, drop_toxic, keep_one_of_near_copies

SCHEMA = "doc_id long, text string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_leaks_go_by_text_not_by_id_alone(spark, tmp_path):
    rng = random.Random(1)
    item, clean = sentence(rng, 20), sentence(rng, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, clean), (1, f"{clean} {item}"), (None, f"{item} {clean}"), (None, clean)]
    kept = drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(kept, key=str) == sorted([(1, clean), (None, clean)], key=str)


def test_toxic_texts_go_by_text_not_by_id_alone(spark, tmp_path):
    rng = random.Random(2)
    bad = ["zzyx", "qwop", "vurk"]  # stand for insults
    toxic = [" ".join(rng.choice(bad) if rng.random() < 0.5 else w for w in sentence(rng, 40).split()) for _ in range(102)]
    clean = [sentence(rng, 40) for _ in range(102)]
    rows = [(i, text) for i, text in enumerate(toxic[:100] + clean[:100])]
    spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows += [(500, toxic[100]), (500, clean[100]), (None, toxic[101]), (None, clean[101])]
    kept = {r["text"] for r in drop_toxic(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()}
    assert kept >= set(clean[100:]) and not kept & set(toxic[100:])


def test_one_near_copy_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    text, other = sentence(rng, 100), sentence(rng, 100)
    rows = [(1, text), (2, text + " end"), (2, other), (None, text + " last"), (None, sentence(rng, 100))]
    kept = [r["text"] for r in keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    assert len(kept) == 3 and other in kept and sum(t.startswith(text) for t in kept) == 1
