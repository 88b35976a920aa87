"""Runs of repeating words against a plain search."""

from __future__ import annotations

import random

import pyarrow as pa

from revlens.llm.repeats import CommonExtensions, collapse_batch, collapse_runs, find_runs


def every_run(words):
    """All runs, by trying each period at each place."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if at > start and length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            at += at == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(rng, size, letters):
    words = []
    while len(words) < size:
        part = [rng.randrange(letters) for _ in range(rng.choice([1, 1, 2, 3, 5]))]
        words += part * rng.choice([1, 1, 3, 5, 8]) + part[:rng.randint(0, len(part))]
    return words[:size]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        words = repetitive(rng, rng.randint(1, 60), rng.choice([1, 2, 3, 30]))
        assert [tuple(r) for r in find_runs(words).tolist()] == every_run(words), words


def test_common_extensions_equal_comparing_word_by_word():
    rng = random.Random(6)
    words = repetitive(rng, 80, 3)
    common = CommonExtensions(words)
    for i in range(80):
        for j in range(80):
            if i != j:
                same = next((k for k in range(80 - max(i, j)) if words[i + k] != words[j + k]), 80 - max(i, j))
                assert common.between(i, j) == same


def test_texts_of_a_batch_stay_apart():
    rng = random.Random(7)
    texts = [" ".join(f"w{w}" for w in repetitive(rng, rng.randint(0, 90), rng.choice([2, 200]))) for _ in range(200)] + [None, "", " \n\t"]
    found, _ = collapse_batch(pa.array(texts))
    assert found == [every_run((t or "").split()) for t in texts]


def test_odd_documents(spark):
    long = ["unlike"] + [str(i % 3000) for i in range(60_000)]
    rows = [(1, "go go go go go go now", "x"), (1, "go go go go go go now", "x"), (None, "a b a b a b a b\ta", "x"), (3, None, "x"), (4, "", "x"),
            (5, "caf\u00e9\u00a0x \u00a0 one  two", "x"), (6, " ".join(long), "x")]
    out = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in out]
    assert got == [(1, [(0, 6, 1)], "go now")] * 2 + [(None, [(0, 9, 2)], "a b"), (3, [], ""), (4, [], ""), (5, [], "caf\u00e9\u00a0x \u00a0 one two"),
                                                    (6, [(1, 60_000, 3000)], " ".join(long[:3001]))]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
