"""Near copies and repeated passages against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import ngram_join
from revlens.llm.graph import components
from revlens.llm.ngram_join import first_runs, jaccard_components
from revlens.llm.passages import chains, cut_passages, repeated_spans, stretches

SCHEMA = "doc_id long, text string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeföß") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def shingles(text: str | None) -> set:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def by_hand(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[root(j)] = root(i)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def odd_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for group in range(6):
        base = words(rng, rng.choice([4, 12, 60, 200]))
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                text[rng.randrange(len(text))] = "edit"
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "one"), (104, "ONE"), (None, rows[0][1]), (5, rows[5][1]), (5, "another text of that id")]
    return rows


def test_components_match_brute_force(spark):
    rows = odd_rows()
    found = jaccard_components(spark, spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", node string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(rows)


def test_linked_sets_share_one_of_their_first_runs():
    # every way in which two sets of up to 16 shingles together can differ and still link
    for percent in (60, 80, 90):
        for size in range(1, 17):
            union = np.arange(1, size + 1, dtype=np.uint64)
            for differ in range(size * (100 - percent) // 100 + 1):
                if differ > 4:
                    continue
                for places in combinations(range(size), differ):
                    for owner in product((0, 1), repeat=differ):
                        a, b = (np.delete(union, [p for p, o in zip(places, owner) if o == side]) for side in (0, 1))
                        assert set(first_runs(a, percent).tolist()) & set(first_runs(b, percent).tolist()), (a, b, percent)


def test_split_search_groups_lose_no_link(spark):
    rows = odd_rows()
    found = jaccard_components(spark, spark.createDataFrame(rows, SCHEMA), task_shingles=300)
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(rows)


def test_empty_table(spark):
    assert jaccard_components(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert repeated_spans(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i * 7 % 101, (i + 1) * 7 % 101) for i in range(60)] + [(500, 501)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(spark, edges).collect()}
    path = {i * 7 % 101 for i in range(61)}
    assert {found[n] for n in path} == {min(path)} and found[501] == 500


def test_repeated_passage_is_cut_everywhere_but_once(spark):
    rng = random.Random(5)
    passage = words(rng, 80)
    edited = passage[:30] + ["edit"] + passage[31:]
    rows = [(i, " ".join(words(rng, 90) + (passage if i % 2 else edited) + words(rng, 30))) for i in range(10)]
    rows += [(20, " ".join(words(rng, 300))), (21, None), (22, ""), (23, " ".join(passage[:30])), rows[0]]
    found = repeated_spans(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    texts = dict(rows)
    assert len({r["doc_id"] for r in found}) == 9 and all(r["doc_id"] < 10 for r in found)
    for r in found:
        (span,) = r["spans"]
        text = texts[r["doc_id"]]
        begin = text.index(" ".join(passage[:30]))
        end = text.index(passage[-1], text.index(" ".join(passage[60:]))) + len(passage[-1])
        # a few neighbouring words may be alike by chance
        assert begin - 20 <= span["start"] <= begin and end <= span["end"] <= end + 20


def test_passages_with_own_text_between_are_both_found(spark):
    rng = random.Random(6)
    for size, between in ((60, 100), (300, 500)):
        one, two = words(rng, size), words(rng, size)
        rows = [(i, " ".join(words(rng, 40) + one + words(rng, between) + two + words(rng, 40))) for i in range(2)]
        (found,) = repeated_spans(spark, spark.createDataFrame(rows, SCHEMA)).collect()
        text = rows[found["doc_id"]][1]
        assert len(found["spans"]) == 2
        for span, passage in zip(found["spans"], (one, two)):
            begin = text.index(" ".join(passage))
            end = begin + len(" ".join(passage))
            assert begin - 20 <= span["start"] <= begin and end <= span["end"] <= end + 20


def test_passages_with_every_fifth_word_changed_are_found(spark):
    rng = random.Random(7)
    rows = []
    for i in range(0, 200, 2):
        passage = words(rng, 60)
        edited = list(passage)
        for at in rng.sample(range(3, 57), 11):
            edited[at] = "edit"
        rows += [(i, " ".join(words(rng, 40) + passage + words(rng, 40))), (i + 1, " ".join(words(rng, 40) + edited + words(rng, 40)))]
    found = repeated_spans(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r["doc_id"] // 2 for r in found}) >= 98


def test_every_place_of_a_passage_is_found(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 20, 2):
        passage = words(rng, 60)
        rows += [(i, " ".join(words(rng, 40) + passage + words(rng, 40))),
                 (i + 1, " ".join(words(rng, 40) + passage + words(rng, 90) + passage + passage + words(rng, 40) + passage))]
    for parts in (1, 7):
        found = {r["doc_id"]: r["spans"] for r in repeated_spans(spark, spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()}
        assert len(found) == 10 and any(i % 2 for i in found)
        for i, spans in found.items():
            passage, text = " ".join(rows[i - i % 2][1].split(" ")[40:100]), rows[i][1]
            places = [m.start() for m in re.finditer(re.escape(passage), text)]
            assert len(places) == (4 if i % 2 else 1)
            assert all(any(s["start"] <= at and at + len(passage) <= s["end"] for s in spans) for at in places)


def test_a_passage_is_found_whole_though_many_documents_quote_parts_of_it(spark):
    rng = random.Random(9)
    passage = words(rng, 400)
    rows = [(i, " ".join(words(rng, 50) + passage + words(rng, 50))) for i in range(6)]
    for i in range(300):
        at = rng.randrange(351)
        rows.append((10 + i, " ".join(words(rng, 50) + passage[at:at + 49] + words(rng, 50))))
    found = {r["doc_id"]: r["spans"] for r in repeated_spans(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = 0
    for i in range(6):
        begin = rows[i][1].index(" ".join(passage))
        whole += any(s["start"] <= begin and begin + len(" ".join(passage)) <= s["end"] for s in found.get(i, []))
    assert whole == 5  # the sixth keeps it


def test_cut_passages_keeps_all_columns(spark):
    rng = random.Random(10)
    passage = " ".join(words(rng, 80))
    rows = [(1, f"one {passage} here", 1, "a"), (2, f"two {passage} there", 1, "b"), (None, None, None, "c"), (4, passage, 1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, spans string")
    kept = {r["spans"]: r for r in cut_passages(spark, docs).collect()}
    assert cut_passages(spark, docs).columns == docs.columns and "c" in kept and {"a", "b"} <= set(kept)
    assert sum(passage in (r["text"] or "") for r in kept.values()) == 1
    counted = docs.drop("key").withColumn("n_chars", F.length("text"))
    assert all(r["n_chars"] == len(r["text"]) for r in cut_passages(spark, counted).collect() if r["text"] is not None)


def test_stretches_keep_to_the_wanted_share():
    import numpy as np
    fifth = np.arange(100) % 5 != 2  # four words in five alike
    own = np.zeros(70, bool)
    assert stretches(np.concatenate([own, fifth, own, fifth[:60], own]), 50, 80) == [(70, 170), (240, 300)]
    assert stretches(np.arange(200) % 4 != 2, 50, 80) == []
    assert stretches(np.concatenate([own, np.ones(45, bool), own]), 50, 80) == []


def test_chains_rise_on_both_sides():
    import numpy as np
    pos = np.array([0, 10, 20, 30, 40, 41])
    to = np.array([5, 15, 900, 35, 45, 2])
    best = chains(pos, to)[0]
    assert best == [0, 1, 3, 4]


def test_near_copies_are_searched_by_their_few_differences(monkeypatch):
    read, merged = [], ngram_join._merged
    monkeypatch.setattr(ngram_join, "_merged", lambda index, begin, length, lists, m: (
        read.append(int(length[lists].sum())), merged(index, begin, length, lists, m))[1])
    rng = np.random.default_rng(3)
    # made up for the test: copies that each miss some shingles of one text and have a few of their own
    sets = [np.concatenate([np.flatnonzero(rng.random(300) > rng.choice([0.02, 0.2])), 1000 + 20 * i + np.arange(20)]).astype(np.uint64)
            for i in range(400)]
    nodes, roots = ngram_join.search_group(np.arange(400), sets, 80)
    assert sum(read) < 400 * sum(map(len, sets)) / 20  # all lists of all sets would be about half of 400 times the shingles
    link = np.array([[100 * len(both := np.intersect1d(a, b)) >= 80 * (len(a) + len(b) - len(both)) for b in sets[:60]] for a in sets[:60]])
    of = dict(zip(nodes.tolist(), roots.tolist()))
    assert all(of[i] == of[j] for i, j in zip(*np.nonzero(link)))
