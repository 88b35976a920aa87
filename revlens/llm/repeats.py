"""Find words that repeat over and over (``a b a b a b a b``) and keep one round of each such run.

A run is a stretch of words with a smallest period q, four periods and six words long at least, that can't be made
longer on either side.  Every run has a root that is the longest Lyndon word at its place, under the order of
the words or its reverse; so two candidates for each word are enough.  How far a candidate repeats to the right
and to the left is the longest common extension of two places: the depth of two leaves' lowest common ancestor in
the suffix tree of the words, and of the words reversed.

Any five neighbouring words of a run occur in it again, so trees are built only for stretches of such words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.text import Words, mix, slices, windows

ROUNDS = 4
LEAST_WORDS = 6
# The longest windows of which every run has two alike.
SEED_WORDS = 5


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of ``words``, whose last must be unlike all others.

    Returns for each node where the label of the edge to it starts and ends in ``words``, and its children by
    their label's first word (None for a leaf).  Node 0 is the root.
    """
    starts, ends, links = [0], [0], [0]
    children: list[dict[int, int] | None] = [{}]

    def add(start: int, end: int, below: dict[int, int] | None) -> int:
        starts.append(start)
        ends.append(end)
        links.append(0)
        children.append(below)
        return len(starts) - 1

    node = edge = length = waiting = 0
    for at, word in enumerate(words):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                edge = at
            first = words[edge]
            child = children[node].get(first)
            if child is None:
                children[node][first] = add(at, len(words), None)
                inner = node
            else:
                span = ends[child] - starts[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = starts[child] + length
                if words[middle] == word:
                    length += 1
                    links[unlinked] = node if unlinked else 0
                    break
                inner = add(starts[child], middle, {words[middle]: child})
                starts[child] = middle
                children[inner][word] = add(at, len(words), None)
                children[node][first] = inner
            links[unlinked] = inner if unlinked else 0
            unlinked = inner
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return starts, ends, children


class CommonExtensions:
    """On how many words the texts from two places on agree, in constant time for each pair.

    An Euler tour of the suffix tree passes the lowest common ancestor of two leaves as the shallowest node
    between them.  Of the tour only the least depth between neighbouring leaves is kept, with its minima over
    stretches of 1, 2, 4, ... of them.
    """

    def __init__(self, words: list[int]):
        starts, ends, children = suffix_tree([*words, -1])
        self.place = np.empty(len(words) + 1, np.int64)
        depths = np.zeros(len(words) + 1, np.int32)
        tour, leaf = [(0, 0, 0)], 0
        while tour:
            node, depth, lowest = tour.pop()
            below = children[node]
            if below is None:
                self.place[starts[node] - depth], depths[leaf] = leaf, lowest
                leaf += 1
            else:
                depth += ends[node] - starts[node]
                tour += [(child, depth, depth) for child in below.values()]
                tour[-1] = (tour[-1][0], depth, lowest)
        self.minima = np.zeros((len(depths).bit_length(), len(depths)), np.int32)
        self.minima[0] = depths
        for k in range(1, len(self.minima)):
            half, last = 1 << (k - 1), len(depths) - (1 << k) + 1
            self.minima[k, :last] = np.minimum(self.minima[k - 1, :last], self.minima[k - 1, half: half + last])
        self.places, self.rows = memoryview(self.place), [memoryview(row) for row in self.minima]

    def between(self, i: int, j: int) -> int:
        """The common extension of two different places."""
        a, b = self.places[i], self.places[j]
        if a > b:
            a, b = b, a
        k = (b - a).bit_length() - 1
        row = self.rows[k]
        return min(row[a + 1], row[b - (1 << k) + 1])

    def between_all(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = np.minimum(self.place[i], self.place[j]), np.maximum(self.place[i], self.place[j])
        k = np.frexp((b - a).astype(float))[1] - 1
        return np.minimum(self.minima[k, a + 1], self.minima[k, b - (1 << k) + 1])


def lyndon_ends(words: list[int], common: CommonExtensions, falling: bool) -> list[int]:
    """Where the longest Lyndon word from each place on ends: at the next smaller suffix."""
    size = len(words)
    ends = [size] * size
    for i in range(size - 1, -1, -1):
        j = i + 1
        while j < size:
            own, other = words[i], words[j]
            if own == other:
                same = common.between(i, j)
                if j + same == size:
                    break
                own, other = words[i + same], words[j + same]
            if (own < other) if falling else (own > other):
                break
            j = ends[j]
        ends[i] = j
    return ends


def find_runs(words: list[int]) -> np.ndarray:
    """The runs of a word sequence, given as numbers from 0 on: rows (start, length, period) in order."""
    size = len(words)
    forth, back = CommonExtensions(words), CommonExtensions(words[::-1])
    i = np.tile(np.arange(size), 2)
    period = np.array([*lyndon_ends(words, forth, False), *lyndon_ends(words, forth, True)], np.int64) - i
    left = back.between_all(size - i, size - i - period)
    length = left + period + forth.between_all(i, i + period)
    good = length >= np.maximum(LEAST_WORDS, ROUNDS * period)
    runs = np.stack([i - left, length, period], axis=1)[good]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeating_stretches(words: Words) -> Iterator[tuple[int, int]]:
    """Stretches (first word, end) made of windows that the same text holds twice, in order.

    A run lies within one of them as a whole.
    """
    seeds = windows(words.hashes(), SEED_WORDS)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[: len(seeds)] == text[SEED_WORDS - 1:])
    keys = seeds[inside] ^ mix(text[inside].astype(np.uint64))
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    marked = np.zeros(len(seeds) + 2, bool)
    marked[inside[order[again]] + 1] = marked[inside[order[again + 1]] + 1] = True
    change = np.flatnonzero(marked[1:] != marked[:-1])
    yield from zip(change[::2].tolist(), (change[1::2] + SEED_WORDS - 1).tolist())


def collapse_batch(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text, and the text with one round of each run left and one space between words."""
    words = Words(texts, fold=False)
    encoded = [words.data[a:b].tobytes().split() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    found: list[list[tuple[int, int, int]]] = [[] for _ in encoded]
    for start, end in repeating_stretches(words):
        text = int(np.searchsorted(words.first, start, "right")) - 1
        start, end = start - int(words.first[text]), end - int(words.first[text])
        numbers: dict[bytes, int] = {}
        runs = find_runs([numbers.setdefault(w, len(numbers)) for w in encoded[text][start:end]])
        found[text] += [(start + at, length, period) for at, length, period in runs.tolist()]
    for text, runs in enumerate(found):
        if runs:
            kept = np.ones(len(encoded[text]), bool)
            for start, length, period in runs:
                kept[start + period: start + length] = False
            encoded[text] = [encoded[text][i] for i in np.flatnonzero(kept)]
    return found, [b" ".join(text) for text in encoded]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their ``runs`` (start, length, period in words) and the ``text`` without repeats.

    Of each run the first period stays, unless another run covers it; words are joined by one space.  A
    null or empty text has no runs and gives an empty text.  Rows are handled one by one: repeated ones each give
    a result, other columns are ignored, no rows give none.  A text is held whole by one task, with some
    kilobytes of tree for each of its repeating words.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, texts = collapse_batch(batch.column("text"))
            flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(run)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
