"""Find passages that repeat across documents, word for word or nearly so.

1. Of the runs of ``SEED`` words of a text, those with the least hash among ``NEAR``
   neighbours are its seeds: any shared run of seven words shares one, and 50 words with
   every fifth changed at random share two but for about one case in 250.  A seed is tied to
   the document with the least key that has it, first within a task, then among the
   tasks, so no list of all holders is ever formed and a seed has one row for each
   task at most in the shuffle.
2. The ties of a document with another are chained in order on both sides; a jump
   costs more the longer it is, and a Fenwick tree finds the best chain to extend.  A
   seed that stands alone is a common phrase.
3. The words of both sides of a chain are compared between its seeds and beyond its
   ends, for as long as the text has seeds tied to any document: they may belong to the
   same passage, though another document has them too.  Each stretch of ``min_words`` with ``percent`` of its words alike is repeated,
   whatever own text lies between it and the next.

The document with the least key keeps a passage; it is reported for all others.  The
key is a hash of id and text, so repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import WORD, Words, slices, windows
from revlens.session import shared_dir, shuffles_freed
from revlens.sources.tables import table_path

SEED, NEAR = 5, 3
MARGIN = 64  # words without a seed after which a text no longer repeats others
JUMP = 0.05  # cost of each word between two seeds, in words gained; two seeds can be 50 words apart
PASSAGE = "doc_id long, key long, to_key long, start long, end long, n_words long, n_alike long"
# What differs between neighbouring rows comes first, side by side: it compresses better.
TIE = "seed long, pos int, to_pos int, key long, to_key long"
TIE_NAMES = ["seed", "pos", "to_pos", "key", "to_key"]


def keepers(seed: np.ndarray, key: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """For each place of a seed, the row of the place it is tied to in the text with the least key.

    Rows are in order of seed, key and pos.  The second place in a text is tied to the
    keeper's second, and so on, so copies of a text that repeats itself match from start to
    end; if the keeper has fewer places, they are gone through again.
    """
    new = np.concatenate([[True], seed[1:] != seed[:-1]])
    text = np.concatenate([[True], new[1:] | (key[1:] != key[:-1])])
    first, begin = np.flatnonzero(new)[np.cumsum(new) - 1], np.flatnonzero(text)
    which = np.cumsum(text) - 1
    places = np.diff(begin, append=len(seed))[which]
    return first + (np.arange(len(seed)) - begin[which]) % places[first]


def once(seed: np.ndarray, key: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Mask of sorted places without those that a repeated row has again."""
    return np.concatenate([[True], (seed[1:] != seed[:-1]) | (key[1:] != key[:-1]) | (pos[1:] != pos[:-1])])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = []

    def tied() -> pa.RecordBatch:
        seed, key, pos = (np.concatenate(x) for x in zip(*waiting))
        waiting.clear()
        order = np.lexsort((pos, key, seed))
        seed, key, pos = seed[order], key[order], pos[order]
        rows = once(seed, key, pos)
        seed, key, pos = seed[rows], key[rows], pos[rows]
        to = keepers(seed, key, pos)
        # rows that already have their tie need no company in the shuffle: any number spreads them
        name = np.where(key != key[to], seed ^ key * 31 ^ pos, seed)
        # by text and place, so that neighbouring rows differ little and shuffle files compress well
        order = np.lexsort((pos, key))
        to_pos = np.where(key != key[to], pos[to], 0)  # open rows get theirs later
        rows = (name, pos.astype(np.int32), to_pos.astype(np.int32), key, key[to])
        return pa.record_batch([pa.array(x[order]) for x in rows], names=TIE_NAMES)

    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        runs = windows(words.hashes(), SEED)
        n = len(runs) - NEAR + 1
        if n <= 0:
            continue
        lowest = np.lib.stride_tricks.sliding_window_view(runs, NEAR)
        at = np.unique(np.arange(n) + lowest.argmin(axis=1))
        doc = np.searchsorted(words.first, at, "right") - 1
        whole = at + SEED <= words.first[doc + 1]
        at, doc = at[whole], doc[whole]
        waiting.append((runs[at].view(np.int64), batch.column("key").to_numpy()[doc], at - words.first[doc]))
        if sum(len(w[0]) for w in waiting) > 1_000_000:
            yield tied()
    if waiting:
        yield tied()


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie what each task kept to the least key of all tasks; rows that have their tie stay as they are."""
    for table in runs_of(batches, "seed"):
        seed, pos, to_pos, key, to_key = (table.column(c).to_numpy() for c in TIE_NAMES)
        open_ = np.flatnonzero(key == to_key)
        if len(open_):
            rows = once(seed[open_], key[open_], pos[open_])
            open_ = open_[rows]  # the others stay tied to themselves and go
            to = open_[keepers(seed[open_], key[open_], pos[open_])]
            to_key, to_pos = to_key.copy(), to_pos.copy()
            to_key[open_], to_pos[open_] = key[to], pos[to]
        held = key != to_key
        yield pa.record_batch([pa.array(x[held]) for x in (pos, to_pos, key, to_key)], names=TIE_NAMES[1:])


def runs_of(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables of whole runs of equal keys from sorted batches; only an open run is carried on."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows - 1, bool)
        for k in keys:
            values = table.column(k).to_numpy()
            change |= values[1:] != values[:-1]
        cut = np.flatnonzero(change)
        end = int(cut[-1]) + 1 if len(cut) else 0
        if end:
            yield table.slice(0, end)
        rest = table.slice(end)
    if rest is not None and rest.num_rows:
        yield rest


def chains(pos: np.ndarray, to: np.ndarray) -> list[list[int]]:
    """Best chains of matches (pos, to) that rise on both sides; each match is in one chain at most.

    With a jump's cost linear in both coordinates, the best predecessor is the one with the
    greatest score plus cost so far among all with a smaller ``to``: a prefix maximum
    that a Fenwick tree keeps.
    """
    n = len(pos)
    steps = to - pos
    if n and (steps == steps[0]).all() and (np.diff(pos) > 0).all() and np.diff(pos, prepend=pos[0]).max() * 2 * JUMP < SEED:
        return [list(range(n))]  # one unbroken diagonal
    rank = np.unique(to, return_inverse=True)[1] + 1
    top = int(rank.max())
    tree = [(-1e18, -1)] * (top + 1)
    score, before = [0.0] * n, [-1] * n
    i = 0
    while i < n:
        j = i
        while j < n and pos[j] == pos[i]:
            r, best = int(rank[j]) - 1, (-1e18, -1)
            while r:
                best = max(best, tree[r])
                r &= r - 1
            gain = best[0] - JUMP * float(pos[j] + to[j])
            score[j], before[j] = (SEED + gain, best[1]) if gain > 0 else (float(SEED), -1)
            j += 1
        for m in range(i, j):
            r, entry = int(rank[m]), (score[m] + JUMP * float(pos[m] + to[m]), m)
            while r <= top:
                if tree[r] < entry:
                    tree[r] = entry
                r += r & -r
        i = j
    found, used = [], [False] * n
    for end in sorted(range(n), key=lambda x: -score[x]):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            found.append(chain[::-1])
    return found


def zones(key: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each seed of a text the first and last of the seeds around it that lie at most ``MARGIN`` words apart."""
    order = np.lexsort((pos, key))
    k, p = key[order], pos[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (p[1:] - p[:-1] > MARGIN)])
    zone, first = np.cumsum(new) - 1, np.flatnonzero(new)
    low, high = np.empty_like(pos), np.empty_like(pos)
    low[order], high[order] = p[first][zone], p[np.append(first[1:], len(p)) - 1][zone]
    return low, high


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs_of(batches, "key"):
        key, to_key = table.column("key").to_numpy(), table.column("to_key").to_numpy()
        pos, to = table.column("pos").to_numpy().astype(np.int64), table.column("to_pos").to_numpy().astype(np.int64)
        low, high = zones(key, pos)
        edge = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (to_key[1:] != to_key[:-1]), [True]]))
        rows = []
        for a, b in zip(edge[:-1], edge[1:]):
            if b - a < 2:
                continue
            for chain in chains(pos[a:b], to[a:b]):
                if len(chain) > 1:
                    first, last = a + chain[0], a + chain[-1]
                    rows.append((int(key[a]), int(to_key[a]), pos[a:b][chain], to[a:b][chain],
                                 int(pos[first] - low[first]) + MARGIN, int(high[last] - pos[last]) + MARGIN))
        yield pa.record_batch({
            "key": pa.array([r[0] for r in rows], pa.int64()), "to_key": pa.array([r[1] for r in rows], pa.int64()),
            "at": pa.array([r[2] for r in rows], pa.list_(pa.int64())), "to_at": pa.array([r[3] for r in rows], pa.list_(pa.int64())),
            "before": pa.array([r[4] for r in rows], pa.int64()), "after": pa.array([r[5] for r in rows], pa.int64())})


def packed_edges(starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Where words start and end, as steps from one edge to the next: a byte each, or four if one is longer."""
    steps = np.diff(np.stack([starts, ends], axis=1).ravel(), prepend=0)
    small = not (steps[1:] > 255).any()
    return steps[:1].astype(np.uint32).tobytes() + steps[1:].astype(np.uint8 if small else np.uint32).tobytes()


def unpacked_edges(packed: bytes, n: int) -> np.ndarray:
    """``packed_edges()`` of n words: rows (start, end)."""
    steps = np.frombuffer(packed, np.uint8 if len(packed) == 4 + 2 * n - 1 else np.uint32, offset=4)
    return np.cumsum(np.append(np.frombuffer(packed, np.uint32, 1).astype(np.int64), steps)).reshape(-1, 2)


def _cut_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted stretch of each text, with the first word's place.

    For the side that may lose the passage, also where its words start and end in the text.
    """
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        hashes = (words.hashes() >> np.uint64(32)).astype(np.uint32)
        chars = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        first, last = words.first[:-1], words.first[1:]
        a = np.maximum(first + batch.column("a").to_numpy(), first)
        b = np.minimum(first + batch.column("b").to_numpy(), last)
        edges = [packed_edges(chars[words.starts[i:j]] - chars[zero], chars[words.ends[i:j]] - chars[zero]) if side == 0 else b""
                 for i, j, zero, side in zip(a, b, words.offsets, batch.column("side").to_pylist())]
        yield pa.record_batch({
            "chain": batch.column("chain"), "side": batch.column("side"), "key": batch.column("key"), "at": batch.column("at"), "doc_id": batch.column("doc_id"), "since": pa.array(a - first),
            "words": pa.array([hashes[i:j].tobytes() for i, j in zip(a, b)], pa.binary()), "edges": pa.array(edges, pa.binary())})


def alike(a: np.ndarray, b: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Which words of ``a`` have their like in ``b``, aligned along a chain of seeds (at, to).

    Between two seeds that an insertion or deletion sets apart, words are compared in step
    with the left seed up to the best place to change over, and with the right one from there.
    """
    same = np.zeros(len(a), bool)
    turns = np.flatnonzero(np.diff(to - at)) + 1
    for i, j in zip([0, *turns], [*turns, len(at)]):  # stretches on one diagonal
        x, y, n = at[i], to[i], at[j - 1] + SEED - at[i]
        same[x: x + n] |= a[x: x + n] == b[y: y + n]
        if j < len(at):
            x, y, u, v = at[j - 1] + SEED, to[j - 1] + SEED, at[j], to[j]
            n = min(u - x, v - y)
            if n > 0:
                left, right = a[x: x + n] == b[y: y + n], a[u - n: u] == b[v - n: v]
                k = int((np.append(0, np.cumsum(left)) + np.append(np.cumsum(right[::-1])[::-1], 0)).argmax())
                same[x: x + k] |= left[:k]
                same[u - n + k: u] |= right[k:]
    n = min(at[0], to[0])
    same[at[0] - n: at[0]] |= a[at[0] - n: at[0]] == b[to[0] - n: to[0]]
    x, y = at[-1] + SEED, to[-1] + SEED
    n = min(len(a) - x, len(b) - y)
    same[x: x + n] |= a[x: x + n] == b[y: y + n]
    return same


def stretches(same: np.ndarray, min_words: int, percent: int) -> list[tuple[int, int]]:
    """All stretches of ``min_words`` or more with ``percent`` of their words alike, apart from each other.

    The longest comes first, without ends that are mostly the text's own: there a word
    alike is worth two others.  What lies on either side is searched by itself.
    """
    found, todo = [], [(0, len(same))]
    while todo:
        a, b = todo.pop()
        if b - a < min_words or 100 * np.count_nonzero(same[a:b]) < percent * min_words:
            continue
        worth = np.append(0, np.cumsum(np.where(same[a:b], 100 - percent, -percent)))
        ahead = np.maximum.accumulate(worth[::-1])[::-1]
        last = np.searchsorted(-ahead, -worth, "right") - 1  # the furthest end that each start can have
        start = int((last - np.arange(len(last))).argmax())
        a, b, left, right = a + start, a + int(last[start]), a, b
        if b - a < min_words:
            continue
        worth = np.append(0, np.cumsum(np.where(same[a:b], 2, -1)))
        low = np.minimum.accumulate(worth)
        end = len(worth) - 1 - int((worth - low)[::-1].argmax())
        start = int((worth == low[end]).argmax())
        if end - start >= min_words:
            found.append((a + start, a + end))
        if end > start:
            todo += [(left, a + start), (a + end, right)]
    return sorted(found)


def _align(min_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "chain"):
            rows, side = [], {}
            for r in table.to_pylist():
                side = {**side, r["side"]: r} if side and next(iter(side.values()))["chain"] == r["chain"] else {r["side"]: r}
                if len(side) < 2:
                    continue
                one, two = side[0], side[1]
                at, to = np.array(one["at"]) - one["since"], np.array(two["at"]) - two["since"]
                same = alike(np.frombuffer(one["words"], np.uint32), np.frombuffer(two["words"], np.uint32), at, to)
                edges = unpacked_edges(one["edges"], len(one["words"]) // 4)
                for start, end in stretches(same, min_words, percent):
                    rows.append((one["doc_id"], one["key"], two["key"], int(edges[start, 0]), int(edges[end - 1, 1]), end - start, int(np.count_nonzero(same[start:end]))))
                side = {}
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(7)], names=PASSAGE.replace(" long", "").split(", "))
    return run


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_passages(spark: SparkSession, docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Repeated passages of ``docs`` (doc_id, text): doc_id, key, to_key, start, end, n_words and n_alike.

    ``start`` and ``end`` are characters of the text.  ``key`` is ``document_key()`` of the document and ``to_key`` of the one that keeps the
    passage.  Null, empty and short texts have none, nor has a table of one document; repeats
    within one document don't count.
    """
    shared_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select("doc_id", document_key().alias("key"), "text")
    with shuffles_freed(spark):
        ties = texts.select("key", "text").mapInArrow(_seeds, TIE).repartition("seed").sortWithinPartitions("seed", "key", "pos")
        ties = ties.mapInArrow(_tie, TIE.removeprefix("seed long, "))
        ties = ties.repartition("key").sortWithinPartitions("key", "to_key", "pos", "to_pos")
        found = ties.mapInArrow(_chain, "key long, to_key long, at array<long>, to_at array<long>, before long, after long")
        found = found.withColumn("chain", F.xxhash64("key", "to_key", F.get("at", F.lit(0)), F.get("to_at", F.lit(0)))).checkpoint()

    sides = found.select("chain", "before", "after", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("key"), F.col("at")), F.struct(F.lit(1).alias("side"), F.col("to_key").alias("key"), F.col("to_at").alias("at")))).alias("s"))
    wanted = sides.select("chain", "s.*", (F.element_at("s.at", 1) - F.col("before")).alias("a"), (F.element_at("s.at", -1) + SEED + F.col("after")).alias("b"))
    words = texts.join(wanted, "key").select("chain", "side", "key", "at", "a", "b", "doc_id", "text").mapInArrow(
        _cut_sides, "chain long, side int, key long, at array<long>, doc_id long, since long, words binary, edges binary")
    words = words.repartition("chain").sortWithinPartitions("chain", "side")
    return words.mapInArrow(_align(min_words, percent), PASSAGE)


def repeated_spans(spark: SparkSession, docs: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """The documents with passages that others keep: doc_id, key and spans.

    ``spans`` is an array of (start, end) in characters of the text, in order and apart from each other.
    """
    found = repeated_passages(spark, docs, min_words, percent).groupBy("doc_id", "key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def join(done, span):  # a span that begins within the last one lengthens it
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return found.select("doc_id", "key", F.aggregate("spans", none, join).alias("spans"))


def cut_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that another document keeps; one of which no word is left goes.

    All columns stay, whatever their names; ``n_chars``, if there, follows the text.  Null, empty and short
    texts stay as they are, repeated rows are cut alike.
    """
    spans = repeated_spans(spark, docs).select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("doc"), document_key().alias("key")).join(spans, "key", "left")
    text, cut = F.col("doc").getField("text"), F.col("spans").isNotNull()
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length(text).cast("long")))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int"))), "")
    rows = rows.withColumn("rest", F.when(cut, rest)).where(~cut | F.col("rest").rlike(WORD))
    new = {"text": F.col("rest"), "n_chars": F.length("rest")}
    return rows.select(*[(F.when(cut, new[f.name].cast(f.dataType)).otherwise(F.col("doc").getField(f.name)) if f.name in new
                          else F.col("doc").getField(f.name)).alias(f.name) for f in docs.schema])


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that repeat across all documents: doc_id, start and end."""
    spans = repeated_spans(spark, spark.read.parquet(table_path(root, "documents")))
    return spans.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
