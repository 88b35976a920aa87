"""Set-similarity self-join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold; the result is every document with its connected component.

1. Documents with equal sets share a signature and are one node from here on.
2. Each set is sorted by hash.  Two sets that link share a run of three neighbours
   among the first of both, so only those runs enter the shuffle, and each ties the
   sets that have it to one of them.  The connected groups of these ties are search
   groups: every linked pair lies within one.  Texts that merely share a passage
   hardly ever share such a run, however large the corpus.
3. Each search group is indexed and searched for T occurrences: the short lists are
   merged, and the long ones, set aside, are probed by binary search only for
   documents that the short ones leave possible (DivideSkip).  A partner
   that is already in the same component needs no check, so a group of copies
   costs one check for each member, not one for each pair.

A group with more shingles than ``task_shingles`` is cut into parts, and every pair
of parts is searched in a task of its own; nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.graph import components
from revlens.llm.text import mix, shingle_sets, slices, windows
from revlens.session import shared_dir, shuffles_freed
from revlens.sources.tables import table_path

RUN = 3  # neighbouring shingles that two sets must share to be compared
COUNTERS = 1 << 24  # one-byte cells of the table that marks members of search groups; more let fewer others through
BLOCK = 1 << 16


def needed(n: int | np.ndarray, percent: int):
    """Least overlap of a set of n with any set that it links to."""
    return -(-n * percent // 100)


def signature(shingles: np.ndarray) -> int:
    """64-bit name of a set: equal sets have equal names."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _summaries(size: int):
    """Per document its set size and signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([signature(s) if len(s) else None for s in sets], pa.int64())})
    return run


def _packed(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's cells in blocks: all of them, or (position, count) of the used ones if that is shorter."""
    for b in range(COUNTERS // BLOCK):
        cells = counts[b * BLOCK: (b + 1) * BLOCK]
        used = np.flatnonzero(cells)
        if len(used):
            packed = cells if 3 * len(used) >= BLOCK else np.concatenate([used.astype(np.uint16).view(np.uint8), cells[used]])
            yield pa.record_batch({"block": pa.array([b], pa.int32()), "counts": pa.array([packed.tobytes()], pa.binary())})


def _mark_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(COUNTERS, np.uint8)
    for batch in batches:
        marks[batch.column("node").to_numpy() & (COUNTERS - 1)] = 1
    yield from _packed(marks)


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK, np.int64)
    for counts in table.column("counts"):
        cells = np.frombuffer(counts.as_buffer(), np.uint8)
        if len(cells) == BLOCK:
            total += cells
        else:
            used = 2 * len(cells) // 3
            total[cells[:used].view(np.uint16)] += cells[used:]
    return pa.table({"block": table.column("block")[:1],
                     "counts": pa.array([np.minimum(total, 255).astype(np.uint8).tobytes()], pa.binary())})


def first_runs(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the runs of neighbours in a sorted set, one of which any set that it links to has too.

    Let a set of n miss x shingles of its partner's, and the partner y of its own.  Between
    differences, common shingles stand together; before the first k of them in a row there are
    at most x + (k - 1)(x + y) others, which a link bounds by k n (100 - percent) / 100, as long
    as that is below n.  Marks beyond the end stand for shingles that all sets share.
    """
    k = min(RUN, 99 // max(100 - percent, 1))
    last = k * len(shingles) * (100 - percent) // 100
    return windows(np.concatenate([shingles, np.full(k - 1, ~np.uint64(0))])[: last + k], k)


def _runs(size: int, percent: int):
    """Per distinct set of a task its first runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches, "text"):
            runs, nodes = [], []
            for s in shingle_sets(batch.column("text"), size):
                if len(s) and (node := signature(s)) not in seen:
                    seen.add(node)
                    runs.append(first_runs(s, percent))
                    nodes.append(np.full(len(runs[-1]), node))
            if nodes:
                yield pa.record_batch({"run": pa.array(np.concatenate(runs).view(np.int64)), "node": pa.array(np.concatenate(nodes))})
    return run


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the nodes of each run, which follow one another, to the least of them in the batch, and that to the batch before."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        run, node = batch.column("run").to_numpy(), batch.column("node").to_numpy()
        begin = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        least = np.minimum.reduceat(node, begin)
        to = np.repeat(least, np.diff(begin, append=len(run)))
        apart = node != to
        a, b = node[apart], to[apart]
        if before and before[0] == run[0]:
            a, b = np.append(a, least[0]), np.append(b, before[1])
        before = run[-1], least[-1]
        _, once = np.unique(mix(a.view(np.uint64)) + b.view(np.uint64), return_index=True)
        yield pa.record_batch({"a": pa.array(a[once]), "b": pa.array(b[once])})


def _marked_texts(size: int, marks):
    """(node, text) of the distinct sets of a task whose cell is marked: all members of a group, and a few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, seen = marks.value, set()
        for batch in slices(batches, "text"):
            rows, nodes = [], []
            for row, s in enumerate(shingle_sets(batch.column("text"), size)):
                if len(s) and marked[(node := signature(s)) & (COUNTERS - 1)] and node not in seen:
                    seen.add(node)
                    rows.append(row)
                    nodes.append(node)
            yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "text": batch.column("text").take(pa.array(rows, pa.int64()))})
    return run


def _cell_table(spark: SparkSession, packed: DataFrame):
    """Add up packed cells and give them to all tasks: a table of fixed size, whatever the corpus."""
    table = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in packed.groupBy("block").applyInArrow(_add_counts, "block int, counts binary").collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return spark.sparkContext.broadcast(table.ravel())


def search_groups(spark: SparkSession, texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups (node, root) that hold every linked pair, and the texts (node, text) of their members."""
    runs = texts.select("text").mapInArrow(_runs(size, percent), "run long, node long")
    ties = runs.repartition("run").sortWithinPartitions("run").mapInArrow(_ties, "a long, b long")
    groups = components(spark, ties)
    marks = _cell_table(spark, groups.select("node").mapInArrow(_mark_nodes, "block int, counts binary"))
    members = texts.select("text").mapInArrow(_marked_texts(size, marks), "node long, text string").checkpoint()
    marks.destroy()
    return groups, members


def search_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the sets of one search group; returns each set's node and the least node of its component.

    Each set is searched by where it differs from the group's centre, the shingles that most
    sets have: near copies share nearly all shingles but few differences, so their lists are short.
    Sets of a and b differences, c of them common, differ in a + b - 2c shingles.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, sets = np.asarray(nodes)[order], [sets[i] for i in order]
    sizes, m = np.array([len(s) for s in sets]), len(sets)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    index = token * m
    index += np.repeat(np.arange(m), sizes)
    index.sort()  # the inverted lists, one after another, each by document
    length = np.bincount(token)
    centre = np.flatnonzero(2 * length > m)
    row = np.full(len(length), -1)
    row[centre] = np.arange(len(centre))
    inside = row[index // m]
    lacks = np.ones((len(centre), m), bool)  # at most twice as many cells as the sets have shingles
    lacks[inside[inside >= 0], index[inside >= 0] % m] = False
    shingle, document = np.nonzero(lacks)
    index = np.concatenate([index[inside < 0], centre[shingle] * m + document])
    index.sort()
    length = np.bincount(index // m, minlength=len(length))
    begin = np.concatenate([[0], np.cumsum(length)])
    by_set = np.argsort(index % m, kind="stable")
    differences = np.bincount(index % m, minlength=m)
    first = np.concatenate([[0], np.cumsum(differences)])
    token = (index // m)[by_set]
    component = np.arange(m)

    for q in range(1, m):
        # Sets link if they differ in no more than this part of their sizes' sum.
        both = sizes[:q] + sizes[q]
        apart = both * (100 - percent) // (100 + percent)
        least = -((apart - differences[:q] - differences[q]) // 2)  # common differences that a link needs
        open_ = (component[:q] != component[q]) & (least <= np.minimum(differences[:q], differences[q]))
        if not open_.any():
            continue
        lists = token[first[q]: first[q + 1]]
        lists = lists[np.argsort(length[lists], kind="stable")]
        longest = int(length[lists[-1]]) if len(lists) else 0
        fewest = int(least[open_].min())
        aside = min(fewest - 1, int(fewest / (0.01 * np.log2(longest + 1) + 1))) if fewest > 1 else 0
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside:]
        met = _merged(index, begin, length, short, m)[:q]
        found = np.flatnonzero(open_ & (met + aside >= least))
        if aside and 16 * len(found) > longest:  # merging the long lists too costs less than so many probes
            met = met + _merged(index, begin, length, long, m)[:q]
        elif aside and len(found):
            probe = long[:, None] * m + found
            spot = np.minimum(np.searchsorted(index, probe), len(index) - 1)
            met[found] += np.count_nonzero(index[spot] == probe, axis=0)
        found = found[met[found] >= least[found]]
        if len(found):
            joined = np.unique(np.append(component[found], component[q]))
            component[np.isin(component, joined)] = joined[0]
    names = np.full(m, np.iinfo(np.int64).max)
    np.minimum.at(names, component, nodes)
    return nodes, names[component]


def _merged(index: np.ndarray, begin: np.ndarray, length: np.ndarray, lists: np.ndarray, m: int) -> np.ndarray:
    """In how many of ``lists`` each document stands."""
    runs = length[lists]
    at = np.arange(runs.sum()) + np.repeat(begin[lists] - np.cumsum(runs) + runs, runs)
    return np.bincount(index[at] % m, minlength=m)


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        sets = [s for part in slices(iter([pa.record_batch({"text": texts})]), "text")
                for s in shingle_sets(part.column("text"), size)]
        of = dict(zip(table.column("node").to_pylist(), sets))  # several tasks may have sent the same set
        node, root = search_group(np.array(list(of)), list(of.values()), percent)
        return pa.table({"a": pa.array(node), "b": pa.array(root)})
    return run


def jaccard_components(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80,
                       task_shingles: int = 1_500_000) -> DataFrame:
    """Link ``docs`` (doc_id, text) and return doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable by links, the document's own
    included.  A document without words (or text) has no shingles and links to
    nothing.  Repeated rows and repeated ids are linked like any others; a null
    doc_id never names a component unless nothing else does.  An empty table
    gives an empty result.
    """
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with shuffles_freed(spark):
        groups, members = search_groups(spark, docs, size, percent)

    rows = docs.mapInArrow(_summaries(size), "doc_id long, n long, node long").checkpoint()
    sets = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"))
    member = sets.join(groups, "node")
    parts = F.ceil(F.sum("n").over(Window.partitionBy("root")) / task_shingles)
    member = member.select("node", "root", parts.alias("parts"))
    one = F.pmod("node", "parts")
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: x != one),
                    lambda x: F.struct(F.least(x, one).alias("i"), F.greatest(x, one).alias("j"))))
    texts = members.join(member, "node").select("node", "root", F.explode(pairs).alias("pair"), "text")
    links = texts.groupBy("root", "pair").applyInArrow(_search(size, percent), "a long, b long")
    with shuffles_freed(spark):
        linked = components(spark, links)

    named = sets.join(linked, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "root").select("node", "component_id")
    return (rows.join(named, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def run_ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: shingles of five words, similarity 0.8 or more."""
    return jaccard_components(spark, spark.read.parquet(table_path(root, "documents")))
