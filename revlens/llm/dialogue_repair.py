"""Repair the turn order of conversations by the cheapest edits.

A sound conversation opens with at most one system turn and then alternates between user and assistant,
ending with the assistant.  Turns may be kept, given another role, deleted or inserted; blank and repeated
turns must go, and a turn that breaks off costs extra unless it does.

What an edit may lead to depends only on the state (nothing yet, after the system, user or assistant turn),
so a turn is a 4 x 4 matrix of least costs, and turns chain by adding costs and taking minima.  Equal
neighbouring turns make a run, whose matrix is put together from cached binary powers; going back from the end
gives the cost still ahead at each run, and going forth once more picks the edits.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from revlens.llm.text import WORD

# States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state that follows each state when the role is ours to choose.
CHOSEN = (USER, USER, ASSISTANT, USER)
ENDS = (START, ASSISTANT)
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
FAULTS = (None, "blank", "duplicate", "truncated")
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "rerole"}
LONGEST_RUN = 4096
HELD_BYTES = 1 << 26

Costs = tuple[float, ...]


def options(initial: str, fault: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn, by the edit's letter."""
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = BROKEN if fault == "truncated" else 0
        if (state, initial) in KEPT:
            yield "K", extra, KEPT[state, initial]
        yield "R", REROLE + extra, CHOSEN[state]


def with_inserts(costs: Costs) -> Costs:
    """Least cost ahead of each state if turns may be inserted first."""
    for _ in range(len(CHOSEN)):
        costs = tuple(min(c, INSERT + costs[CHOSEN[s]]) for s, c in enumerate(costs))
    return costs


def chained(matrix: tuple[Costs, ...], ahead: Costs) -> Costs:
    return tuple(min(c + a for c, a in zip(row, ahead)) for row in matrix)


@lru_cache(maxsize=None)
def power(initial: str, fault: str | None, exponent: int) -> tuple[Costs, ...]:
    """Matrix of least costs of 2 ** exponent equal turns, inserted ones included."""
    if exponent:
        half = power(initial, fault, exponent - 1)
        columns = [chained(half, column) for column in zip(*half)]
    else:
        cost = [[min((c for _, c, to in options(initial, fault, s) if to == t), default=float("inf")) for s in range(4)] for t in range(4)]
        columns = [with_inserts(tuple(column)) for column in cost]
    return tuple(zip(*columns))


def cheapest_edits(turns: list[tuple[str, str | None]]) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits of turns (role initial, fault), as (letter, cost, state after it).

    Of equally cheap ones the first in alphabetical order.
    """
    runs = []
    for turn, same in groupby(turns):
        length = sum(1 for _ in same)
        runs += [(turn, min(LONGEST_RUN, length - at)) for at in range(0, length, LONGEST_RUN)]
    ahead = with_inserts(tuple(0 if s in ENDS else float("inf") for s in range(4)))
    after = []
    for turn, length in reversed(runs):
        after.append(ahead)
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                ahead = chained(power(*turn, exponent), ahead)
    state = START
    for turn, length in runs:
        left = [after.pop()]
        for _ in range(length):
            left.append(chained(power(*turn, 0), left[-1]))
        while len(left) > 1:
            moves = [(letter, cost, to, left[-2][to]) for letter, cost, to in options(*turn, state)]
            moves.append(("I", INSERT, CHOSEN[state], left[-1][CHOSEN[state]]))
            letter, cost, to = min(m[:3] for m in moves if m[1] + m[3] == left[-1][state])
            yield letter, cost, to
            state = to
            if letter != "I":
                left.pop()
    while state not in ENDS:
        state = CHOSEN[state]
        yield "I", INSERT, state


def mark_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first ``fault`` (blank, duplicate, truncated or null) and whether their role may not follow
    the one before (``illegal``), each conversation in one partition and in order.

    The order is by turn number, unnumbered ones first, then by role and text.  Text without a word is blank.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    # one shuffle: rows dealt by conversation serve both windows and the repair
    turns = turns.repartition("conv_id").withColumn("again", again)
    words = F.col("text").rlike(WORD)
    ends = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    before = F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy(*order))
    fault = F.when(~words, "blank").when(F.col("again"), "duplicate").when(~ends, "truncated")
    illegal = ~F.concat(before, F.left("role", F.lit(1))).isin("su", "ua", "au")
    return turns.select("conv_id", "turn", "role", "text", fault.alias("fault"), F.coalesce(illegal, F.lit(False)).alias("illegal"))


def repair_turns(marked: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``mark_turns()``, in order.

    Returns conv_id, place, edit (keep, rerole, delete, insert), cost, turn, role, text, fault and illegal.  All
    rows but the deleted ones, whose text is null, make up the repaired conversation; inserted turns
    are empty.  While a conversation is decided, its texts wait on local disk beyond 64 MB.
    """
    kind = marked.schema["conv_id"].dataType.simpleString()
    turn = marked.schema["turn"].dataType.simpleString()
    schema = (f"conv_id {kind}, place long, edit string, cost int, turn {turn}, role string, text string, fault string, illegal boolean")
    arrow = to_arrow_schema(marked.sparkSession.createDataFrame([], schema).schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def repaired(conversation: Iterator[tuple], conv_id) -> Iterator[tuple]:
        with SpooledTemporaryFile(HELD_BYTES) as held:
            turns = []
            for _, *row in conversation:
                pickle.dump(row, held)
                turns.append((row[1][:1], row[3]))
            held.seek(0)
            for place, (letter, cost, state) in enumerate(cheapest_edits(turns)):
                number, role, text, fault, illegal = pickle.load(held) if letter != "I" else (None, None, "", None, False)
                if letter in "IR":
                    role = "user" if state == USER else "assistant"
                yield conv_id, place, EDITS[letter], cost, number, role, None if letter == "D" else text, fault, illegal

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, conversation in groupby(rows(batches), key=lambda row: row[0]):
            for row in repaired(conversation, conv_id):
                out.append(row)
                size += 100 + len(row[6] or "")
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    # the last window left each conversation's rows together and in order
    return marked.mapInArrow(repair, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows (conv_id, turn, role, text); see ``repair_turns()`` for what returns.

    A null role or text counts as one space, a null conv_id as a conversation of its own; other columns are ignored.
    Repeated rows are faults to be deleted.  No rows give no rows.
    """
    return repair_turns(mark_turns(turns))
