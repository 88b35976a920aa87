"""Conversation repair against trying every edit, and on made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

from revlens.llm.dialogue_repair import LONGEST_RUN, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(turns):
    """The cheapest repair by trying all edits, with up to two turns inserted anywhere."""
    choices = []
    for initial, fault in turns:
        edits = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            edits += [("K", extra, initial), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        choices.append(edits)
    best = None
    for gaps in itertools.product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
        for edits in itertools.product(*choices):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), 5 * len(gaps[0])
            for (letter, price, role), gap in zip(edits, gaps[1:]):
                roles, audit, cost = roles + role + gap, audit + letter + "I" * len(gap), cost + price + 5 * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def found(turns):
    edits = list(cheapest_edits(turns))
    return sum(e[1] for e in edits), "".join(e[0] for e in edits)


def test_no_other_repair_is_cheaper_or_comes_first():
    rng = random.Random(1)
    for _ in range(200):
        turns = [(rng.choice("suuaat"), rng.choice([None, None, "blank", "truncated"])) for _ in range(rng.randint(0, 3))]
        assert found(turns) == every_repair(turns), turns


def test_long_runs_cost_what_their_turns_do():
    n = 3 * LONGEST_RUN + 5
    # between two user turns of a run an answer costs 5 to insert, 1 to rerole and 2 to delete one
    assert found([("u", None)] * n) == ((n - 1) // 2 + 2, "D" + "KR" * (n // 2))
    assert found([("a", "blank")] * n) == (2 * n, "D" * n)


def test_conversations_with_nulls_repeats_and_other_columns(spark):
    long = "word " * 200_000 + "end."
    # invented turns, some of them broken on purpose
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", long), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
            (2, None, None, None), (2, 5, "user", "Hi."), (2, 6, "user", "There."), (3, 1, "user", " \n"), (None, 1, "user", "Well.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", fault string")
    out = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        out.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert out[1] == [("keep", "system", "Be brief."), ("keep", "user", long), ("keep", "assistant", "Yes."), ("delete", "assistant", None)]
    assert out[2] == [("delete", " ", None), ("keep", "user", "Hi."), ("rerole", "assistant", "There.")]
    assert out[3] == [("delete", "user", None)] and out[None] == [("delete", "user", None)]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
