"""Current lines against a brute-force reading, on generated deliveries with ties and replays."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from revlens.sources.auction_log import current_rows
from revlens.sources.tables import SCHEMAS

BASE = dt.datetime(2024, 1, 2, 3, 0, 0)

# Made-up deliveries: a few files, each delivered up to three times with load
# times drawn from a tiny set (so ties happen), lines replayed inside a delivery.
delivery = st.tuples(st.integers(0, 2), st.integers(0, 2), st.lists(st.integers(1, 4), min_size=0, max_size=5))
deliveries = st.lists(delivery, min_size=1, max_size=6)


def _rows(spec):
    rows, next_id = [], 1
    for file_no, load_slot, lines in spec:
        did = next_id
        next_id += 1
        for ln in lines:
            rows.append(("s1", dt.date(2024, 1, 1), "ad_opt", None, None, None, None, ln * 10, ln, 1.0,
                         float(ln), None, None, "$", f"logs/s1/2024-01-01/rtb/auctions/f{file_no}", ln, did,
                         BASE + dt.timedelta(hours=load_slot)))
    return rows


def _expected(rows):
    best = {}
    for r in rows:
        key = (r[17], r[16])
        if r[14] not in best or key > best[r[14]]:
            best[r[14]] = key
    winners = {v[1] for v in best.values()}
    return sorted({(r[16], r[15]) for r in rows if r[16] in winners})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries)
def test_current_lines_equal_brute_force(spark, spec):
    rows = _rows(spec)
    df = spark.createDataFrame(rows, SCHEMAS["auction_rows"])
    got = sorted((r["delivery_id"], r["line_no"]) for r in current_rows(df).collect())
    assert got == _expected(rows)
