"""Daily uplift against a brute-force computation on generated lines with nulls and odd channels."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.plans import uplift as U
from revlens.sources.registry import product_channels
from revlens.sources.tables import SCHEMAS

# Made-up lines: two sellers (one registered as in-app), channels of several
# products, upper case and blanks, nulls and zero requests.
channels = st.sampled_from(["ad_opt", "ad_bc", "AD_BC ", "ad_ex3", "ada_opt", "ada_bc", "unmanaged", None])
line = st.tuples(st.sampled_from(["s1", "s2"]), st.integers(1, 3), channels,
                 st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.integers(0, 40)),
                 st.one_of(st.none(), st.floats(0, 100, allow_nan=False)))


def _brute(lines):
    prefix = {"s1": "ad", "s2": "ada"}
    arms = ["opt", "ex0", "ex1", "ex2", "ex3", "ex4", "ex5", "ex6", "ex7", "ex8", "bc"]
    out = {}
    for seller, day, ch, q, i, rev in lines:
        c = ch.strip().lower() if ch is not None else None
        if c not in {f"{prefix[seller]}_{a}" for a in arms}:
            continue
        acc = out.setdefault((seller, day), {"R": [], "Q": [], "Rb": [], "Qb": [], "ctl": False})
        acc["R"].append(rev)
        acc["Q"].append(q)
        if c.endswith("_bc"):
            acc["ctl"] = True
            acc["Rb"].append(rev)
            acc["Qb"].append(q)

    def s(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) if xs else None

    res = {}
    for k, a in out.items():
        if not a["ctl"]:
            continue
        R, Q, Rb, Qb = s(a["R"]), s(a["Q"]), s(a["Rb"]), s(a["Qb"])
        base = None if Q is None or Rb is None or not Qb else Q * Rb / Qb
        res[k] = (R, None if R is None or base is None else R - base)
    return res


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_uplift_daily_equals_brute_force(spark, lines):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [(s, dt.date(2024, 1, d), ch, q, i, rev) for s, d, ch, q, i, rev in lines],
        "seller_id string, date date, channel string, ad_requests bigint, imps bigint, revenue double")
    df = df.withColumn("channel", F.lower(F.trim("channel")))
    sellers = spark.createDataFrame([("s1", None, "t", None, None, None, None, None),
                                     ("s2", None, "t", "inapp", None, None, None, None)], SCHEMAS["sellers"])
    products = spark.createDataFrame([("display", "ad", None), ("inapp", "ada", None)], SCHEMAS["products"])
    got = {(r["seller_id"], r["date"].day): (r["revenue"], r["uplift_cur"])
           for r in U.uplift_daily(df, product_channels(sellers, products)).collect()}
    want = _brute(lines)
    assert got.keys() == want.keys()
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
