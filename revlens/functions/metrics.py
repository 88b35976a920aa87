"""Column expressions for the business metrics.

All ratios are taken after aggregation, from sums, and every division goes
through ``try_divide`` so a zero or null denominator gives null instead of an
error (ANSI mode) or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Experiment arms of every product: the optimised arm, nine experiments and the
# control arm ("bc", the benchmark used as counterfactual).
ARMS = ["opt", "ex0", "ex1", "ex2", "ex3", "ex4", "ex5", "ex6", "ex7", "ex8", "bc"]
CONTROL_ARM = "bc"
# Channel prefixes of the products: display/AMP, in-app, game.
PREFIXES = ["ad", "ada", "adg"]
DEFAULT_PRODUCT = "display"
DEFAULT_PREFIX = "ad"
# Reported revenue is rounded to cents; below this value it is recomputed from eCPM.
REPAIR_THRESHOLD = 60.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(col_(num), col_(den))


def normalized_channel(c: str | Column = "channel") -> Column:
    """Channel names compare after trimming blanks and lower-casing."""
    return F.lower(F.trim(col_(c)))


def ecpm_revenue(imps: str | Column = "imps", ecpm: str | Column = "ad_e_cpm") -> Column:
    """Revenue recomputed from impressions and eCPM."""
    return col_(imps) * col_(ecpm) / F.lit(1000)


def repaired_revenue(threshold: float = REPAIR_THRESHOLD, mode: str = "threshold") -> Column:
    """Revenue of one log line.

    ``threshold`` (default): recompute from eCPM where the reported value is below
    the threshold, because the source rounds to cents; keep it otherwise.
    ``always``: recompute on every row.  ``never``: keep the reported value.
    A needed null input gives null.
    """
    if mode == "always":
        return ecpm_revenue()
    if mode == "never":
        return F.col("estimated_revenue")
    if mode != "threshold":
        raise ValueError(f"unknown revenue mode {mode!r}")
    return (F.when(F.col("estimated_revenue") < F.lit(threshold), ecpm_revenue())
            .otherwise(F.col("estimated_revenue")))


def rpm(rev: str = "revenue", req: str = "ad_requests") -> Column:
    return safe_div(F.lit(1000) * col_(rev), col_(req))


def cpm(rev: str = "revenue", imps: str = "imps") -> Column:
    return safe_div(F.lit(1000) * col_(rev), col_(imps))


def fill_rate(imps: str = "imps", req: str = "ad_requests") -> Column:
    return safe_div(col_(imps), col_(req))


def baseline_revenue(r="revenue", q="ad_requests", rb="revenue_bc", qb="ad_requests_bc") -> Column:
    """Revenue had every request earned the control arm's rate: Q*Rb/Qb."""
    return safe_div(col_(q) * col_(rb), col_(qb))


def uplift_cur(r="revenue", q="ad_requests", rb="revenue_bc", qb="ad_requests_bc") -> Column:
    """Revenue above the counterfactual: R - Q*Rb/Qb."""
    return col_(r) - baseline_revenue(r, q, rb, qb)


def uplift_perc(r="revenue", q="ad_requests", rb="revenue_bc", qb="ad_requests_bc") -> Column:
    """Relative gain in revenue per request over control: R*Qb/(Rb*Q) - 1."""
    return safe_div(col_(r) * col_(qb), col_(rb) * col_(q)) - F.lit(1)


# Derived metrics by name, as requested in report definitions.  Inputs are
# sums: revenue, ad_requests, imps and their control values with suffix _bc.
DERIVED_METRICS = {
    "baseline_revenue": lambda: baseline_revenue(),
    "uplift_cur": lambda: uplift_cur(),
    "uplift_perc": lambda: uplift_perc(),
    "rpm": lambda: rpm(),
    "rpm_bc": lambda: rpm("revenue_bc", "ad_requests_bc"),
    "cpm": lambda: cpm(),
    "cpm_bc": lambda: cpm("revenue_bc", "imps_bc"),
    "fill_rate": lambda: fill_rate(),
    "fill_rate_bc": lambda: fill_rate("imps_bc", "ad_requests_bc"),
    "cpm_resold": lambda: cpm("revenue_resold", "impressions_resold"),
}


def derived(name: str) -> Column:
    """The named derived metric as a column expression over sums."""
    try:
        return DERIVED_METRICS[name]().alias(name)
    except KeyError:
        raise ValueError(f"unknown derived metric {name!r}") from None
