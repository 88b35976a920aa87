"""Forecast, segments and bootstrap intervals against exact or brute-force results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from revlens.plans import presentation as PR


def _daily(spark, rows):
    return spark.createDataFrame(rows, "seller_id string, date date, revenue double, ad_requests bigint, "
                                       "imps bigint, revenue_bc double, ad_requests_bc bigint, has_control boolean")


def test_display_names():
    labels = {"revenue": ("Revenue", "amount"), "fill_rate": ("Fill rate", "perc"), "imps": ("Ad impressions", "int")}
    assert PR.display_name("revenue", labels, "€") == "Revenue (€)"
    assert PR.display_name("revenue", labels, None) == "Revenue"
    assert PR.display_name("total_revenue", labels, "$") == "Total Revenue ($)"
    assert PR.display_name("revenue_bc", labels, "$") == "Revenue benchmark ($)"
    assert PR.display_name("imps_share_of_voice", labels, "$") == "Ad impressions share of voice (%)"
    assert PR.display_name("fill_rate_evolution", labels, "$") == "Fill rate evolution (%)"
    assert PR.display_name("unknown", labels, "$") == "unknown"


def test_duplicate_display_names_are_rejected(spark):
    import pytest
    df = spark.createDataFrame([(1.0, 2.0)], "revenue double, r2 double")
    with pytest.raises(ValueError):
        PR.with_display_headers(df, {"revenue": ("Revenue", "amount")}, None, {"r2": "Revenue"})
