"""Expressions that users store as text: catalog formulas and row filters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def null_on_zero_division(spark: SparkSession) -> Iterator[None]:
    """Build stored expressions so that a division by zero yields null.

    Arithmetic captures the session's ANSI setting when an expression is
    built, so expressions parsed here evaluate x / 0 to null; the setting is
    restored afterwards.
    """
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
