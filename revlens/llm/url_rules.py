"""Allow and block web addresses by glob rules, all tried at once.

Rules are packed side by side into a row of 64-bit words, one bit for each pattern
position (Shift-And).  A batch of addresses is read column by column: one step
advances every rule on every address by a character.  A rule can be of any length
and there can be any number of them; bits carry over from word to word.

A glob is written over ``host/path``: ``*`` stands for any run of characters but
``/``, ``**`` for any run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import string_buffers
from revlens.sources.tables import table_path


class SiteRule(NamedTuple):
    """A rule on a host with its subdomains and the start of a path."""
    verdict: str
    site: str  # host, then path from its first slash


SITE_RULES = (
    SiteRule("allow", "org/"),
    SiteRule("block", "example.org/es/"),
    SiteRule("block", "example.org/en/1"),
    SiteRule("allow", "com/fr/"),
    SiteRule("block", "com/de/"),
)
# Addresses that no site rule covers are blocked when one of these fits: words of
# spam and adult sites anywhere in the host, and files that aren't text.
BLOCK_GLOBS = (
    "*adult**", "*casino**", "*porn**", "*xxx**", "*cheap-pills**", "*viagra**", "*betting**",
    "**.exe", "**.zip", "**.jpg", "**.png", "**.mp4",
)


class GlobAutomaton:
    """Bit masks of a list of globs; ``matches`` tells which fit each address in full."""

    def __init__(self, globs: list[str]):
        steps = []  # (bytes that the position takes or None, bytes that it may loop on)
        self.final = []
        starts = []
        for glob in globs:
            starts.append(len(steps))
            steps.append((None, ""))  # the position before the first character
            for part in re.findall(r"\*+|[^*]", glob):
                if part[0] == "*":
                    steps[-1] = (steps[-1][0], "all" if len(part) > 1 else "no slash")
                else:
                    steps += [(byte, "") for byte in part.encode()]
            self.final.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.take = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for i in starts:
            self.start[i // 64] |= np.uint64(1 << i % 64)
        for i, (byte, loop) in enumerate(steps):
            bit = np.uint64(1 << i % 64)
            if byte is not None:
                self.take[byte, i // 64] |= bit
            if loop:
                self.stay[:, i // 64] |= bit
                if loop == "no slash":
                    self.stay[ord("/"), i // 64] &= ~bit

    def matches(self, column: pa.Array) -> np.ndarray:
        """A row for each address, a column for each glob."""
        data, offsets = string_buffers(column)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")  # the longest first, so that a step works on the head
        state = np.tile(self.start, (len(length), 1))
        left = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        for at, n in enumerate(left):
            letter = data[offsets[order[:n]] + at]
            old = state[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.take[letter] | old & self.stay[letter]
        final = np.array(self.final)
        out = np.empty((len(length), len(final)), bool)
        out[order] = state[:, final // 64] >> (final % 64).astype(np.uint64) & np.uint64(1)
        return out


def _judge(rules: tuple[SiteRule, ...], block: tuple[str, ...]):
    ranked = sorted(rules, key=lambda r: len(r.site), reverse=True)
    globs = [prefix + r.site + "**" for r in ranked for prefix in ("", "*.")] + list(block)
    names = pa.array([r.site for r in ranked] + [None])
    verdicts = pa.array([r.verdict for r in ranked] + ["block", "allow"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, n = GlobAutomaton(globs), len(ranked)
        for batch in batches:
            fits = automaton.matches(batch.column("address"))
            site = fits[:, : 2 * n].reshape(-1, n, 2).any(axis=2)
            longest = np.where(site.any(axis=1), site.argmax(axis=1) if n else 0, n)
            verdict = np.where(longest < n, longest, np.where(fits[:, 2 * n:].any(axis=1), n, n + 1))
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "host": batch.column("host"), "path": batch.column("path"),
                "rule": names.take(pa.array(longest)), "verdict": verdicts.take(pa.array(verdict))})
    return run


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, block: tuple[str, ...] = BLOCK_GLOBS) -> DataFrame:
    """Judge ``pages`` (page_id, url): page_id, host, path, the site rule that fits and the verdict.

    The longest fitting site rule decides; without one, a fitting block glob blocks and
    all else is allowed.  A null url, or one without ``://``, has an empty host and path
    and is allowed.  Every row is judged by itself.
    """
    after = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rest = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"),
                        F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    return (rest.withColumn("address", F.concat("host", "path"))
            .mapInArrow(_judge(rules, block), "page_id long, host string, path string, rule string, verdict string"))


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")))
