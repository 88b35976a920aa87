"""The column catalog: canonical names, external headers and semantic types.

Delivered files name their columns with external headers (``Ad eCPM (€)``);
the catalog maps every header to a canonical column and gives its semantic
type.  The catalog is a fixed configuration table of a few dozen rows, so it
is read to the driver to build one ``select`` of aliases and casts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark type of each semantic type; unknown columns stay text.
SEMANTIC_TYPES = {"string": "string", "int": "bigint", "amount": "double", "perc": "double",
                  "date": "date", "float": "double"}
CURRENCY_IN_HEADER = re.compile(r"^.* \((.+)\)$")


class Catalog:
    """Catalog entries: external names and types of native columns, formulas of calculated ones."""

    def __init__(self, catalog: DataFrame):
        rows = catalog.collect()
        self.types = {r["name"]: r["type"] for r in rows}
        self.labels = {r["name"]: r["pretty_name"] for r in rows}
        self.header_to_name: dict[str, str] = {}
        for r in rows:
            if r["kind"] == "native":
                for ext in r["ext_names"] or []:
                    self.header_to_name.setdefault(ext, r["name"])

    def canonical(self, header: str) -> str | None:
        """Canonical name of an external header; first match wins, as listed in the catalog."""
        return self.header_to_name.get(header)


def header_mapping(columns: list[str], catalog: Catalog) -> dict[str, str]:
    """External header -> canonical name for the columns of a file; unknown headers keep their name.

    When two headers map to one canonical column, the first keeps it and the
    later one keeps its own name.
    """
    out, taken = {}, set()
    for c in columns:
        name = catalog.canonical(c)
        if name is None or name in taken:
            out[c] = c
        else:
            out[c] = name
            taken.add(name)
    return out


def normalize_headers(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Rename external headers to canonical names in one ``select`` (no case-insensitive clashes)."""
    mapping = header_mapping(df.columns, catalog)
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in mapping.items()])


def cast_semantic_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by semantic type; a value that does not cast becomes null."""
    cols = []
    for c in df.columns:
        t = SEMANTIC_TYPES.get(types.get(c, "string"), "string")
        cols.append(F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c))
    return df.select(*cols)


def currency_of_headers(columns: list[str], catalog: Catalog) -> str | None:
    """Currency symbol of the first amount header that carries one, else None."""
    for c in columns:
        name = catalog.canonical(c)
        if name and catalog.types.get(name) == "amount":
            m = CURRENCY_IN_HEADER.match(c)
            if m:
                return m.group(1)
    return None
