"""The test tables: their folders, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["auction_rows", "auction_files", "log_lines", "market_rows", "label_maps",
          "sellers", "programs", "products", "column_catalog"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str):
    """A DuckDB connection with one view per table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
