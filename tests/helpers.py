"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> list:
    """Rows as a sorted list of normalised tuples (order ignored, floats to 6 places)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(sf_dir: str, sql: str) -> list:
    """Run ``sql`` in DuckDB with every Parquet table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{name}')")
    return con.execute(sql).fetchall()


def assert_matches_duckdb(df, sf_dir: str, sql: str) -> None:
    got = multiset(df.collect())
    want = multiset(duckdb_rows(sf_dir, sql))
    assert len(got) == len(want)
    assert got == want
