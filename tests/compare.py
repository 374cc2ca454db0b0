"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["distribution_panel", "state_report_a", "state_report_b", "household_survey", "region_features", "state_aliases", "report_exports"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, close: float = 1e-6) -> None:
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = []
    for g, w in zip(got, want):
        if len(g) != len(w):
            bad.append((g, w))
            continue
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=close, abs_tol=close):
                    bad.append((g, w))
                    break
            elif a != b:
                bad.append((g, w))
                break
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_same_frames(got_df, want_df) -> None:
    """Two Spark DataFrames hold the same rows (NaN equal to NaN)."""
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_df.collect()), key=_key)
    assert got == want
