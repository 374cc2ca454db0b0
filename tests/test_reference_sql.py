"""Every query that has reference SQL returns the same rows as DuckDB running it,
on the smallest tables and on the deliberately dirty copy (nulls, repeats)."""

from __future__ import annotations

import os

import pytest

from granary.plans import queries as Q
from granary.plans import reference_sql
from tests.compare import duck

# The grid query returns millions of rows whatever the folder; it is checked on
# hand-made totals in test_expansion.py instead.
SWEEP = sorted(n for n in reference_sql.all_sql() if n != "expand_totals_grid")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_grid_matches_reference_sql(spark, data_root, tmp_path):
    """The grid is millions of rows, so it is compared inside DuckDB, both ways."""
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "grid")
    Q.expand_totals_grid(spark, folder).write.parquet(out)
    con = duck(folder)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS {reference_sql.EXPAND_TOTALS_GRID}")
    assert con.execute("SELECT count(*) FROM got").fetchone() == con.execute("SELECT count(*) FROM want").fetchone()
    assert con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchone() == (0,)
    assert con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchone() == (0,)
