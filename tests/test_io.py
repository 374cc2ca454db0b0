"""Readers and sinks round-trip small files written by the tests (made-up content)."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from granary.plans.jobs import land_csv_feed
from granary.sources.schemas import PANEL_COLUMNS, PANEL_SCHEMA
from granary.sources.tables import read_dimension, read_wide_csv


def test_wide_csv_keeps_quoted_headers(spark, tmp_path):
    p = tmp_path / "report.csv"
    p.write_text('Sl. No.,States/UTs,"2021-22 (upto January, 2022) - Allocation"\r\n1,Alpha,NA\r\n')
    df = read_wide_csv(spark, str(p))
    assert df.columns[2] == "2021-22 (upto January, 2022) - Allocation"
    assert df.first()[2] is None


def test_dimension_skips_preamble(spark, tmp_path):
    p = tmp_path / "hh.csv"
    p.write_text("Survey title\nsecond line, with comma\nthird\nState,a,b,c,d\nAlpha,1,2,60000,40000\nBeta,3,4,,10\n")
    df = read_dimension(spark, str(p), ["state", "sample_rural", "sample_urban", "est_rural", "est_urban"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("Alpha", "1", "2", "60000", "40000"), ("Beta", "3", "4", None, "10")]


# Texts that delimited files easily lose or change.
ODD_TEXTS = [
    None, "", " ", "  padded ", "a,b", 'q"uo"te', '"', '""', "line\nbreak", "c\rr", "crlf\r\nx", "\\", "\\N", "\\\"", '\\",x', "é日本😀",
    "NaN", "null", "#x", "\t", "\n", "\r\n", "ends\n", "'", "missing", "\ufeffmark",
]
ODD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308]


def panel_rows() -> list[tuple]:
    """Made-up panel rows with odd texts, numbers and times in every place."""
    rows = []
    for i, text in enumerate(ODD_TEXTS):
        number = ODD_NUMBERS[i % len(ODD_NUMBERS)]
        landed = dt.datetime(1850 + 10 * i, 3, 28, 1, 59, 59, 999999 - i, dt.timezone.utc) if i % 7 else None
        rows.append((text, ODD_TEXTS[-1 - i], i or None, i, text, number, number, 2**62 + i, text, i % 2, number, 1.5, None, number, landed))
    return rows


def values(df) -> list[str]:
    """Rows as text, times as microseconds, so that NaN, -0.0 and instants can be compared."""
    plain = df.withColumn("ingested_at", F.unix_micros("ingested_at")) if "ingested_at" in df.columns else df
    return sorted(repr(tuple(r)) for r in plain.collect())


GOOD = "S,S_D01,2019,1,Rice,1.5,1.25,250,none,0,99,1,5,0.5,2019-02-03T00:00:00.000001Z"


def write_file(folder, name: str, *lines: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(line + "\r\n" for line in lines))


def test_unreadable_records_are_quarantined_with_their_text(spark, tmp_path):
    feed, table, bad = tmp_path / "feed", str(tmp_path / "landed"), str(tmp_path / "bad")
    heading, cells = ",".join(PANEL_COLUMNS), GOOD.split(",")
    records = {
        GOOD + ",more": "does not have 15 cells",
        "S,S_D01": "does not have 15 cells",
        GOOD.replace(",1,Rice", ",first,Rice"): "month is not int",
        GOOD.replace("250", "2.5"): "hh_count is not bigint",
        GOOD.replace("2019-02-03T", "yesterday "): "ingested_at is not timestamp",
        GOOD.replace("S,", '"S,\nof the ""north""",', 1).replace("1.25", "much"): "offtake is not double",
    }
    write_file(feed, "a.csv", heading, GOOD, *records)
    # Another file may order its columns differently and have more of them.
    write_file(feed, "b.csv", ",".join([*PANEL_COLUMNS[::-1], "note"]), ",".join([*cells[::-1], "n"]))
    landed, unreadable = land_csv_feed(spark, str(feed), table, bad)
    assert len(set(values(landed))) == 1 and landed.count() == 2
    assert {r["record"]: r["reason"] for r in unreadable.collect()} == records


def test_a_missing_heading_leaves_the_landed_table(spark, tmp_path):
    feed, table, bad = tmp_path / "feed", str(tmp_path / "landed"), str(tmp_path / "bad")
    write_file(feed, "a.csv", ",".join(PANEL_COLUMNS), GOOD)
    before = values(land_csv_feed(spark, str(feed), table, bad)[0])
    write_file(feed, "b.csv", ",".join(PANEL_COLUMNS[:-1]), GOOD)
    with pytest.raises(ValueError, match="ingested_at"):
        land_csv_feed(spark, str(feed), table, bad)
    assert values(spark.read.parquet(table).select(*PANEL_COLUMNS)) == before


def test_landing_does_not_sort_the_feed(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from granary.plans.jobs import ingest_panel

    partitioned = []
    write = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *by: partitioned.append(by) or write(self, *by))
    columns = {"month": "if(id = 4, 999, id)", "state": "'Alpha'", "district": "'AL_D01'", "year": "2019", "commodity": "'Rice'", "ingested_at": "timestamp'2019-03-01'"}
    feed = spark.range(1, 5).select(*[F.expr(columns.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA])
    landed, quarantined = ingest_panel(feed, str(tmp_path / "landed"))
    assert sorted(r.month for r in landed.collect()) == [1, 2, 3]
    assert [r.month for r in quarantined.collect()] == [999]
    assert not partitioned
