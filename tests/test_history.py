"""Reconciliation with published reports, landing checks, repeated merges, and scoring
with saved models."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from granary.operators.reconciliation import reconcile
from granary.plans import jobs
from granary.plans import queries as Q
from granary.sources.schemas import PANEL_SCHEMA
from granary.sources.tables import read_panel_parquet


def test_published_figures_meet_the_months_they_cover(spark):
    a = spark.createDataFrame(
        [("1", " Uttara ", "100", "-", "40", "8"), ("2", "Grand Total", "1", "1", "1", "1"), ("3", "Nowhere", "0", "5", None, "NA")],
        "sl_no string, state string, alloc_2019_20 string, offtake_2019_20 string, "
        "alloc_2021_22_to_dec string, offtake_2021_22_to_dec string",
    )
    b = spark.createDataFrame([], "sl_no string, state string, alloc_2018_19 string, offtake_2018_19 string")
    panel = spark.createDataFrame(
        [("UTTARA", m, 10.0, 2.0) for m in (3, 4, 15, 16, 27, 28, 36, 37)] + [("Uttara", 5, None, float("nan"))],
        "state string, month int, allocation double, offtake double",
    )
    got = {(r.sl_no, r.period): r[3:] for r in reconcile(panel, a, b).collect()}
    assert got == {
        ("1", "2019_20"): ("Uttara", 100.0, None, 3, 20.0, 4.0, 0.2, None),
        ("1", "2021_22_to_dec"): ("Uttara", 40.0, 8.0, 2, 20.0, 4.0, 0.5, 0.5),
        ("3", "2019_20"): ("Nowhere", 0.0, 5.0, 0, None, None, None, None),
        ("3", "2021_22_to_dec"): ("Nowhere", None, None, 0, None, None, None, None),
    }


def test_history_does_not_depend_on_how_rows_landed(spark, data_root, tmp_path):
    feed = read_panel_parquet(spark, os.path.join(data_root, "sf0.001", "distribution_panel.parquet"))
    once = jobs.merge_history(feed, str(tmp_path / "once"))
    late, early = feed.where("day(ingested_at) > 9"), feed.where("day(ingested_at) <= 12")
    for batch in (late, early, late):
        twice = jobs.merge_history(batch, str(tmp_path / "parts"))
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()


def test_a_feed_without_a_declared_column_fails(spark, tmp_path):
    empty = spark.createDataFrame([], PANEL_SCHEMA)
    empty.drop("offtake").withColumn("year", F.lit("x")).write.parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="year int, offtake double"):
        read_panel_parquet(spark, str(tmp_path / "feed"))


def test_an_empty_feed_lands_as_an_empty_table(spark, tmp_path):
    landed, quarantined = jobs.ingest_panel(spark.createDataFrame([], PANEL_SCHEMA), str(tmp_path / "landed"))
    assert landed.schema.names == PANEL_SCHEMA.names and landed.isEmpty() and quarantined.isEmpty()


def test_a_feed_whose_rows_all_fail_lands_as_an_empty_table(spark, tmp_path):
    row = dict.fromkeys(PANEL_SCHEMA.names) | {"ingested_at": dt.datetime(2024, 1, 1)}
    feed = spark.createDataFrame([row], PANEL_SCHEMA)
    landed, quarantined = jobs.ingest_panel(feed, str(tmp_path / "landed"))
    assert landed.isEmpty() and quarantined.count() == 1


def test_later_months_are_scored_by_what_was_saved(spark, data_root, tmp_path):
    clean = Q.clean_panel(spark, os.path.join(data_root, "sf0.001"))
    models = str(tmp_path / "models")
    jobs.train_on_past(clean, models)
    later = clean.where("month > 80")
    scored = jobs.score_with_saved(later, models, str(tmp_path / "all"))
    some = jobs.score_with_saved(later.where("month > 120"), models, str(tmp_path / "some"))
    assert scored.count() == later.count()
    assert some.exceptAll(scored).isEmpty()
    assert scored.select("threshold").distinct().count() == 1
    assert scored.where("(anomaly_score > threshold) <> (is_anomaly = 1)").isEmpty()
    with pytest.raises(ValueError, match="no training rows"):
        jobs.train_on_past(later, models)
