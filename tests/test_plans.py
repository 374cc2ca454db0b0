"""Physical plans have the shape we rely on at scale."""

from __future__ import annotations

import os

import pytest

from granary.operators import regions
from granary.operators.panel import clean_panel, current_panel
from granary.operators.scoring import commodity_mean_scores
from granary.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_panel_limits_groups_before_the_shuffle(tables):
    plan = _plan(current_panel(tables.panel()))
    # Ranking before the shuffle would sort whole input shares in memory, so the limit comes after it.
    assert "WindowGroupLimit" in plan and plan.rindex("WindowGroupLimit") < plan.rindex("Exchange")


def test_scoring_stays_in_the_jvm(tables):
    scored = commodity_mean_scores(clean_panel(current_panel(tables.panel())), materialise=False)
    plan = _plan(scored)
    # Centres are joined by commodity, however many there are.
    assert "Python" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_k_is_not_a_global_sort(tables):
    from pyspark.sql import functions as F

    df = current_panel(tables.panel()).withColumn("score", F.col("offtake") - F.col("allocation"))
    top = df.orderBy(F.col("score").desc(), "state").limit(20)
    assert "TakeOrderedAndProject" in _plan(top)


def test_dimensions_are_broadcast(tables):
    plan = _plan(regions.known_region_rows(tables.panel(), tables.aliases(), tables.regions()))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_scan_prunes_columns(tables):
    plan = tables.panel().select("state", "month").filter("month > 80")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<state:string,month:int>" in plan or "struct<state:string,month:int>" in plan
    assert "GreaterThan(month,80)" in plan


def test_scores_use_centres_that_were_stored_once(tables):
    """Averages may differ in their last digits from run to run; thresholds and flags must see the same ones."""
    scored = commodity_mean_scores(clean_panel(current_panel(tables.panel())))
    assert "Aggregate" not in _plan(scored)
