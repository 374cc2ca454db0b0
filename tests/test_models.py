"""Laws of the model-based queries, whose exact numbers depend on fits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from granary.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def clean_count(spark, folder):
    return Q.clean_panel(spark, folder).count()


def test_kmeans_sizes(spark, folder, clean_count):
    rows = Q.kmeans_clusters(spark, folder).collect()
    assert 1 <= len(rows) <= 6
    assert sum(r["size"] for r in rows) == clean_count
    assert all(len(r.centre) == 9 for r in rows)


def test_bisecting_sizes(spark, folder, clean_count):
    rows = Q.bisecting_kmeans_clusters(spark, folder).collect()
    assert 1 <= len(rows) <= 6 and sum(r["size"] for r in rows) == clean_count


def test_approx_threshold_rank(spark, folder, clean_count):
    r = Q.approx_score_threshold(spark, folder).first()
    scores = sorted(x.score for x in Q.reference_scores(spark, folder).select("score").collect())
    positions = [i + 1 for i, s in enumerate(scores) if s == r.threshold]
    assert positions and any(0.94 * clean_count <= p <= 0.96 * clean_count for p in positions)
    assert r.flagged == sum(1 for s in scores if s > r.threshold)


def test_leaderboard_names_one_winner_per_task(spark, folder):
    rows = Q.train_models(spark, folder).collect()
    best = {"clustering": max, "forecasting": min}
    assert len(rows) == 4 and {r.task for r in rows} == set(best)
    for task, pick in best.items():
        own = [r for r in rows if r.task == task]
        assert [r.value for r in own if r.chosen] == [pick(r.value for r in own)]


def test_one_state_gives_the_same_figures_as_its_own_rows(spark, folder):
    by_state = {r.state: r for r in Q.risk_kpis_by_state(spark, folder).collect()}
    state = max(by_state, key=lambda s: by_state[s].records)
    own = Q.risk_kpis(spark, folder, state).first()
    assert (own.records, own.anomalies, own.avg_risk) == tuple(by_state[state])[1:]
    assert own.records < Q.risk_kpis(spark, folder).first().records
    assert Q.risk_kpis(spark, folder, "no such state").first().records == 0
    assert [r.state for r in Q.anomalies_by_state(spark, folder, state).collect()] == [state]


def test_forecasts_are_averaged_by_month(spark):
    from granary.operators.dashboard import forecast_vs_actual

    rows = [("A", 81, 10.0, 12.0), ("A", 81, 20.0, 16.0), ("B", 81, 60.0, 50.0), ("B", 82, 5.0, 7.0)]
    predicted = spark.createDataFrame(rows, "state string, month int, offtake double, prediction double")
    assert [tuple(r) for r in forecast_vs_actual(predicted).collect()] == [(81, 3, 30.0, 26.0), (82, 1, 5.0, 7.0)]
    assert [tuple(r) for r in forecast_vs_actual(predicted, "A").collect()] == [(81, 2, 15.0, 14.0)]


def test_scores_survive_save_and_reload(spark, folder):
    rows = Q.save_and_reload_models(spark, folder).collect()
    assert rows and all(r.differing == 0 for r in rows)


def test_score_panel_laws(spark, folder, clean_count):
    scored = Q.score_panel(spark, folder)
    r = scored.agg(
        F.count(F.lit(1)).alias("n"), F.min("cluster").alias("lo"), F.max("cluster").alias("hi"),
        F.min("anomaly_score").alias("smin"), F.avg("is_anomaly").alias("share"),
    ).first()
    assert r.n == clean_count and 0 <= r.lo and r.hi <= 5 and r.smin >= 0
    assert 0.04 <= r.share <= 0.06


def test_model_flag_agreement_covers_every_clean_row(spark, folder, clean_count):
    rows = Q.model_flag_agreement(spark, folder).collect()
    assert sum(r.rows for r in rows) == clean_count
    flagged = sum(r.flagged for r in rows)
    assert 0.04 * clean_count <= flagged <= 0.06 * clean_count
    assert all(0.0 <= r.flagged_share <= 1.0 for r in rows)


def test_empty_test_split_fails_clearly(spark, folder):
    from granary.plans import jobs

    early = Q.clean_panel(spark, folder).filter("month <= 80")
    with pytest.raises(ValueError, match="no test rows"):
        jobs.compare_forecasters(early)


def test_no_finite_score_fails_clearly():
    from granary.operators.clustering import pick_best

    with pytest.raises(ValueError, match="finite"):
        pick_best([("a", float("nan")), ("b", float("nan"))], higher_is_better=True)
    assert pick_best([("a", 0.5), ("b", 0.5)], higher_is_better=True) == "a"


def test_comparing_clusterers_leaves_no_rows_in_memory(spark, folder):
    from granary.plans import jobs

    stored = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.compare_clusterers(Q.clean_panel(spark, folder))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= stored


def test_reloaded_models_score_alike_in_one_pass(spark, folder, clean_count):
    found = Q.save_and_reload_models(spark, folder)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(c, clean_count, 0, 0.0) for c in ("cluster", "anomaly_score", "prediction")]
