"""Forecasts for months ahead, dashboard pages and the coloured map."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from granary.operators import dashboard
from granary.operators.outlook import forecast_ahead
from granary.operators.pages import _high_rows
from granary.operators.panel import clean_panel, current_panel
from granary.operators.scoring import reference_scores
from granary.plans import jobs
from granary.session import cut_lineage
from granary.sources.geojson import read_features
from granary.sources.tables import Tables

SERIES = ["state", "district", "commodity"]


def clean_rows(spark, folder):
    return cut_lineage(clean_panel(current_panel(Tables(spark, folder).panel())))


# ------------------------------------------------------------ forecasts

def held_back_error(clean) -> tuple[int, float, float]:
    """Rows of each series' last 12 months, and the error of forecasts and of plain means made without them."""
    last = clean.groupBy(*SERIES).agg(F.max("month").alias("last"))
    marked = cut_lineage(clean.join(last, SERIES))
    before, after = marked.where("month <= last - 12"), marked.where("month > last - 12")
    means = before.groupBy("state", "commodity").agg(F.avg("offtake").alias("plain"))
    both = after.join(forecast_ahead(before), [*SERIES, "month"]).join(means, ["state", "commodity"])

    def error(column: str):
        return F.sqrt(F.avg((F.col(column) - F.col("offtake")) ** 2))

    return tuple(both.agg(F.count("*"), error("prediction"), error("plain")).first())


def test_forecasts_beat_plain_means_on_held_back_months(spark, data_root):
    rows, ours, plain = held_back_error(clean_rows(spark, os.path.join(data_root, "sf0.01")))
    assert rows > 1000 and ours < 0.99 * plain


@pytest.mark.parametrize("spread", [0.0, 4.0])
def test_forecasts_trust_a_series_as_far_as_series_differ(spark, spread):
    """Made-up districts with or without levels of their own, under the same noise."""
    series = spark.range(60).select(F.format_string("D%02d", "id").alias("district"), (5 + spread * F.sin("id")).alias("level"))
    season = 1 + 0.3 * F.sin(F.col("month") * math.pi / 6)
    noise = (F.pmod(F.xxhash64("district", "month"), F.lit(2000)) / 1000 - 1) * 1.5
    rows = series.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(48)))).select(
        F.lit("S").alias("state"), "district", F.lit("Rice").alias("commodity"), F.col("month").cast("int").alias("month"), F.greatest(F.col("level") * season + noise, F.lit(0.0)).alias("offtake")
    )
    count, ours, plain = held_back_error(rows)
    assert count == 720 and ours < (0.5 if spread else 0.9) * plain


def test_every_series_gets_twelve_months(spark, data_root):
    clean = clean_rows(spark, os.path.join(data_root, "odd"))
    ahead = forecast_ahead(clean)
    assert ahead.columns == ["state", "district", "month", "commodity", "prediction"]
    months = ahead.groupBy(*SERIES).agg(F.count("*").alias("n"), F.count_distinct("month").alias("m"), F.min("month").alias("first"))
    last = clean.groupBy(*SERIES).agg(F.max("month").alias("last"))
    assert months.join(last, SERIES).where("n = 12 AND m = 12 AND first = last + 1").count() == last.count() == months.count()
    assert ahead.where("prediction >= 0 AND prediction < double('inf')").count() == ahead.count()


def test_forecasts_of_idle_single_and_no_rows(spark):
    schema = "state string, district string, commodity string, month int, offtake double"
    rows = [("S", "D", "Dal", 180, 3.0), ("T", "D", "Dal", 5, 0.0), ("T", "D", "Dal", 6, 0.0)]
    found = {(r.state, r.prediction) for r in forecast_ahead(spark.createDataFrame(rows, schema)).collect()}
    assert {s for s, _ in found} == {"S", "T"} and all(p == 0 for s, p in found if s == "T") and all(2 < p < 4 for s, p in found if s == "S")
    assert forecast_ahead(spark.createDataFrame([], schema)).count() == 0


# ------------------------------------------------------------ pages

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(request, spark, data_root):
    clean = clean_rows(spark, os.path.join(data_root, request.param))
    return cut_lineage(reference_scores(clean)), clean.where("month > 80").withColumn("prediction", F.col("offtake") / 2 + 1)


def plain(rows, *columns) -> list[tuple]:
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in columns)) for r in rows]


def test_pages_equal_the_single_tables(spark, tmp_path, scored):
    scores, forecasts = scored
    pages = jobs.build_dashboard(scores, forecasts, str(tmp_path / "stored"), str(tmp_path / "pages"))
    found = {}
    for row in pages.orderBy("page", "section", "position").collect():
        found.setdefault((row.page, row.section), []).append(row)
    states = [r.state for r in dashboard.state_list(scores).collect()]
    assert {p for p, _ in found} == {"All", *states}
    busiest = scores.groupBy("state").count().orderBy(F.desc("count")).first()["state"]
    for page in ("All", busiest, states[0]):
        parts = {s: found.get((page, s), []) for s in ("summary", "rows", "districts", "states", "months")}
        for rows in parts.values():
            assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        kpis = dashboard.risk_kpis(scores, page).collect()
        assert plain(parts["summary"], "rows", "anomalies", "score") == plain(kpis, "records", "anomalies", "avg_risk")
        top = dashboard.top_anomalies(scores, 20, page).collect()
        columns = ["state", "district", "month", "commodity", "score"]
        assert plain(parts["rows"], *columns, "anomalies") == plain(top, *columns, "is_anomaly")
        districts = dashboard.top_risk_districts(dashboard.district_risk(scores, page)).collect()
        assert plain(parts["districts"], "state", "district", "score", "rows") == plain(districts, "state", "district", "mean_score", "rows")
        ranked = dashboard.anomalies_by_state(scores, page).collect()
        assert plain(parts["states"], "position", "state", "anomalies") == plain(ranked, "rank", "state", "anomalies")
        months = dashboard.forecast_vs_actual(forecasts, page).collect()
        assert plain(parts["months"], "month", "rows", "offtake", "prediction") == plain(months, "month", "rows", "mean_offtake", "mean_prediction")
        assert page == "All" or {r.state for r in top} == {page}


def test_pages_without_test_months(spark, tmp_path, scored):
    pages = jobs.build_dashboard(scored[0], scored[1].limit(0), str(tmp_path / "stored"), str(tmp_path / "pages"))
    assert {r.section for r in pages.select("section").distinct().collect()} == {"summary", "rows", "districts", "states"}


# ------------------------------------------------------------ map

RING = [[0, 0], [1.50, 0], [0, 1e2], [0, 0]]
MAP = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "id": 7, "properties": {"NAME_1": "North", "area": 1.10, "note": None, "tags": ["a", {"b": "}"}]}, "geometry": {"type": "Polygon", "coordinates": [RING, RING]}},
        {"type": "Feature", "id": 3, "properties": {"NAME_1": "North"}, "geometry": {"type": "MultiPolygon", "coordinates": [[RING], [RING, RING]]}},
        {"type": "Feature", "id": 4, "properties": {"NAME_1": "Süd\n\"x\""}, "geometry": None},
        {"type": "Feature", "id": 5, "properties": {"NAME_1": "north"}, "geometry": {"type": "Point", "coordinates": [0, 1]}},
        {"type": "Feature", "id": 6, "properties": None, "geometry": None},
    ],
}


def document(folder) -> dict:
    """The map as another tool reads it: one file, one document."""
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as file:
        return json.load(file)


def test_coloured_map_keeps_shapes_and_properties(spark, tmp_path):
    source, target = tmp_path / "map.geojson", str(tmp_path / "coloured")
    source.write_text(json.dumps(MAP, indent=2))
    scores = spark.createDataFrame([("N.", 1.0), ("North", 2.5), ("Süd\n\"x\"", 1e-9), ("Nowhere", 9.0)], "state string, score double")
    aliases = spark.createDataFrame([("N.", "North")], "alias string, canonical string")
    for _ in range(2):  # a second run replaces the map
        found = jobs.colour_map(spark, scores, aliases, str(source), target)
    assert sorted(map(tuple, found.collect())) == [(3, "North", 1.75, 12), (4, "Süd\n\"x\"", 1e-9, 0), (7, "North", 1.75, 8)]
    written = {f["id"]: f for f in document(target)["features"]}
    for feature in MAP["features"][:3]:
        score = 1e-9 if feature["id"] == 4 else 1.75
        assert written[feature["id"]] == {**feature, "properties": {**feature["properties"], "mean_score": score}}


def test_map_without_scores_is_a_valid_empty_document(spark, tmp_path):
    source, target = tmp_path / "map.geojson", str(tmp_path / "coloured")
    source.write_text(json.dumps(MAP))
    nothing = spark.createDataFrame([], "state string, score double")
    assert jobs.colour_map(spark, nothing, spark.createDataFrame([], "alias string, canonical string"), str(source), target).count() == 0
    assert document(target) == {"type": "FeatureCollection", "features": []}
    assert read_features(spark, str(source)).count() == 5


def test_only_rows_that_can_be_among_the_highest_are_sorted(spark):
    """Made-up scores: one large state, and a small one whose rows all stay."""
    rows = spark.range(20_000).select(
        F.when(F.col("id") < 3, "small").otherwise("large").alias("state"), F.format_string("D%02d", F.col("id") % 40).alias("district"),
        F.col("id").cast("int").alias("month"), F.lit("Rice").alias("commodity"), F.floor(F.col("id") / 2).cast("double").alias("score"), F.lit(0).alias("is_anomaly"),
    )
    kept = _high_rows(rows, 20)
    assert {r["month"] for r in kept.where("state = 'large'").collect()} >= set(range(19_980, 20_000))
    assert kept.where("state = 'small'").count() == 3 and kept.count() < 1000
