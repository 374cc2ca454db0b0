"""Hand-made cases with answers worked out by hand.  All inputs are made up for
the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from granary.functions.calendar import calendar_year
from granary.functions.text import district_code
from granary.operators import clustering, dashboard, expansion, regions, reports
from granary.operators.features import fit_scale, scaled_columns, spread_rows
from granary.operators.panel import clean_panel, current_panel, with_measures
from granary.operators.scoring import commodity_mean_scores, flag, kth_smallest, rank_threshold
from granary.sources.schemas import PANEL_SCHEMA

REPORT_A = [
    ("1", "Alpha", "2400", "2160", "90"),
    ("2", "Alpine", "4800", "4800", "100"),
    ("3", "Beta Isle", "24", "12", "50"),
    ("4", "Gamma", "3", "0", "0"),
    ("5", "Delta", "NA", "NA", "NA"),
    ("6", None, "1", "1", "100"),
    ("Total", "Grand total", "7228", "6973", "96.47"),
]
REPORT_B = [("1", "Alpha", "2000", "1900", "9999", "9999"), ("2", "Beta ISLE", "20", "10", "24", "12")]


@pytest.fixture()
def reports_ab(spark):
    a = spark.createDataFrame(REPORT_A, "sl_no string, state string, alloc_2019_20 string, offtake_2019_20 string, offtake_pct_2019_20 string")
    b = spark.createDataFrame(
        REPORT_B, "sl_no string, state string, alloc_2018_19 string, offtake_2018_19 string, alloc_2019_20 string, offtake_2019_20 string"
    )
    hh = spark.createDataFrame([("Alpha", 60000.0, 40000.0), ("Alpine", None, 10.0)], "state string, est_rural double, est_urban double")
    return a, b, hh


def test_harmonise_default(reports_ab):
    a, b, hh = reports_ab
    got = sorted(tuple(r) for r in reports.harmonise(a, b, hh).collect())
    assert got == sorted(
        [
            ("Alpha", 2019, 2400.0, 2160.0, 100000.0),
            ("Alpine", 2019, 4800.0, 4800.0, 50000.0),
            ("Beta Isle", 2019, 24.0, 12.0, 50000.0),
            ("Beta ISLE", 2019, 24.0, 12.0, 50000.0),
        ]
    )


def test_harmonise_all_years_adds_2018(reports_ab):
    a, b, hh = reports_ab
    got = {(r.state, r.year) for r in reports.harmonise_all_years(a, b, hh).collect()}
    assert ("Alpha", 2018) in got and ("Beta ISLE", 2018) in got and len(got) == 6


def test_header_rules_cover_csv_headings():
    names = ["Sl. No.", " States/UTs ", "2018-19 -Allocation", "2018-19 - Offtake", "2019-20 - % of Offtake", "2019-20 - Offtake"]
    m = reports.report_column_names(names)
    assert m == {"Sl. No.": "sl_no", " States/UTs ": "state", "2018-19 -Allocation": "alloc_2018", "2018-19 - Offtake": "off_2018", "2019-20 - Offtake": "off_2019"}


def test_grid_has_four_codes(spark, reports_ab):
    a, b, hh = reports_ab
    grid = expansion.expand_totals_grid(reports.harmonise(a, b, hh), districts=2, months=3, commodities=["Rice", "Dal"])
    assert grid.count() == 48
    assert {r.district for r in grid.select("district").distinct().collect()} == {"ALP_D01", "ALP_D02", "BET_D01", "BET_D02"}


def test_codes_and_years(spark):
    df = spark.createDataFrame([("Alpha", 7, 12), ("Alpha", 100, 13), ("Alpha", 1, 180)], "s string, i int, m int")
    got = df.select(district_code("s", "i").alias("d"), calendar_year("m").alias("y")).collect()
    assert [(r.d, r.y) for r in got] == [("ALP_D07", 2019), ("ALP_D100", 2020), ("ALP_D01", 2033)]


def _panel(spark, rows):
    full = []
    for i, (a, o, h) in enumerate(rows):
        full.append(("S", f"D{i}", 2019, 1, "Rice", a, o, h, "none", 0, 100.0, 10.0, 10.0, 1.0, None))
    return spark.createDataFrame(full, PANEL_SCHEMA)


def test_measures_and_cleaning(spark):
    rows = [(10.0, 9.0, 250), (10.0, 18.0, 250), (10.0, 0.0, 250), (0.0, 0.0, 250), (10.0, 9.0, 0)]
    m = with_measures(_panel(spark, rows)).orderBy("district").collect()
    assert [(r.leakage_pct, r.offtake_pct, r.per_hh_offtake, r.over_withdrawal) for r in m] == [
        (10.0, 90.0, 36.0, 0), (-80.0, 180.0, 72.0, 1), (100.0, 0.0, 0.0, 0), (None, None, 0.0, 0), (10.0, 90.0, None, 0)
    ]
    kept = {r.district for r in clean_panel(_panel(spark, rows)).collect()}
    assert kept == {"D0", "D1", "D2"}


def test_half_even_rounding(spark):
    from granary.functions.numeric import round_half_even

    df = spark.createDataFrame([(0.125,), (2.5,), (-3.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 2.5, -3.12]


def test_latest_version_wins_and_state_is_trimmed(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    base = ("S", "D1", 2019, 1, "Rice", 1.0, 1.0, 10, "none", 0, 1.0, 1.0, 1.0, 1.0)
    rows = [base + (t1,), (" S ",) + base[1:5] + (1.0, 2.0) + base[7:] + (t2,), base + (t1,)]
    cur = current_panel(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()
    assert len(cur) == 1 and cur[0].state == "S" and cur[0].offtake == 2.0


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    sds = fit_scale(df, ["a", "b"])
    got = df.select(*scaled_columns(sds, ["a", "b"])).collect()
    assert [tuple(r) for r in got] == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_nearest_centre_and_distance(spark):
    df = spark.createDataFrame([(3.0, 4.0), (16.0, 18.0), (5.0, 5.0)], "x double, y double")
    got = clustering.assign_to_centres(df, [F.col("x"), F.col("y")], [(0, [0.0, 0.0]), (1, [10.0, 10.0])]).collect()
    assert [r.cluster for r in got] == [0, 1, 0]
    assert [round(r.distance, 6) for r in got] == [5.0, 10.0, 7.071068]


def test_silhouette_two_groups(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (10.0, "b"), (11.0, "b")], "x double, g string")
    r = clustering.silhouette(df, [F.col("x")], "g").first()
    assert round(r.silhouette, 5) == 0.98995 and r.rows == 4


def test_silhouette_single_label_is_nan(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a")], "x double, g string")
    assert math.isnan(clustering.silhouette(df, [F.col("x")], "g").first().silhouette)


def test_exact_threshold_and_flags(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "score double")
    t, n = rank_threshold(df, "score")
    assert (t, n) == (95.0, 100)
    assert flag(df, "score", t).filter("is_anomaly = 1").count() == 5
    same = spark.createDataFrame([(2.0,)] * 50, "score double")
    t2, _ = rank_threshold(same, "score")
    assert flag(same, "score", t2).filter("is_anomaly = 1").count() == 0


def test_kth_smallest_narrowing_matches_sort(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.choice([rnd.random(), 0.5, 0.25]) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    ordered = sorted(values)
    for k in (1, 9500, 19000, 20000):
        assert kth_smallest(df, "v", k, slice_rows=500) == ordered[k - 1]


def test_ghost_rule(spark):
    df = spark.createDataFrame([("S", "D", 2, "Rice", 10.0, 5.0), ("S", "D", 3, "Rice", 10.0, 5.0)], "state string, district string, month int, commodity string, allocation double, offtake double")
    planted = expansion.plant_anomalies(df, rate=1.0).collect()
    for r in planted:
        if r.fraud_type == "ghost":
            assert r.offtake == (18.0 if r.month == 3 else 0.0)
        elif r.fraud_type == "over_withdrawal":
            assert 11.0 <= r.offtake <= 15.0
        else:
            assert r.fraud_type == "diversion" and 2.0 <= r.offtake <= 5.0


def test_kpis_on_empty_input(spark):
    empty = spark.createDataFrame([], "state string, score double, is_anomaly int")
    r = dashboard.risk_kpis(empty).first()
    assert (r.records, r.anomalies, r.avg_risk) == (0, 0, None)


def test_map_table_pools_aliases(spark):
    scores = spark.createDataFrame([("Old", 1.0), ("Old", 2.0), ("New", 6.0), ("Lost", 9.0)], "state string, score double")
    aliases = spark.createDataFrame([("Old", "New")], "alias string, canonical string")
    cat = spark.createDataFrame([(1, "Feature", ("X", "New", "State", "X.N"))], "feature_id long, type string, properties struct<NAME_0:string,NAME_1:string,TYPE_1:string,HASC_1:string>")
    got = [tuple(r) for r in dashboard.state_risk_map(scores, aliases, cat).collect()]
    assert got == [("New", 3.0, 3)]
    canon = spark.createDataFrame([("Old", "New", 2), ("New", "New", 1), ("Lost", "Lost", 1)], "raw string, canonical string, rows long")
    assert [tuple(r) for r in regions.unmatched_regions(canon, cat).collect()] == [("Lost", 1)]


def test_panel_build_does_not_depend_on_partitioning(spark):
    totals = spark.createDataFrame([("Alpha", 2019, 2400.0, 2160.0, 100000.0)], "state string, year int, allocation double, offtake double, hh_total double")
    a = expansion.build_panel(totals, districts=3, months=4, partitions=1)
    b = expansion.build_panel(totals, districts=3, months=4, partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == 3 * 4 * 6


def test_panel_build_statistics(spark):
    totals = spark.createDataFrame(
        [("Alpha", 2019, 24000.0, 21600.0, 100000.0), ("Beta", 2019, 12000.0, 12600.0, 50000.0)],
        "state string, year int, allocation double, offtake double, hh_total double",
    )
    panel = expansion.build_panel(totals, districts=25, months=24)
    n = panel.count()
    assert n == 2 * 25 * 24 * 6
    r = panel.agg(
        F.avg("is_fraud").alias("planted"),
        F.min("price_index").alias("p_lo"), F.max("price_index").alias("p_hi"),
        F.min("rainfall").alias("r_lo"), F.max("rainfall").alias("r_hi"),
        F.min("offtake").alias("o_lo"), F.min("allocation").alias("a_lo"),
        F.min("hh_count").alias("hh_lo"), F.max("hh_count").alias("hh_hi"),
    ).first()
    sd = math.sqrt(0.07 * 0.93 / n)
    assert abs(r.planted - 0.07) < 4 * sd
    assert 80 <= r.p_lo and r.p_hi <= 120 and 0 <= r.r_lo and r.r_hi <= 300
    assert r.o_lo >= 0 and r.a_lo > 0 and (r.hh_lo, r.hh_hi) == (2000, 4000)
    kinds = {x.fraud_type: x["count"] for x in panel.filter("is_fraud = 1").groupBy("fraud_type").count().collect()}
    assert set(kinds) == {"over_withdrawal", "diversion", "ghost"}
    ratios = {
        x.state: x.ratio
        for x in panel.filter("fraud_type = 'none'").groupBy("state").agg((F.sum("offtake") / F.sum("allocation")).alias("ratio")).collect()
    }
    assert abs(ratios["Alpha"] - 0.9) < 0.01 and abs(ratios["Beta"] - 1.05) < 0.01


def test_row_numbers_follow_the_order_over_many_partitions(spark):
    from granary.operators.ranking import number_rows

    df = spark.range(60_000).select(
        (F.col("id") * 7919 % 60_013).alias("k"), (F.col("id") % 5).alias("g"), F.uuid().alias("extra")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = number_rows(df.repartition(6), [F.col("g").desc(), F.col("k")]).select("g", "k", "rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(((r.g, r.k) for r in got), key=lambda r: (-r[0], r[1]))
    assert [(r.g, r.k) for r in sorted(got, key=lambda r: r.rank)] == want
    assert sorted(r.rank for r in got) == list(range(1, 60_001))


def test_silhouette_of_many_labels(spark):
    from granary.operators.clustering import silhouette

    df = spark.range(600).select((F.col("id") % 150).alias("g"), (F.col("id") % 150 * 10.0 + F.col("id") / 600).alias("x"))
    r = silhouette(df, [F.col("x")], "g").first()
    assert r.rows == 600 and 0.98 < r.silhouette < 1


def test_sums_keep_huge_and_tiny_amounts(spark):
    from granary.functions.numeric import exact_sum

    def total(*values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return df.agg(exact_sum("v").alias("t")).first().t

    assert total(1e33, 1e33, None) == 2e33
    assert total(2e-9, 1e-9, float("nan")) == pytest.approx(3e-9)
    assert total(0.1, 0.2, 0.3) == 0.6
    assert total(None, float("inf")) is None


def test_score_threshold_modes(spark):
    from granary.operators.scoring import score_threshold

    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "score double")
    assert score_threshold(df, "score", 0.95, 0) == 95.0
    assert 94.0 <= score_threshold(df, "score", 0.95, 0.01) <= 96.0


def test_kth_smallest_ends_on_ties_below_the_rank(spark):
    df = spark.range(20_000).select(F.when(F.col("id") < 19_999, 1.0).otherwise(2.0).alias("v"))
    assert kth_smallest(df, "v", 19_999, slice_rows=10) == 1.0
    assert kth_smallest(df, "v", 20_000, slice_rows=10) == 2.0


def test_constant_features_add_nothing_to_scores(spark):
    rows = [("ab"[i % 2], 0.1, float(i)) for i in range(101)]
    df = spark.createDataFrame(rows, "commodity string, constant double, x double")
    both = commodity_mean_scores(df, ["constant", "x"]).orderBy("x").select("score").collect()
    alone = commodity_mean_scores(df, ["x"]).orderBy("x").select("score").collect()
    assert both == alone


def test_only_decimal_cells_are_numbers(spark):
    from granary.operators.reports import to_number

    cells = [" 12.50 ", "-3", ".5", "1e3", "5d", "0x1p3", "NaN", "Infinity", "NA", "-", ""]
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select(to_number("cell").alias("n"))
    assert [r.n for r in df.collect()] == [12.5, -3.0, 0.5, 1000.0] + [None] * 7


def test_rows_are_ranked_after_they_are_dealt_out(spark):
    plan = current_panel(spark.createDataFrame([], PANEL_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    where_read = plan.rpartition("Exchange")[2]
    assert "Exchange" in plan and "Sort" not in where_read and "Window" not in where_read


def test_fits_spread_large_panels_over_tasks(spark):
    panel = spark.range(1000).coalesce(1).selectExpr("'Alpha' state", "concat('AL_D', id) district", "1 month", "'Rice' commodity", "id")
    assert spread_rows(panel).rdd.getNumPartitions() == 1
    spread = spread_rows(panel, rows_per_task=50)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_a_usual_fit_is_spread_before_its_tasks_grow_large(spark):
    panel = spark.range(0, 600_000, 1, 1).selectExpr("'A' state", "'A_D01' district", "int(id) month", "'Rice' commodity")
    assert spread_rows(panel).rdd.getNumPartitions() >= 3
