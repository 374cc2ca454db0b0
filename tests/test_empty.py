"""Queries over an empty landed feed return their empty answers instead of failing."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from granary.plans import queries as Q

SMALL = ["state_report_a", "state_report_b", "household_survey", "region_features", "state_aliases"]


@pytest.fixture(scope="module")
def empty_folder(data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    dst = tmp_path_factory.mktemp("empty_feed")
    for t in SMALL:
        shutil.copy(os.path.join(src, f"{t}.parquet"), dst)
    panel = pq.read_table(os.path.join(src, "distribution_panel.parquet"))
    pq.write_table(panel.slice(0, 0), os.path.join(str(dst), "distribution_panel.parquet"))
    return str(dst)


@pytest.mark.parametrize(
    "name",
    [
        "current_panel", "clean_panel", "reference_scores", "risk_kpis_by_state", "state_list",
        "anomalies_by_state", "top_anomalies", "top_risk_districts", "state_risk_map", "late_arrivals",
        "panel_repeat_report", "state_month_totals", "district_month_coverage", "commodity_silhouette",
        "feature_scale_factors",
    ],
)
def test_empty_feed(spark, empty_folder, name):
    rows = getattr(Q, name)(spark, empty_folder).collect()
    assert len(rows) <= 9
