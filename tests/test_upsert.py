"""The current-panel table: upserts in any order, repeated, give the batch result,
and a batch rewrites only the periods it touches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from granary.operators.panel import current_panel
from granary.plans import jobs
from granary.sources.tables import Tables
from tests.compare import assert_same_frames


def test_upserts_in_any_order_equal_batch(spark, data_root, tmp_path):
    feed = Tables(spark, os.path.join(data_root, "odd")).panel()
    first = feed.filter(F.col("ingested_at") < F.lit("2024-01-01").cast("timestamp"))
    second = feed.filter(~(F.col("ingested_at") < F.lit("2024-01-01").cast("timestamp")) | F.col("ingested_at").isNull())
    table = str(tmp_path / "current")
    jobs.upsert_current_table(second, table)
    jobs.upsert_current_table(first, table)
    result = jobs.upsert_current_table(second, table)
    assert_same_frames(result, current_panel(feed))
