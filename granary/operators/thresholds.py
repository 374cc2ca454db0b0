"""Anomaly thresholds for any span of months, from stored summaries of the scores.

A quantile sketch per state and month keeps the distribution of its scores in a few kilobytes.
Sketches can be merged, so the threshold of a year, or of several states, needs no scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items per level of a sketch.  Ranks are then off by about 0.1% of the rows, and sketches of
# fewer rows are exact.
SKETCH_ITEMS = 4000


def score_summaries(scores: DataFrame) -> DataFrame:
    """``state, month, rows, sketch`` of ``scores(state, month, score)``."""
    return scores.groupBy("state", "month").agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("score", F.lit(SKETCH_ITEMS)).alias("sketch"))


def merged_threshold(share: float = 0.95) -> list:
    """Aggregates that give ``rows`` and the ``threshold`` of any group of summaries."""
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_ITEMS))
    return [F.sum("rows").alias("rows"), F.kll_sketch_get_quantile_double(merged, F.lit(share)).alias("threshold")]


def rolling_thresholds(summaries: DataFrame, months: int = 12, share: float = 0.95) -> DataFrame:
    """``state, month, rows, threshold``: for each month with rows, the threshold of the ``months`` that end with it."""
    ends = F.explode(F.sequence(F.col("month"), F.col("month") + months - 1))
    spans = summaries.select("state", ends.alias("month"), "rows", "sketch").join(summaries.select("state", "month"), ["state", "month"], "left_semi")
    return spans.groupBy("state", "month").agg(*merged_threshold(share))


def flagged_by_month(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``thresholds`` with ``flagged``: the number of that state and month's scores above the threshold."""
    judged = scores.select("state", "month", "score").join(thresholds, ["state", "month"])
    return judged.groupBy(*thresholds.columns).agg(F.count_if(F.col("score") > F.col("threshold")).alias("flagged"))
