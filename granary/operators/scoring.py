"""Anomaly scores, thresholds and flags.

Two scorers share the same flagging rule:

* reference scores: distance from a row's scaled features to the mean of its
  commodity's rows, a model-free stand-in for a clusterer;
* model scores: distance to the centre of the cluster a saved clusterer assigns.

Thresholds are either the exact rank-based quantile, found by a distributed
k-th-value search that never gathers more than a bounded slice of scores, or
Spark's mergeable approximate-percentile sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.vectors import squared_distance_cols
from granary.operators.features import fit_scale_and_count, scaled_columns
from granary.session import cut_lineage
from granary.sources.schemas import ANOMALY_FEATURES

# Largest slice of scores that is sorted to finish an exact search.
EXACT_SLICE_ROWS = 1_000_000


def kth_smallest(
    df: DataFrame, column: str, k: int, slice_rows: int = EXACT_SLICE_ROWS, count: int | None = None
) -> float | None:
    """The k-th smallest (1-based) non-null value of ``column``, exactly.

    Narrow an open interval around the answer with approximate percentiles of the
    rows inside it, counting exactly how many rows lie at and below them; once the
    interval holds at most ``slice_rows`` rows they are sorted.  Each round is one
    distributed aggregate and takes at least one value out, so any ties end it.
    """
    v = F.col("v")
    inside = values = df.select(F.col(column).alias("v")).filter(v.isNotNull())
    lo, hi = None, None
    n_in = count if count is not None else values.count()
    need = k
    while 1 <= need <= n_in:
        if n_in <= slice_rows:
            return float(inside.orderBy("v").offset(need - 1).limit(1).collect()[0]["v"])
        share, spread = need / n_in, 2e-4
        ps = [max(share - spread, 0.0), min(share + spread, 1.0)]
        a, b = inside.agg(F.percentile_approx(v, ps, 10_000).alias("q")).first()["q"]
        below_a, to_a, below_b, to_b = inside.agg(
            F.count_if(v < a), F.count_if(v <= a), F.count_if(v < b), F.count_if(v <= b)
        ).first()
        if need <= below_a:
            hi, n_in = a, below_a
        elif need <= to_a:
            return float(a)
        elif need <= below_b:
            lo, hi, need, n_in = a, b, need - to_a, below_b - to_a
        elif need <= to_b:
            return float(b)
        else:
            lo, need, n_in = b, need - to_b, n_in - to_b
        inside = values.filter((v > lo if lo is not None else F.lit(True)) & (v < hi if hi is not None else F.lit(True)))
    return None


def rank_threshold(df: DataFrame, column: str, q: float = 0.95) -> tuple[float | None, int]:
    """The smallest value t such that at least ``q`` of the rows are <= t, and the
    row count.  Uses integer arithmetic for the rank: k = ceil(q * n)."""
    n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return None, 0
    num = round(q * 1_000_000)
    k = max(1, -(-num * n // 1_000_000))
    return kth_smallest(df, column, k, count=n), n


def approx_threshold(df: DataFrame, column: str, q: float = 0.95, rel_error: float = 0.01) -> float | None:
    """Approximate q-quantile with rank error at most ``rel_error`` of the rows."""
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    return df.agg(F.percentile_approx(column, q, accuracy).alias("t")).first()["t"]


def score_threshold(df: DataFrame, column: str, q: float = 0.95, rel_error: float = 0.01) -> float | None:
    """The q-quantile threshold of ``column``: exact rank-based when ``rel_error`` is
    0, otherwise Spark's approximate percentile with that rank error."""
    if rel_error == 0:
        return rank_threshold(df, column, q)[0]
    return approx_threshold(df, column, q, rel_error)


def flag(df: DataFrame, column: str, threshold: float | None, out: str = "is_anomaly") -> DataFrame:
    """``out`` = 1 when the value is strictly above the threshold, else 0."""
    if threshold is None:
        return df.withColumn(out, F.lit(0))
    return df.withColumn(out, F.when(F.col(column) > F.lit(float(threshold)), 1).otherwise(0))


def commodity_centres(scaled: DataFrame, dims: int, label: str = "commodity") -> DataFrame:
    """Mean scaled features per label: (label, c0..c{dims-1})."""
    return scaled.groupBy(label).agg(*[F.avg(f"x{i}").alias(f"c{i}") for i in range(dims)])


def commodity_mean_scores(
    clean: DataFrame,
    features: Sequence[str] = ANOMALY_FEATURES,
    label: str = "commodity",
    materialise: bool = False,
) -> DataFrame:
    """Every clean row with ``score``: the Euclidean distance from its scaled
    features to the mean scaled features of the rows sharing its ``label``.

    Plan: one aggregate fits the scale (a constant feature deviates by exactly 0
    and counts nothing); a second gives the per-label centres, which are joined.
    """
    return _scored(clean, features, label, materialise)[0]


def _scored(clean: DataFrame, features: Sequence[str], label: str, materialise: bool) -> tuple[DataFrame, int]:
    """The scored rows and their number; rows without a label have no score."""
    stddevs, n = fit_scale_and_count(clean, features, label)
    dims = len(features)
    scaled = clean.select("*", *[x.alias(f"x{i}") for i, x in enumerate(scaled_columns(stddevs, features))])
    # The centres are stored, because sums may differ in their last digits from one run to the
    # next: thresholds and flags must see the same scores.
    joined = scaled.join(cut_lineage(commodity_centres(scaled, dims, label)), on=label)
    score = F.sqrt(squared_distance_cols([F.col(f"x{i}") for i in range(dims)], [F.col(f"c{i}") for i in range(dims)]))
    scored = joined.select(*clean.columns, score.alias("score"))
    return (cut_lineage(scored) if materialise else scored), n


def reference_scores(clean: DataFrame, q: float = 0.95, features: Sequence[str] = ANOMALY_FEATURES) -> DataFrame:
    """Commodity-mean scores with ``is_anomaly`` = score above the exact rank
    threshold t (the smallest score with at least q of the rows at or below it).

    ``clean`` should be materialised (see :func:`granary.session.cut_lineage`):
    the threshold search scans the scores a few times.
    """
    scored, n = _scored(clean, features, "commodity", False)
    if n == 0:
        return flag(scored, "score", None)
    num = round(q * 1_000_000)
    k = max(1, -(-num * n // 1_000_000))
    return flag(scored, "score", kth_smallest(scored, "score", k, count=n))
