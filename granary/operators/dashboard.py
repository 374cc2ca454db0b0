"""Report tables over scored rows: headline figures, rankings and roll-ups.

Every table is computed over all scored rows (no sampling).  Rankings number an
already-aggregated table (one task when it is small, range partitions with
offsets when not); top-k lists use ``orderBy().limit()``, which Spark runs as a
per-partition top-k and a merge rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.numeric import round_half_even
from granary.operators.ranking import number_rows
from granary.operators.regions import apply_aliases, region_names

ALL_STATES = "All"


def filter_state(df: DataFrame, state: str | None = ALL_STATES) -> DataFrame:
    """Keep rows of one state (exact match); ``None`` or 'All' keeps every row."""
    if state is None or state == ALL_STATES:
        return df
    return df.filter(F.col("state") == F.lit(state))


def _kpi_aggs():
    return [
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("is_anomaly").cast("long"), F.lit(0).cast("long")).alias("anomalies"),
        round_half_even(F.avg("score"), 2).alias("avg_risk"),
    ]


def risk_kpis(scores: DataFrame, state: str | None = ALL_STATES) -> DataFrame:
    """One row: records, anomalies (0 when none) and mean score (2 dp, null when empty)."""
    return filter_state(scores, state).agg(*_kpi_aggs())


def risk_kpis_by_state(scores: DataFrame) -> DataFrame:
    return scores.groupBy("state").agg(*_kpi_aggs())


def _ranked(df: DataFrame, *order) -> DataFrame:
    """Number the rows of an aggregated table in ``order`` (1-based)."""
    return number_rows(df, [F.col(o) if isinstance(o, str) else o for o in order], "rank")


def state_list(clean: DataFrame) -> DataFrame:
    """Distinct non-null states with their 1-based position in code-point order."""
    states = clean.select("state").filter(F.col("state").isNotNull()).distinct()
    return number_rows(states, [F.col("state")], "position").orderBy("position")


def anomalies_by_state(scores: DataFrame, state: str | None = ALL_STATES) -> DataFrame:
    """Flagged rows per state (states without flags included), ranked most first."""
    g = filter_state(scores, state).groupBy("state").agg(F.sum("is_anomaly").cast("long").alias("anomalies"))
    return _ranked(g, F.col("anomalies").desc(), F.col("state").asc()).orderBy("rank")


def forecast_vs_actual(predicted: DataFrame, state: str | None = ALL_STATES) -> DataFrame:
    """Per month: rows, mean actual offtake, mean predicted offtake."""
    return (
        filter_state(predicted, state)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("offtake").alias("mean_offtake"),
            F.avg("prediction").alias("mean_prediction"),
        )
        .orderBy("month")
    )


def district_risk(scores: DataFrame, state: str | None = ALL_STATES) -> DataFrame:
    """Per (state, district): mean score, rows and flagged rows.  Keyed by state
    too, because district codes repeat across states."""
    return filter_state(scores, state).groupBy("state", "district").agg(
        F.avg("score").alias("mean_score"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_anomaly").cast("long").alias("anomalies"),
    )


def top_risk_districts(districts: DataFrame, n: int = 10) -> DataFrame:
    top = districts.orderBy(F.col("mean_score").desc(), "state", "district").limit(n)
    ranked = _ranked(top, F.col("mean_score").desc(), "state", "district")
    return ranked.select("rank", "state", "district", "mean_score", "rows").orderBy("rank")


def top_anomalies(scores: DataFrame, n: int = 20, state: str | None = ALL_STATES) -> DataFrame:
    """The ``n`` highest-scoring rows, flagged or not; ties by key."""
    order = [F.col("score").desc(), "state", "district", "month", "commodity"]
    top = filter_state(scores, state).orderBy(*order).limit(n)
    ranked = _ranked(top, *order)
    return ranked.select("rank", "state", "district", "month", "commodity", "score", "is_anomaly").orderBy("rank")


def state_risk_map(scores: DataFrame, aliases: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean score per catalogue region: names aliased first (so merged names pool
    their rows), then kept only where the catalogue has the region."""
    named = apply_aliases(scores.select("state", "score"), aliases)
    g = named.groupBy("state").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("rows"))
    names = region_names(regions)
    return g.join(names, g["state"] == names["region"], "left_semi")


def flag_label_agreement(scores: DataFrame) -> DataFrame:
    """Per planted label: rows, flagged rows and the flagged share."""
    g = scores.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("rows"), F.sum("is_anomaly").cast("long").alias("flagged"))
    return g.withColumn("flagged_share", F.col("flagged") / F.col("rows"))
