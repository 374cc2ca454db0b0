"""The panel: current versions, ratio measures, cleaning and quarantine.

The landed feed holds every landing of every grain (state, district, month,
commodity): exact copies, late rows and re-sent corrections.  The *current panel*
keeps the latest landing per grain; the *clean panel* adds ratio measures and keeps
rows whose eleven numeric model inputs are present and finite.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.numeric import finite, problem_of, round_half_even, safe_ratio
from granary.functions.text import strip_ws
from granary.sources.schemas import CLEAN_COLUMNS, GRAIN, MODEL_INPUTS, PANEL_COLUMNS


def trim_state(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from ``state``; everything else stays exact."""
    return df.withColumn("state", strip_ws("state"))


def version_hash(columns: Sequence[str] = PANEL_COLUMNS) -> Column:
    """64-bit hash of a whole row; orders two different landings of one grain that
    share a landing time, the same way in batch and streaming jobs."""
    return F.xxhash64(*[F.col(c) for c in columns])


def latest_per_grain(
    df: DataFrame, grain: Sequence[str] = GRAIN, version: str = "ingested_at"
) -> DataFrame:
    """One row per grain: the one with the greatest ``version``.

    Ties on ``version`` are broken by a hash of the whole row and then by the
    remaining columns, so the choice is the same on every run and partitioning
    (exact copies are interchangeable).  Rows are dealt out by grain before they are
    ranked: few rows are superseded, so ranking them where they are read would sort
    whole input files in memory to drop next to nothing.  The grain is fine-grained,
    so a state holding a third of all rows still spreads evenly over the reducers.
    """
    others = [c for c in df.columns if c not in grain and c != version]
    order = [F.col(version).desc_nulls_last(), version_hash(df.columns).desc()]
    order += [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*grain).orderBy(*order)
    return df.repartition(*grain).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_panel(feed: DataFrame) -> DataFrame:
    """Latest landing per (trimmed state, district, month, commodity)."""
    return latest_per_grain(trim_state(feed.select(*PANEL_COLUMNS)))


def with_measures(df: DataFrame) -> DataFrame:
    """Add leakage_pct, offtake_pct (2 dp), per_hh_offtake (4 dp) and over_withdrawal.

    A ratio is null when its divisor is zero or null or an input is null; NaN or
    infinite inputs propagate as arithmetic does.  Rounding is half-even on the
    scaled value.
    """
    a, o, h = F.col("allocation"), F.col("offtake"), F.col("hh_count").cast("double")
    over = F.when(a.isNotNull() & o.isNotNull() & ~F.isnan(a) & ~F.isnan(o) & (o > a), 1).otherwise(0)
    return df.withColumns(
        {
            "leakage_pct": round_half_even(safe_ratio(a - o, a) * F.lit(100.0), 2),
            "offtake_pct": round_half_even(safe_ratio(o, a) * F.lit(100.0), 2),
            "per_hh_offtake": round_half_even(safe_ratio(o, h) * F.lit(1000.0), 4),
            "over_withdrawal": over.cast("int"),
        }
    )


def all_finite(columns: Sequence[str] = MODEL_INPUTS) -> Column:
    return reduce(lambda x, y: x & y, [finite(c) for c in columns])


def clean_panel(current: DataFrame) -> DataFrame:
    """Current rows with measures whose eleven model inputs are all present and finite."""
    return with_measures(current).filter(all_finite()).select(*CLEAN_COLUMNS)


def quarantined_rows(current: DataFrame) -> DataFrame:
    """Current rows that :func:`clean_panel` drops, with the first failing input
    (``reason``) and what is wrong with it (``problem``: null, nan or infinite)."""
    measured = with_measures(current)
    first = F.coalesce(
        *[F.when(~finite(c), F.struct(F.lit(c).alias("reason"), problem_of(c).alias("problem"))) for c in MODEL_INPUTS]
    )
    return (
        measured.withColumn("_q", first)
        .filter(F.col("_q").isNotNull())
        .select(*[c for c in measured.columns if c != "_q"], F.col("_q.reason").alias("reason"), F.col("_q.problem").alias("problem"))
    )


def month_split(clean: DataFrame, cutoff: int = 80, column: str = "month") -> DataFrame:
    """Label each row 'train' (month <= cutoff) or 'test'."""
    return clean.withColumn("part", F.when(F.col(column) <= cutoff, "train").otherwise("test"))


def demand_measures(clean: DataFrame) -> DataFrame:
    """leakage_ratio from the rounded leakage_pct, and unrounded offtake per household."""
    return clean.withColumns(
        {
            "leakage_ratio": F.col("leakage_pct") / F.lit(100.0),
            "demand_pressure": safe_ratio(F.col("offtake"), F.col("hh_count").cast("double")),
        }
    )
