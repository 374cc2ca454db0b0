"""Expanding state-year totals into a district x month x commodity panel, and
planting labelled anomalies so that a detector can be tested against known answers.

The expansion is a fan-out of every totals row to D districts x M months x C
commodities.  It is written as two ``explode`` steps with a repartition between
them: the first step makes one row per (total, district), which is hash-spread over
enough partitions that the second step (months x commodities per row) runs with
full parallelism, whatever the number of totals rows.  All random draws are keyed
on row content (see :mod:`granary.functions.randomness`), so the panel is the same
on any cluster size.  From grid to sink the plan is a single narrow stage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.calendar import calendar_year
from granary.functions.numeric import round_half_even
from granary.functions.randomness import keyed_between, keyed_normal, keyed_uniform
from granary.functions.text import district_code
from granary.operators.panel import with_measures
from granary.operators.reports import disaggregate_totals
from granary.sources.schemas import COMMODITIES

# Rows generated per partition of the expanded grid.
ROWS_PER_PARTITION = 1_000_000

ANOMALY_TYPES = ["over_withdrawal", "diversion", "ghost"]

# Uniform ranges of the planted covariates, rounded to 2 dp.
COVARIATE_RANGES = {
    "price_index": (80.0, 120.0),
    "rainfall": (0.0, 300.0),
    "transport_cost": (5.0, 50.0),
    "storage_loss": (0.0, 10.0),
}


def _grid_partitions(df: DataFrame, per_row: int) -> int:
    rows = df.count()
    return max(1, math.ceil(rows * per_row / ROWS_PER_PARTITION))


def expand_grid(
    totals: DataFrame,
    districts: int = 200,
    months: int = 180,
    commodities: Sequence[str] = COMMODITIES,
    partitions: int | None = None,
) -> DataFrame:
    """Every totals row crossed with district index 1..D, month 1..M and commodity.

    Adds ``district_index``, ``district`` (state prefix code), ``month``, ``year``
    (calendar year of the month, ignoring the input year) and ``commodity``; the
    input ``year`` is renamed ``source_year``.
    """
    n = partitions or _grid_partitions(totals, districts * months * len(commodities))
    per_district = (
        totals.withColumnRenamed("year", "source_year")
        .withColumn("district_index", F.explode(F.sequence(F.lit(1), F.lit(districts))))
        .repartition(n, "state", "source_year", "district_index")
    )
    cells = F.explode(
        F.arrays_zip(
            F.flatten(F.transform(F.sequence(F.lit(1), F.lit(months)), lambda m: F.array_repeat(m, len(commodities)))).alias("month"),
            F.flatten(F.array_repeat(F.array(*[F.lit(c) for c in commodities]), months)).alias("commodity"),
        )
    )
    grid = per_district.withColumn("_cell", cells)
    return grid.select(
        *[c for c in per_district.columns],
        district_code(F.col("state"), F.col("district_index")).alias("district"),
        F.col("_cell.month").cast("int").alias("month"),
        F.col("_cell.commodity").alias("commodity"),
    ).withColumn("year", calendar_year("month"))


def expand_totals_grid(totals: DataFrame, districts: int = 200, months: int = 180, commodities: Sequence[str] = COMMODITIES) -> DataFrame:
    """(state, source_year, district, year, month, commodity) for every grid cell."""
    return expand_grid(totals, districts, months, commodities).select(
        "state", "source_year", "district", "year", "month", "commodity"
    )


def _planted_offtake(kind: Column, allocation: Column, month: Column, seed: int, keys: Sequence[Column]) -> Column:
    over = allocation * keyed_between(1.1, 1.5, seed, "over_withdrawal", *keys)
    diversion = allocation * keyed_between(0.2, 0.5, seed, "diversion", *keys)
    ghost = F.when(F.pmod(month, F.lit(3)) == 0, allocation * F.lit(1.8)).otherwise(F.lit(0.0))
    return (
        F.when(kind == "over_withdrawal", over)
        .when(kind == "diversion", diversion)
        .when(kind == "ghost", ghost)
    )


def _anomaly_kind(rate: float, seed: int, keys: Sequence[Column]) -> Column:
    planted = keyed_uniform(seed, "plant", *keys) < F.lit(float(rate))
    pick = F.floor(keyed_uniform(seed, "kind", *keys) * F.lit(float(len(ANOMALY_TYPES)))).cast("int")
    return F.when(planted, F.element_at(F.array(*[F.lit(t) for t in ANOMALY_TYPES]), pick + 1)).otherwise(F.lit("none"))


def build_panel(
    totals: DataFrame,
    districts: int = 200,
    months: int = 180,
    commodities: Sequence[str] = COMMODITIES,
    rate: float = 0.07,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Expand harmonised totals into a labelled panel with ratio measures.

    allocation = |base_alloc * N(1, 0.08) * (1 + 0.1 sin(2 pi m / 12))|; a row is
    planted with probability ``rate`` and given one of three anomaly types evenly;
    otherwise offtake = allocation * (offtake total / allocation total) * N(1, 0.05).
    Offtake comes from the unrounded allocation and is floored at 0.  Draws are
    keyed on (state, source year, district index, month, commodity).
    """
    with_ratio = totals.withColumn("_ratio", F.col("offtake") / F.col("allocation"))
    base = disaggregate_totals(with_ratio, districts, keep=["_ratio"]).withColumnRenamed("hh_count", "hh_count_")
    grid = expand_grid(base, districts, months, commodities, partitions)
    keys = [F.col("state"), F.col("source_year"), F.col("district_index"), F.col("month"), F.col("commodity")]
    m = F.col("month")
    seasonal = F.lit(1.0) + F.lit(0.1) * F.sin(F.lit(2.0 * math.pi) * m / F.lit(12.0))
    alloc = F.abs(F.col("base_alloc") * keyed_normal(1.0, 0.08, seed, "allocation", *keys) * seasonal)
    kind = F.col("fraud_type")
    normal_off = F.col("_alloc") * F.col("_ratio") * keyed_normal(1.0, 0.05, seed, "offtake", *keys)
    off = F.coalesce(_planted_offtake(kind, F.col("_alloc"), m, seed, keys), normal_off)
    staged = grid.withColumn("_alloc", alloc).withColumn("fraud_type", _anomaly_kind(rate, seed, keys))
    panel = staged.select(
        "state",
        "district",
        "year",
        "month",
        "commodity",
        round_half_even(F.col("_alloc"), 3).alias("allocation"),
        round_half_even(F.greatest(off, F.lit(0.0)), 3).alias("offtake"),
        F.col("hh_count_").alias("hh_count"),
        "fraud_type",
        (kind != "none").cast("int").alias("is_fraud"),
        *[
            round_half_even(keyed_between(lo, hi, seed, name, *keys), 2).alias(name)
            for name, (lo, hi) in COVARIATE_RANGES.items()
        ],
    )
    return with_measures(panel)


def plant_anomalies(df: DataFrame, rate: float = 0.07, seed: int = 42, keys: Sequence[str] = ("state", "district", "month", "commodity")) -> DataFrame:
    """Relabel rows with planted anomalies, ignoring their own labels.

    Each row is planted independently with probability ``rate`` and given one of
    over_withdrawal (offtake = allocation * U(1.1, 1.5)), diversion
    (allocation * U(0.2, 0.5)) or ghost (1.8 * allocation in months divisible by 3,
    else 0); other rows keep their offtake.  Offtake is rounded to 3 dp.
    """
    key_cols = [F.col(k) for k in keys]
    kind = _anomaly_kind(rate, seed, key_cols)
    staged = df.withColumn("fraud_type", kind)
    off = F.coalesce(_planted_offtake(F.col("fraud_type"), F.col("allocation"), F.col("month"), seed, key_cols), F.col("offtake"))
    return staged.withColumn("offtake", round_half_even(off, 3)).withColumn(
        "is_fraud", (F.col("fraud_type") != "none").cast("int")
    )
