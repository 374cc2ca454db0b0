"""Patterns in the months of a district: lasting shifts of its leakage and regular drawing."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.numeric import safe_ratio
from granary.operators import segments

# Python workers get the search by value, so they need not have this package.
cloudpickle.register_pickle_by_value(segments)

SHIFTS = "array<struct<at: int, before: double, after: double>>"


def leakage_shifts(clean: DataFrame) -> DataFrame:
    """``state, district, month, before, after``: the months in which a district's leakage moved to a new level and stayed.

    Leakage is the share, in percent, of a month's allocation of all commodities that was not
    drawn.  The search gets one short list per district, a value per month at most.
    """
    monthly = clean.groupBy("state", "district", "month").agg(F.sum("allocation").alias("a"), F.sum("offtake").alias("o"))
    leakage = safe_ratio(F.col("a") - F.col("o"), F.col("a")) * 100
    known = monthly.select("state", "district", F.struct("month", leakage.alias("x")).alias("point")).where("point.x is not null")
    series = known.groupBy("state", "district").agg(F.array_sort(F.collect_list("point")).alias("points"))

    @F.pandas_udf(SHIFTS)
    def shifts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(segments.find_shifts)

    found = series.withColumn("shift", F.explode(shifts(F.col("points.x"))))
    return found.select("state", "district", F.col("points.month")[F.col("shift.at")].alias("month"), "shift.before", "shift.after")


def drawing_rhythms(clean: DataFrame) -> DataFrame:
    """Series of at least three draws of a commodity, each the same number of months (two or more) after the last.

    Every month between must have a row without a draw.  A draw may end one rhythm and begin the
    next.  All steps run over the months of one district and commodity, after a single shuffle.
    """
    series = ["state", "district", "commodity"]
    by_month = Window.partitionBy(*series).orderBy("month")
    draws = clean.select(*series, "month", "offtake", F.row_number().over(by_month).alias("at")).where("offtake > 0")
    last = {c: F.lag(c).over(by_month).alias(f"last_{c}") for c in ("month", "offtake", "at")}
    gap = F.col("month") - F.col("last_month")
    # As many rows as months lie between two draws when none is missing.
    steps = draws.select("*", *last.values()).withColumn("every", F.when((gap >= 2) & (F.col("at") - F.col("last_at") == gap), gap))
    turn = F.when(F.col("every").eqNullSafe(F.lag("every").over(by_month)), 0).otherwise(1)
    runs = steps.withColumn("turn", turn).withColumn("run", F.sum("turn").over(by_month)).where("every is not null")
    return (
        runs.groupBy(*series, "run", "every")
        .agg(
            F.min("last_month").alias("first_month"),
            F.max("month").alias("last_month"),
            (F.count("*") + 1).cast("int").alias("draws"),
            (F.min_by("last_offtake", "month") + F.sum("offtake")).alias("offtake"),
        )
        .where("draws >= 3")
        .select(*series, "first_month", "last_month", "every", "draws", "offtake")
    )
