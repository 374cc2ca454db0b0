"""What happened to panel rows over time: landed versions, runs of over-withdrawal,
and the drift of model inputs since training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.panel import version_hash
from granary.operators.ranking import running_sums
from granary.sources.schemas import GRAIN, MODEL_INPUTS, PANEL_COLUMNS


def versions(landed: DataFrame) -> DataFrame:
    """Every distinct landed row with its ``version`` in the grain (from 1, by landing
    time) and ``valid_to``, the landing time of the next version (null for the last).

    Copies collapse before the shuffle.  The result depends only on the set of rows,
    so landings may be merged in any order and more than once.
    """
    w = Window.partitionBy(*GRAIN).orderBy("ingested_at", version_hash())
    return landed.select(*PANEL_COLUMNS).distinct().select(
        "*", F.row_number().over(w).alias("version"), F.lead("ingested_at").over(w).alias("valid_to")
    )


def over_withdrawal_runs(clean: DataFrame) -> DataFrame:
    """Longest series of consecutive months in which a district drew more of a commodity
    than its allocation, with the total drawn in excess.  A month without a row ends a run."""
    series = ["state", "district", "commodity"]
    start = F.col("month") - F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    runs = clean.where("over_withdrawal = 1").withColumn("_start", start).groupBy(*series, "_start")
    return runs.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.sum(F.col("offtake") - F.col("allocation")).alias("excess"),
    ).drop("_start")


def input_drift(clean: DataFrame, cutoff: int = 80, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """How far each model input moved after the training months (``month <= cutoff``).

    ``drift`` is the Kolmogorov-Smirnov distance: the largest difference between the shares
    of training and of later rows at or below any value.  Rows are counted per value first,
    and the shares are running sums over range partitions.  With one part empty, its mean
    and the drift are null.
    """
    names = [c for c in inputs if c != "month"]
    training = F.col("month") <= cutoff
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])
    counts = clean.select(training.alias("training"), F.inline(pairs)).groupBy("feature", "value").agg(
        F.count_if("training").alias("train"), F.count_if(~F.col("training")).alias("later")
    )
    summed = running_sums(counts, [F.col("value")], {"train_to": F.col("train"), "later_to": F.col("later")}, ["feature"])
    totals = clean.agg(F.count_if(training).alias("n_train"), F.count_if(~training).alias("n_later")).first()
    share = {n: F.try_divide(F.col(f"{n}_to"), F.lit(totals[f"n_{n}"])) for n in ("train", "later")}

    def mean(part: str):
        return F.try_divide(F.sum(F.col("value") * F.col(part)), F.sum(part)).alias(f"{part}_mean")

    return summed.groupBy("feature").agg(
        mean("train"), mean("later"), F.max(F.abs(share["train"] - share["later"])).alias("drift")
    )
