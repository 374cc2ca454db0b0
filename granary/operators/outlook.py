"""Offtake forecasts for months ahead, for which no price, rainfall or allocation is known yet.

A series is one district and commodity.  Its forecast is its own mean level times the season of
the calendar month.  A short or noisy history says little about a series, so its level is drawn
towards the mean of its state and commodity, by as much as the spread between series and the
noise inside them call for.  The panel is first reduced to one row per series and calendar month;
everything else works on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.numeric import safe_ratio
from granary.session import cut_lineage

SERIES = ["state", "district", "commodity"]
PEERS = ["state", "commodity"]
SEASON_ROWS = 50.0  # a season seen in so many rows counts half, the rest comes from all commodities


def _calendar_month(month: str = "month"):
    return F.pmod(F.col(month) - 1, F.lit(12))


def seasons(cells: DataFrame) -> DataFrame:
    """``commodity, moy, season``: offtake of a calendar month relative to what its rows have on average."""
    seen = cells.groupBy("commodity", "moy").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("mean")).alias("usual"))
    all_goods = Window.partitionBy("moy")

    def ratio(total, usual, n, prior):
        return (F.coalesce(safe_ratio(total, usual), prior) * n + SEASON_ROWS * prior) / (n + SEASON_ROWS)

    overall = ratio(F.sum("total").over(all_goods), F.sum("usual").over(all_goods), F.sum("n").over(all_goods), F.lit(1.0))
    rated = seen.withColumn("overall", overall)
    return rated.select("commodity", "moy", ratio(F.col("total"), F.col("usual"), F.col("n"), F.col("overall")).alias("season"))


def forecast_ahead(clean: DataFrame, months: int = 12) -> DataFrame:
    """``state, district, month, commodity, prediction`` for the ``months`` after each series' last clean row.

    Predictions are finite and at least 0.  An empty panel gives no forecasts.
    """
    y = F.col("offtake")
    per_month = clean.groupBy(*SERIES, _calendar_month().alias("moy")).agg(
        F.count("*").alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares"), F.max("month").alias("last")
    )
    per_month = cut_lineage(per_month)
    peers = per_month.groupBy(*PEERS).agg((F.sum("total") / F.sum("n")).alias("mean"))
    cells = cut_lineage(per_month.join(peers, PEERS))
    season = cut_lineage(seasons(cells))

    # Offtake relative to the peers' mean in that season: 1 is an ordinary row.
    usual = F.col("mean") * F.col("season")
    relative = cells.join(season, ["commodity", "moy"]).groupBy(*SERIES, "mean").agg(
        F.sum("n").alias("n"),
        F.max("last").alias("last"),
        F.coalesce(F.sum(safe_ratio(F.col("total"), usual)), F.lit(0.0)).alias("sum"),
        F.coalesce(F.sum(safe_ratio(F.col("squares"), usual * usual)), F.lit(0.0)).alias("squares"),
    )
    relative = cut_lineage(relative.withColumn("level", F.col("sum") / F.col("n")))
    rows, series, within, between = relative.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("sum") * F.col("level")), F.sum(F.col("n") * (F.col("level") - 1) ** 2)
    ).first()
    noise = max(within or 0.0, 0.0) / max((rows or 0) - series, 1)
    spread = max(((between or 0.0) - series * noise) / max(rows or 0, 1), 0.0)
    trust = F.col("n") * spread / (F.col("n") * spread + noise) if spread > 0 else F.lit(0.0)

    ahead = relative.withColumn("month", F.explode(F.sequence(F.col("last") + 1, F.col("last") + months)))
    ahead = ahead.withColumn("moy", _calendar_month()).join(season, ["commodity", "moy"], "left")
    level = F.col("mean") * (1 + trust * (F.col("level") - 1))
    prediction = F.greatest(level * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    return ahead.select("state", "district", F.col("month").cast("int").alias("month"), "commodity", prediction.alias("prediction"))
