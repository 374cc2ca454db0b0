"""Dashboard pages of all states at once, from stored scores and forecasts.

Each stored row is read once: it is reduced to the best rows and the district figures of its
state, and those small tables give every page, the page of all states included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.numeric import round_half_even
from granary.operators.dashboard import ALL_STATES

PAGE_SCHEMA = {
    "page": "string", "section": "string", "position": "int", "state": "string", "district": "string", "month": "int",
    "commodity": "string", "rows": "bigint", "anomalies": "bigint", "score": "double", "offtake": "double", "prediction": "double",
}


def _ranked(df: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """Add ``position`` on each page; keep the first ``n``.  Spark cuts each task's rows to the first ``n`` before it shuffles."""
    placed = df.withColumn("position", F.row_number().over(Window.partitionBy("page").orderBy(*order)))
    return placed if n is None else placed.where(F.col("position") <= n)


def _best(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each state's page and of the page of all, which are among the former."""
    states = _ranked(df.withColumn("page", F.col("state")), order, n)
    return states.unionByName(_ranked(states.withColumn("page", F.lit(ALL_STATES)), order, n))


def _high_rows(scores: DataFrame, n: int, buckets: int = 1000) -> DataFrame:
    """The rows that can be among the ``n`` highest of their state, found without sorting all rows.

    Each state's rows fall into buckets.  At least ``n`` rows reach the ``n``-th highest of the
    buckets' maxima, so no row below it counts; a state with fewer buckets keeps all its rows.
    """
    bucket = F.pmod(F.xxhash64("district", "month", "commodity"), F.lit(buckets)).alias("bucket")
    peaks = scores.groupBy(F.col("state").alias("page"), bucket).agg(F.max("score").alias("least"))
    least = _ranked(peaks, [F.col("least").desc()], n).where(F.col("position") == n).select(F.col("page").alias("state"), "least")
    high = scores.join(F.broadcast(least), "state", "left")  # one row a state
    return high.where(F.col("least").isNull() | (F.col("score") >= F.col("least"))).select(*scores.columns)


def _both(df: DataFrame) -> DataFrame:
    """Each row on the page of its state and on the page of all."""
    return df.withColumn("page", F.explode(F.array(F.col("state"), F.lit(ALL_STATES))))


def _section(df: DataFrame, name: str) -> DataFrame:
    """Rows of one section; columns that it lacks are null."""
    own = {**{c: F.col(c) for c in df.columns}, "section": F.lit(name)}
    return df.select(*[own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PAGE_SCHEMA.items()])


def dashboard_pages(scores: DataFrame, forecasts: DataFrame, top_rows: int = 20, top_districts: int = 10) -> DataFrame:
    """The sections ``summary``, ``rows``, ``districts``, ``states`` and ``months`` of every page.

    ``scores`` has the columns of the reference scores, ``forecasts(state, month, offtake,
    prediction)`` the rows of test months; without any, pages have no ``months``.  ``page`` is a
    state or 'All', and ``position`` counts from 1 in the order of the section.
    """
    sums = [F.sum(c).alias(c) for c in ("rows", "anomalies", "total")]
    mean = F.col("total") / F.col("rows")
    districts = scores.groupBy("state", "district").agg(
        F.count("*").alias("rows"), F.sum("is_anomaly").cast("bigint").alias("anomalies"), F.sum("score").alias("total"), F.avg("score").alias("score")
    )
    states = districts.groupBy("state").agg(*sums).withColumn("score", mean)
    summary = _both(states).groupBy("page").agg(*sums).withColumns({"score": round_half_even(mean, 2), "position": F.lit(1)})

    high = F.col("score").desc()
    stored = scores.select("state", "district", "month", "commodity", "score", "is_anomaly")
    rows = _best(_high_rows(stored, top_rows), [high, "state", "district", "month", "commodity"], top_rows)
    months = _both(forecasts).groupBy("page", "month").agg(F.count("*").alias("rows"), F.avg("offtake").alias("offtake"), F.avg("prediction").alias("prediction"))
    sections = {
        "summary": summary,
        "rows": rows.withColumns({"rows": F.lit(1), "anomalies": F.col("is_anomaly")}),
        "districts": _best(districts, [high, "state", "district"], top_districts),
        "states": _ranked(_both(states), [F.col("anomalies").desc(), "state"]),
        "months": _ranked(months, ["month"]),
    }
    pages = None
    for name, part in sections.items():
        section = _section(part, name)
        pages = section if pages is None else pages.unionByName(section)
    return pages
