"""Connected components of a large set of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links(a, b)``; the root is the smallest id it is linked to.

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows.  The number of links never grows, and rounds grow
    with the logarithm of a component's size.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """Link each id's neighbours ``b`` to the smallest of them and the id ``a``."""
        lowest = cut_lineage(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        return pairs.join(lowest, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a <> b")
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        larger = star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = cut_lineage(larger.where("a <> b").distinct())
        lowest = star(larger)
        smaller = lowest.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        pairs = cut_lineage(smaller.where("a <> b").distinct())
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct()
    )
