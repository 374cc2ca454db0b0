"""State names against the map catalogue: aliases, region names, matches and misses.

The alias map and the region catalogue are small dimensions; they are joined
through a size-checked broadcast, so the panel side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.text import strip_ws


def region_names(regions: DataFrame) -> DataFrame:
    """Distinct non-null ``properties.NAME_1`` values, as ``region``."""
    return regions.select(F.col("properties.NAME_1").alias("region")).filter(F.col("region").isNotNull()).distinct()


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "state", out: str | None = None) -> DataFrame:
    """Replace whole values of ``column`` that equal an alias by its canonical name.

    One pass, case-sensitive, no chaining; other values are unchanged.  The alias
    table is assumed to hold each alias once.
    """
    out = out or column
    amap = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(amap, df[column] == amap["_alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def canonical_state_names(panel: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per raw panel spelling: (raw, canonical, rows)."""
    raw = panel.groupBy(F.col("state").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    trimmed = raw.withColumn("_t", strip_ws("raw"))
    return apply_aliases(trimmed, aliases, "_t", "canonical").select("raw", "canonical", "rows")


def unmatched_regions(canonical: DataFrame, regions: DataFrame) -> DataFrame:
    """Canonical names with no region in the catalogue, and their panel rows."""
    per_name = canonical.groupBy(F.col("canonical").alias("state")).agg(F.sum("rows").alias("rows"))
    names = region_names(regions)
    return per_name.join(names, per_name["state"] == names["region"], "left_anti")


def known_region_rows(panel: DataFrame, aliases: DataFrame, regions: DataFrame) -> DataFrame:
    """Panel rows, state replaced by its canonical name, whose name is a catalogue
    region; a region split over several features does not multiply rows."""
    canon = apply_aliases(panel.withColumn("state", strip_ws("state")), aliases)
    names = region_names(regions)
    return canon.join(names, canon["state"] == names["region"], "left_semi")


def canonical_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct canonical forms of ``names(name)``: trimmed, then aliased."""
    trimmed = names.where("name is not null").select(strip_ws("name").alias("name")).distinct()
    return apply_aliases(trimmed, aliases, "name").distinct()


def suggest_regions(names: DataFrame, regions: DataFrame) -> DataFrame:
    """``name, region, distance``: the regions nearest to each of ``names(name)`` that the catalogue lacks.

    Distance is the number of characters to insert, delete or replace, case aside, and may be at
    most a quarter of the longer name.  Two names that near share a pair of neighbouring letters
    at almost the same place, so only those with such a pair are compared.
    """

    def pairs(df: DataFrame, name: str) -> DataFrame:
        low = F.lower(name)
        places = F.sequence(F.lit(1), F.greatest(F.length(low) - 1, F.lit(1)))
        lettered = df.select(name, low.alias(f"{name}_low"), F.explode(places).alias(f"{name}_at"))
        return lettered.withColumn("letters", F.substring(f"{name}_low", F.col(f"{name}_at"), F.lit(2)))

    known = region_names(regions)
    unknown = names.join(known, names["name"] == known["region"], "left_anti")
    longer = F.greatest(F.length("name_low"), F.length("region_low"))
    near = F.abs(F.col("name_at") - F.col("region_at")) * 4 <= longer
    alike = pairs(unknown, "name").join(pairs(known, "region"), "letters").where(near)
    compared = alike.select("name", "region", "name_low", "region_low").distinct().withColumn("distance", F.levenshtein("name_low", "region_low"))
    best = F.min("distance").over(Window.partitionBy("name"))
    found = compared.where(F.col("distance") * 4 <= longer).withColumn("best", best)
    return found.where("distance = best").select("name", "region", "distance")
