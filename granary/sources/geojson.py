"""Maps as GeoJSON documents.

Properties and shapes are carried as JSON text, so whatever a map holds comes out as it went in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.ranking import number_rows


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """``feature_id, properties, geometry`` of every feature of the collection at ``path``, the last two as JSON text."""
    document = spark.read.schema("features array<string>").option("multiLine", True).json(path)
    feature = F.from_json("feature", "id bigint, properties string, geometry string").alias("f")
    return document.select(F.explode("features").alias("feature")).select(feature).select(
        F.col("f.id").alias("feature_id"), F.col("f.properties").alias("properties"), F.col("f.geometry").alias("geometry")
    )


def write_features(features: DataFrame, path: str) -> None:
    """Write ``features(feature_id, properties, geometry)`` as one document, in order of their ids, replacing what was there.

    The features are rendered by many tasks; the last one only puts their lines in order.  Mapping
    tools open the single file in the folder ``path``.
    """
    placed = number_rows(features, [F.col("feature_id"), F.col("properties"), F.col("geometry")], "place")
    body = F.concat(
        F.when(F.col("place") == 1, "").otherwise(","),
        F.lit('{"type":"Feature","id":'), F.coalesce(F.col("feature_id").cast("string"), F.lit("null")),
        F.lit(',"properties":'), F.coalesce("properties", F.lit("null")),
        F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}"),
    )
    ends = features.sparkSession.createDataFrame([(0, '{"type":"FeatureCollection","features":['), (2**31 - 1, "]}")], "place int, value string")
    lines = placed.select("place", body.alias("value")).unionByName(ends)
    lines.repartition(1).sortWithinPartitions("place").select("value").write.mode("overwrite").text(path)


def with_property(properties: str, name: str, value) -> F.Column:
    """The JSON text in column ``properties`` with a number added at its end."""
    inside = F.regexp_extract(F.coalesce(properties, F.lit("{}")), r"(?s)^\s*\{(.*)\}\s*$", 1)
    comma = F.when(F.trim(inside) == "", "").otherwise(",")
    return F.concat(F.lit("{"), inside, comma, F.lit(f'"{name}":'), value.cast("string"), F.lit("}"))


def ring_points(geometry: str) -> F.Column:
    """Positions in all rings of a polygon or several; 0 for shapes without rings."""
    kind = F.get_json_object(geometry, "$.type")
    positions = "array<array<array<double>>>"
    one = F.from_json(geometry, f"coordinates {positions}")["coordinates"]
    several = F.from_json(geometry, f"coordinates array<{positions}>")["coordinates"]
    rings = F.when(kind == "Polygon", one).when(kind == "MultiPolygon", F.flatten(several))
    return F.aggregate(F.coalesce(rings, F.array().cast(positions)), F.lit(0).cast("long"), lambda n, ring: n + F.coalesce(F.array_size(ring), F.lit(0)))
