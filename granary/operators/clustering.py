"""Clustering: k-means and bisecting k-means on scaled features, assignment to
given centres, and the silhouette used to compare clusterings.

Fits use ``pyspark.ml`` (distributed Lloyd iterations / divisive splits).  The
silhouette uses squared Euclidean distance and the per-cluster sufficient
statistics (count, coordinate sums, sum of squared norms), so it costs one
aggregate plus one pass instead of all pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.vectors import nearest_centre
from granary.operators.features import anomaly_preprocessor, spread_rows


def kmeans(k: int = 6, max_iter: int = 8, seed: int = 42) -> KMeans:
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")


def bisecting_kmeans(k: int = 6, max_iter: int = 8, seed: int = 42) -> BisectingKMeans:
    return BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")


def fit_clusterer(df: DataFrame, estimator, preprocessor: PipelineModel | None = None) -> PipelineModel:
    """Fit preprocessing (unless given) and the clusterer as one saved-together model."""
    if preprocessor is None:
        preprocessor = anomaly_preprocessor().fit(df)
    stages = list(preprocessor.stages)
    features = preprocessor.transform(spread_rows(df))
    model = estimator.fit(features)
    return PipelineModel(stages=stages + [model])


def centres_of(model: PipelineModel) -> list[tuple[int, list[float]]]:
    """(id, centre) pairs of the model's last stage."""
    return [(i, [float(v) for v in c]) for i, c in enumerate(model.stages[-1].clusterCenters())]


def feature_columns(df: DataFrame, column: str = "features", dims: int = 9) -> tuple[DataFrame, list[Column]]:
    arr = df.withColumn("_f", vector_to_array(F.col(column)))
    return arr, [F.col("_f")[i] for i in range(dims)]


def cluster_table(assigned: DataFrame, centres: Sequence[tuple[int, Sequence[float]]], cluster: str = "cluster") -> DataFrame:
    """(cluster, centre, size) for every non-empty cluster."""
    lookup = F.create_map(*[x for i, c in centres for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    sizes = assigned.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return sizes.select("cluster", lookup[F.col("cluster")].alias("centre"), "size")


def assign_to_centres(df: DataFrame, xs: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower id) and Euclidean ``distance``."""
    near = nearest_centre(xs, centres)
    return df.withColumn("_near", near).withColumns(
        {"cluster": F.col("_near.id"), "distance": F.sqrt(F.col("_near.d2"))}
    ).drop("_near")


def silhouette(df: DataFrame, xs: Sequence[Column], label: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of rows labelled by ``label``.

    One row: ``silhouette`` (NaN with fewer than two labels), ``rows``.  For a row
    x in cluster C: a = mean distance to the other rows of C, b = least mean
    distance to another cluster, s = (b - a) / max(a, b); a row alone in its
    cluster scores 0.  Mean distances come from per-cluster sums:
    mean_y |x - y|^2 = |x|^2 - 2 x.S/n + Q/n.
    """
    norm = sum(x * x for x in xs)
    base = df.select(F.col(label).alias("_label"), F.array(*xs).alias("_x"), norm.alias("_norm"))
    sums = F.array(*[F.sum(F.col("_x")[i]) for i in range(len(xs))])
    per_label = base.where("_label is not null").groupBy("_label").agg(
        F.count("*").cast("double").alias("n"), sums.alias("s"), F.sum("_norm").alias("q")
    )
    labels = per_label.agg(F.collect_list(F.struct("_label", "n", "s", "q"))).scalar()

    def nearer(best: Column, g: Column) -> Column:
        dot = sum(F.col("_x")[i] * g["s"][i] for i in range(len(xs)))
        total = g["n"] * F.col("_norm") - 2.0 * dot + g["q"]
        own = g["_label"] == F.col("_label")
        return F.struct(
            F.when(own, F.when(g["n"] > 1, total / F.greatest(g["n"] - 1, F.lit(1.0)))).otherwise(best["a"]).alias("a"),
            F.when(own, best["b"]).otherwise(F.least(best["b"], total / g["n"])).alias("b"),
        )

    none = F.lit(None).cast("double")
    scored = base.withColumn("_labels", labels).select(F.aggregate("_labels", F.struct(none.alias("a"), none.alias("b")), nearer).alias("d"))
    a, b = F.col("d.a"), F.col("d.b")
    s = F.when(a < b, 1.0 - a / b).when(a > b, b / a - 1.0).otherwise(0.0)
    several = F.count_if(b.isNotNull()) > 0
    return scored.agg(F.when(several, F.avg(s)).otherwise(float("nan")).alias("silhouette"), F.count("*").alias("rows"))


def pick_best(scores: Sequence[tuple[str, float]], higher_is_better: bool) -> str:
    """Name of the best finite score; the first wins ties.  Raises if none is finite."""
    best_name, best = None, None
    for name, value in scores:
        if value is None or value != value or value in (float("inf"), float("-inf")):
            continue
        if best is None or (value > best if higher_is_better else value < best):
            best_name, best = name, value
    if best_name is None:
        raise ValueError("no candidate produced a finite score")
    return best_name
