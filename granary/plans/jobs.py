"""End-to-end jobs: land the feed, keep the current panel, build a panel from the
reports, train and compare models, score rows and assemble the report tables.

Jobs write to paths the caller gives and return what they wrote, read back.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.vectors import distance_to_assigned
from granary.operators import clustering, dashboard, forecasting, pages
from granary.operators.expansion import build_panel
from granary.operators.history import versions
from granary.operators.panel import latest_per_grain, quarantined_rows, trim_state
from granary.operators.quality import validate_feed
from granary.operators.sampling import bernoulli_sample
from granary.operators.scoring import approx_threshold, flag
from granary.session import cut_lineage
from granary.sources.delimited import read_feed
from granary.sources.geojson import read_features, ring_points, with_property, write_features
from granary.sources.schemas import CLEAN_SCHEMA, FORECAST_FEATURES, GRAIN, PANEL_COLUMNS, PANEL_SCHEMA
from granary.sources.sinks import export_csv, replace_table, write_parquet
from granary.sources.versioned import committed_versions, read_months, write_months


# ---------------------------------------------------------------- landing

def ingest_panel(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate the feed and land it, replacing the previous copy.

    ``status=landed`` holds every passing row unchanged (copies and re-sends kept),
    ``status=quarantined`` the failing rows with their ``reason``.  Each is written by its
    own pass over the feed, because one partitioned write would sort all rows by status in
    memory.  Returns (landed, quarantined) read back; either may be empty.
    """
    checked = validate_feed(feed)
    write_parquet(checked.where("reason is null"), f"{path}/status=landed")
    write_parquet(checked.where("reason is not null"), f"{path}/status=quarantined")
    spark = feed.sparkSession
    fields = [*PANEL_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
    written = spark.read.schema(T.StructType(fields)).parquet(path)
    landed = written.where("status = 'landed'").select(*PANEL_COLUMNS)
    return landed, written.where("status = 'quarantined'").drop("status")


def land_csv_feed(spark: SparkSession, source: str, table: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Land the delimited panel files at ``source`` as the typed table at ``table``.

    Returns (landed, quarantined).

    Every readable record lands as it is, repeats included; the others go to ``quarantine`` as raw
    text with a reason.  Both tables are replaced, and only once the whole feed was read: a file
    without one of the panel's columns, or any other failure before, leaves them as they were.
    """
    read = cut_lineage(read_feed(spark, source, PANEL_SCHEMA))
    unreadable = replace_table(read.where("record is not null").select("record", "reason"), quarantine)
    return replace_table(read.where("record is null").select(*PANEL_COLUMNS), table), unreadable


def merge_by_period(
    batch: DataFrame, table: str, merge: Callable[[DataFrame], DataFrame], schema: T.StructType = PANEL_SCHEMA
) -> int:
    """Write ``merge`` of the stored and the new rows, for the periods (12 running months)
    that the batch touches.  A row's month never changes, so other periods stay as they are.
    Returns the number of the version written."""
    spark = batch.sparkSession
    rows = trim_state(batch.select(*schema.names))
    if committed_versions(spark, table):
        firsts = rows.groupBy(F.floor((F.col("month") - 1) / 12)).agg(F.min("month").alias("m")).collect()
        stored = read_months(spark, table, schema, {r["m"] for r in firsts})
        rows = stored.unionByName(rows)
    return write_months(merge(rows), table)


def merge_history(batch: DataFrame, table: str) -> DataFrame:
    """Merge landed rows into the table of all versions at ``table``; returns all of it.

    Landing the same rows again, or in another order, leaves the same versions.
    """
    merge_by_period(batch, table, versions)
    fields = [*PANEL_SCHEMA.fields, T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType())]
    return read_months(batch.sparkSession, table, T.StructType(fields))


def merge_current(batch: DataFrame, table: str) -> int:
    """Merge landed rows into the current-panel table by grain; the number of the version written."""
    return merge_by_period(batch, table, lambda rows: latest_per_grain(rows).select(*PANEL_COLUMNS))


def upsert_current_table(batch: DataFrame, table: str) -> DataFrame:
    """Merge landed rows into the current-panel table at ``table`` by grain.

    The merge keeps the latest landing per grain, so re-running with the same rows
    leaves the content unchanged.  Returns the whole table as it now stands.
    """
    merge_current(batch, table)
    return read_months(batch.sparkSession, table, PANEL_SCHEMA)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    return read_months(spark, table, PANEL_SCHEMA)


def write_quarantine(current: DataFrame, path: str) -> DataFrame:
    """Write the current rows that cleaning drops, with reasons, to their own table."""
    rows = quarantined_rows(current).select("state", "district", "month", "commodity", "reason", "problem")
    write_parquet(rows, path)
    return current.sparkSession.read.parquet(path)


def export_clean_panel(clean: DataFrame, path: str) -> DataFrame:
    """Write the clean panel as a headered CSV file set and read it back typed."""
    return export_csv(clean, path, CLEAN_SCHEMA)


def build_and_export_panel(totals: DataFrame, path: str, **params) -> DataFrame:
    """Expand totals into a labelled panel, write it as CSV, return it read back."""
    return export_csv(build_panel(totals, **params), path, CLEAN_SCHEMA)


# ---------------------------------------------------------------- models

@dataclass
class TrainedModels:
    clusterer: PipelineModel
    forecaster: PipelineModel
    threshold: float | None
    leaderboard: DataFrame


CLUSTERERS = {"kmeans": clustering.kmeans, "bisecting_kmeans": clustering.bisecting_kmeans}
FORECASTERS = {"gbt": forecasting.gbt, "random_forest": forecasting.random_forest}


def model_scores(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Rows with ``features`` (scaled vector) gain ``cluster`` and ``anomaly_score``:
    the distance to the centre of the assigned cluster (not necessarily the nearest)."""
    assigned = model.stages[-1].transform(features)
    centres = clustering.centres_of(model)
    arr, xs = clustering.feature_columns(assigned)
    dims = len(centres[0][1])
    xs = xs[:dims]
    return arr.withColumn("anomaly_score", distance_to_assigned(xs, F.col("cluster"), centres)).drop("_f")


def compare_clusterers(sample: DataFrame, k: int = 6, max_iter: int = 8, seed: int = 42):
    """Fit each clusterer on the sample's scaled features; silhouette of each.

    Candidates are fitted concurrently from a small thread pool (their Spark jobs
    interleave on the cluster, as in Spark ML's parallel model selection); the
    results keep the candidates' order, so ties still go to the first.  Returns
    (rows of (model, silhouette, clusters), fitted models by name, preprocessing
    model).  The sample should be a stored table: each fit keeps the features it reads in
    memory, which is faster to go through than rows persisted here would be.
    """
    from granary.operators.features import anomaly_preprocessor, spread_rows

    pre = anomaly_preprocessor().fit(sample)
    feats = pre.transform(sample).select("features")
    spread = pre.transform(spread_rows(sample)).select("features")

    def fit_one(item):
        name, make = item
        model = PipelineModel(stages=[*pre.stages, make(k, max_iter, seed).fit(spread)])
        arr, xs = clustering.feature_columns(model.stages[-1].transform(feats))
        sil = clustering.silhouette(arr, xs, "cluster").first()["silhouette"]
        return name, float(sil) if sil is not None else float("nan"), len(model.stages[-1].clusterCenters()), model

    with ThreadPool(len(CLUSTERERS)) as pool:
        results = pool.map(fit_one, list(CLUSTERERS.items()))
    rows = [(name, sil, n) for name, sil, n, _ in results]
    fitted = {name: model for name, _, _, model in results}
    return rows, fitted, pre


def compare_forecasters(sample: DataFrame, cutoff: int = 80, seed: int = 42):
    """Fit each forecaster on sample months <= cutoff, RMSE on the later months.

    Candidates are fitted concurrently, results in candidate order.  Returns (rows
    of (model, rmse, test_rows), fitted models by name, test split).  Raises on an
    empty split.
    """
    train, test = forecasting.split_months(sample, cutoff)
    columns = dict.fromkeys([*GRAIN, *FORECAST_FEATURES, "offtake"])  # all that the fits read
    train = train.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    if train.isEmpty():
        raise ValueError(f"no training rows with month <= {cutoff}")
    if test.isEmpty():
        raise ValueError(f"no test rows with month > {cutoff}")

    def fit_one(item):
        name, make = item
        model = forecasting.fit_forecaster(train, make(seed=seed))
        r = forecasting.rmse_of(forecasting.predict(model, test)).first()
        return name, float(r["rmse"]) if r["rmse"] is not None else float("nan"), int(r["rows"]), model

    with ThreadPool(len(FORECASTERS)) as pool:
        results = pool.map(fit_one, list(FORECASTERS.items()))
    train.unpersist()
    rows = [(name, rmse, n) for name, rmse, n, _ in results]
    fitted = {name: model for name, _, _, model in results}
    return rows, fitted, test


def train_models(clean: DataFrame, out: str, fraction: float = 0.25, seed: int = 42, cutoff: int = 80, q: float = 0.95) -> TrainedModels:
    """Train and compare clusterers and forecasters on a keyed sample of clean rows.

    Writes ``out``/clustered_sample, ``out``/forecast (test months: state, month,
    offtake, prediction) and saves ``out``/models/{clusterer,forecaster} and the
    flagging threshold (approximate q-quantile of the sample's scores).
    """
    spark = clean.sparkSession
    sample = cut_lineage(bernoulli_sample(clean, fraction, seed))
    c_rows, c_fitted, pre = compare_clusterers(sample, seed=seed)
    best_c = clustering.pick_best([(n, s) for n, s, _ in c_rows], higher_is_better=True)
    f_rows, f_fitted, test = compare_forecasters(sample, cutoff, seed)
    best_f = clustering.pick_best([(n, r) for n, r, _ in f_rows], higher_is_better=False)

    clusterer, forecaster = c_fitted[best_c], f_fitted[best_f]
    scored = model_scores(pre.transform(sample), clusterer)
    write_parquet(scored.drop("raw_features", "features"), f"{out}/clustered_sample")
    forecast = forecasting.predict(forecaster, test).select("state", "month", "offtake", "prediction")
    write_parquet(forecast, f"{out}/forecast")
    threshold = approx_threshold(spark.read.parquet(f"{out}/clustered_sample"), "anomaly_score", q)
    save_models(out + "/models", clusterer, forecaster, threshold)

    board = [(n, "clustering", "silhouette", s, n == best_c) for n, s, _ in c_rows]
    board += [(n, "forecasting", "rmse", r, n == best_f) for n, r, _ in f_rows]
    leaderboard = spark.createDataFrame(board, "model string, task string, metric string, value double, chosen boolean")
    return TrainedModels(clusterer, forecaster, threshold, leaderboard)


def save_models(path: str, clusterer: PipelineModel, forecaster: PipelineModel, threshold: float | None) -> None:
    """Save preprocessing + clusterer, the forecaster and the threshold under ``path``."""
    clusterer.write().overwrite().save(f"{path}/clusterer")
    forecaster.write().overwrite().save(f"{path}/forecaster")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps({"threshold": threshold}),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/threshold")


def load_models(spark: SparkSession, path: str) -> tuple[PipelineModel, PipelineModel, float | None]:
    clusterer = PipelineModel.read().session(spark).load(f"{path}/clusterer")
    forecaster = PipelineModel.read().session(spark).load(f"{path}/forecaster")
    raw = spark.read.text(f"{path}/threshold").first()["value"]
    return clusterer, forecaster, json.loads(raw)["threshold"]


def score_rows(clean: DataFrame, clusterer: PipelineModel, forecaster: PipelineModel) -> DataFrame:
    """Clean rows with cluster, anomaly_score and prediction (no flag yet)."""
    pre = PipelineModel(stages=clusterer.stages[:-1])
    feats = pre.transform(clean)
    scored = model_scores(feats, clusterer).drop("raw_features", "features")
    return forecasting.predict(forecaster, scored)


SCORE_COLUMNS = ["state", "district", "month", "commodity", "cluster", "prediction", "anomaly_score", "is_anomaly"]


def score_panel(clean: DataFrame, models: str, out: str, q: float = 0.95, rel_error: float = 0.01) -> DataFrame:
    """Score every clean row with the saved models and flag the top (1 - q) by an
    approximate quantile of this batch's scores; write and return the results."""
    spark = clean.sparkSession
    clusterer, forecaster, _ = load_models(spark, models)
    scored = cut_lineage(score_rows(clean, clusterer, forecaster).select(*SCORE_COLUMNS[:-1]))
    t = approx_threshold(scored, "anomaly_score", q, rel_error)
    flagged = flag(scored, "anomaly_score", t)
    write_parquet(flagged.select(*SCORE_COLUMNS), out)
    return spark.read.parquet(out)


def train_on_past(clean: DataFrame, models: str, cutoff: int = 80, q: float = 0.95, seed: int = 42) -> None:
    """Fit a clusterer and a forecaster on all rows up to month ``cutoff`` and save them
    with the threshold above which a row of those months counts as unusual."""
    train = cut_lineage(clean.where(F.col("month") <= cutoff))
    if train.isEmpty():
        raise ValueError(f"no training rows with month <= {cutoff}")
    clusterer = clustering.fit_clusterer(train, clustering.kmeans(seed=seed))
    forecaster = forecasting.fit_forecaster(train, forecasting.gbt(seed=seed))
    scored = model_scores(PipelineModel(stages=clusterer.stages[:-1]).transform(train), clusterer)
    save_models(models, clusterer, forecaster, approx_threshold(scored, "anomaly_score", q, 0.001))


def score_with_saved(clean: DataFrame, models: str, out: str) -> DataFrame:
    """Score rows with saved models and their saved threshold, fitting nothing.

    A row's result does not depend on the other rows.  Replaces the table at ``out``.
    """
    clusterer, forecaster, threshold = load_models(clean.sparkSession, models)
    scored = score_rows(clean, clusterer, forecaster).withColumn("threshold", F.lit(threshold).cast("double"))
    columns = [*GRAIN, "cluster", "anomaly_score", "prediction", "threshold", "is_anomaly"]
    write_parquet(flag(scored, "anomaly_score", threshold).select(*columns), out)
    return clean.sparkSession.read.parquet(out)


# ---------------------------------------------------------------- report

def risk_report(
    scores: DataFrame,
    predicted: DataFrame,
    aliases: DataFrame,
    regions: DataFrame,
    state: str | None = dashboard.ALL_STATES,
) -> dict[str, DataFrame]:
    """The dashboard's tables, optionally for one state (the map is always national)."""
    districts = dashboard.district_risk(scores, state)
    return {
        "kpis": dashboard.risk_kpis(scores, state),
        "states": dashboard.state_list(scores),
        "anomalies_by_state": dashboard.anomalies_by_state(scores, state),
        "top_anomalies": dashboard.top_anomalies(scores, 20, state),
        "forecast_vs_actual": dashboard.forecast_vs_actual(predicted, state),
        "district_risk": districts,
        "top_risk_districts": dashboard.top_risk_districts(districts),
        "state_risk_map": dashboard.state_risk_map(scores, aliases, regions),
    }


def build_dashboard(scores: DataFrame, forecasts: DataFrame, stored: str, out: str) -> DataFrame:
    """Store reference scores and test-month forecasts under ``stored`` and build all pages from them alone.

    Replaces the pages at ``out`` and returns them.
    """
    scores = replace_table(scores.select(*GRAIN, "score", "is_anomaly"), f"{stored}/scores")
    forecasts = replace_table(forecasts.select("state", "month", "offtake", "prediction"), f"{stored}/forecasts")
    return replace_table(pages.dashboard_pages(scores, forecasts), out)


def colour_map(spark: SparkSession, scores: DataFrame, aliases: DataFrame, source: str, target: str) -> DataFrame:
    """Write the regions of the GeoJSON map at ``source`` that have a score to a map at ``target``, with ``mean_score`` added.

    Returns ``feature_id, region, mean_score, points`` of every feature written, read from the new map.
    """
    layout = "NAME_1 string, mean_score double"
    features = read_features(spark, source).withColumn("named", F.from_json("properties", layout))
    catalogue = features.select(F.col("named").alias("properties"))
    risk = dashboard.state_risk_map(scores, aliases, catalogue).select(F.col("state").alias("region"), "mean_score")
    coloured = features.join(risk, F.col("named.NAME_1") == F.col("region"))
    properties = with_property("properties", "mean_score", F.col("mean_score"))
    write_features(coloured.select("feature_id", properties.alias("properties"), "geometry"), target)
    written = read_features(spark, target).withColumn("named", F.from_json("properties", layout))
    return written.select("feature_id", F.col("named.NAME_1").alias("region"), "named.mean_score", ring_points("geometry").alias("points"))


def report_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables stacked in one long form: (table, row, column, value text).

    Each table's rows are numbered by its own key columns, so the long form can be
    pivoted back.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        body = df.select(
            F.lit(name).alias("table"),
            F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"),
        )
        out = body if out is None else out.unionByName(body)
    return out
