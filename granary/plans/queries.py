"""The named queries.  Each takes (spark, folder of input tables) and returns a
DataFrame; tables the query writes go to a fresh run folder under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import clustering, dashboard, expansion, history, outlook, patterns, quality, regions, reports, thresholds
from granary.operators.features import fit_scale, scale_factor_table, scaled_columns
from granary.operators.panel import (
    clean_panel as _clean_panel,
    current_panel as _current_panel,
    demand_measures as _demand_measures,
    month_split as _month_split,
    with_measures,
)
from granary.operators.reconciliation import reconcile
from granary.operators.scoring import approx_threshold, commodity_mean_scores, reference_scores as _reference_scores
from granary.plans import jobs
from granary.session import cut_lineage, run_folder
from granary.sources import exports
from granary.sources.schemas import COMMODITIES, GRAIN
from granary.sources.tables import Tables

KEY = list(GRAIN)


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return _current_panel(_tables(spark, folder).panel())


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_panel(_current(spark, folder))


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    # The clean rows feed three aggregates and the scores; materialise them once.
    return _reference_scores(cut_lineage(_clean(spark, folder)))


def _harmonised(spark: SparkSession, folder: str, with_flags: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    return reports.harmonise(t.report_a(), t.report_b(), t.households(), with_flags=with_flags)


# ------------------------------------------------------------ reports

def clean_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both wide reports cleaned, each on its own (source 'a' or 'b')."""
    t = _tables(spark, folder)
    return reports.clean_report(t.report_a(), "a").unionByName(reports.clean_report(t.report_b(), "b"))


def parse_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report A with every measure cell typed; all rows kept."""
    return reports.parse_report(_tables(spark, folder).report_a())


def merge_report_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.merge_sources([reports.clean_report(t.report_a(), "a", pad=False), reports.clean_report(t.report_b(), "b", pad=False)])


def unpivot_report(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = reports.clean_report(_tables(spark, folder).report_b(), "b")
    return reports.unpivot_years(cleaned, reports.YEARS, None)


def attach_households(spark: SparkSession, folder: str) -> DataFrame:
    """Merged 2019 totals (unfiltered) with household totals and whether a survey row matched."""
    t = _tables(spark, folder)
    merged = merge_report_sources(spark, folder)
    long = reports.unpivot_years(merged, (2019,), None)
    return reports.attach_households(long, t.households()).select(
        "state", "year", "allocation", "offtake", "hh_total", "matched"
    )


def harmonise_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _harmonised(spark, folder)


def harmonise_reports_all_years(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.harmonise_all_years(t.report_a(), t.report_b(), t.households())


def missing_household_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_household_states(_harmonised(spark, folder, with_flags=True), _tables(spark, folder).households())


def report_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.report_disagreements(t.report_a(), t.report_b())


def disaggregate_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.disaggregate_totals(_harmonised(spark, folder))


def expand_totals_grid(spark: SparkSession, folder: str) -> DataFrame:
    return expansion.expand_totals_grid(_harmonised(spark, folder))


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the harmonised totals into a labelled panel and export it as CSV."""
    out = run_folder(spark, "build_panel") + "/panel_csv"
    return jobs.build_and_export_panel(_harmonised(spark, folder), out)


def state_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.state_name_variants(
        {
            "state_report_a": reports.clean_report(t.report_a(), "a"),
            "state_report_b": reports.clean_report(t.report_b(), "b"),
            "household_survey": t.households(),
            "distribution_panel": t.panel(),
        }
    )


# ------------------------------------------------------------ landing and panel

def ingest_panel(spark: SparkSession, folder: str) -> DataFrame:
    landed, _ = jobs.ingest_panel(_tables(spark, folder).panel(), run_folder(spark, "ingest_panel"))
    return landed


def current_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a fresh current-panel table and return the table."""
    return jobs.upsert_current_table(_tables(spark, folder).panel(), run_folder(spark, "current_panel"))


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def quarantine_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_quarantine(_current(spark, folder), run_folder(spark, "quarantine") + "/rows")


def export_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_clean_panel(_clean(spark, folder), run_folder(spark, "export_panel_csv") + "/clean_csv")


def panel_measures(spark: SparkSession, folder: str) -> DataFrame:
    return with_measures(_current(spark, folder)).select(*KEY, "leakage_pct", "offtake_pct", "per_hh_offtake", "over_withdrawal")


def demand_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _demand_measures(_clean(spark, folder)).select(*KEY, "leakage_ratio", "demand_pressure")


def plant_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    planted = expansion.plant_anomalies(_clean(spark, folder))
    return planted.select(*KEY, "allocation", "offtake", "fraud_type", "is_fraud")


def panel_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_tables(spark, folder).panel())


def panel_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeat_report(_tables(spark, folder).panel())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_tables(spark, folder).panel())


def year_month_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.year_month_mismatch(_tables(spark, folder).panel())


def district_code_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.district_code_clashes(_tables(spark, folder).panel())


def district_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.district_month_coverage(_current(spark, folder))


def label_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_mix(_current(spark, folder))


def state_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.state_month_totals(_current(spark, folder))


def over_withdrawal_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return quality.over_withdrawal_by_state(_clean(spark, folder))


def leakage_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    return quality.leakage_by_state_year(_clean(spark, folder))


# ------------------------------------------------------------ regions

def region_names(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_names(_tables(spark, folder).regions())


def canonical_state_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return regions.canonical_state_names(t.panel(), t.aliases())


def unmatched_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return regions.unmatched_regions(regions.canonical_state_names(t.panel(), t.aliases()), t.regions())


def known_region_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    rows = regions.known_region_rows(t.panel(), t.aliases(), t.regions())
    return rows.select(*KEY, "offtake", "ingested_at")


# ------------------------------------------------------------ sampling


def month_split(spark: SparkSession, folder: str) -> DataFrame:
    return _month_split(_clean(spark, folder), 80).select(*KEY, "part")


# ------------------------------------------------------------ features and models

def feature_scale_factors(spark: SparkSession, folder: str) -> DataFrame:
    return scale_factor_table(_clean(spark, folder))


def _fit_all_rows(spark: SparkSession, folder: str, estimator, job: str) -> DataFrame:
    clean = cut_lineage(_clean(spark, folder))
    model = clustering.fit_clusterer(clean, estimator)
    model.write().overwrite().save(run_folder(spark, job) + "/model")
    assigned = model.transform(clean)
    return clustering.cluster_table(assigned, clustering.centres_of(model))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Six k-means centres on all clean rows' scaled features, saved with preprocessing."""
    return _fit_all_rows(spark, folder, clustering.kmeans(), "kmeans_clusters")


def bisecting_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_all_rows(spark, folder, clustering.bisecting_kmeans(), "bisecting_kmeans_clusters")


def _scaled(clean: DataFrame):
    sds = fit_scale(clean)
    cols = scaled_columns(sds)
    scaled = clean.select(*clean.columns, *[c.alias(f"x{i}") for i, c in enumerate(cols)])
    return scaled, [F.col(f"x{i}") for i in range(len(cols))]


def assign_given_centres(spark: SparkSession, folder: str, centres: list[tuple[int, list[float]]] | None = None) -> DataFrame:
    """Nearest of the given centres (default: per-commodity means of the scaled
    features, ids in commodity order) for every clean row, with the distance."""
    clean = cut_lineage(_clean(spark, folder))
    scaled, xs = _scaled(clean)
    if centres is None:
        means = (
            scaled.filter(F.col("commodity").isin(COMMODITIES))
            .groupBy("commodity")
            .agg(*[F.avg(f"x{i}").alias(f"c{i}") for i in range(len(xs))])
            .collect()
        )
        by_name = {r["commodity"]: [float(r[f"c{i}"]) for i in range(len(xs))] for r in means}
        centres = [(i, by_name[c]) for i, c in enumerate(COMMODITIES) if c in by_name]
    return clustering.assign_to_centres(scaled, xs, centres).select(*KEY, "cluster", "distance")


def commodity_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    clean = cut_lineage(_clean(spark, folder))
    scaled, xs = _scaled(clean)
    return clustering.silhouette(scaled, xs, "commodity")


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    trained = jobs.train_models(_clean(spark, folder), run_folder(spark, "train_models"))
    return trained.leaderboard


def score_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a sample, then score every clean row with the saved models."""
    out = run_folder(spark, "score_panel")
    clean = cut_lineage(_clean(spark, folder))
    jobs.train_models(clean, out)
    return jobs.score_panel(clean, out + "/models", out + "/scores")


def save_and_reload_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, reload in a new session and compare scores on every clean row.

    One row per scored output column: rows compared, rows that differ, largest
    absolute difference.
    """
    out = run_folder(spark, "save_and_reload_models")
    clean = cut_lineage(_clean(spark, folder))
    trained = jobs.train_models(clean, out)
    outputs = ("cluster", "anomaly_score", "prediction")
    before = jobs.score_rows(clean, trained.clusterer, trained.forecaster)
    other = spark.newSession()
    c2, f2, _ = jobs.load_models(other, out + "/models")
    # Each row is scored by both in one pass, so no table of scores is matched with another.
    both = jobs.score_rows(before.withColumnsRenamed({c: f"{c}_saved" for c in outputs}), c2, f2)
    found = []
    for c in outputs:
        a, b = F.col(f"{c}_saved").cast("double"), F.col(c).cast("double")
        found.append(
            F.struct(
                F.lit(c).alias("output"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~a.eqNullSafe(b)).alias("differing"),
                F.coalesce(F.max(F.abs(a - b)), F.lit(0.0)).alias("max_abs_diff"),
            )
        )
    return both.agg(F.array(*found).alias("found")).select(F.inline("found"))


# ------------------------------------------------------------ scores and reports

def reference_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).select(*KEY, "score", "is_anomaly")


def approx_score_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.95 quantile (rank error 1%) of the reference scores, and the
    number of rows strictly above it."""
    scored = commodity_mean_scores(cut_lineage(_clean(spark, folder)))
    t = approx_threshold(scored, "score", 0.95, 0.01)
    above = F.count_if(F.col("score") > F.lit(t)) if t is not None else F.lit(0).cast("long")
    return scored.agg(F.lit(t).cast("double").alias("threshold"), above.alias("flagged"))


def risk_kpis(spark: SparkSession, folder: str, state: str = "All") -> DataFrame:
    return dashboard.risk_kpis(_scores(spark, folder), state)


def risk_kpis_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.risk_kpis_by_state(_scores(spark, folder))


def state_list(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.state_list(_clean(spark, folder))


def anomalies_by_state(spark: SparkSession, folder: str, state: str = "All") -> DataFrame:
    return dashboard.anomalies_by_state(_scores(spark, folder), state)


def district_risk(spark: SparkSession, folder: str, state: str = "All") -> DataFrame:
    return dashboard.district_risk(_scores(spark, folder), state)


def top_risk_districts(spark: SparkSession, folder: str, state: str = "All") -> DataFrame:
    return dashboard.top_risk_districts(dashboard.district_risk(_scores(spark, folder), state))


def top_anomalies(spark: SparkSession, folder: str, state: str = "All") -> DataFrame:
    return dashboard.top_anomalies(_scores(spark, folder), 20, state)


def state_risk_map(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.state_risk_map(_scores(spark, folder), t.aliases(), t.regions())


def flag_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.flag_label_agreement(_scores(spark, folder))


# ------------------------------------------------------------ history and monitoring

def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of each panel row with the time it was valid."""
    return jobs.merge_history(_tables(spark, folder).panel(), run_folder(spark, "panel_history"))


def over_withdrawal_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Districts that draw more than their allocation month after month."""
    return history.over_withdrawal_runs(_clean(spark, folder))


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model input has moved since the training months."""
    return history.input_drift(cut_lineage(_clean(spark, folder)))


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each published figure the panel accounts for."""
    t = _tables(spark, folder)
    return reconcile(_current(spark, folder), t.report_a(), t.report_b())


def harmonise_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The harmonised state-year totals, straight from the delimited exports."""
    files = _tables(spark, folder).read("report_exports")
    return reports.harmonise(
        exports.report_from_export(files, "state_report_a.csv"),
        exports.report_from_export(files, "state_report_b.csv"),
        exports.survey_from_export(files, "household_survey.csv"),
    )


def score_unseen_months(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the months up to 80, then score the later ones with what was saved."""
    out = run_folder(spark, "score_unseen_months")
    clean = cut_lineage(_clean(spark, folder))
    jobs.train_on_past(clean, out + "/models")
    return jobs.score_with_saved(clean.where("month > 80"), out + "/models", out + "/scores")


# ------------------------------------------------------------ looking ahead and patterns


def leakage_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a district's leakage moved to a new level and stayed there."""
    return patterns.leakage_shifts(_clean(spark, folder))


def drawing_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Districts that draw a commodity only in every n-th month and nothing in between."""
    return patterns.drawing_rhythms(_clean(spark, folder))


def suggest_region_names(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue names probably meant by state names that the map does not know."""
    t = _tables(spark, folder)
    sources = [t.panel(), t.households(), reports.clean_report(t.report_a(), "a"), reports.clean_report(t.report_b(), "b")]
    names = None
    for source in sources:
        own = source.select(F.col("state").alias("name"))
        names = own if names is None else names.unionByName(own)
    return regions.suggest_regions(regions.canonical_names(names, t.aliases()), t.regions())


# ------------------------------------------------------------ streaming


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------ detector evaluation

def model_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the model-based flag (as in score_panel) catches each planted
    anomaly type: per fraud_type, clean rows, flagged rows and the flagged share."""
    from granary.operators.scoring import flag

    out = run_folder(spark, "model_flag_agreement")
    clean = cut_lineage(_clean(spark, folder))
    trained = jobs.train_models(clean, out)
    scored = cut_lineage(
        jobs.score_rows(clean, trained.clusterer, trained.forecaster).select(*KEY, "fraud_type", "anomaly_score")
    )
    flagged = flag(scored, "anomaly_score", approx_threshold(scored, "anomaly_score", 0.95, 0.01))
    return dashboard.flag_label_agreement(flagged)
