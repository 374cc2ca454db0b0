"""Anomaly and forecast features.

The nine anomaly features are divided by their sample standard deviation, without
centring; a feature whose deviation is 0 scales to 0.  The deviations are fitted
with one aggregate (nine numbers reach the driver, as with any fitted scaler) and
applied as literal column arithmetic, so scoring stays inside whole-stage codegen.
The same scaling is available as a Spark ML pipeline for the model-based jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.sources.schemas import ANOMALY_FEATURES, FORECAST_FEATURES, GRAIN

# A fit keeps its rows in memory and reads them again in every round.
ROWS_PER_TASK = 250_000


def spread_rows(panel: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Panel rows for a fit, dealt out by grain so that each task holds about ``rows_per_task`` at most.

    Stored tables pack well, so a task that reads a usual share of a file may get many millions of
    rows.  A panel that one task can hold stays as it is.
    """
    parts = -(-panel.count() // rows_per_task)
    if parts <= 1:
        return panel
    return panel.repartition(max(parts, panel.sparkSession.sparkContext.defaultParallelism), *GRAIN)


def scale_factor_table(clean: DataFrame, features: Sequence[str] = ANOMALY_FEATURES) -> DataFrame:
    """(position, feature, stddev): sample standard deviation of each feature."""
    row = clean.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(f"s{i}").alias("stddev"))
                    for i, c in enumerate(features)
                ]
            )
        )
    )


def fit_scale(clean: DataFrame, features: Sequence[str] = ANOMALY_FEATURES) -> list[float]:
    """The per-feature sample standard deviations, 0.0 where undefined."""
    return fit_scale_and_count(clean, features)[0]


def fit_scale_and_count(
    clean: DataFrame, features: Sequence[str] = ANOMALY_FEATURES, label: str | None = None
) -> tuple[list[float], int]:
    """Per-feature sample standard deviations (0.0 where undefined) and the count of
    rows (those with a ``label``, if one is named), from one aggregate."""
    row = clean.agg(
        *[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in features], F.count(F.col(label) if label else F.lit(1)).alias("_rows")
    ).first()
    return [float(row[c]) if row[c] is not None else 0.0 for c in features], int(row["_rows"])


def scaled_columns(stddevs: Sequence[float], features: Sequence[str] = ANOMALY_FEATURES) -> list[Column]:
    """Each feature divided by its deviation (0 where the deviation is 0)."""
    return [
        (F.col(c).cast("double") / F.lit(s)) if s != 0.0 else F.lit(0.0)
        for c, s in zip(features, stddevs)
    ]


def anomaly_preprocessor(features: Sequence[str] = ANOMALY_FEATURES) -> Pipeline:
    """Assemble the anomaly features and scale them by sample deviation (no centring)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="error"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        ]
    )


def forecast_assembler(features: Sequence[str] = FORECAST_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="forecast_features", handleInvalid="error")
