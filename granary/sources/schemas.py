"""Declared schemas of the panel feed and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The landed feed: one row per district x month x commodity per landing.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("allocation", T.DoubleType()),
        T.StructField("offtake", T.DoubleType()),
        T.StructField("hh_count", T.LongType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("price_index", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
        T.StructField("transport_cost", T.DoubleType()),
        T.StructField("storage_loss", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]

# A panel row's identity: one current version per grain.
GRAIN = ["state", "district", "month", "commodity"]

# Derived ratio measures, in output order.
MEASURE_COLUMNS = ["leakage_pct", "offtake_pct", "per_hh_offtake", "over_withdrawal"]

# The clean panel: feed columns without the landing time, then the measures.
CLEAN_COLUMNS = [c for c in PANEL_COLUMNS if c != "ingested_at"] + MEASURE_COLUMNS

CLEAN_SCHEMA = T.StructType(
    [f for f in PANEL_SCHEMA.fields if f.name != "ingested_at"]
    + [
        T.StructField("leakage_pct", T.DoubleType()),
        T.StructField("offtake_pct", T.DoubleType()),
        T.StructField("per_hh_offtake", T.DoubleType()),
        T.StructField("over_withdrawal", T.IntegerType()),
    ]
)

# The eleven numeric model inputs that must be present and finite in a clean row,
# in the order used to name the first failing one.
MODEL_INPUTS = [
    "allocation",
    "offtake",
    "leakage_pct",
    "offtake_pct",
    "per_hh_offtake",
    "price_index",
    "rainfall",
    "transport_cost",
    "storage_loss",
    "hh_count",
    "month",
]

# Anomaly features, positions 0-8, and forecast features.
ANOMALY_FEATURES = MODEL_INPUTS[:9]
FORECAST_FEATURES = ["month", "hh_count", "price_index", "rainfall"]

# Commodities of the expanded panel, in id order.
COMMODITIES = ["Rice", "Wheat", "Sugar", "Dal", "Kerosene", "Edible Oil"]
