"""Declared schemas, readers and sinks."""

from granary.sources.schemas import (
    CLEAN_COLUMNS,
    MEASURE_COLUMNS,
    MODEL_INPUTS,
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    GRAIN,
)
from granary.sources.tables import Tables

__all__ = [
    "CLEAN_COLUMNS",
    "MEASURE_COLUMNS",
    "MODEL_INPUTS",
    "PANEL_COLUMNS",
    "PANEL_SCHEMA",
    "GRAIN",
    "Tables",
]
