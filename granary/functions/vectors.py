"""Distances between a row's feature columns and a few fixed centres.

Centres are model parameters (a handful of short vectors), so they are embedded
as literals and every distance is an unrolled sum of squares: no UDF, no
per-row Python, whole-stage codegen throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(xs: Sequence[Column], centre: Sequence[float]) -> Column:
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, centre)]
    return reduce(lambda a, b: a + b, terms)


def squared_distance_cols(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    terms = [(x - y) * (x - y) for x, y in zip(xs, ys)]
    return reduce(lambda a, b: a + b, terms)


def nearest_centre(xs: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (d2, id) of the nearest centre, null if there are none; ties go to the lower id."""
    if not centres:
        return F.lit(None).cast("struct<d2: double, id: int>")
    cands = [F.struct(squared_distance(xs, c).alias("d2"), F.lit(int(i)).alias("id")) for i, c in centres]
    return F.array_min(F.array(*cands)) if len(cands) > 1 else cands[0]


def distance_to_assigned(xs: Sequence[Column], cluster: Column, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Euclidean distance from the features to the centre of the row's own cluster."""
    expr = None
    for i, c in centres:
        branch = F.sqrt(squared_distance(xs, c))
        expr = F.when(cluster == i, branch) if expr is None else expr.when(cluster == i, branch)
    return expr
