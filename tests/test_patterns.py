"""Shifts, rhythms, score thresholds and name suggestions against brute force, on rows made up here and on the tables."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from granary.operators import patterns, regions, thresholds
from granary.operators.panel import clean_panel, current_panel
from granary.operators.scoring import commodity_mean_scores
from granary.operators.segments import find_shifts
from granary.plans import queries as Q
from granary.session import cut_lineage
from granary.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def clean(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return cut_lineage(clean_panel(current_panel(Tables(spark, folder).panel())))


# ------------------------------------------------------------ shifts

def cheapest_cuts(x: list[float]) -> list[tuple[int, float, float]]:
    """Try every way to cut a series into segments of at least six values."""
    n = len(x)
    noise = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2 if n > 1 else 0.0
    if n < 12 or noise < 1e-6:
        return []

    @lru_cache(None)
    def ways(start: int) -> tuple[tuple[int, ...], ...]:
        found = [(start,)] if n - start >= 6 else []
        return tuple(found + [(start, *rest) for cut in range(start + 6, n - 5) for rest in ways(cut)])

    def cost(cuts: tuple[int, ...]) -> float:
        total = 3 * noise * math.log(n) * (len(cuts) - 1)
        for a, b in zip(cuts, [*cuts[1:], n]):
            m = sum(x[a:b]) / (b - a)
            total += sum((v - m) ** 2 for v in x[a:b])
        return total

    best = min(ways(0), key=lambda c: (round(cost(c), 7), len(c), c))
    means = [sum(x[a:b]) / (b - a) for a, b in zip(best, [*best[1:], n])]
    return [(c, round(p, 9), round(q, 9)) for c, p, q in zip(best[1:], means, means[1:])]


@pytest.mark.parametrize("seed", range(12))
def test_shifts_are_the_cheapest_cuts(seed):
    draw = random.Random(seed)
    levels = [draw.choice([0, 5, 30]) for _ in range(5)]
    x = [levels[i // 7] + draw.choice([-2, -1, 0, 1, 2]) * draw.random() ** (seed % 3) for i in range(draw.randint(10, 33))]
    assert [(a, round(p, 9), round(q, 9)) for a, p, q in find_shifts(x)] == cheapest_cuts(x)


def test_planted_shifts_are_found_and_constant_leakage_has_none(spark):
    rows = []
    for month in range(1, 61):
        share = 0.9 if month < 25 else 0.5
        rows += [("S", "S_D01", month, c, 10.0, 10 * share + month % 2 * 0.1) for c in ("Rice", "Wheat")]
        rows += [("S", "S_D02", month, "Rice", 10.0, 9.0), ("S", "S_D03", month, "Rice", 0.0, 0.0)]
    panel = spark.createDataFrame(rows, "state string, district string, month int, commodity string, allocation double, offtake double")
    found = patterns.leakage_shifts(panel).collect()
    assert [(r.district, r.month, round(r.before), round(r.after)) for r in found] == [("S_D01", 25, 10, 50)]


# ------------------------------------------------------------ rhythms

def rhythms(rows: list[tuple]) -> list[tuple]:
    """Follow each series month by month."""
    series = defaultdict(dict)
    for state, district, month, commodity, offtake in rows:
        series[state, district, commodity][month] = offtake
    out = []
    for key, months in series.items():
        draws = sorted(m for m, o in months.items() if o > 0)
        at = 0
        while at < len(draws) - 1:
            every, end = draws[at + 1] - draws[at], at
            while end + 1 < len(draws) and draws[end + 1] - draws[end] == every and all(m in months for m in range(draws[end], draws[end + 1])):
                end += 1
            if every >= 2 and end - at >= 2:
                out.append((*key, draws[at], draws[end], every, end - at + 1, round(sum(months[m] for m in draws[at : end + 1]), 9)))
            at = max(end, at + 1)
    return sorted(out)


def found_rhythms(panel) -> list[tuple]:
    return sorted((*r[:-1], round(r[-1], 9)) for r in patterns.drawing_rhythms(panel).collect())


def test_rhythms_equal_following_each_series(spark):
    draw = random.Random(5)
    rows = [("S", "S_D01", m, "Rice", 2.0 if m in (3, 6, 9, 11) else 0.0) for m in range(3, 12)]
    for i in range(150):
        step = draw.randint(1, 4)
        for m in range(1, 40):
            if draw.random() > 0.04:
                drawn = m % step == 0 if m < 25 else m % 3 == 1
                rows.append(("T", f"T_D{i}", m, "Dal", draw.random() if drawn != (draw.random() < 0.05) else 0.0))
    panel = spark.createDataFrame(rows, "state string, district string, month int, commodity string, offtake double")
    found = found_rhythms(panel)
    assert found == rhythms(rows) and len(found) > 100
    assert ("S", "S_D01", "Rice", 3, 9, 3, 3, 6.0) in found
    assert all(last - first == every * (draws - 1) for _, _, _, first, last, every, draws, _ in found)


def test_rhythms_of_the_panel(clean):
    columns = ["state", "district", "month", "commodity", "offtake"]
    assert found_rhythms(clean) == rhythms([tuple(r) for r in clean.select(*columns).collect()])


# ------------------------------------------------------------ thresholds

def stands_near(value: float, scores: list[float], share: float = 0.01) -> bool:
    """Whether the value has a place between 94% and 96% of the ordered scores."""
    n, below = len(scores), sum(s < value for s in scores)
    equal = sum(s == value for s in scores)
    return equal > 0 and below + equal >= max(1, math.floor((0.95 - share) * n)) and below + 1 <= math.ceil((0.95 + share) * n)


def test_rolling_thresholds_have_the_right_rank(spark, clean):
    scores = cut_lineage(commodity_mean_scores(clean).select("state", "month", "score"))
    rows = [tuple(r) for r in scores.collect()]
    summaries = cut_lineage(thresholds.score_summaries(scores))
    found = thresholds.flagged_by_month(scores, thresholds.rolling_thresholds(summaries)).collect()
    assert {(r.state, r.month) for r in found} == {(s, m) for s, m, _ in rows} and len(found) == len({(s, m) for s, m, _ in rows})
    by_state = defaultdict(list)
    for state, month, score in rows:
        by_state[state].append((month, score))
    for r in found:
        span = [x for m, x in by_state[r.state] if r.month - 12 < m <= r.month]
        assert r.rows == len(span) and stands_near(r.threshold, span)
        assert r.flagged == sum(x > r.threshold for m, x in by_state[r.state] if m == r.month)
    everything = summaries.agg(*thresholds.merged_threshold()).first()
    assert everything.rows == len(rows) and stands_near(everything.threshold, [x for _, _, x in rows])


def test_merged_sketches_keep_the_bound_for_many_rows(spark):
    scores = spark.range(600_000).selectExpr("concat('s', id % 3) AS state", "CAST(id % 24 AS int) AS month", "CAST(hash(id) AS double) AS score")
    merged = thresholds.score_summaries(scores).agg(*thresholds.merged_threshold()).first()
    below = scores.where(f"score <= {merged.threshold!r}").count()
    assert merged.rows == 600_000 and 0.94 * merged.rows <= below <= 0.96 * merged.rows


# ------------------------------------------------------------ names

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def nearest(names: set[str], catalogue: set[str]) -> set[tuple]:
    out = set()
    for name in names - catalogue:
        found = {r: edits(name.lower(), r.lower()) for r in catalogue}
        least = min(found.values(), default=0)
        out |= {(name, r, d) for r, d in found.items() if d == least and 4 * d <= max(len(name.lower()), len(r.lower()))}
    return out


def test_suggestions_equal_comparing_all_names(spark):
    draw = random.Random(8)
    catalogue = {"".join(draw.choices("abāé ", k=draw.randint(1, 14))) for _ in range(60)} | {"North", "South", "A"}
    names = set(catalogue)
    for name in sorted(catalogue):
        letters = list(name)
        for _ in range(draw.randint(1, 4)):
            letters[draw.randrange(len(letters))] = draw.choice(["", "b", "É", "aa"])
        names |= {"".join(letters), name.upper()}
    features = spark.createDataFrame([((r,),) for r in sorted(catalogue)], "properties struct<NAME_1: string>")
    found = regions.suggest_regions(spark.createDataFrame([(n,) for n in sorted(names)], "name string"), features)
    assert sorted(map(tuple, found.collect())) == sorted(nearest(names, catalogue))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_suggestions_cover_the_names_of_all_sources(spark, data_root, name):
    folder = os.path.join(data_root, name)
    unmatched = {r.state for r in Q.unmatched_regions(spark, folder).collect()}
    found = {tuple(r) for r in Q.suggest_region_names(spark, folder).collect()}
    catalogue = {r.region for r in Q.region_names(spark, folder).collect()}
    assert nearest(unmatched, catalogue) <= found == nearest({n for n, _, _ in found}, catalogue)
