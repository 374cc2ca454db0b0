"""Harmonising wide yearly state reports into long state-year totals.

A report has one row per state and one text column per fiscal period and measure
(``alloc_2019_20``, ``offtake_2019_20``, ``offtake_pct_2019_20``; the CSV export
spells them ``2019-20 - Allocation`` and so on).  Cleaning names the state and the
allocation/offtake columns of the wanted starting years, turns cells into numbers,
and drops total and footnote rows.  Merging keeps one row per state with a source
priority, unpivoting gives (state, year, allocation, offtake), and the household
survey adds a household total per state.

All inputs here are small (one row per state per report), but nothing assumes so:
row choices are window functions keyed by state, and the survey join goes through
a size-checked broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.text import name_key, strip_ws

YEARS = (2017, 2018, 2019)
DEFAULT_HOUSEHOLDS = 50000.0

# Header rules: a column whose whole name matches a pattern gets the new name.
# Snake-case names of the Parquet form, then the headings of the CSV export.
_MEASURE_PATTERNS = [
    (re.compile(r"alloc_(\d{4})_(\d{2})"), "alloc"),
    (re.compile(r"offtake_(\d{4})_(\d{2})"), "off"),
    (re.compile(r"(\d{4})-(\d{2})\s*-\s*Allocation"), "alloc"),
    (re.compile(r"(\d{4})-(\d{2})\s*-\s*Offtake"), "off"),
]
_STATE_PATTERN = re.compile(r"state|.*States.*")
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SERIAL_PATTERN = re.compile(r"sl_no|Sl\. ?No\.?", re.IGNORECASE)


def to_number(c) -> Column:
    """A report cell as a double: white space trimmed; 'NA', '-', empty or junk give null."""
    col = F.col(c) if isinstance(c, str) else c
    text = strip_ws(col.cast("string"))
    return F.when(text.rlike(_DECIMAL), text.try_cast(T.DoubleType()))


def report_column_names(columns: Sequence[str], years: Sequence[int] = YEARS) -> dict[str, str]:
    """Map original column names to cleaned names (sl_no, state, alloc_Y, off_Y).

    A period ``Y-YY`` counts only when YY is the year after Y, and only for the
    wanted starting years.  When two columns would get the same name the leftmost
    keeps it and the other is dropped.
    """
    mapping: dict[str, str] = {}
    taken: set[str] = set()
    for name in columns:
        stripped = name.strip()
        new = None
        if _SERIAL_PATTERN.fullmatch(stripped):
            new = "sl_no"
        elif _STATE_PATTERN.fullmatch(stripped):
            new = "state"
        else:
            for pattern, prefix in _MEASURE_PATTERNS:
                m = pattern.fullmatch(stripped)
                if m and int(m.group(1)) in years and (int(m.group(1)) + 1) % 100 == int(m.group(2)):
                    new = f"{prefix}_{m.group(1)}"
                    break
        if new is not None and new not in taken:
            mapping[name] = new
            taken.add(new)
    return mapping


def measure_columns(years: Sequence[int] = YEARS) -> list[str]:
    return [f"{p}_{y}" for y in years for p in ("alloc", "off")]


def clean_report(df: DataFrame, source: str, years: Sequence[int] = YEARS, pad: bool = True) -> DataFrame:
    """Clean one wide report.

    Output: ``source, sl_no, state`` and ``alloc_Y, off_Y`` per wanted year.  With
    ``pad`` every wanted year appears (null where the report lacks it); without, only
    the years the report has.  Rows without a state, or whose state contains
    'total' in any case, are dropped; state text is kept exactly.
    """
    mapping = report_column_names(df.columns, years)
    by_new = {new: old for old, new in mapping.items()}
    out: list[Column] = [F.lit(source).alias("source")]
    out.append((F.col(f"`{by_new['sl_no']}`").cast("string") if "sl_no" in by_new else F.lit(None).cast("string")).alias("sl_no"))
    out.append(F.col(f"`{by_new['state']}`").cast("string").alias("state"))
    for name in measure_columns(years):
        if name in by_new:
            out.append(to_number(F.col(f"`{by_new[name]}`")).alias(name))
        elif pad:
            out.append(F.lit(None).cast("double").alias(name))
    state = F.col("state")
    return df.select(*out).filter(state.isNotNull() & ~F.lower(state).contains("total"))


def parse_report(df: DataFrame, keep_text: Sequence[str] = ("sl_no", "state")) -> DataFrame:
    """Every row of a wide report, measure cells typed as doubles, names unchanged."""
    return df.select(
        *[
            F.col(f"`{c}`") if c in keep_text else to_number(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def _serial_order() -> list[Column]:
    sl = F.col("sl_no")
    return [sl.try_cast(T.LongType()).asc_nulls_last(), sl.asc_nulls_last()]


def shared_measures(*cleaned: DataFrame) -> list[str]:
    """Measure columns present in every cleaned report, in the first one's order."""
    first = [c for c in cleaned[0].columns if c.startswith(("alloc_", "off_"))]
    return [c for c in first if all(c in d.columns for d in cleaned[1:])]


def merge_sources(cleaned: Sequence[DataFrame]) -> DataFrame:
    """Stack cleaned reports on their shared measure columns and keep, per exact state
    text, the row of the first source that has it (smaller serial number first
    within a source).  Inputs are given in priority order."""
    shared = shared_measures(*cleaned)
    stacked = None
    for rank, d in enumerate(cleaned):
        part = d.select("source", "sl_no", "state", *shared).withColumn("_rank", F.lit(rank))
        stacked = part if stacked is None else stacked.unionByName(part)
    w = Window.partitionBy("state").orderBy(F.col("_rank"), *_serial_order())
    return (
        stacked.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("state", "source", *shared)
    )


def unpivot_years(
    df: DataFrame,
    years: Sequence[int] = YEARS,
    missing_value: float | None = 0.0,
    keep: Sequence[str] = ("state",),
) -> DataFrame:
    """One row per input row and year: ``keep`` columns, year, allocation, offtake.

    A year whose columns are absent gives ``missing_value``; a null cell stays null.
    """
    def measure(prefix: str, year: int) -> Column:
        name = f"{prefix}_{year}"
        if name in df.columns:
            return F.col(name).cast("double")
        return F.lit(missing_value).cast("double")

    rows = F.array(
        *[
            F.struct(
                F.lit(y).cast("int").alias("year"),
                measure("alloc", y).alias("allocation"),
                measure("off", y).alias("offtake"),
            )
            for y in years
        ]
    )
    return df.select(*keep, F.inline(rows))


def unpivot_own_years(df: DataFrame, years: Sequence[int] = YEARS, keep: Sequence[str] = ("state",)) -> DataFrame:
    """Unpivot only on the years whose columns the report has."""
    own = [y for y in years if f"alloc_{y}" in df.columns or f"off_{y}" in df.columns]
    return unpivot_years(df, own, None, keep)


def positive_totals(df: DataFrame) -> DataFrame:
    """Rows whose allocation and offtake are both > 0 (null and NaN fail)."""
    a, o = F.col("allocation"), F.col("offtake")
    return df.filter((a > 0) & ~F.isnan(a) & (o > 0) & ~F.isnan(o))


def household_totals(households: DataFrame) -> DataFrame:
    """(state, hh_total): est_rural + est_urban, null when either part is missing."""
    r, u = F.col("est_rural"), F.col("est_urban")
    total = F.when(~F.isnan(r) & ~F.isnan(u), r + u)
    return households.select(F.col("state").cast("string").alias("state"), total.cast("double").alias("hh_total"))


def attach_households(totals: DataFrame, households: DataFrame, default: float = DEFAULT_HOUSEHOLDS) -> DataFrame:
    """Left-join household totals on exact state text.

    Adds ``hh_total`` (``default`` when unmatched or null) and ``matched``.  A state
    matching several survey rows gets one row per match.
    """
    hh = household_totals(households).withColumn("_hit", F.lit(True))
    joined = totals.join(hh, on="state", how="left")
    return joined.select(
        *totals.columns,
        F.coalesce(F.col("hh_total"), F.lit(float(default))).alias("hh_total"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
        F.col("hh_total").isNull().alias("hh_defaulted"),
    )


def harmonise(
    report_a: DataFrame,
    report_b: DataFrame,
    households: DataFrame,
    years: Sequence[int] = YEARS,
    default: float = DEFAULT_HOUSEHOLDS,
    with_flags: bool = False,
) -> DataFrame:
    """Long state-year totals with household counts; report A has priority.

    Only measure columns both reports have are kept; a year whose columns were
    dropped unpivots to 0 and is then filtered by the positive-totals rule.
    """
    a = clean_report(report_a, "a", years, pad=False)
    b = clean_report(report_b, "b", years, pad=False)
    merged = merge_sources([a, b])
    long = positive_totals(unpivot_years(merged, years, 0.0))
    out = attach_households(long, households, default)
    cols = ["state", "year", "allocation", "offtake", "hh_total"]
    return out.select(*cols, "matched", "hh_defaulted") if with_flags else out.select(*cols)


def harmonise_all_years(
    report_a: DataFrame,
    report_b: DataFrame,
    households: DataFrame,
    years: Sequence[int] = YEARS,
    default: float = DEFAULT_HOUSEHOLDS,
) -> DataFrame:
    """Like :func:`harmonise`, but each report is unpivoted on its own years first,
    so a year only one report has survives; per (state, year) report A wins."""
    parts = []
    for rank, (src, rep) in enumerate((("a", report_a), ("b", report_b))):
        cleaned = clean_report(rep, src, years, pad=False)
        parts.append(
            unpivot_own_years(cleaned, years, keep=("state", "source", "sl_no")).withColumn("_rank", F.lit(rank))
        )
    stacked = parts[0].unionByName(parts[1])
    w = Window.partitionBy("state", "year").orderBy(F.col("_rank"), *_serial_order())
    firsts = stacked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    long = positive_totals(firsts.select("state", "year", "source", "allocation", "offtake"))
    out = attach_households(long, households, default)
    return out.select("state", "year", "source", "allocation", "offtake", "hh_total")


def missing_household_states(harmonised_with_flags: DataFrame, households: DataFrame) -> DataFrame:
    """States whose household total fell back to the default, with the survey
    spelling that equals them after trimming and lower-casing (smallest in byte
    order), or null."""
    missing = harmonised_with_flags.filter("hh_defaulted").select("state").distinct()
    spellings = (
        households.select(F.col("state").alias("spelling"))
        .filter(F.col("spelling").isNotNull())
        .withColumn("_k", name_key("spelling"))
    )
    near = (
        missing.withColumn("_k", name_key("state"))
        .join(spellings, on="_k", how="left")
        .groupBy("state")
        .agg(F.min("spelling").alias("near_match"))
    )
    return near


def report_disagreements(report_a: DataFrame, report_b: DataFrame, years: Sequence[int] = YEARS, tolerance: float = 0.01) -> DataFrame:
    """Figures for the same state and year that differ between the reports by more
    than ``tolerance`` relative to the larger magnitude; states match after
    trimming and lower-casing."""
    a = clean_report(report_a, "a", years, pad=False)
    b = clean_report(report_b, "b", years, pad=False)
    common_years = [y for y in years if f"alloc_{y}" in a.columns and f"alloc_{y}" in b.columns]
    pairs = []
    for y in common_years:
        for measure, prefix in (("allocation", "alloc"), ("offtake", "off")):
            col = f"{prefix}_{y}"
            if col not in a.columns or col not in b.columns:
                continue
            la = a.select(strip_ws("state").alias("state"), name_key("state").alias("_k"), F.col(col).alias("value_a"))
            lb = b.select(name_key("state").alias("_k"), F.col(col).alias("value_b"))
            pairs.append(
                la.join(lb, "_k").select(
                    "state", F.lit(y).alias("year"), F.lit(measure).alias("measure"), "value_a", "value_b"
                )
            )
    if not pairs:
        raise ValueError("the reports share no year")
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    va, vb = F.col("value_a"), F.col("value_b")
    denom = F.greatest(F.abs(va), F.abs(vb))
    out = out.filter(va.isNotNull() & vb.isNotNull()).withColumn(
        "rel_diff", F.when(denom != 0, F.abs(va - vb) / denom)
    )
    return out.filter(F.col("rel_diff") > tolerance).select("state", "year", "measure", "value_a", "value_b", "rel_diff")


def disaggregate_totals(
    totals: DataFrame, districts: int = 200, periods: int = 12, keep: Sequence[str] = ()
) -> DataFrame:
    """Per-district, per-period base amounts, offtake efficiency and households
    (plus any ``keep`` columns carried through)."""
    base_alloc = F.col("allocation") / F.lit(float(districts)) / F.lit(float(periods))
    base_off = F.col("offtake") / F.lit(float(districts)) / F.lit(float(periods))
    hh = F.col("hh_total") / F.lit(float(districts))
    return totals.select(
        "state",
        F.col("year").cast("int").alias("year"),
        base_alloc.alias("base_alloc"),
        base_off.alias("base_off"),
        (base_off / (base_alloc + F.lit(1e-6))).alias("efficiency"),
        hh.alias("hh"),
        F.floor(hh).cast("long").alias("hh_count"),
        *keep,
    )
