"""Feed validation and roll-ups over the panel.

Every aggregation here groups on keys that Spark combines map-side (partial
aggregation), so a state holding a large share of the rows costs one partial row
per task, not one hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.calendar import calendar_year, delay_days
from granary.functions.numeric import exact_sum, finite, round_half_even, safe_ratio
from granary.functions.text import name_key
from granary.operators.panel import trim_state
from granary.sources.schemas import GRAIN, PANEL_COLUMNS

_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)
_FLOATING = (T.DoubleType, T.FloatType)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs, infinities, zeros and distinct non-null values.

    Each column is profiled from its own per-value counts (``groupBy(value)``,
    combined map-side), so each branch scans a single column of the table and
    shuffles at most one row per distinct value per task; the branches are
    unioned into one job.  Grouping treats all NaNs as one value.
    """
    zero = F.lit(0).cast("long")
    branches = []
    for field in df.schema.fields:
        v = F.col("v")
        n = F.col("n")
        is_float = isinstance(field.dataType, _FLOATING)
        is_num = isinstance(field.dataType, _NUMERIC)
        per_value = df.groupBy(F.col(f"`{field.name}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        branches.append(
            per_value.agg(
                F.lit(field.name).alias("column"),
                F.coalesce(F.sum(n), zero).alias("rows"),
                F.coalesce(F.sum(F.when(v.isNull(), n)), zero).alias("nulls"),
                (F.coalesce(F.sum(F.when(F.isnan(v), n)), zero) if is_float else zero).alias("nans"),
                (F.coalesce(F.sum(F.when(F.abs(v) == F.lit(float("inf")), n)), zero) if is_float else zero).alias("infinites"),
                (F.coalesce(F.sum(F.when(v == 0, n)), zero) if is_num else zero).alias("zeros"),
                F.count(v).alias("distinct"),
            )
        )
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def repeat_report(feed: DataFrame, grain: Sequence[str] = GRAIN) -> DataFrame:
    """Per state: rows, grains, exact repeated rows and grains re-sent in another version.

    First the distinct full rows are counted (shuffled by the whole row, so even a
    grain re-sent in very many versions spreads over the reducers, and copies
    collapse map-side); then versions are counted per grain and grains per state,
    both with map-side partial aggregation, so no hot grain or state lands whole
    on one task.
    """
    trimmed = trim_state(feed)
    per_row = trimmed.groupBy(*trimmed.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_grain = per_row.groupBy(*grain).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_grain.groupBy("state").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("grains"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("resent_grains"),
    )


def late_arrivals(feed: DataFrame, threshold_days: float = 15.0) -> DataFrame:
    """Per (state, month): rows landing more than ``threshold_days`` after the month
    ends, and the largest delay in days."""
    d = delay_days("ingested_at", "month")
    late = trim_state(feed).select("state", "month", d.alias("delay_days")).filter(F.col("delay_days") > threshold_days)
    return late.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("delay_days").alias("max_delay_days")
    )


def year_month_mismatch(feed: DataFrame, months: int = 180) -> DataFrame:
    """Rows whose year disagrees with the running month, or whose month is out of
    range or null, or whose year is null."""
    expected = calendar_year("month")
    y, m = F.col("year"), F.col("month")
    bad = y.isNull() | m.isNull() | (m < 1) | (m > months) | (y != expected)
    return feed.filter(bad).select("state", "district", "month", "commodity", "year", expected.alias("expected_year"))


def district_month_coverage(current: DataFrame) -> DataFrame:
    """Per (state, district, commodity): first and last month, months present and
    months missing inside that span."""
    g = current.groupBy("state", "district", "commodity").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("months"),
    )
    return g.withColumn("missing", (F.col("last_month") - F.col("first_month") + 1 - F.col("months")).cast("long"))


def district_code_clashes(feed: DataFrame) -> DataFrame:
    """District codes used by two or more (trimmed) states, with those states sorted."""
    g = trim_state(feed).groupBy("district").agg(
        F.array_sort(F.collect_set("state")).alias("states"), F.count(F.lit(1)).alias("rows")
    )
    return g.filter(F.size("states") >= 2)


def state_name_variants(named_sources: dict[str, DataFrame]) -> DataFrame:
    """Spellings of a state that differ only in case or surrounding white space.

    ``named_sources`` maps a source name to a DataFrame with a ``state`` column.
    Each source is reduced to its distinct spellings first (map-side), so the
    panel's rows never leave their tasks.
    """
    parts = None
    for source, df in named_sources.items():
        p = df.select(F.col("state").alias("spelling")).filter(F.col("spelling").isNotNull()).distinct().withColumn("source", F.lit(source))
        parts = p if parts is None else parts.unionByName(p)
    spellings = parts.groupBy("spelling").agg(F.array_sort(F.collect_set("source")).alias("sources")).withColumn("norm", name_key("spelling"))
    w = Window.partitionBy("norm")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") >= 2)
        .select("norm", "spelling", "sources")
    )


def label_mix(current: DataFrame) -> DataFrame:
    """Per (state, fraud_type): rows and their share of the state's current rows."""
    g = current.groupBy("state", "fraud_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("state")
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def over_withdrawal_by_state(clean: DataFrame) -> DataFrame:
    """Per (state, commodity): clean rows, rows drawing more than allocated, their
    share, and rows planted as over_withdrawal."""
    g = clean.groupBy("state", "commodity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("over_withdrawal").cast("long").alias("over_rows"),
        F.count_if(F.col("fraud_type") == "over_withdrawal").alias("planted_over"),
    )
    return g.select("state", "commodity", "rows", "over_rows", (F.col("over_rows") / F.col("rows")).alias("over_share"), "planted_over")


def leakage_by_state_year(clean: DataFrame) -> DataFrame:
    """Per (state, year, commodity): summed allocation and offtake (exact decimal
    sums), leakage of the sums (2 dp, half-even), distinct districts and months."""
    g = clean.groupBy("state", "year", "commodity").agg(
        exact_sum("allocation").alias("allocation"),
        exact_sum("offtake").alias("offtake"),
        F.count_distinct("district").alias("districts"),
        F.count_distinct("month").alias("months"),
    )
    a, o = F.col("allocation"), F.col("offtake")
    return g.select(
        "state", "year", "commodity", "allocation", "offtake",
        round_half_even(safe_ratio(a - o, a) * F.lit(100.0), 2).alias("leakage_pct"),
        "districts", "months",
    )


def state_month_totals(current: DataFrame) -> DataFrame:
    """Per (state, month): sums of finite allocation and offtake, all rows, and rows
    where both are finite."""
    a, o = F.col("allocation"), F.col("offtake")
    return current.groupBy("state", "month").agg(
        exact_sum(a).alias("allocation"),
        exact_sum(o).alias("offtake"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(finite(a) & finite(o)).alias("valid_rows"),
    )


def validate_feed(feed: DataFrame, months: int = 180) -> DataFrame:
    """Add ``reason``: why a landed row fails validation, or null when it passes.

    Checks, in order: district, month, commodity and ingested_at present; month
    within 1..months; year equal to the calendar year of the month.
    """
    m = F.col("month")
    reason = (
        F.when(F.col("district").isNull(), F.lit("district missing"))
        .when(m.isNull(), F.lit("month missing"))
        .when(F.col("commodity").isNull(), F.lit("commodity missing"))
        .when(F.col("ingested_at").isNull(), F.lit("ingested_at missing"))
        .when((m < 1) | (m > months), F.lit("month out of range"))
        .when(F.col("year").isNull() | (F.col("year") != calendar_year(m)), F.lit("year does not match month"))
    )
    return feed.select(*PANEL_COLUMNS).withColumn("reason", reason)
