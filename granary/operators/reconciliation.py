"""Compare the panel with the published yearly reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.numeric import exact_sum, safe_ratio
from granary.functions.text import name_key, strip_ws
from granary.operators.reports import to_number

# Months of a fiscal year, which starts in April.
FISCAL_MONTHS = ("apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec", "jan", "feb", "mar")
_PERIOD = re.compile(r"alloc_((\d{4})_\d{2}(?:_to_([a-z]{3}))?)")


def published_figures(report: DataFrame, source: str) -> DataFrame:
    """One row per named state and period of a wide report, with the running months
    (month 1 is January 2019) that the period spans."""
    periods = []
    for found in filter(None, map(_PERIOD.fullmatch, report.columns)):
        period, year, last = found.groups()
        first = (int(year) - 2019) * 12 + 4
        periods.append(
            F.struct(
                F.lit(period).alias("period"),
                to_number(f"alloc_{period}").alias("report_allocation"),
                to_number(f"offtake_{period}").alias("report_offtake"),
                F.lit(first).alias("first_month"),
                F.lit(first + FISCAL_MONTHS.index(last or "mar")).alias("last_month"),
            )
        )
    named = report.where(F.col("state").isNotNull() & ~F.lower("state").contains("total"))
    return named.select(F.lit(source).alias("source"), "sl_no", strip_ws("state").alias("state"), F.inline(F.array(*periods)))


def reconcile(current: DataFrame, report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """Each published figure next to the panel's sum for the same state and months.

    The panel is summed per state and month before it meets the reports, so the join
    handles a few rows per state however large the panel is.
    """
    monthly = current.groupBy(name_key("state").alias("_key"), "month").agg(
        F.count("*").alias("_rows"), exact_sum("allocation").alias("_allocation"), exact_sum("offtake").alias("_offtake")
    )
    published = published_figures(report_a, "a").unionByName(published_figures(report_b, "b"))
    figures = ["source", "sl_no", "period", "state", "report_allocation", "report_offtake"]
    months = published.select(*figures, name_key("state").alias("_key"), F.explode(F.sequence("first_month", "last_month")).alias("month"))
    return months.join(monthly, ["_key", "month"], "left").groupBy(*figures).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("panel_rows"),
        F.sum("_allocation").alias("panel_allocation"),
        F.sum("_offtake").alias("panel_offtake"),
    ).withColumns(
        {
            "allocation_share": safe_ratio(F.col("panel_allocation"), "report_allocation"),
            "offtake_share": safe_ratio(F.col("panel_offtake"), "report_offtake"),
        }
    )
