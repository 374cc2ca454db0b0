"""Yearly reports and the household survey as the delimited files they arrive in.

Files come as rows of (file, content), as Spark's whole-text reader or a landing table
gives them.  They are small; each is cut into lines and parsed on the executors.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.reports import to_number

SURVEY_COLUMNS = ("state", "sample_rural", "sample_urban", "est_rural", "est_urban")
SURVEY_PREAMBLE_LINES = 3
_PERIOD = re.compile(r"(2017-18|2018-19|2019-20)")


def _lines(exports: DataFrame, file: str) -> DataFrame:
    lines = F.posexplode(F.split("content", r"\r?\n")).alias("at", "line")
    return exports.where(F.col("file") == file).select(lines).where(F.trim("line") != "")


def _cells(lines: DataFrame, names: list[str]) -> DataFrame:
    layout = ", ".join(f"`{i}` string" for i in range(len(names)))
    cells = lines.select(F.from_csv("line", layout, {"escape": '"'}).alias("c"))
    picked = {name: i for i, name in reversed(list(enumerate(names))) if name}  # the leftmost of equal names
    return cells.select(*[F.col(f"c.`{i}`").alias(name) for name, i in picked.items()])


def _text(column: str):
    return F.when(~F.coalesce(F.trim(column), F.lit("")).isin("", "NA", "-"), F.col(column)).alias(column)


def heading_name(heading: str) -> str | None:
    """The column that a report heading stands for; None for those that are not used."""
    heading, period = heading.strip(), _PERIOD.search(heading)
    if "States" in heading:
        return "state"
    if re.fullmatch(r"Sl\. ?No\.?", heading):
        return "sl_no"
    for word, prefix in (("Allocation", "alloc"), ("Offtake", "offtake")):
        if period and word in heading:
            return f"{prefix}_{period[0].replace('-', '_')}"
    return None


def report_from_export(exports: DataFrame, file: str) -> DataFrame:
    """A wide report with columns named by its own heading line, cells as text."""
    lines = _lines(exports, file)
    first = lines.orderBy("at").first()
    if first is None:
        raise ValueError(f"{file} is missing or empty")
    names = [heading_name(h) for h in next(csv.reader([first["line"]]))]
    report = _cells(lines.where(F.col("at") > first["at"]), names)
    return report.select(*[_text(c) if c in ("state", "sl_no") else c for c in report.columns])


def survey_from_export(exports: DataFrame, file: str) -> DataFrame:
    """The household survey: the heading follows a preamble, columns are known by position."""
    rows = _cells(_lines(exports, file).where(F.col("at") > SURVEY_PREAMBLE_LINES), list(SURVEY_COLUMNS))
    return rows.select(_text("state"), *[to_number(c).alias(c) for c in SURVEY_COLUMNS[1:]])
