"""Readers for the input tables.

Parquet tables are read by name from a folder given by the caller.  The panel is
read with its declared schema so that a drifted file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.sources.schemas import PANEL_COLUMNS, PANEL_SCHEMA


@dataclass(frozen=True)
class Tables:
    """Access to the named Parquet tables of one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def panel(self) -> DataFrame:
        """The landed panel feed, checked against the declared schema."""
        return read_panel_parquet(self.spark, self.path("distribution_panel"))

    def report_a(self) -> DataFrame:
        return self.read("state_report_a")

    def report_b(self) -> DataFrame:
        return self.read("state_report_b")

    def households(self) -> DataFrame:
        return self.read("household_survey")

    def regions(self) -> DataFrame:
        return self.read("region_features")

    def aliases(self) -> DataFrame:
        return self.read("state_aliases")


def read_panel_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet panel with the declared schema (columns in declared order).

    Fails when the files lack a declared column or hold it as another type.
    """
    check_panel_columns(spark.read.parquet(path).schema)
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def check_panel_columns(found: T.StructType) -> None:
    """Raise an error that names the declared panel columns missing or typed differently."""
    types = {f.name: f.dataType for f in found}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in PANEL_SCHEMA if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"the panel feed lacks these columns or holds them as other types: {', '.join(wrong)}")


def read_wide_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Read a wide yearly report exported as CSV, every cell as text.

    Cells stay text so that the report cleaner decides how each becomes a number;
    headers with quoted commas are handled by the CSV reader.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", null_value)
        .csv(path)
    )


def read_dimension(
    spark: SparkSession, path: str, names: list[str], skip_rows: int = 3
) -> DataFrame:
    """Read a delimited export whose first ``skip_rows`` lines are a preamble, then a
    header line, then data; columns are named by position with ``names``.

    Each file is read whole (they are small dimension exports), lines are numbered
    with ``posexplode`` and parsed with ``from_csv``, so the preamble may have any
    number of fields.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    lines = (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))
        .filter((F.col("pos") > skip_rows) & (F.length(F.trim("line")) > 0))
    )
    parsed = lines.select(F.from_csv(F.col("line"), ddl).alias("r"))
    return parsed.select(*[F.col("r")[n].alias(n) for n in names])
