"""The panel's running month index: month 1 is January of the start year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START_YEAR = 2019


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_year(month, start: int = START_YEAR) -> Column:
    """``start + floor((month - 1) / 12)``; null for a null month."""
    return (F.lit(start) + F.floor((_c(month) - 1) / 12)).cast("int")


def month_end(month, start: int = START_YEAR) -> Column:
    """First instant (UTC) of the calendar month after running month ``month``."""
    m = _c(month)
    year = F.lit(start) + F.floor(m / 12)
    moy = F.pmod(m, F.lit(12)) + 1
    return F.make_timestamp(year.cast("int"), moy.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def delay_days(ingested_at, month, start: int = START_YEAR) -> Column:
    """Days, as a double, from the end of the running month to the landing time."""
    micros = F.unix_micros(_c(ingested_at)) - F.unix_micros(month_end(month, start))
    return micros.cast("double") / F.lit(86400.0 * 1e6)
