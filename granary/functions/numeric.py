"""Numeric column helpers that behave the same on every partitioning.

Spark 4 runs with ANSI mode on, so a plain ``/`` raises on a zero divisor; ratios
here use ``try_divide`` semantics and return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amounts are summed as exact decimals so that totals do not depend on the order
# in which partitions are combined (double sums differ in the last bits).
AMOUNT = T.DecimalType(38, 6)

_INF = float("inf")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, on the scaled value.

    ``rint(x * 10^d) / 10^d`` reproduces the usual dataframe-library rounding
    (0.125 -> 0.12, 1.015 -> 1.01), unlike ``round`` (half up) or ``bround`` on
    the decimal expansion.  NaN and infinities pass through.
    """
    scale = float(10 ** digits)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """``num / den``; null when ``den`` is null or zero (or either side is null)."""
    den = _c(den)
    return F.when(den != 0, _c(num) / den)


def finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c) -> Column:
    """The value when finite, else null (so sums skip NaN and infinities)."""
    return F.when(finite(c), _c(c))


def problem_of(c) -> Column:
    """'null', 'nan' or 'infinite' for a non-finite value, else null."""
    c = _c(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(F.abs(c) == F.lit(_INF), F.lit("infinite"))
    )


def exact_sum(c) -> Column:
    """Sum of all finite amounts as a double (null when none).

    What fits the decimal type is summed exactly, whatever the order; only the rest (huge
    amounts, and digits beyond the sixth decimal) is summed as doubles.
    """
    v = finite_or_null(c)
    exact = F.when(F.abs(v) < 1e20, v.cast(AMOUNT))
    rest = v - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)
