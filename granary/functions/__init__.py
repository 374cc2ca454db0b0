"""Column expressions used across operators; all are Spark built-ins, no UDFs."""

from granary.functions.numeric import (
    finite,
    finite_or_null,
    problem_of,
    round_half_even,
    safe_ratio,
)
from granary.functions.text import district_code, name_key, strip_ws
from granary.functions.calendar import calendar_year, month_end, delay_days

__all__ = [
    "finite",
    "finite_or_null",
    "problem_of",
    "round_half_even",
    "safe_ratio",
    "district_code",
    "name_key",
    "strip_ws",
    "calendar_year",
    "month_end",
    "delay_days",
]
