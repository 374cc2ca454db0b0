"""Text helpers for state names and district codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java regex, Unicode character classes).
_EDGE_WS = r"(?U)^\s+|\s+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes spaces only)."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def name_key(c) -> Column:
    """Comparison key for names: stripped and lower-cased."""
    return F.lower(strip_ws(c))


def district_code(state, index) -> Column:
    """First three characters of the state upper-cased, ``_D`` and the 1-based index
    zero-padded to at least two digits (``format_string`` never truncates, unlike
    ``lpad``, so index 100 stays ``100``)."""
    return F.format_string("%s_D%02d", F.upper(F.substring(_c(state), 1, 3)), _c(index))
