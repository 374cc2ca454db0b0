"""Cut a series where its mean moves (runs in Python workers; free of package imports)."""

from __future__ import annotations

import numpy as np


def find_shifts(values, least: int = 6, strictness: float = 3.0) -> list[tuple[int, float, float]]:
    """Where the mean of a series moves: ``(place, mean before, mean after)`` of each segment but the first.

    The series is cut into segments of at least ``least`` values at the least cost: the squared
    differences from the segments' means, plus a charge per cut that grows with the noise between
    neighbours and the length.  On a tie fewer segments win, then earlier cuts.  Costs come from
    running sums, so each pair of ends is looked at once.
    """
    x = np.asarray(values, float)
    n = len(x)
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * least or noise < 1e-6:
        return []
    charge = strictness * noise * np.log(n)
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    rounding = 1e-12 * max(squares[-1], 1.0)
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -charge  # the first segment is free
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + charge
        cost[end] = total.min()
        tied = np.flatnonzero(total <= cost[end] + rounding)
        cuts[end] = min(((*cuts[s], int(s)) for s in tied), key=lambda c: (len(c), c))
    edges = [*cuts[n], n]
    means = [float(x[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [(at, before, after) for at, before, after in zip(edges[1:-1], means[:-1], means[1:], strict=True)]
