"""Phases of steady growth or decline in weekly new cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.operators.panel import _keys, map_series

SUNDAY = 3  # day 0 is Thursday, 1970-01-01


def weekly_growth(days: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Sundays that end a whole week of a series, and ``ln(1 + new cases)`` of these weeks.

    ``days`` count from 1970-01-01 and rise. A day without a report has the total before it; a
    week in which the total falls has no new cases.
    """
    first = days[0] + 7
    sundays = np.arange(first + (SUNDAY - first) % 7, days[-1] + 1, 7)
    total_at = lambda when: totals[np.searchsorted(days, when, side="right") - 1]
    return sundays, np.log1p(np.maximum(total_at(sundays) - total_at(sundays - 7), 0))


def best_split(y: np.ndarray, least: int = 4, penalty: float = 3.0) -> tuple[float, list[tuple[int, int, float, np.ndarray]]]:
    """The cheapest split of ``y`` into stretches of ``least`` or more values with a line each.

    A split costs its squared residuals plus ``penalty`` per stretch. Returns the cost and
    ``(start, end, slope, fitted values)`` of each stretch. The best split up to a value extends
    the best split up to some earlier one, and sums up to each value give every line's residuals.
    """
    x = np.arange(len(y)) - len(y) / 2
    sums = np.zeros((5, len(y) + 1))
    np.cumsum([x, y, x * x, x * y, y * y], axis=1, out=sums[:, 1:])

    def lines(start, end):
        n = end - start
        sx, sy, sxx, sxy, syy = sums[:, [end]] - sums[:, start]
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        return slope, (sy - slope * sx) / n, np.maximum(syy - sy * sy / n - slope * (sxy - sx * sy / n), 0)

    cost, came_from = np.full(len(y) + 1, np.inf), np.zeros(len(y) + 1, dtype=int)
    cost[0] = 0
    for end in range(least, len(y) + 1):
        starts = np.arange(end - least + 1)
        costs = cost[starts] + lines(starts, end)[2] + penalty
        came_from[end] = costs.argmin()
        cost[end] = costs.min()
    stretches, end = [], len(y)
    while end:
        start = came_from[end]
        slope, base, _ = (v[0] for v in lines(np.array([start]), end))
        stretches.append((start, end, slope, base + slope * x[start:end]))
        end = start
    return cost[-1], stretches[::-1]


def growth_phases(series: DataFrame, keys, least_weeks: int = 4, penalty: float = 3.0) -> DataFrame:
    """``(keys, ds, y, phase, slope, fit, cost)`` per week of each series of running totals.

    ``slope`` is the phase's change of ``y`` a week. Series of fewer than ``least_weeks`` whole
    weeks have no rows. Each series is split on its own, in a task that holds only its totals.
    """
    keys = _keys(keys)

    def split(one: pd.DataFrame) -> pd.DataFrame:
        days = np.array(one["ds"], dtype="datetime64[D]").astype(int)
        sundays, y = weekly_growth(days, one["y"].to_numpy())
        if len(y) < least_weeks:
            sundays, y = sundays[:0], y[:0]
        cost, stretches = best_split(y, least_weeks, penalty)
        sizes = [end - start for start, end, _, _ in stretches]
        return pd.DataFrame({
            **{k: pd.Series([one[k].iloc[0]] * len(y), dtype=object) for k in keys},
            "ds": sundays.astype("datetime64[D]").astype(object),
            "y": y,
            "phase": np.repeat(np.arange(len(sizes)) + 1, sizes).astype("int32"),
            "slope": np.repeat([s[2] for s in stretches], sizes).astype(float),
            "fit": np.concatenate([np.zeros(0), *[s[3] for s in stretches]]),
            "cost": np.full(len(y), cost),
        })

    types = [f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys]
    return map_series(series, keys, split, ", ".join(types) + ", ds date, y double, phase int, slope double, fit double, cost double")
