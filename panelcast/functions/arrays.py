"""Array expressions used by recursive forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def roll_window(window: str | Column, value: str | Column) -> Column:
    """Drop the oldest element of a window array and append ``value``."""
    w = F.col(window) if isinstance(window, str) else window
    v = F.col(value) if isinstance(value, str) else value
    return F.array_append(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), v)
