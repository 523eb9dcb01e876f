"""Future date slots per series.

Each series contributes one row (its last date), which ``posexplode`` turns
into the horizon's rows: no calendar table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import _keys


def last_dates(p: DataFrame, keys) -> DataFrame:
    return p.groupBy(*_keys(keys)).agg(F.max("ds").alias("last_ds"))


def future_dates(p: DataFrame, keys, horizon: int) -> DataFrame:
    """``step`` 1..h and ``ds`` = the series' last date + step."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = _keys(keys)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = last_dates(p, keys).select(*keys, "last_ds", steps)
    return out.select(*keys, F.col("step").cast("int"), F.date_add("last_ds", F.col("step")).alias("ds"))


def future_dates_until(p: DataFrame, keys, end) -> DataFrame:
    """Every day from the series' last date + 1 through ``end`` inclusive;
    nothing when that start is after the end (``sequence`` would run backwards)."""
    keys = _keys(keys)
    end = F.lit(end).cast("date")
    start = F.date_add("last_ds", 1)
    days = F.explode(F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))).alias("ds")
    return last_dates(p, keys).select(*keys, days)


def future_dates_from(p: DataFrame, keys, start, horizon: int) -> DataFrame:
    """``step`` 1..h dated ``start + step - 1`` for every series, whatever its last date."""
    keys = _keys(keys)
    start = F.lit(start).cast("date")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = p.select(*keys).distinct().select(*keys, steps)
    return out.select(*keys, F.col("step").cast("int"), F.date_add(start, F.col("step") - 1).alias("ds"))


def history_plus_future(p: DataFrame, keys, horizon: int) -> DataFrame:
    """The scoring frame: every history date (``is_future`` false) and
    ``horizon`` days after the last one (``is_future`` true)."""
    keys = _keys(keys)
    hist = p.select(*keys, "ds", F.lit(False).alias("is_future"))
    fut = future_dates(p, keys, horizon).select(*keys, "ds", F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def extend_with_nulls(p: DataFrame, keys, horizon: int) -> DataFrame:
    """The series followed by ``horizon`` future rows with NULL ``y``; flags
    them with ``is_future``."""
    keys = _keys(keys)
    hist = p.select(*keys, "ds", F.col("y").cast("double"), F.lit(False).alias("is_future"))
    fut = future_dates(p, keys, horizon).select(
        *keys, "ds", F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future")
    )
    return hist.unionByName(fut)
