"""Per-series positional and window features.

Everything here is a window partitioned by the series keys and ordered by
``ds``, or an aggregate grouped by the keys. A series is one row per day, so
its length is bounded by the time span and a window partition always fits in
a task, however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import _keys


def series_window(keys):
    return Window.partitionBy(*_keys(keys)).orderBy("ds")


def day_offset(p: DataFrame, origin=None) -> DataFrame:
    """``x`` = days since the panel's first date (or a given origin)."""
    if origin is None:
        origin = p.select(F.min("ds")).scalar()
    else:
        origin = F.lit(origin).cast("date")
    return p.withColumn("x", F.datediff(F.col("ds"), origin).cast("int"))


def row_index(p: DataFrame, keys, name: str = "pos") -> DataFrame:
    """Position 0..n-1 of each row in date order within its series."""
    return p.withColumn(name, (F.row_number().over(series_window(keys)) - 1).cast("int"))


def series_bounds(p: DataFrame, keys) -> DataFrame:
    """First date, last date, number of rows and calendar span of each series."""
    keys = _keys(keys)
    out = p.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count("*").alias("n_obs")
    )
    return out.withColumn("span_days", (F.datediff("last_ds", "first_ds") + 1).cast("int"))


def scaler_table(p: DataFrame, keys) -> DataFrame:
    """Per series ``y_min`` and ``y_max``: the stored min-max scaler."""
    keys = _keys(keys)
    return p.groupBy(*keys).agg(F.min("y").alias("y_min"), F.max("y").alias("y_max"))


def _range(lo, hi):
    r = hi - lo
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def minmax_scale(p: DataFrame, keys) -> DataFrame:
    """``z = (y - y_min) / (y_max - y_min)`` per series; a zero range counts as
    1, so a constant series is 0. Adds ``z``, ``y_min`` and ``y_max``."""
    w = Window.partitionBy(*_keys(keys))
    out = p.withColumn("y_min", F.min("y").over(w)).withColumn("y_max", F.max("y").over(w))
    return out.withColumn("z", (F.col("y") - F.col("y_min")) / _range(F.col("y_min"), F.col("y_max")))


def minmax_inverse(df: DataFrame, scalers: DataFrame, keys, z: str = "z", out: str = "value") -> DataFrame:
    """``z * (y_max - y_min) + y_min``, unclipped; a zero range counts as 1.

    Joins ``df`` to the scaler table on the keys (one row per series)."""
    keys = _keys(keys)
    joined = df.join(scalers.select(*keys, "y_min", "y_max"), keys, "inner")
    value = F.col(z) * _range(F.col("y_min"), F.col("y_max")) + F.col("y_min")
    return joined.withColumn(out, value).drop("y_min", "y_max")


def sliding_windows(p: DataFrame, keys, lookback: int, value: str = "y") -> DataFrame:
    """For each row with ``lookback`` earlier rows: ``x`` = the previous
    ``lookback`` values, oldest first, and ``target`` = its own value.

    Positions, not calendar days, define the window. ``collect_list`` skips
    nulls, so null values must be removed first.
    """
    w = series_window(keys).rowsBetween(-lookback, -1)
    out = p.select(*_keys(keys), "ds", F.collect_list(F.col(value)).over(w).alias("x"), F.col(value).alias("target"))
    return out.where(F.size("x") == lookback)


def tail_window(p: DataFrame, keys, lookback: int, value: str = "y") -> DataFrame:
    """The last ``min(lookback, n)`` values of each series, oldest first,
    with ``last_ds`` and ``n_tail``."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    last = p.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= lookback)
    out = last.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("ds", F.col(value).alias("v")))).alias("_t"), F.max("ds").alias("last_ds")
    )
    return out.select(*keys, "last_ds", F.transform("_t", lambda s: s["v"]).alias("tail"),
                      F.size("_t").cast("int").alias("n_tail"))


def nth_from_end(p: DataFrame, keys, n: int, value: str = "y") -> DataFrame:
    """The ``n``-th last value of each series (``n = 1`` is the last) and its
    date; both NULL when the series is shorter."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = p.withColumn("_rn", F.row_number().over(w))
    hit = F.col("_rn") == n
    return ranked.groupBy(*keys).agg(
        F.max(F.when(hit, F.col("ds"))).alias("ds"), F.max(F.when(hit, F.col(value))).cast("double").alias("value")
    )


def tail_slope(p: DataFrame, keys, points: int = 14, value: str = "y") -> DataFrame:
    """Slope per day from the ``points``-th last non-null value to the last
    (``points - 1`` steps apart); NULL when the series has fewer points.

    One backward-ordered window numbers the rows; a grouped ``max(when)``
    picks the two ends, so no second window pass is needed.
    """
    keys = _keys(keys)
    nn = p.where(F.col(value).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = nn.withColumn("_rn", F.row_number().over(w))
    first, last = F.col("_rn") == points, F.col("_rn") == 1
    ends = ranked.groupBy(*keys).agg(
        F.max(F.when(last, F.col(value))).alias("_y1"),
        F.max(F.when(last, F.col("ds"))).alias("_d1"),
        F.max(F.when(first, F.col(value))).alias("_y0"),
        F.max(F.when(first, F.col("ds"))).alias("_d0"),
    )
    slope = F.try_divide(F.col("_y1") - F.col("_y0"), F.datediff("_d1", "_d0").cast("double"))
    return ends.select(*keys, slope.cast("double").alias("slope"))


def series_diagnostics(current: DataFrame, keys, value: str = "cases", date: str = "report_date",
                       min_rows: int = 31) -> DataFrame:
    """One status row per series: rows, null values, calendar gaps between
    consecutive non-null dates, and the first status that applies of
    ``empty``, ``too_short``, ``irregular``, ``has_nulls`` and ``ok``.

    One window pass finds, for each non-null row, the previous non-null date
    (nulls in between are skipped); one aggregate on the same partitioning
    counts everything, so the input is shuffled once.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    has = F.col(value).isNotNull()
    prev = F.last(F.when(has, F.col(date)), ignorenulls=True).over(w)
    rows = current.select(*keys, has.alias("_has"), (has & (F.datediff(F.col(date), prev) > 1)).alias("_gap"))
    out = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count(F.when(~F.col("_has"), True)).alias("n_null"),
        F.count(F.when(F.col("_gap"), True)).alias("gaps"), F.count(F.when(F.col("_has"), True)).alias("_nn"))
    status = (
        F.when(F.col("_nn") == 0, "empty")
        .when(F.col("_nn") < min_rows, "too_short")
        .when(F.col("gaps") > 0, "irregular")
        .when(F.col("n_null") > 0, "has_nulls")
        .otherwise("ok")
    )
    return out.select(*keys, "n_rows", "n_null", F.col("gaps").cast("bigint").alias("gaps"), status.alias("status"))
