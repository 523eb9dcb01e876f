"""Holdout splits, errors, backtests and residual diagnostics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelcast.operators.features import tail_slope
from panelcast.operators.panel import _keys


def holdout_split(p: DataFrame, keys, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded shuffled split: exactly ``ceil(test_size * n)`` rows of each
    series get ``is_test`` true.

    The shuffle order is a hash of the seed, the series key and the date, so
    the members are the same on every run and under any partitioning; the
    split needs one window over the series, not a driver-side sample.
    """
    keys = _keys(keys)
    w_all = Window.partitionBy(*keys)
    shuffle = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("ds"))
    w_rand = Window.partitionBy(*keys).orderBy(shuffle, "ds")
    n = F.count("*").over(w_all)
    out = p.withColumn("_n", n).withColumn("_r", F.row_number().over(w_rand))
    return out.withColumn("is_test", F.col("_r") <= F.ceil(F.col("_n") * F.lit(test_size))).drop("_n", "_r")


def mse(scored: DataFrame, keys, actual: str = "y", predicted: str = "yhat") -> DataFrame:
    """Mean squared error per series over the scored rows."""
    return scored.groupBy(*_keys(keys)).agg(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse"))


def backtest(actual_panel: DataFrame, forecast: DataFrame, keys, start, end,
             value: str = "y", predicted: str = "yhat") -> DataFrame:
    """Forecasts set beside actuals: one row per series and day that is in
    ``[start, end)`` of the actual panel or is a forecast date.

    ``actual`` is the panel's value on that day (null where it has none),
    ``forecast`` the prediction (null off the forecast dates) and ``error =
    actual - forecast`` where both exist. Both sides are keyed on
    ``(keys, ds)`` and joined with one shuffle each.
    """
    from panelcast.operators.panel import filter_date_range

    keys = _keys(keys)
    a = filter_date_range(actual_panel, start, end).select(*keys, "ds", F.col(value).cast("double").alias("actual"))
    f = forecast.select(*keys, "ds", F.col(predicted).alias("forecast"))
    f = f.join(actual_panel.select(*keys, "ds", F.col(value).cast("double").alias("_fa")), [*keys, "ds"], "left")
    out = a.join(f, [*keys, "ds"], "full_outer")
    actual = F.coalesce(F.col("actual"), F.col("_fa"))
    return out.select(*keys, "ds", actual.alias("actual"), "forecast",
                      (actual - F.col("forecast")).alias("error"))


def slope_difference(backtest: DataFrame, keys, points: int = 14) -> DataFrame:
    """Tail slope of the actuals minus tail slope of the forecasts, each over
    its own last ``points`` non-null values, with a two-decimal caption."""
    from panelcast.functions.labels import format_metric

    keys = _keys(keys)
    a = tail_slope(backtest.select(*keys, "ds", F.col("actual").alias("y")), keys, points)
    f = tail_slope(backtest.select(*keys, "ds", F.col("forecast").alias("y")), keys, points)
    out = a.withColumnRenamed("slope", "actual_slope").join(f.withColumnRenamed("slope", "forecast_slope"), keys, "full_outer")
    out = out.withColumn("difference", F.col("actual_slope") - F.col("forecast_slope"))
    return out.withColumn("caption", format_metric("Slope Difference", "difference", 2))


def forecast_connector(backtest: DataFrame, keys) -> DataFrame:
    """Per series with forecasts: the first forecast point and the last
    non-null actual before it, and the jump between them."""
    keys = _keys(keys)
    first = backtest.where(F.col("forecast").isNotNull()).groupBy(*keys).agg(
        F.min_by(F.struct(F.col("ds").alias("forecast_ds"), F.col("forecast").alias("forecast_value")), F.col("ds")).alias("_f")
    ).select(*keys, "_f.*")
    prior = backtest.where(F.col("actual").isNotNull()).join(first.select(*keys, "forecast_ds"), keys, "inner")
    prior = prior.where(F.col("ds") < F.col("forecast_ds")).groupBy(*keys).agg(
        F.max_by(F.struct(F.col("ds").alias("actual_ds"), F.col("actual").alias("actual_value")), F.col("ds")).alias("_a")
    ).select(*keys, "_a.*")
    out = first.join(prior, keys, "left")
    return out.select(*keys, "actual_ds", "actual_value", "forecast_ds", "forecast_value",
                      (F.col("forecast_value") - F.col("actual_value")).alias("jump"))


def acf(p: DataFrame, keys, nlags: int = 40) -> DataFrame:
    """Sample autocorrelation per series for lags 1..min(nlags, n - 1).

    One window pass computes the centred value and its ``nlags`` lags side by
    side; a grouped sum gives the lagged cross products; the lags are then
    exploded into rows. A constant series has NULL correlations.
    """
    keys = _keys(keys)
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    c = p.withColumn("_c", F.col("y") - F.avg("y").over(w_all))
    lagged = c.select(*keys, "y", "_c", *[(F.col("_c") * F.lag("_c", k).over(w)).alias(f"_p{k}") for k in range(1, nlags + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.sum(F.col("_c") * F.col("_c")).alias("_s0"), (F.min("y") < F.max("y")).alias("_varies"),
        *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, nlags + 1)],
    )
    arr = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("s")) for k in range(1, nlags + 1)])
    out = sums.select(*keys, "_n", "_s0", "_varies", F.inline(arr))
    out = out.where(F.col("lag") <= F.col("_n") - 1)
    value = F.when(F.col("_varies"), F.col("s") / F.col("_s0"))
    return out.select(*keys, F.col("lag").cast("int"), value.cast("double").alias("acf"))


def _durbin_levinson(r):
    """Partial autocorrelations from autocorrelations ``r[1..K]``; NULL from
    the first step that divides by zero."""
    import math

    out = []
    phi: list[float] = []
    v = 1.0
    for k in range(1, len(r) + 1):
        rk = r[k - 1]
        if rk is None or (isinstance(rk, float) and math.isnan(rk)):
            break
        num = rk - sum(phi[j] * r[k - 2 - j] for j in range(k - 1))
        if v == 0 or abs(v) < 1e-300:
            break
        a = num / v
        phi = [phi[j] - a * phi[k - 2 - j] for j in range(k - 1)] + [a]
        v = v * (1 - a * a)
        out.append(a)
    return out + [None] * (len(r) - len(out))


@pandas_udf(T.ArrayType(T.DoubleType()))
def _durbin_levinson_batch(col: pd.Series) -> pd.Series:
    return col.map(lambda a: _durbin_levinson([None if x is None or pd.isna(x) else float(x) for x in a]))


def pacf(acf_rows: DataFrame, keys) -> DataFrame:
    """Partial autocorrelation per series and lag, from :func:`acf`'s rows.

    The lags of one series (at most ``nlags`` values) are gathered into an
    ordered array and run through the Durbin-Levinson recursion in a
    vectorised pandas UDF; the result is exploded back into rows.
    """
    keys = _keys(keys)
    grouped = acf_rows.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("lag", "acf"))), lambda s: s["acf"]).alias("_r")
    )
    out = grouped.select(*keys, F.posexplode(_durbin_levinson_batch("_r")).alias("_i", "pacf"))
    return out.select(*keys, (F.col("_i") + 1).cast("int").alias("lag"), "pacf")


def monthly_slices(p: DataFrame, days: int, first: str, last: str) -> DataFrame:
    """Each row once for every ``cutoff`` (a month's first day from ``first`` to ``last``) that
    follows its date by at most ``days``."""
    month = F.expr("INTERVAL 1 MONTH")
    after = F.add_months(F.trunc("ds", "month"), 1).cast("date")
    until = F.greatest(after, F.trunc(F.date_add("ds", days), "month"))
    out = p.withColumn("cutoff", F.explode(F.sequence(after, until, month)))
    within = F.col("cutoff").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return out.where(within & (F.col("cutoff") <= F.date_add("ds", days)))


def first_of_lowest(values: dict, tolerance: float = 1e-6):
    """The first name whose column is within ``tolerance``, absolute or relative, of the lowest."""
    lowest = F.least(*values.values()) if len(values) > 1 else next(iter(values.values()))
    near = lowest + F.greatest(F.lit(tolerance), lowest * tolerance)
    return F.coalesce(*[F.when(v <= near, F.lit(m)) for m, v in values.items()])


def best_of(errors: DataFrame, models: list[str], keep: list[str], tolerance: float = 1e-6) -> DataFrame:
    """``(keep, model, mse, best)`` from one error column per model; nulls give no row.

    Errors below ``tolerance`` count as 0. ``best`` marks the first model whose error is within
    ``tolerance``, absolute or relative, of the lowest.
    """
    value = {m: F.when(F.col(m) >= tolerance, F.col(m)).when(F.col(m).isNotNull(), 0.0) for m in models}
    first = first_of_lowest(value, tolerance)
    rows = F.array(*[F.struct(F.lit(m).alias("model"), v.alias("mse"), (first == m).alias("best")) for m, v in value.items()])
    return errors.select(*keep, F.inline(rows)).where(F.col("mse").isNotNull())
