"""Straight-line trend per series on row position.

Fitting is one grouped aggregate (``regr_slope`` / ``regr_intercept``), so it
combines map-side and needs no Python. A series whose positions do not vary
(one row) gets slope 0 and its mean as intercept. Forecasts continue the line
at positions ``n .. n + h - 1``, where ``n`` is the length of the fitted range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import _keys


def linear_fit(p: DataFrame, keys, x: str = "pos", y: str = "y") -> DataFrame:
    """Per series: ``slope``, ``intercept``, ``n_obs`` and ``last_ds``."""
    keys = _keys(keys)
    out = p.groupBy(*keys).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.avg(F.col(y).cast("double")).alias("_my"),
        F.count("*").alias("n_obs"),
        F.max("ds").alias("last_ds"),
    )
    slope = F.coalesce(F.col("_slope"), F.lit(0.0))
    return out.select(*keys, slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      "n_obs", "last_ds")


def linear_predict(df: DataFrame, models: DataFrame, keys, x: str = "pos", out: str = "yhat") -> DataFrame:
    """``intercept + slope * x`` for each row of ``df`` (joined on the keys)."""
    keys = _keys(keys)
    joined = df.join(models.select(*keys, "slope", "intercept"), keys, "inner")
    return joined.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop("slope", "intercept")


def linear_forecast(models: DataFrame, keys, horizon: int) -> DataFrame:
    """``(keys, step, ds, yhat)``: the line at ``n + step - 1``, dated from the
    fitted range's last date. Nothing is refitted."""
    keys = _keys(keys)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    out = models.select(*keys, "slope", "intercept", "n_obs", "last_ds", steps)
    yhat = F.col("intercept") + F.col("slope") * (F.col("n_obs") + F.col("step") - 1)
    return out.select(*keys, F.col("step").cast("int"), F.date_add("last_ds", F.col("step")).alias("ds"),
                      yhat.alias("yhat"))
