"""Comparing forecasters on the past of every county."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import arima, linear
from panelcast.operators import evaluate, features, panel
from panelcast.plans.inputs import COUNTY, county_series
from panelcast.sources.tables import fresh_path, read_table

MODELS = ["last", "linear", "arima"]
HORIZON, SLICE_DAYS = 15, 75
FIRST_CUTOFF, LAST_CUTOFF = "2020-05-01", "2022-12-01"


def county_rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """15-day forecasts of every county from each month's start by its last value, a straight line
    and ARIMA(4,2,0), scored against what was reported. The series are read once and stored."""
    path = fresh_path(spark, "county-series")
    county_series(spark, root).write.parquet(path)
    return rolling_backtest(spark.read.parquet(path), COUNTY)


def rolling_backtest(series: DataFrame, keys: list[str], first: str = FIRST_CUTOFF, last: str = LAST_CUTOFF) -> DataFrame:
    """``(keys, cutoff, model, n_scored, mse, best)``: each model's mean squared error over the
    forecast days that the series has, and which is the first of the cutoff's best.

    A cutoff is a month's first day, and its slice the series' rows in the 75 days before. Slices
    that are too short for a model, or have gaps where it takes none, have no row for it.
    """
    by = [*keys, "cutoff"]
    means = _scored(series, keys, first, last).groupBy(*by).agg(F.count("*").alias("n_scored"), *_squared_errors())
    return evaluate.best_of(means, MODELS, [*by, "n_scored"]).select(*by, "model", "n_scored", "mse", "best")


def _models(slices: DataFrame, by: list[str]) -> DataFrame:
    """One row per slice: its line, its last value and its ARIMA forecast (null if it has none)."""
    slices = features.row_index(slices, by)
    fitted = arima.arima_cls_fit(slices, by, require_daily=True)
    fitted = fitted.select(*by, F.element_at("tail", -1).alias("last"), arima.forecast_path(HORIZON).alias("path"))
    return linear.linear_fit(slices, by).join(fitted, by)


def _forecasts(models: DataFrame, by: list[str]) -> DataFrame:
    """``(by, step, ds)`` and a column per model, null where the slice is none for it."""
    steps = linear.linear_forecast(models, [*by, "last", "path"], HORIZON).withColumnRenamed("yhat", "linear")
    return steps.select(*by, "step", "ds", "last", "linear", F.get("path", F.col("step") - 1).alias("arima"))


def _scored(series: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """The forecasts from every month's start, for the days that the series has.

    These days lie in the first half of the month, as a slice ends with the last report before it.
    They are joined to the models, one row per month. Series are shuffled before they are cut into
    slices, which overlap, and into small parts, as the slices take more room.
    """
    by = [*keys, "cutoff"]
    series = series.select(*keys, "ds", "y")
    series = series.repartition(panel.task_count(series), *keys)
    ahead = series.where(F.dayofmonth("ds") <= HORIZON).groupBy(*keys, F.trunc("ds", "month").alias("cutoff"))
    reported = ahead.agg(F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("reported"))
    models = _models(evaluate.monthly_slices(series, SLICE_DAYS, first, last), by).join(reported, by)
    forecasts = _forecasts(models, [*by, "reported"]).withColumn("y", F.element_at("reported", F.col("ds")))
    return forecasts.where(F.col("y").isNotNull()).drop("reported")


def _squared_errors() -> list:
    return [F.avg(F.pow(F.col("y") - F.col(m), 2)).alias(m) for m in MODELS]


def county_best_model_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One 15-day forecast for every county that has reported lately, by the method with the
    smallest past errors, with a band that held four in five of them."""
    path = fresh_path(spark, "county-series")
    county_series(spark, root).write.parquet(path)
    latest = read_table(spark, root, "county_reports").select(F.max("report_date")).scalar()
    return best_model_forecast(spark.read.parquet(path), COUNTY, F.date_add(latest, 1))


def best_model_forecast(series: DataFrame, keys: list[str], cutoff: Column, first: str = FIRST_CUTOFF, last: str = LAST_CUTOFF) -> DataFrame:
    """``(keys, step, ds, model, yhat, lower, upper)`` from the 75 days before ``cutoff``.

    Only methods that can use these days compete, on the months for which all of them have
    errors; without such months the last value is kept. The band is as wide as the chosen
    method's absolute error that four in five of its past forecast days did not exceed, and null
    without any.
    """
    sizes = [F.collect_list(F.abs(F.col("y") - F.col(m))).alias(f"{m}_sizes") for m in MODELS]
    months = _scored(series, keys, first, last).groupBy(*keys, "cutoff").agg(*_squared_errors(), *sizes)
    error = {m: F.when(F.col(m) >= 1e-6, F.col(m)).when(F.col(m).isNotNull(), 0.0) for m in MODELS}
    past = months.groupBy(*keys).agg(
        *[F.avg(error[m]).alias(f"{m}_any") for m in MODELS],
        *[F.avg(F.when(F.col("arima").isNotNull(), error[m])).alias(f"{m}_all") for m in MODELS],
        *[F.sort_array(F.flatten(F.collect_list(f"{m}_sizes"))).alias(f"{m}_sizes") for m in MODELS],
    )
    band = {m: F.get(f"{m}_sizes", F.floor((4 * F.size(f"{m}_sizes") + 4) / 5).cast("int") - 1) for m in MODELS}
    past = past.select(
        *keys, evaluate.first_of_lowest({m: F.col(f"{m}_all") for m in MODELS}).alias("of_all"),
        evaluate.first_of_lowest({m: F.col(f"{m}_any") for m in MODELS if m != "arima"}).alias("of_others"),
        *[band[m].alias(f"{m}_band") for m in MODELS],
    )
    recent = series.where((F.col("ds") >= F.date_sub(cutoff, SLICE_DAYS)) & (F.col("ds") < cutoff))
    forecasts = _forecasts(_models(recent, keys), keys).join(past, keys, "left")
    best = F.when(F.col("arima").isNotNull(), F.col("of_all")).otherwise(F.col("of_others"))
    chosen = forecasts.withColumn("model", F.coalesce(best, F.lit("last")))
    of_model = lambda suffix: F.coalesce(*[F.when(F.col("model") == m, F.col(m + suffix)) for m in MODELS])
    yhat, width = of_model(""), of_model("_band")
    return chosen.select(*keys, "step", "ds", "model", yhat.alias("yhat"), (yhat - width).alias("lower"), (yhat + width).alias("upper"))
