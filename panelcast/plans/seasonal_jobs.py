"""Additive trend-and-seasonality forecasts, per province and for the
national total of current county reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import additive
from panelcast.operators import reports
from panelcast.plans.inputs import COUNTY, STATE, county_series, current_reports, province_panel_filled

HORIZON = 30


def national_series(spark: SparkSession, root: str) -> DataFrame:
    """National daily case totals over current county reports as one keyed
    series ``(series, ds, y)``."""
    totals = reports.national_totals(current_reports(spark, root))
    return totals.select(F.lit("national").alias("series"), "ds", F.col("cases").cast("double").alias("y"))


def province_additive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per state: fitted history and 30 future days with 80% intervals."""
    out = additive.additive_forecast(province_panel_filled(spark, root), STATE, HORIZON)
    return out.select(*STATE, "ds", "yhat", "yhat_lower", "yhat_upper")


def national_additive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """National totals: fitted history and 30 future days with 80% intervals."""
    out = additive.additive_forecast(national_series(spark, root), ["series"], HORIZON, partitions=1)
    return out.select("ds", "yhat", "yhat_lower", "yhat_upper", "is_future")


def county_additive_forecast_at_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every county series: fitted history and 30 future days with 80%
    intervals from the additive trend-and-seasonality model."""
    out = additive.additive_forecast(county_series(spark, root), COUNTY, HORIZON)
    return out.select(*COUNTY, "ds", "yhat", "yhat_lower", "yhat_upper", "is_future")
