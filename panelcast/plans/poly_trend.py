"""Polynomial trend jobs under the three gap policies of the source jobs:
gaps left in (flagged), complete days only, and complete series only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import series_label
from panelcast.models import poly
from panelcast.operators import features, horizon, panel, reports
from panelcast.plans.inputs import COUNTY, STATE, county_series, current_reports, province_panel
from panelcast.sources.tables import read_table

EXTRAPOLATE_UNTIL = "2023-04-30"


def county_poly9_trend(spark: SparkSession, root: str) -> DataFrame:
    """Degree-9 trend of every county series with at least 10 dates, on days
    since the first date of all series."""
    s = features.day_offset(county_series(spark, root))
    models = poly.poly_fit(s, COUNTY, 9).where(F.col("status") == "ok")
    fitted = poly.poly_fitted(s, models, COUNTY, 9, how="inner")
    return fitted.select(*COUNTY, "ds", "y", "fit")


def province_poly4_trend_with_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Degree-4 trend per state on the panel with its gaps left in: a state
    missing any panel day is flagged ``has_nulls`` and not fitted."""
    p = province_panel(spark, root)
    grid = features.day_offset(panel.densify_zero_fill(p, STATE, fill=None, calendar="observed"))
    gaps = grid.groupBy(*STATE).agg(F.count(F.when(F.col("y").isNull(), True)).alias("_missing"))
    models = poly.poly_fit(grid.join(gaps.where(F.col("_missing") == 0), STATE, "left_semi"), STATE, 4)
    fitted = poly.poly_fitted(grid, models, STATE, 4).join(gaps, STATE, "inner")
    ok = F.col("_missing") == 0
    return fitted.select(*STATE, "ds", "y", F.when(ok, F.col("fit")).alias("fit"),
                         F.when(ok, F.lit("ok")).otherwise(F.lit("has_nulls")).alias("status"))


def province_poly6_from_county_means(spark: SparkSession, root: str) -> DataFrame:
    """Province series as the mean of current county reports; provinces with a
    value on every day; degree-6 trend on days since the first day."""
    current = current_reports(spark, root)
    q = panel.panel_mean(current, ["province"], "report_date", "cases", agg="mean")
    q = features.day_offset(q)
    kept = panel.complete_series(q, ["province"])
    models = poly.poly_fit(kept, ["province"], 6)
    return poly.poly_fitted(kept, models, ["province"], 6).select("province", "ds", "y", "fit")


def province_rollup_poly6(spark: SparkSession, root: str) -> DataFrame:
    """Each province's daily total over its counties with a degree-6 trend on
    its own days; ``complete`` tells whether it has every day of the feed."""
    totals = reports.province_rollup(reports.current_reports(read_table(spark, root, "county_reports"), ["cases", "deaths"]))
    q = features.day_offset(totals.select("province", "ds", F.col("cases").cast("double").alias("y")))
    models = poly.poly_fit(q, ["province"], 6)
    days = q.select(F.count_distinct("ds")).scalar()
    complete = models.select("province", (F.col("n_obs") == days).alias("complete"))
    fitted = poly.poly_fitted(q, models, ["province"], 6).join(complete, "province")
    return fitted.select("province", "ds", "y", "fit", "complete")


def _complete_day_trend(spark: SparkSession, root: str, degree: int):
    kept = panel.complete_dates(province_panel(spark, root), STATE)
    kept = features.day_offset(kept)
    return kept, poly.poly_fit(kept, STATE, degree)


def province_poly6_complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """Degree-6 trend per state on the days when every state reported."""
    kept, models = _complete_day_trend(spark, root, 6)
    return poly.poly_fitted(kept, models, STATE, 6).select(*STATE, "ds", "y", "fit")


def province_poly6_extrapolate_to_date(spark: SparkSession, root: str) -> DataFrame:
    """The complete-day degree-6 trends extended day by day to a fixed end,
    labelled as predictions."""
    kept, models = _complete_day_trend(spark, root, 6)
    origin = kept.select(F.min("ds")).scalar()
    future = horizon.future_dates_until(kept, STATE, EXTRAPOLATE_UNTIL)
    future = future.withColumn("x", F.datediff(F.col("ds"), F.lit(origin)))
    out = poly.poly_fitted(future, models, STATE, 6, out="yhat")
    return out.select(*STATE, "ds", "yhat", series_label(F.col("state"), "prediction").alias("label"))
