"""Totals at three levels (county, province, country) and forecasts of them that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import densify, task_count
from panelcast.operators.reports import SERIES_KEY

LEVELS = ["level", *SERIES_KEY]


def daily_levels(totals: DataFrame) -> DataFrame:
    """``(level, province, county, ds, y)``: daily running totals of counties, provinces and country.

    ``totals`` is ``(province, county, ds, y)`` without null ``y``. Every county gets all days of
    the table: its latest total so far, 0 before its first. Names that a level lacks are ''.
    """
    so_far = Window.partitionBy(*SERIES_KEY).orderBy("ds")
    y = F.coalesce(F.last("y", ignorenulls=True).over(so_far), F.lit(0.0))
    days = densify(totals, SERIES_KEY, None, "daily", task_count(totals)).select(*SERIES_KEY, "ds", y.alias("y"))
    none = F.lit("")
    provinces = days.groupBy("province", "ds").agg(F.sum("y").alias("y"))
    country = provinces.groupBy("ds").agg(F.sum("y").alias("y"))
    out = days.select(F.lit("county").alias("level"), *SERIES_KEY, "ds", "y")
    out = out.unionByName(provinces.select(F.lit("province").alias("level"), "province", none.alias("county"), "ds", "y"))
    return out.unionByName(country.select(F.lit("country").alias("level"), none.alias("province"), none.alias("county"), "ds", "y"))


def add_up(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` with ``yhat``: the values that add up from counties to provinces to the country
    and have the least sum of ``(yhat - base)^2 / n``, ``n`` being the counties covered.

    All counties of a province then move by one amount. Setting the derivative by it to zero gives
    the amounts from two sums: by how much each province's own forecast exceeds its counties', and
    the country's. ``forecasts`` is ``(level, province, county, step, ds, base)`` and is read
    several times, so it should be stored.
    """
    at = lambda level: forecasts.where(F.col("level") == level)
    counties = at("county").groupBy("province", "step").agg(F.sum("base").alias("sum"), F.count("*").alias("n"))
    provinces = counties.join(at("province").select("province", "step", "base"), ["province", "step"])
    provinces = provinces.withColumn("excess", F.col("base") - F.col("sum"))
    country = provinces.groupBy("step").agg(F.sum("sum").alias("sums"), F.sum("excess").alias("excesses"), F.sum("n").alias("all"))
    country = country.join(at("country").select("step", F.col("base").alias("own")), "step")
    own_excess = F.col("own") - F.col("sums")
    country = country.select(
        "step", (F.col("sums") + (F.col("excesses") + own_excess) / 3).alias("total"),
        ((2 * own_excess - F.col("excesses")) / 3 / F.col("all")).alias("pull"),
    )
    moves = provinces.join(country, "step").select(
        "province", "step", "sum", "n", ((F.col("excess") / F.col("n") + F.col("pull")) / 2).alias("move")
    )
    out = forecasts.join(moves, ["province", "step"], "left").join(country.select("step", "total"), "step")
    yhat = (
        F.when(F.col("level") == "country", F.col("total"))
        .when(F.col("level") == "province", F.col("sum") + F.col("n") * F.col("move"))
        .otherwise(F.col("base") + F.col("move"))
    )
    return out.select(*LEVELS, "step", "ds", "base", yhat.alias("yhat"))
