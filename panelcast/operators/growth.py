"""New cases, rates and growth from running totals."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.panel import _keys
from panelcast.operators.reports import SERIES_KEY


def surveillance(series: DataFrame, provinces: DataFrame) -> DataFrame:
    """``(province, ds, new_cases, cases_7d, rate_7d)`` from the running totals of counties.

    ``series`` is ``(province, county, ds, cases)`` without null cases. A county's first total
    counts as new; a total that falls gives negative new cases. ``cases_7d`` covers seven calendar
    days, ``rate_7d`` is per 100,000 residents and null without a population.
    """
    before = F.lag("cases", 1, 0).over(Window.partitionBy(*SERIES_KEY).orderBy("ds"))
    increases = series.select("province", "ds", (F.col("cases") - before).alias("increase"))
    daily = increases.groupBy("province", "ds").agg(F.sum("increase").alias("new_cases"))
    week = Window.partitionBy("province").orderBy(F.unix_date("ds")).rangeBetween(-6, 0)
    residents = provinces.groupBy(F.col("province_name").alias("province")).agg(F.sum("population").alias("residents"))
    rate = F.lit(100000.0) * F.col("cases_7d") / F.nullif("residents", F.lit(0))
    out = daily.withColumn("cases_7d", F.sum("new_cases").over(week)).join(residents, "province", "left")
    return out.select("province", "ds", "new_cases", "cases_7d", rate.alias("rate_7d"))


def days_since_half(days: list[int], totals: list[int]) -> list[int | None]:
    """For each day, how long ago the total was last at most half of that day's; None if never.

    Of two earlier days, the later one serves better if its total is not larger. The days that are
    left therefore have rising totals, and the last one low enough is found by bisection.
    """
    found, left_days, left_totals = [], [], []
    for day, total in zip(days, totals):
        place = bisect_right(left_totals, total / 2)
        found.append(day - left_days[place - 1] if place else None)
        while left_totals and left_totals[-1] >= total:
            left_totals.pop()
            left_days.pop()
        left_totals.append(total)
        left_days.append(day)
    return found


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _days_since_half(days: pd.Series, totals: pd.Series) -> pd.Series:
    return pd.Series([days_since_half(d.tolist(), t.tolist()) for d, t in zip(days, totals)], dtype=object)


def growth_curves(totals: DataFrame, keys, threshold: int = 100) -> DataFrame:
    """``(keys, ds, day_no, cases, doubling_days)`` of each series from the day it reaches
    ``threshold``, which has number 0, also where it falls below it later. ``doubling_days`` looks
    back beyond that day. Each series is gathered into one row, bounded by the time span."""
    keys = _keys(keys)
    series = totals.groupBy(*keys).agg(
        F.min(F.when(F.col("cases") >= threshold, F.col("ds"))).alias("start"),
        F.array_sort(F.collect_list(F.struct("ds", "cases"))).alias("days"),
    ).where(F.col("start").isNotNull())
    back = _days_since_half(F.transform("days.ds", F.unix_date), F.col("days.cases"))
    rows = series.select(*keys, "start", F.inline(F.arrays_zip(F.col("days.ds").alias("ds"), F.col("days.cases").alias("cases"), back.alias("doubling_days"))))
    return rows.where(F.col("ds") >= F.col("start")).select(
        *keys, "ds", F.datediff("ds", "start").alias("day_no"), "cases", "doubling_days"
    )


def nearest_rising(totals: list[int]) -> list[float]:
    """The values that never fall and have the least squared distance from ``totals``.

    Neighbouring stretches whose means would fall are merged into one with their common mean.
    """
    sums, counts = [], []
    for total in totals:
        count = 1
        while sums and sums[-1] * count >= total * counts[-1]:
            total += sums.pop()
            count += counts.pop()
        sums.append(total)
        counts.append(count)
    return [total / count for total, count in zip(sums, counts) for _ in range(count)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _nearest_rising(totals: pd.Series) -> pd.Series:
    # A list of Python's numbers takes four times the memory of an array, and a batch has thousands.
    return pd.Series([np.array(nearest_rising(t.tolist())) for t in totals], dtype=object)


def repaired_totals(series: DataFrame, keys) -> DataFrame:
    """``(keys, ds, cases, repaired, new_cases, changed)``: running totals changed as little as
    possible so that they never fall. ``series`` has no null ``cases``; gaps between dates don't
    matter. The first row's ``new_cases`` is its total."""
    keys = _keys(keys)
    days = series.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("ds", "cases"))).alias("days"))
    repaired = _nearest_rising(F.col("days.cases")).alias("repaired")
    rows = days.select(*keys, F.inline(F.arrays_zip(F.col("days.ds").alias("ds"), F.col("days.cases").alias("cases"), repaired)))
    new = F.col("repaired") - F.lag("repaired", 1, 0.0).over(Window.partitionBy(*keys).orderBy("ds"))
    return rows.select(
        *keys, "ds", "cases", "repaired", F.when(new < 1e-6, 0.0).otherwise(new).alias("new_cases"),
        (F.abs(F.col("repaired") - F.col("cases")) > 1e-6).alias("changed"),
    )
