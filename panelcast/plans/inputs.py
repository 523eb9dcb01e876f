"""The two inputs most jobs start from, built from the raw tables.

* The **province panel**: the province text feed validated against the
  province list, one mean value per state and day, optionally zero-filled on
  the dates any state has.
* The **county series**: the county feed reduced to its current version, one
  series per ``(province, county)`` made of the reports with a case count.

Each is a lazy DataFrame, so a job that uses only part of it (one column, a
date range) lets Catalyst prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import feed, panel, reports
from panelcast.sources.tables import read_table

STATE = ["state"]
COUNTY = reports.SERIES_KEY


def classified_feed(spark: SparkSession, root: str) -> DataFrame:
    """The province feed, read as text, with ``ds``, ``value`` and ``reason``."""
    return feed.classify_feed(read_table(spark, root, "province_daily"), read_table(spark, root, "provinces"))


def province_panel(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed rows as ``(state, ds, y)``: the mean value per state and day."""
    return feed.panel_mean(classified_feed(spark, root))


def province_panel_filled(spark: SparkSession, root: str) -> DataFrame:
    """The province panel with every state on every date that any state has;
    holes are 0. A date no state has stays absent."""
    return panel.densify_zero_fill(province_panel(spark, root), STATE, 0.0, "observed")


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per province, county and day: the latest version of the report."""
    return reports.current_reports(read_table(spark, root, "county_reports"))


def county_series(spark: SparkSession, root: str) -> DataFrame:
    """``(province, county, ds, y)``: current reports that carry a case count."""
    feed = reports.by_series(read_table(spark, root, "county_reports"))
    return reports.county_series(reports.current_reports(feed, ["cases"]))
