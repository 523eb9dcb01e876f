"""Reports that start from CSV files: the county feed and the wide national file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import growth, panel, reports
from panelcast.sources.csv import scan_csv_long, scan_csv_wide, write_csv
from panelcast.sources.tables import COUNTY_REPORT_SCHEMA, fresh_path


def county_surveillance_report(spark: SparkSession, reports_path: str, provinces: DataFrame, out_path: str | None = None) -> DataFrame:
    """The daily report per province from the county feed's CSV files: new cases, seven-day total
    and rate per 100,000 residents, with line numbers.

    The report is also written as CSV files in line order, to ``out_path`` or a new folder.
    """
    feed = reports.by_series(scan_csv_long(spark, reports_path, COUNTY_REPORT_SCHEMA))
    current = reports.current_reports(feed, ["cases"]).where(F.col("cases").isNotNull())
    series = current.select("province", "county", F.col("report_date").alias("ds"), "cases")
    report = panel.number_rows(growth.surveillance(series, provinces), ["province", "ds"])
    report = report.select("line", "province", "ds", "new_cases", "cases_7d", "rate_7d")
    write_csv(report.orderBy("line"), out_path or fresh_path(spark, "surveillance-report"))
    return report


def country_growth_comparison(spark: SparkSession, wide_path: str) -> DataFrame:
    """Comparable country curves from the wide CSV file: running totals by days since the country
    passed 100 cases, with the time in which they last doubled."""
    ids = ["province_state", "country_region", "lat", "lon"]
    wide = panel.drop_columns(scan_csv_wide(spark, wide_path, ids, long=False), ["province_state", "lat", "lon"])
    days = [c for c in wide.columns if c != "country_region"]
    totals = panel.sum_wide_by_key(wide, "country_region", days, "M/d/yy", alias="country")
    return growth.growth_curves(totals, "country")
