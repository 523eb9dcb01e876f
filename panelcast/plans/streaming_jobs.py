"""Streaming jobs over the county feed, run to completion over the files
present (``availableNow``) and read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import linear
from panelcast.operators import features, panel, reports
from panelcast.plans.inputs import COUNTY
from panelcast.plans.shared_sql import CURRENT_CTE
from panelcast.sources.tables import fresh_path, read_table, table_path
from panelcast.streaming import reports as streams


def _feed(root: str) -> str:
    """The feed's path as a pattern that only it matches: a stream reads what
    a pattern finds, be it one file or a folder, but no single file by name."""
    path = table_path(root, "county_reports")
    return f"{path[:-1]}[{path[-1]}]"


def stream_county_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the county feed into a current-report table by upsert and
    return the table once every file present has been applied."""
    table, checkpoint = fresh_path(spark, "current_reports_stream"), fresh_path(spark, "stream_checkpoint")
    query = streams.upsert_current_reports(streams.read_report_stream(spark, _feed(root)), table, checkpoint)
    query.awaitTermination()
    return streams.current_report_table(spark, table)


def stream_daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the county feed into a log of report versions and return the
    per-province, per-load-day counts over everything received."""
    table, checkpoint = fresh_path(spark, "report_versions_stream"), fresh_path(spark, "stream_checkpoint")
    query = streams.record_report_versions(streams.read_report_stream(spark, _feed(root)), table, checkpoint)
    query.awaitTermination()
    return streams.daily_load_counts(streams.report_version_table(spark, table))


STREAM_DAILY_LOAD_COUNTS_SQL = r"""
WITH v AS (SELECT DISTINCT province, county, report_date, report_id, loaded_at FROM county_reports),
f AS (SELECT *, row_number() OVER (PARTITION BY province, county, report_date ORDER BY loaded_at, report_id) AS rn
      FROM v)
SELECT province, CAST(loaded_at AS DATE) AS load_day, count(DISTINCT report_id) AS received,
       count(DISTINCT report_id) FILTER (WHERE CAST(loaded_at AS DATE) - report_date > 1) AS late,
       count(DISTINCT report_id) FILTER (WHERE rn > 1) AS corrections
FROM f GROUP BY province, CAST(loaded_at AS DATE)
"""

STREAM_COUNTY_UPSERT_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY province, county, report_date
                               ORDER BY loaded_at DESC, report_id DESC) AS rn
  FROM county_reports)
WHERE rn = 1
"""


MONITOR_START, MONITOR_END, MONITOR_DAYS = "2021-08-01", "2021-10-15", 15


def banded_forecasts(known: DataFrame, start: str, end: str, horizon: int) -> DataFrame:
    """Straight-line forecasts of each county from its reports in ``[start, end)``, with the
    ``spread`` (root mean square) of the line's residuals."""
    series = reports.county_series(reports.current_reports(known, ["cases"]))
    fitted = features.row_index(panel.filter_date_range(series, start, end), COUNTY)
    lines = linear.linear_fit(fitted, COUNTY)
    residual = F.pow(F.col("y") - F.col("yhat"), 2)
    spread = linear.linear_predict(fitted, lines, COUNTY).groupBy(*COUNTY).agg(F.sqrt(F.avg(residual)).alias("spread"))
    return linear.linear_forecast(lines, COUNTY, horizon).withColumnRenamed("yhat", "forecast").join(spread, COUNTY)


def stream_forecast_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts made in mid-October 2021 from what was known then, beside the reports that stream
    in: a correction replaces the earlier comparison.

    Only reports of a forecast day are kept, in a table merged batch by batch, so the result
    does not depend on the batches, their order or restarts.
    """
    end = F.lit(MONITOR_END).cast("timestamp_ntz")
    known = read_table(spark, root, "county_reports").where(F.col("loaded_at") < end)
    forecasts, table = fresh_path(spark, "monitored_forecasts"), fresh_path(spark, "monitored_reports")
    banded_forecasts(known, MONITOR_START, MONITOR_END, MONITOR_DAYS).write.parquet(forecasts)
    monitored = spark.read.parquet(forecasts)
    stream = streams.read_report_stream(spark, _feed(root))
    wanted = stream.join(monitored.select(*COUNTY, F.col("ds").alias("report_date")), reports.REPORT_KEY, "left_semi")
    streams.upsert_current_reports(wanted, table, fresh_path(spark, "stream_checkpoint")).awaitTermination()
    return streams.compare_with_forecasts(monitored, streams.current_report_table(spark, table))


STREAM_FORECAST_MONITOR_SQL = "WITH " + CURRENT_CTE + r""",
k AS (SELECT province, county, report_date AS ds, cases FROM county_reports WHERE loaded_at < TIMESTAMP '2021-10-15'
      QUALIFY row_number() OVER (PARTITION BY province, county, report_date ORDER BY loaded_at DESC, report_id DESC) = 1),
x AS (SELECT *, row_number() OVER (PARTITION BY province, county ORDER BY ds) - 1 AS pos FROM k
      WHERE cases IS NOT NULL AND ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15'),
l AS (SELECT province, county, count(*) AS n, max(ds) AS last_ds, coalesce(CASE WHEN count(*) > 1 THEN regr_slope(cases, pos) END, 0) AS slope,
             avg(cases) AS my, avg(pos) AS mx FROM x GROUP BY ALL),
b AS (SELECT province, county, sqrt(avg((cases - my - slope * (pos - mx)) ** 2)) AS spread FROM x JOIN l USING (province, county) GROUP BY ALL),
f AS (SELECT province, county, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds,
             my + slope * (n + step - 1 - mx) AS forecast, spread FROM l JOIN b USING (province, county), range(1, 16) s(step)),
e AS (SELECT f.*, r.cases AS actual, CASE WHEN abs(r.cases - forecast) < 1e-6 THEN 0.0 ELSE r.cases - forecast END AS error
      FROM f LEFT JOIN r ON r.province = f.province AND r.county = f.county AND r.report_date = f.ds)
SELECT province, county, step, ds, forecast, actual, error, abs(error) > greatest(3 * spread, 0.5) AS outside FROM e
"""


def stream_silent_counties(spark: SparkSession, root: str) -> DataFrame:
    """Counties that stopped reporting, since when, and when they resumed, from the streamed feed."""
    table, checkpoint = fresh_path(spark, "report_days"), fresh_path(spark, "stream_checkpoint")
    streams.record_report_days(streams.read_report_stream(spark, _feed(root)), table, checkpoint).awaitTermination()
    return streams.silences(streams.report_day_table(spark, table))


STREAM_SILENT_COUNTIES_SQL = r"""
WITH d AS (SELECT DISTINCT province, regexp_replace(county, '^\s+|\s+$', '', 'g') AS county, report_date
           FROM county_reports WHERE geo_code IS NOT NULL),
g AS (SELECT province, county, report_date AS last_day,
             lead(report_date) OVER (PARTITION BY province, county ORDER BY report_date) AS resumed FROM d)
SELECT *, CAST(coalesce(resumed, (SELECT max(report_date) FROM d)) - last_day AS INTEGER) AS days FROM g
WHERE coalesce(resumed, (SELECT max(report_date) FROM d)) - last_day > 3
"""
