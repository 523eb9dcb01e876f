"""County forecasts that are kept, and refitted only where a late batch changes their series.

Both tables are stored in parts (reports by month, forecasts by a hash of the series), and a
batch rewrites only the parts that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import arima
from panelcast.operators import panel, reports
from panelcast.plans.inputs import COUNTY
from panelcast.sources import store
from panelcast.sources.tables import fresh_path

HORIZON = 90
PARTS = 64
SCHEMA = "province string, county string, step int, ds date, yhat double"


def daily_forecasts(current: DataFrame) -> DataFrame:
    """Least-squares ARIMA(4,2,0) forecasts of each county's reports, with 0 on missing days."""
    daily = panel.densify_zero_fill(reports.county_series(current), COUNTY, 0.0, "series")
    return arima.arima_forecast(arima.arima_cls_fit(daily, COUNTY), COUNTY, HORIZON)


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("_part", F.pmod(F.xxhash64(*COUNTY), F.lit(PARTS)).cast("int"))


def create_forecasts(reports_table: str, forecast_table: str, base: DataFrame) -> None:
    """Store the current version of ``base`` and the forecasts of its series."""
    reports.create_report_table(reports_table, base)
    current = reports.read_report_table(base.sparkSession, reports_table)
    _write_forecasts(daily_forecasts(reports.by_series(current)), forecast_table)


def _write_forecasts(forecasts: DataFrame, forecast_table: str) -> None:
    """Replace the parts that ``forecasts`` has rows of, each written by one task."""
    store.write_partitions(_with_part(forecasts).repartition("_part"), forecast_table, "_part")


def read_forecasts(spark: SparkSession, forecast_table: str) -> DataFrame:
    return store.read_partitions(spark, forecast_table, "_part", SCHEMA).where("step is not null")


def changed_series(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The series of which ``batch`` adds, removes or changes a case count. Rows that are older
    than the present version, or repeat it, change nothing."""
    new = reports.current_reports(batch, ["cases"])
    old = current.select(*reports.REPORT_KEY, F.struct("loaded_at", "report_id").alias("version"), F.col("cases").alias("was"))
    both = new.join(old, reports.REPORT_KEY, "left")
    newer = F.col("version").isNull() | (F.struct("loaded_at", "report_id") > F.col("version"))
    return both.where(newer & ~F.col("cases").eqNullSafe(F.col("was"))).select(*COUNTY).distinct()


def refresh_forecasts(reports_table: str, forecast_table: str, batch: DataFrame) -> DataFrame:
    """Apply a batch of reports and refit the series that it changes; returns those series.

    Forecasts are replaced before the reports are merged, so a run that was cut off can be
    repeated. Applying the same batch again changes nothing.
    """
    spark = batch.sparkSession
    current = reports.read_report_table(spark, reports_table)
    path = fresh_path(spark, "changed-series")
    changed_series(current, batch).write.parquet(path)
    changed = spark.read.parquet(path)
    parts = [str(r[0]) for r in _with_part(changed).select("_part").distinct().collect()]
    if parts:
        merged = reports.merge_reports(current.join(changed, COUNTY, "left_semi"), batch.join(changed, COUNTY, "left_semi"))
        # A series without a forecast keeps one empty row, so that its part is always rewritten.
        merged = reports.by_series(merged, panel.task_count(current))  # as many at most
        refitted = changed.join(daily_forecasts(merged), COUNTY, "left")
        stored = store.read_partitions(spark, forecast_table, "_part", SCHEMA, parts)
        kept = stored.join(changed, COUNTY, "left_anti")
        _write_forecasts(kept.unionByName(refitted), forecast_table)
    reports.merge_into_table(reports_table, batch)
    return changed
