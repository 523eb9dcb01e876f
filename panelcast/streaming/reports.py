"""Streaming ingestion of the county report feed.

Both jobs read the feed with Structured Streaming (declared schema, file
source) and apply each micro-batch with ``foreachBatch``. Nothing is ever
overwritten:

* The upsert merges each micro-batch into the month-partitioned current-report
  table (:func:`panelcast.operators.reports.merge_into_table`): only the
  report months the batch touches are rewritten, as new committed versions.
* The load counts merge each batch's distinct report versions into a
  month-partitioned version table the same way, and count over that table.
* Both reductions ("latest version per key", "distinct versions") give the
  same answer when a batch is applied twice, so a batch replayed after a stop
  (Spark re-runs the last uncommitted batch from its checkpoint) changes
  nothing: no loss, no double apply. Neither depends on how the feed is split
  into batches or on the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import reports
from panelcast.sources import store
from panelcast.sources.tables import COUNTY_REPORT_SCHEMA

VERSION_COLUMNS = ["province", "county", "report_date", "report_id", "loaded_at"]


def read_report_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The county feed as a stream: Parquet files landing in ``source_dir``
    whose names match ``file_glob``, read with the declared schema."""
    reader = spark.readStream.schema(COUNTY_REPORT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# ------------------------------------------------------------ current reports


def current_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-report table kept by :func:`upsert_current_reports`."""
    return reports.read_report_table(spark, table_path)


def upsert_current_reports(stream: DataFrame, table_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream: each micro-batch is merged into the
    month-partitioned current-report table at ``table_path``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        reports.merge_into_table(table_path, batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------ load counts

VERSION_SCHEMA = "province string, county string, report_date date, report_id bigint, loaded_at timestamp_ntz"


def merge_report_versions(table_path: str, batch: DataFrame) -> None:
    """Add the distinct report versions of ``batch`` to the version table."""
    _merge_distinct(table_path, batch.select(*VERSION_COLUMNS), VERSION_SCHEMA)


def _merge_distinct(table_path: str, rows: DataFrame, schema: str) -> None:
    """Add the rows that a table partitioned by report month does not have yet: only the months
    that ``rows`` touches are rewritten, and the first rows are written as they are."""
    spark = rows.sparkSession
    month = F.date_format("report_date", "yyyy-MM").alias("_month")
    if not store.partition_versions(spark, table_path) and not rows.isEmpty():
        store.write_partitions(rows.distinct().select("*", month), table_path, "_month")
        return
    reduced = rows.distinct().select("*", month).persist()
    try:
        months = [r[0] for r in reduced.select("_month").distinct().collect()]
        base = store.read_partitions(spark, table_path, "_month", schema, months).select("*", month)
        store.write_partitions(base.unionByName(reduced).distinct(), table_path, "_month")
    finally:
        reduced.unpersist()


def record_report_versions(stream: DataFrame, table_path: str, checkpoint_path: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that records every distinct report version (exact
    resends collapse) into the table behind :func:`daily_load_counts`."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_report_versions(table_path, batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_load_counts(versions: DataFrame) -> DataFrame:
    """Per province and calendar day of ``loaded_at``: reports received, those
    loaded more than a day after their report date, and corrections (versions
    that are not the first-loaded one of their province, county and day).

    Versions are gathered per report key into a sorted set (one shuffle with
    map-side combining; a key has only a handful of versions), so exact
    resends collapse and the first-loaded version is the set's first element.
    Each version is a distinct report id (copies of an id are identical), so
    counting exploded versions counts distinct ids.
    """
    key = ["province", "county", "report_date"]
    per_key = versions.groupBy(*key).agg(
        F.array_sort(F.collect_set(F.struct("loaded_at", "report_id"))).alias("_versions"))
    rows = per_key.select("province", "report_date", F.posexplode("_versions").alias("_i", "_v"))
    load_day = F.to_date(F.col("_v.loaded_at"))
    return rows.groupBy("province", load_day.alias("load_day")).agg(
        F.count("*").alias("received"),
        F.count(F.when(F.datediff(load_day, F.col("report_date")) > 1, True)).alias("late"),
        F.count(F.when(F.col("_i") > 0, True)).alias("corrections"))


def report_version_table(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_partitions(spark, table_path, "_month", VERSION_SCHEMA)


# ------------------------------------------------------------ forecasts beside reports


def compare_with_forecasts(forecasts: DataFrame, current: DataFrame) -> DataFrame:
    """Each forecast day with its current report: ``actual``, ``error`` and whether that lies
    ``outside`` three times the fit's ``spread`` (0.5 at least); nulls without a report."""
    actuals = current.select("province", "county", F.col("report_date").alias("ds"), F.col("cases").alias("actual"))
    out = forecasts.join(actuals, ["province", "county", "ds"], "left")
    error = F.col("actual") - F.col("forecast")
    error = F.when(F.abs(error) < 1e-6, 0.0).otherwise(error)
    outside = F.abs(error) > F.greatest(3 * F.col("spread"), F.lit(0.5))
    return out.select("province", "county", "step", "ds", "forecast", "actual", error.alias("error"), outside.alias("outside"))


# ------------------------------------------------------------ counties that stopped reporting

DAY_SCHEMA = "province string, county string, report_date date"


def record_report_days(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the days on which each county reported. Rows without a
    ``geo_code`` belong to no county; white space around a county's name is no part of it."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = batch.where(F.col("geo_code").isNotNull()).select("province", reports.bare_name("county"), "report_date")
        _merge_distinct(table_path, days, DAY_SCHEMA)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def report_day_table(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_partitions(spark, table_path, "_month", DAY_SCHEMA)


def silences(days: DataFrame, longest_gap: int = 3) -> DataFrame:
    """``(province, county, last_day, resumed, days)``: where a county's next report came more than
    ``longest_gap`` days later, or has not come although others are that far ahead (``resumed`` is
    null). It follows from the days alone, so a late report splits or ends an earlier silence."""
    latest = days.select(F.max("report_date")).scalar()
    resumed = F.lead("report_date").over(Window.partitionBy("province", "county").orderBy("report_date"))
    gaps = days.select("province", "county", F.col("report_date").alias("last_day"), resumed.alias("resumed"))
    return gaps.withColumn("days", F.datediff(F.coalesce("resumed", latest), "last_day")).where(F.col("days") > longest_gap)
