"""Reducing a versioned report feed to its current state, and auditing it.

A report is identified by ``(province, county, report_date)``. The feed holds
exact resends (same ``report_id``) and corrections (another ``report_id`` with a
later ``loaded_at``). The current version is the one with the latest
``loaded_at``, ties going to the larger ``report_id``.

The reduction is a single aggregate with ``max(struct(loaded_at, report_id,
...))``: Spark combines map-side before the shuffle, so a key with a huge number
of resends collapses before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import task_count

REPORT_KEY = ["province", "county", "report_date"]
SERIES_KEY = ["province", "county"]
REPORT_COLUMNS = [
    "report_id",
    "report_date",
    "province",
    "county",
    "geo_code",
    "cases",
    "deaths",
    "loaded_at",
]


def latest_version(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per ``key``, the row that is largest on ``order`` (lexicographically).

    All columns of the kept row are returned unchanged, nulls included, in the
    input's column order. The result does not depend on row order as long as
    ``order`` breaks every tie between rows that differ.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_v")
    out = df.groupBy(*key).agg(best)
    return out.select(*[F.col(c) for c in key], *[F.col(f"_v.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def bare_name(column: str) -> Column:
    """A name without the white space at its ends."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "").alias(column)


def current_reports(reports: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """The current version of every county report (one row per report key).

    ``values`` names the columns needed besides the key and the version; others are then
    neither read nor shuffled. By default all are kept.
    """
    columns = REPORT_COLUMNS if values is None else [*REPORT_KEY, "loaded_at", "report_id", *values]
    return latest_version(reports.select(*columns), REPORT_KEY, ["loaded_at", "report_id"])


def by_series(reports: DataFrame, tasks: int | None = None) -> DataFrame:
    """``reports`` with all versions of a county's reports in one task.

    Finding the current versions then sorts nothing before the shuffle, where a task may hold
    millions of rows, and windows and aggregates per county after it need no other shuffle. Resends
    are not combined before the shuffle, as they are without this. Without ``tasks`` the rows are
    counted to choose their number (:func:`panelcast.operators.panel.task_count`).
    """
    return reports.repartition(tasks or task_count(reports), *SERIES_KEY)


def county_series(current: DataFrame) -> DataFrame:
    """Series per ``(province, county)``: current reports with a case count,
    as ``(province, county, ds, y)``."""
    return current.where(F.col("cases").isNotNull()).select(
        "province", "county", F.col("report_date").alias("ds"), F.col("cases").cast("double").alias("y")
    )


def merge_reports(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the current-report table ``base``.

    A batch row replaces the base row of its key when it is later on
    ``(loaded_at, report_id)``; older or repeated rows change nothing; new keys
    are inserted. Merging the same batch twice gives the same table, and the
    result equals the current version over base and batch together.
    """
    both = base.select(*REPORT_COLUMNS).unionByName(batch.select(*REPORT_COLUMNS))
    return latest_version(both, REPORT_KEY, ["loaded_at", "report_id"])


MONTH = "_month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("report_date", "yyyy-MM"))


def create_report_table(table_path: str, reports: DataFrame) -> None:
    """Store the current version of ``reports`` as a month-partitioned table.

    Each task writes a file a month, so the number of tasks is left to adaptive execution, which
    makes fewer and larger ones than :func:`by_series`.
    """
    from panelcast.sources import store

    store.write_partitions(_with_month(current_reports(reports.repartition(*SERIES_KEY))), table_path, MONTH)


def read_report_table(spark, table_path: str, months=None) -> DataFrame:
    """The stored current-report table (optionally only some months)."""
    from panelcast.sources import store
    from panelcast.sources.tables import COUNTY_REPORT_SCHEMA

    return store.read_partitions(spark, table_path, MONTH, COUNTY_REPORT_SCHEMA, months)


def merge_into_table(table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the stored current-report table at ``table_path``.

    The table is partitioned by report month and every month has its own
    version history: only the months the batch touches are read, merged
    (latest version per report key) and written as new versions, so the cost
    follows the batch, not the table. Applying the same batch again commits
    identical months, so the merge is idempotent and a failed run can simply
    be repeated. The first batch has nothing to be merged with and is written as it is. Returns the
    whole table after the merge.
    """
    from panelcast.sources import store

    spark = batch.sparkSession
    if not store.partition_versions(spark, table_path) and not batch.isEmpty():
        create_report_table(table_path, batch)
        return read_report_table(spark, table_path)
    reduced = _with_month(current_reports(batch)).persist()
    try:
        months = [r[0] for r in reduced.select(MONTH).distinct().collect()]
        if not months:
            return read_report_table(spark, table_path)
        base = _with_month(read_report_table(spark, table_path, months))
        merged = latest_version(base.unionByName(reduced), REPORT_KEY, ["loaded_at", "report_id"])
        store.write_partitions(merged, table_path, MONTH)
    finally:
        reduced.unpersist()
    return read_report_table(spark, table_path)


def report_validation(current: DataFrame) -> DataFrame:
    """Current reports that break a basic rule, with the list of broken rules.

    Flags, in this order: ``null_cases`` (no case count), ``deaths_gt_cases``,
    and ``drop`` when the running total falls below the previous non-null total
    of the same county.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("cases", ignorenulls=True).over(w)
    flags = F.filter(
        F.array(
            F.when(F.col("cases").isNull(), F.lit("null_cases")),
            F.when(F.col("deaths") > F.col("cases"), F.lit("deaths_gt_cases")),
            F.when(F.col("cases") < prev, F.lit("drop")),
        ),
        lambda x: x.isNotNull(),
    )
    out = current.select("province", "county", "report_date", "cases", flags.alias("flags"))
    return out.where(F.size("flags") > 0)


def late_report_audit(reports: DataFrame) -> DataFrame:
    """Per province: distinct reports, how many arrived more than a day late,
    the largest lag in days and the late share.

    Exact resends share a ``report_id`` and are counted once; a report's lag is
    the same on all its copies, so the count is over distinct ids. Distinct
    counting is done by first reducing to one row per ``(province,
    report_id)`` (a partial-aggregated shuffle), then a second small aggregate.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("report_date"))
    per_report = reports.groupBy("province", "report_id").agg(F.max(lag).alias("lag"))
    out = per_report.groupBy("province").agg(
        F.count("*").alias("reports"),
        F.count(F.when(F.col("lag") > 1, True)).alias("late"),
        F.max("lag").cast("int").alias("max_lag"),
    )
    return out.withColumn("late_share", F.col("late") / F.col("reports"))


def totals_as_known(reports: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Per province and day, the total as it was known ``delay`` days later, beside the final one.

    ``counties`` is how many had reported by then and ``completeness`` the known share of the
    final total (null if that is 0); corrections downwards can lift it above 1. One aggregate
    finds the version of each report at every delay, so the feed is shuffled once.
    """
    version = F.struct("loaded_at", "report_id", "cases")
    loaded = F.to_date("loaded_at")
    known = [F.max(F.when(loaded <= F.date_add("report_date", k), version)).alias(f"known_{k}") for k in delays]
    versions = reports.groupBy(*REPORT_KEY).agg(F.max(version).alias("final"), *known)
    total = lambda v: F.coalesce(F.sum(f"{v}.cases"), F.lit(0)).cast("bigint")
    sums = [F.struct(F.lit(k).alias("delay"), F.count(f"known_{k}").alias("counties"), total(f"known_{k}").alias("cases")) for k in delays]
    daily = versions.groupBy("province", F.col("report_date").alias("ds")).agg(
        total("final").alias("final_cases"), F.array(*sums).alias("by_delay")
    )
    rows = daily.select("province", "ds", "final_cases", F.inline("by_delay"))
    share = F.col("cases") / F.nullif("final_cases", F.lit(0))
    return rows.select("province", "ds", "delay", "counties", "cases", "final_cases", share.alias("completeness"))


def province_rollup(current: DataFrame) -> DataFrame:
    """Province daily totals summed over counties (the sum alternative to the
    mean panel); an all-null sum is 0, as in pandas."""
    return current.groupBy("province", F.col("report_date").alias("ds")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
        F.count("*").alias("counties"),
    )


def national_totals(current: DataFrame) -> DataFrame:
    """National daily totals of cases and deaths over current reports."""
    return current.groupBy(F.col("report_date").alias("ds")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"),
    )
