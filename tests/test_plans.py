"""Physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations
from panelcast.operators import panel, reports
from panelcast.plans import county, linear_trend
from panelcast.plans.backtest_jobs import rolling_backtest
from panelcast.plans.inputs import county_series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_version_reduction_shuffles_once(spark, sf):
    plan = _plan(county.county_current_reports(spark, sf))
    assert plan.count("Exchange hashpartitioning") == 1


def test_series_jobs_read_only_the_columns_they_use(spark, sf):
    from panelcast.plans import county

    for job in (county.series_bounds, county.series_tail_slope):
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "cases" in plan and "geo_code" not in plan and "deaths" not in plan


def test_backtest_shuffles_models_not_forecasts(spark):
    p = spark.createDataFrame([], "k string, ds date, y double")
    assert not [x for x in _plan(rolling_backtest(p, ["k"])).splitlines() if "Exchange hashpartitioning" in x and ("step" in x or "ds" in x)]


def test_series_jobs_shuffle_the_feed_once(spark, sf):
    assert _plan(county.county_holdout_split(spark, sf)).count("Exchange hashpartitioning") == 1


def test_daily_calendar_needs_no_join(spark):
    p = spark.createDataFrame([], "k string, ds date, y double")
    assert "Join" not in _plan(panel.densify(p, ["k"], None, "daily"))


def test_backtest_tasks_follow_the_rows(spark):
    p = spark.range(1_700_000).selectExpr("cast(id as string) AS k", "date_add(date'2021-01-01', cast(id % 300 as int)) AS ds", "0D AS y")
    assert "17), REPARTITION_BY_NUM" in _plan(rolling_backtest(p, ["k"]))


def test_holdout_error_reads_the_series_twice(spark, sf):
    assert _plan(linear_trend.county_linear_holdout_mse(spark, sf)).count("FileScan parquet") == 2


def test_series_tasks_follow_the_rows(spark):
    feed = spark.range(1_700_000).selectExpr("'P' AS province", "cast(id as string) AS county")
    assert reports.by_series(feed).rdd.getNumPartitions() == 17
