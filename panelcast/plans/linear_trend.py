"""Straight-line forecasts, backtests and holdout errors.

All of these are built-in Spark: positions come from ``row_number`` over the
series window, the line from grouped ``regr_slope``, and forecasts from
``explode(sequence(1, h))`` on the (one row per series) model table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models import linear
from panelcast.operators import evaluate, features, overlay, panel
from panelcast.plans.inputs import COUNTY, STATE, county_series, current_reports, province_panel_filled
from panelcast.plans.shared_sql import CURRENT_CTE, FILLED_CTE

TRAIN_START, TRAIN_END = "2021-08-01", "2021-10-15"
SHOWN_START, SHOWN_END = "2021-04-01", "2021-11-01"


def province_linear_forecast_30(spark: SparkSession, root: str) -> DataFrame:
    """Each state's line on row position, 30 days ahead, as an overlay of
    actual and forecast lines."""
    z = province_panel_filled(spark, root)
    models = linear.linear_fit(features.row_index(z, STATE), STATE)
    fc = linear.linear_forecast(models, STATE, 30)
    return overlay.overlay_series("state", actual=(z, "y"), forecast=(fc, "yhat"))


PROVINCE_LINEAR_FORECAST_30_SQL = "WITH " + FILLED_CTE + r""",
x AS (SELECT state, ds, y, row_number() OVER (PARTITION BY state ORDER BY ds) - 1 AS pos FROM z),
m AS (SELECT state, CASE WHEN count(*) > 1 THEN regr_slope(y, pos) ELSE 0 END AS slope, avg(y) AS my, avg(pos) AS mx,
             count(*) AS n, max(ds) AS last_ds FROM x GROUP BY state)
SELECT state, 'actual' AS kind, ds, y AS value, state AS label FROM z
UNION ALL
SELECT state, 'forecast', CAST(last_ds + CAST(step AS INTEGER) AS DATE),
       (my - slope * mx) + slope * (n + step - 1), state || ' (forecast)'
FROM m, range(1, 31) r(step)
"""


def _province_backtest(spark: SparkSession, root: str) -> DataFrame:
    z = province_panel_filled(spark, root)
    sliced = features.row_index(panel.filter_date_range(z, TRAIN_START, TRAIN_END), STATE)
    fc = linear.linear_forecast(linear.linear_fit(sliced, STATE), STATE, 15)
    return evaluate.backtest(z, fc, STATE, SHOWN_START, SHOWN_END)


def province_backtest_linear(spark: SparkSession, root: str) -> DataFrame:
    """A line per state on Aug to mid-Oct 2021, its 15-day forecast beside the
    actuals of April to October 2021."""
    return _province_backtest(spark, root)


_PROVINCE_BACKTEST_CTE = FILLED_CTE + r""",
t AS (SELECT state, ds, y, row_number() OVER (PARTITION BY state ORDER BY ds) - 1 AS pos
      FROM z WHERE ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15'),
m AS (SELECT state, CASE WHEN count(*) > 1 THEN regr_slope(y, pos) ELSE 0 END AS slope, avg(y) AS my, avg(pos) AS mx,
             count(*) AS n, max(ds) AS last_ds FROM t GROUP BY state),
f AS (SELECT state, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds,
             (my - slope * mx) + slope * (n + step - 1) AS forecast FROM m, range(1, 16) r(step)),
a AS (SELECT state, ds, y AS actual FROM z WHERE ds >= DATE '2021-04-01' AND ds < DATE '2021-11-01'),
b AS (SELECT coalesce(a.state, f.state) AS state, coalesce(a.ds, f.ds) AS ds,
             coalesce(a.actual, (SELECT y FROM z WHERE z.state = f.state AND z.ds = f.ds)) AS actual,
             f.forecast
      FROM a FULL OUTER JOIN f ON a.state = f.state AND a.ds = f.ds)"""

PROVINCE_BACKTEST_LINEAR_SQL = "WITH " + _PROVINCE_BACKTEST_CTE + r"""
SELECT state, ds, actual, forecast, actual - forecast AS error FROM b
"""


def forecast_slope_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per state: recent actual slope minus forecast slope, with a caption."""
    return evaluate.slope_difference(_province_backtest(spark, root), STATE, 14)


FORECAST_SLOPE_DIFFERENCE_SQL = "WITH " + _PROVINCE_BACKTEST_CTE + r""",
ra AS (SELECT state, ds, actual AS v, row_number() OVER (PARTITION BY state ORDER BY ds DESC) AS rn
       FROM b WHERE actual IS NOT NULL),
rf AS (SELECT state, ds, forecast AS v, row_number() OVER (PARTITION BY state ORDER BY ds DESC) AS rn
       FROM b WHERE forecast IS NOT NULL),
sa AS (SELECT state, (max(v) FILTER (WHERE rn = 1) - max(v) FILTER (WHERE rn = 14))
                     / CAST(max(ds) FILTER (WHERE rn = 1) - max(ds) FILTER (WHERE rn = 14) AS DOUBLE) AS s
       FROM ra GROUP BY state),
sf AS (SELECT state, (max(v) FILTER (WHERE rn = 1) - max(v) FILTER (WHERE rn = 14))
                     / CAST(max(ds) FILTER (WHERE rn = 1) - max(ds) FILTER (WHERE rn = 14) AS DOUBLE) AS s
       FROM rf GROUP BY state),
d AS (SELECT coalesce(sa.state, sf.state) AS state, sa.s AS actual_slope, sf.s AS forecast_slope,
             sa.s - sf.s AS difference FROM sa FULL OUTER JOIN sf ON sa.state = sf.state)
SELECT state, actual_slope, forecast_slope, difference,
       CASE WHEN difference IS NOT NULL THEN 'Slope Difference: ' || printf('%.2f',
            sign(difference) * floor(abs(difference) * 100 + 0.5) / 100) END AS caption
FROM d
"""


def forecast_connector(spark: SparkSession, root: str) -> DataFrame:
    """Per state: the last actual point before the forecast and the first
    forecast point, and the jump between them."""
    return evaluate.forecast_connector(_province_backtest(spark, root), STATE)


FORECAST_CONNECTOR_SQL = "WITH " + _PROVINCE_BACKTEST_CTE + r""",
ff AS (SELECT state, arg_min(ds, ds) AS forecast_ds, arg_min(forecast, ds) AS forecast_value
       FROM b WHERE forecast IS NOT NULL GROUP BY state),
aa AS (SELECT ff.state, max(b.ds) AS actual_ds, arg_max(b.actual, b.ds) AS actual_value
       FROM ff JOIN b ON b.state = ff.state AND b.ds < ff.forecast_ds AND b.actual IS NOT NULL
       GROUP BY ff.state)
SELECT ff.state, aa.actual_ds, aa.actual_value, ff.forecast_ds, ff.forecast_value,
       ff.forecast_value - aa.actual_value AS jump
FROM ff LEFT JOIN aa USING (state)
"""


def county_backtest_linear_at_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every county series: a line on Aug to mid-Oct 2021 and its 15-day
    forecast beside what was reported on those days."""
    s = county_series(spark, root)
    sliced = features.row_index(panel.filter_date_range(s, TRAIN_START, TRAIN_END), COUNTY)
    fc = linear.linear_forecast(linear.linear_fit(sliced, COUNTY), COUNTY, 15)
    # Forecast dates fall within 15 days after the training range; reading
    # only those days lets the date filter reach the scan.
    shown = panel.filter_date_range(s, TRAIN_START, F.date_add(F.lit(TRAIN_END).cast("date"), 15))
    out = fc.join(shown.select(*COUNTY, "ds", F.col("y").alias("actual")), [*COUNTY, "ds"], "left")
    return out.select(*COUNTY, "step", "ds", "actual", F.col("yhat").alias("forecast"),
                      (F.col("actual") - F.col("yhat")).alias("error"))


COUNTY_BACKTEST_LINEAR_AT_SCALE_SQL = "WITH " + CURRENT_CTE + r""",
t AS (SELECT province, county, ds, y, row_number() OVER (PARTITION BY province, county ORDER BY ds) - 1 AS pos
      FROM s WHERE ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15'),
m AS (SELECT province, county, CASE WHEN count(*) > 1 THEN regr_slope(y, pos) ELSE 0 END AS slope, avg(y) AS my, avg(pos) AS mx,
             count(*) AS n, max(ds) AS last_ds FROM t GROUP BY province, county),
f AS (SELECT province, county, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step AS INTEGER) AS DATE) AS ds,
             (my - slope * mx) + slope * (n + step - 1) AS forecast FROM m, range(1, 16) r(step))
SELECT f.province, f.county, f.step, f.ds, s.y AS actual, f.forecast, s.y - f.forecast AS error
FROM f LEFT JOIN s USING (province, county, ds)
"""


def county_linear_holdout_mse(spark: SparkSession, root: str) -> DataFrame:
    """Per county series of at least two rows: a line on a seeded 80% of its
    positions and the mean squared error on the other 20%."""
    s = features.row_index(county_series(spark, root), COUNTY)
    split = evaluate.holdout_split(s, COUNTY, 0.2, 42)
    models = linear.linear_fit(split.where(~F.col("is_test")), COUNTY)  # none for a single row, which is a test row
    whole = Window.partitionBy(*COUNTY)
    sizes = {"n_train": F.count_if(~F.col("is_test")).over(whole), "n_test": F.count_if("is_test").over(whole)}
    scored = linear.linear_predict(split.withColumns(sizes).where(F.col("is_test")), models, COUNTY)
    return evaluate.mse(scored, [*COUNTY, "n_train", "n_test"])


def named_county_totals(current: DataFrame, county: str = "Marlow") -> DataFrame:
    """Daily case totals over every county with exactly this name, in any
    province (namesakes are summed): one series ``(county, ds, y)``."""
    named = panel.filter_equals(current, "county", county)
    return named.groupBy("county", F.col("report_date").alias("ds")).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("double").alias("y"))


def county_linear_holdout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the counties named Marlow: a line on a seeded 80% of the days,
    its holdout error, and a 30-day forecast carrying that error."""
    key = ["county"]
    totals = features.row_index(named_county_totals(current_reports(spark, root)), key)
    split = evaluate.holdout_split(totals, key, 0.2, 42)
    models = linear.linear_fit(split.where(~F.col("is_test")), key)
    # The line is fitted on the training days, but forecasts continue after
    # the full series: n and the last date come from every day.
    full = totals.groupBy(*key).agg(F.count("*").alias("n_obs"), F.max("ds").alias("last_ds"))
    models = models.drop("n_obs", "last_ds").join(full, key, "inner")
    err = evaluate.mse(linear.linear_predict(split.where(F.col("is_test")), models, key), key)
    fc = linear.linear_forecast(models, key, 30)
    return fc.join(err.withColumnRenamed("mse", "test_mse"), key, "inner").select("step", "ds", "yhat", "test_mse")
