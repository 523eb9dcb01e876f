"""Jobs over the county report feed.

The feed is versioned: exact resends and later corrections of the same
``(province, county, report_date)``. Every job but the late-report audit works
on the current version of each report; the series jobs work on one series per
``(province, county)`` made of the current reports that carry a case count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluate, features, growth, panel, phases, reports
from panelcast.plans.inputs import COUNTY, county_series, current_reports
from panelcast.plans.shared_sql import CURRENT_CTE
from panelcast.sources.tables import read_table

TRAIN_START, TRAIN_END = "2021-08-01", "2021-10-15"


def county_current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every county report."""
    return current_reports(spark, root)


COUNTY_CURRENT_REPORTS_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM r"


def national_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """National daily cases and deaths over current reports."""
    return reports.national_totals(current_reports(spark, root))


NATIONAL_DAILY_TOTALS_SQL = "WITH " + CURRENT_CTE + r"""
SELECT report_date AS ds, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM r GROUP BY report_date
"""


def province_rollup_from_counties(spark: SparkSession, root: str) -> DataFrame:
    """Province daily totals summed over current county reports."""
    return reports.province_rollup(current_reports(spark, root))


PROVINCE_ROLLUP_FROM_COUNTIES_SQL = "WITH " + CURRENT_CTE + r"""
SELECT province, report_date AS ds, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths, count(*) AS counties
FROM r GROUP BY province, report_date
"""


def late_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per province: distinct reports, late ones, largest lag and late share."""
    return reports.late_report_audit(read_table(spark, root, "county_reports"))


LATE_REPORT_AUDIT_SQL = r"""
WITH d AS (SELECT DISTINCT province, report_id, CAST(loaded_at AS DATE) - report_date AS lag FROM county_reports)
SELECT province, count(*) AS reports, count(*) FILTER (WHERE lag > 1) AS late,
       CAST(max(lag) AS INTEGER) AS max_lag,
       CAST(count(*) FILTER (WHERE lag > 1) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY province
"""


def province_totals_as_known(spark: SparkSession, root: str) -> DataFrame:
    """How complete each province's daily total was 1 to 60 days later, which
    tells how far recent totals can be trusted when a forecast is made."""
    return reports.totals_as_known(read_table(spark, root, "county_reports"), [1, 7, 14, 28, 60])


PROVINCE_TOTALS_AS_KNOWN_SQL = "WITH " + CURRENT_CTE + r""",
k AS (SELECT CAST(unnest([1, 7, 14, 28, 60]) AS INTEGER) AS delay),
v AS (SELECT province, report_date AS ds, delay, cases,
             row_number() OVER (PARTITION BY province, county, report_date, delay
                                ORDER BY loaded_at DESC, report_id DESC) AS rn
      FROM county_reports CROSS JOIN k WHERE CAST(loaded_at AS DATE) <= report_date + delay),
n AS (SELECT province, ds, delay, count(*) AS counties, sum(cases) AS cases FROM v WHERE rn = 1 GROUP BY ALL),
t AS (SELECT province, report_date AS ds, CAST(coalesce(sum(cases), 0) AS BIGINT) AS final_cases FROM r GROUP BY ALL)
SELECT province, ds, delay, coalesce(counties, 0) AS counties, CAST(coalesce(cases, 0) AS BIGINT) AS cases,
       final_cases, coalesce(cases, 0) / CAST(nullif(final_cases, 0) AS DOUBLE) AS completeness
FROM t CROSS JOIN k LEFT JOIN n USING (province, ds, delay)
"""


def county_report_validation(spark: SparkSession, root: str) -> DataFrame:
    """Current reports that break a basic rule, with the rules they break."""
    return reports.report_validation(current_reports(spark, root))


COUNTY_REPORT_VALIDATION_SQL = "WITH " + CURRENT_CTE + r""",
v AS (SELECT province, county, report_date, cases, deaths,
        last_value(cases IGNORE NULLS) OVER (PARTITION BY province, county ORDER BY report_date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM r),
f AS (SELECT province, county, report_date, cases,
        list_filter([CASE WHEN cases IS NULL THEN 'null_cases' END,
                     CASE WHEN deaths > cases THEN 'deaths_gt_cases' END,
                     CASE WHEN cases < prev THEN 'drop' END], lambda x: x IS NOT NULL) AS flags
      FROM v)
SELECT * FROM f WHERE len(flags) > 0
"""


def county_series_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """One status row per county series: empty, too short, gapped, nulls or ok."""
    return features.series_diagnostics(current_reports(spark, root), COUNTY, "cases", "report_date", 31)


COUNTY_SERIES_DIAGNOSTICS_SQL = "WITH " + CURRENT_CTE + r""",
g AS (SELECT province, county, count(*) AS nn,
             count(*) FILTER (WHERE gap > 1) AS gaps FROM (
        SELECT province, county, report_date - lag(report_date) OVER (PARTITION BY province, county
                                                                       ORDER BY report_date) AS gap
        FROM r WHERE cases IS NOT NULL) GROUP BY province, county),
c AS (SELECT province, county, count(*) AS n_rows, count(*) FILTER (WHERE cases IS NULL) AS n_null
      FROM r GROUP BY province, county)
SELECT c.province, c.county, c.n_rows, c.n_null, CAST(coalesce(g.gaps, 0) AS BIGINT) AS gaps,
  CASE WHEN coalesce(g.nn, 0) = 0 THEN 'empty' WHEN g.nn < 31 THEN 'too_short'
       WHEN g.gaps > 0 THEN 'irregular' WHEN c.n_null > 0 THEN 'has_nulls' ELSE 'ok' END AS status
FROM c LEFT JOIN g USING (province, county)
"""


# ------------------------------------------------------------ series features


def county_panel_zero_fill_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each series on every day between its own first and last report; holes
    are 0 and flagged."""
    return panel.densify(county_series(spark, root), COUNTY, 0.0, "series")


COUNTY_PANEL_ZERO_FILL_DAILY_SQL = "WITH " + CURRENT_CTE + r""",
b AS (SELECT province, county, min(ds) AS lo, max(ds) AS hi FROM s GROUP BY province, county),
g AS (SELECT province, county, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                          INTERVAL 1 DAY)) AS DATE) AS ds FROM b)
SELECT g.province, g.county, g.ds, coalesce(s.y, 0.0) AS y, s.y IS NULL AS filled
FROM g LEFT JOIN s USING (province, county, ds)
"""


def series_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Position of each observation within its series, ignoring calendar gaps."""
    return features.row_index(county_series(spark, root), COUNTY)


SERIES_ROW_INDEX_SQL = "WITH " + CURRENT_CTE + r"""
SELECT province, county, ds, y,
       CAST(row_number() OVER (PARTITION BY province, county ORDER BY ds) - 1 AS INTEGER) AS pos
FROM s
"""


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First date, last date, length and calendar span of every series."""
    return features.series_bounds(county_series(spark, root), COUNTY)


SERIES_BOUNDS_SQL = "WITH " + CURRENT_CTE + r"""
SELECT province, county, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_obs,
       CAST(max(ds) - min(ds) + 1 AS INTEGER) AS span_days
FROM s GROUP BY province, county
"""


def series_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each series min-max scaled over the training range."""
    sliced = panel.filter_date_range(county_series(spark, root), TRAIN_START, TRAIN_END)
    out = features.minmax_scale(sliced, COUNTY)
    return out.select(*COUNTY, "ds", "y", "z", "y_min", "y_max")


SERIES_MINMAX_SCALE_SQL = "WITH " + CURRENT_CTE + r""",
t AS (SELECT *, min(y) OVER (PARTITION BY province, county) AS y_min,
                max(y) OVER (PARTITION BY province, county) AS y_max
      FROM s WHERE ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15')
SELECT province, county, ds, y,
       CASE WHEN y_max = y_min THEN y - y_min ELSE (y - y_min) / (y_max - y_min) END AS z, y_min, y_max
FROM t
"""


def series_sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the 30 previous values and the next value, per series."""
    return features.sliding_windows(county_series(spark, root), COUNTY, 30)


SERIES_SLIDING_WINDOWS_SQL = "WITH " + CURRENT_CTE + r""",
w AS (SELECT province, county, ds, y AS target,
        list(y) OVER (PARTITION BY province, county ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
      FROM s)
SELECT province, county, ds, x, target FROM w WHERE len(x) = 30
"""


def series_tail_window(spark: SparkSession, root: str) -> DataFrame:
    """The last 30 values of every series, oldest first."""
    return features.tail_window(county_series(spark, root), COUNTY, 30)


SERIES_TAIL_WINDOW_SQL = "WITH " + CURRENT_CTE + r""",
t AS (SELECT *, row_number() OVER (PARTITION BY province, county ORDER BY ds DESC) AS rn FROM s)
SELECT province, county, max(ds) AS last_ds, list(y ORDER BY ds) AS tail, CAST(count(*) AS INTEGER) AS n_tail
FROM t WHERE rn <= 30 GROUP BY province, county
"""


def series_nth_from_end(spark: SparkSession, root: str) -> DataFrame:
    """The 14th-last value of each series and its date; null when shorter."""
    return features.nth_from_end(county_series(spark, root), COUNTY, 14)


SERIES_NTH_FROM_END_SQL = "WITH " + CURRENT_CTE + r""",
t AS (SELECT *, row_number() OVER (PARTITION BY province, county ORDER BY ds DESC) AS rn FROM s)
SELECT province, county, max(ds) FILTER (WHERE rn = 14) AS ds, max(y) FILTER (WHERE rn = 14) AS value
FROM t GROUP BY province, county
"""


def series_tail_slope(spark: SparkSession, root: str) -> DataFrame:
    """Slope per day from the 14th-last point of each series to its last."""
    return features.tail_slope(county_series(spark, root), COUNTY, 14)


SERIES_TAIL_SLOPE_SQL = "WITH " + CURRENT_CTE + r""",
t AS (SELECT *, row_number() OVER (PARTITION BY province, county ORDER BY ds DESC) AS rn FROM s)
SELECT province, county,
  (max(y) FILTER (WHERE rn = 1) - max(y) FILTER (WHERE rn = 14))
    / CAST(max(ds) FILTER (WHERE rn = 1) - max(ds) FILTER (WHERE rn = 14) AS DOUBLE) AS slope
FROM t GROUP BY province, county
"""


def county_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded shuffled 80/20 split of every series, with row positions."""
    s = features.row_index(county_series(spark, root), COUNTY)
    return evaluate.holdout_split(s, COUNTY, 0.2, 42).select(*COUNTY, "ds", "pos", "is_test")


def county_totals_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Running totals that never fall, as close to the reported ones as possible, with the new
    cases of each report. Revisions downwards would otherwise give negative new cases."""
    series = county_series(spark, root).withColumn("cases", F.col("y").cast("bigint"))
    return growth.repaired_totals(series, COUNTY)


def county_growth_phases(spark: SparkSession, root: str) -> DataFrame:
    """When each county's epidemic changed pace: its weeks, split into phases of steady growth or
    decline of new cases."""
    return phases.growth_phases(county_series(spark, root), COUNTY)
