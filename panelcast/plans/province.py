"""Jobs over the province text feed and the province panel built from it.

Every job reads the raw feed and the province list; the panel ``P`` (valid
rows, mean per state and day) and its zero-filled form ``Z`` come from
:mod:`panelcast.plans.inputs`. Jobs that store results write them below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluate, features, feed, horizon, panel
from panelcast.plans.inputs import STATE, classified_feed, province_panel, province_panel_filled
from panelcast.plans.shared_sql import FILLED_CTE, PANEL_CTE
from panelcast.sources import store
from panelcast.sources.tables import input_tag, read_table, work_path

TRAIN_START, TRAIN_END = "2021-08-01", "2021-10-15"


# ------------------------------------------------------------ loading


def province_panel_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed, store the rejected rows and the zero-filled panel
    (each as a new committed version, so a rerun replaces the earlier one),
    and return the stored panel."""
    classified = classified_feed(spark, root).persist()
    try:
        tag = input_tag(spark, root, "province_daily", "provinces")
        store.write_table(feed.quarantine(classified), work_path(spark, "province_feed_quarantine", tag))
        filled = panel.densify_zero_fill(feed.panel_mean(classified), STATE, 0.0, "observed")
        path = work_path(spark, "province_panel", tag)
        store.write_table(filled, path, sort_keys=["state", "ds"])
    finally:
        classified.unpersist()
    return store.read_table(spark, path)


PROVINCE_PANEL_LOAD_SQL = "WITH " + FILLED_CTE + "\nSELECT state, ds, y FROM z"


def province_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store every rejected feed row, as given, with the first reason it
    fails, beside the panel, and return the stored rows."""
    path = work_path(spark, "province_feed_quarantine", input_tag(spark, root, "province_daily", "provinces"))
    store.write_table(feed.quarantine(classified_feed(spark, root)), path)
    return store.read_table(spark, path)


PROVINCE_FEED_QUARANTINE_SQL = r"""
SELECT source_id, date, state, cases,
  CASE WHEN state IS NULL OR state NOT IN (SELECT province_name FROM provinces) THEN 'unknown_state'
       WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
       WHEN cases IS NULL OR NOT regexp_full_match(cases, '[0-9]+(\.[0-9]+)?') THEN 'bad_value'
  END AS reason
FROM province_daily
WHERE reason IS NOT NULL
"""


def raw_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its strict date (or null) and row count."""
    return feed.date_text_parse(read_table(spark, root, "province_daily"))


RAW_DATE_PARSE_SQL = r"""
SELECT date AS date_text,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS ds,
  count(*) AS rows
FROM province_daily GROUP BY date
"""


def raw_value_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct count text with its numeric value (or null) and row count."""
    return feed.value_text_coerce(read_table(spark, root, "province_daily"))


RAW_VALUE_COERCE_SQL = r"""
SELECT cases AS cases_text,
  CASE WHEN regexp_full_match(cases, '[0-9]+(\.[0-9]+)?') THEN CAST(cases AS DOUBLE) END AS value,
  count(*) AS rows
FROM province_daily GROUP BY cases
"""


def series_sample_status(spark: SparkSession, root: str) -> DataFrame:
    """Per raw state text: usable samples and ``empty`` / ``ok``."""
    return feed.sample_status(read_table(spark, root, "province_daily"))


SERIES_SAMPLE_STATUS_SQL = r"""
SELECT state, n_usable, CASE WHEN n_usable = 0 THEN 'empty' ELSE 'ok' END AS status FROM (
  SELECT state, count(*) FILTER (WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
                                  AND regexp_full_match(cases, '[0-9]+(\.[0-9]+)?')) AS n_usable
  FROM province_daily GROUP BY state)
"""


# ------------------------------------------------------------ gap policies


def panel_zero_fill_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every state on every day from the panel's first to last date; holes are 0."""
    return panel.densify_zero_fill(province_panel(spark, root), STATE, 0.0, "daily")


PANEL_ZERO_FILL_DAILY_SQL = "WITH " + PANEL_CTE + r"""
SELECT s.state, CAST(d.ds AS DATE) AS ds, coalesce(p.y, 0.0) AS y
FROM (SELECT DISTINCT state FROM p) s
CROSS JOIN (SELECT unnest(generate_series((SELECT min(ds) FROM p), (SELECT max(ds) FROM p),
                                         INTERVAL 1 DAY)) AS ds) d
LEFT JOIN p ON p.state = s.state AND p.ds = CAST(d.ds AS DATE)
"""


def panel_complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """The panel on the days when every state has a value."""
    return panel.complete_dates(province_panel(spark, root), STATE)


PANEL_COMPLETE_DATES_SQL = "WITH " + PANEL_CTE + r"""
SELECT state, ds, y FROM p
WHERE ds IN (SELECT ds FROM p GROUP BY ds HAVING count(*) = (SELECT count(DISTINCT state) FROM p))
"""


def panel_complete_series(spark: SparkSession, root: str) -> DataFrame:
    """The states that have a value on every day of the panel."""
    return panel.complete_series(province_panel(spark, root), STATE)


PANEL_COMPLETE_SERIES_SQL = "WITH " + PANEL_CTE + r"""
SELECT state, ds, y FROM p
WHERE state IN (SELECT state FROM p GROUP BY state HAVING count(*) = (SELECT count(DISTINCT ds) FROM p))
"""


def panel_day_offset(spark: SparkSession, root: str) -> DataFrame:
    """Each panel row with ``x`` = days since the panel's first date."""
    return features.day_offset(province_panel(spark, root))


PANEL_DAY_OFFSET_SQL = "WITH " + PANEL_CTE + r"""
SELECT state, ds, y, CAST(ds - (SELECT min(ds) FROM p) AS INTEGER) AS x FROM p
"""


def panel_date_range(spark: SparkSession, root: str) -> DataFrame:
    """The zero-filled panel inside ``[2021-08-01, 2021-10-15)``."""
    return panel.filter_date_range(province_panel_filled(spark, root), TRAIN_START, TRAIN_END)


PANEL_DATE_RANGE_SQL = "WITH " + FILLED_CTE + r"""
SELECT state, ds, y FROM z WHERE ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15'
"""


def series_first_appearance(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the state that appears first, with ``first_ds`` and ``rank``."""
    return panel.first_series(province_panel(spark, root), STATE, 1)


SERIES_FIRST_APPEARANCE_SQL = "WITH " + PANEL_CTE + r""",
f AS (SELECT state, min(ds) AS first_ds FROM p GROUP BY state),
k AS (SELECT state, first_ds, CAST(row_number() OVER (ORDER BY first_ds, state) AS INTEGER) AS rank FROM f)
SELECT p.state, p.ds, p.y, k.first_ds, k.rank FROM p JOIN k USING (state) WHERE k.rank = 1
"""


# ------------------------------------------------------------ horizons


def series_extend_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """The training range of each state followed by 15 empty future days."""
    sliced = panel.filter_date_range(province_panel_filled(spark, root), TRAIN_START, TRAIN_END)
    return horizon.extend_with_nulls(sliced, STATE, 15)


SERIES_EXTEND_WITH_NULLS_SQL = "WITH " + FILLED_CTE + r""",
t AS (SELECT * FROM z WHERE ds >= DATE '2021-08-01' AND ds < DATE '2021-10-15')
SELECT state, ds, y, false AS is_future FROM t
UNION ALL
SELECT state, CAST(m + CAST(step AS INTEGER) AS DATE), CAST(NULL AS DOUBLE), true
FROM (SELECT state, max(ds) AS m FROM t GROUP BY state), range(1, 16) r(step)
"""


def series_future_dates(spark: SparkSession, root: str) -> DataFrame:
    """The next 30 days after each state's last date."""
    return horizon.future_dates(province_panel_filled(spark, root), STATE, 30)


SERIES_FUTURE_DATES_SQL = "WITH " + FILLED_CTE + r"""
SELECT state, CAST(step AS INTEGER) AS step, CAST(m + CAST(step AS INTEGER) AS DATE) AS ds
FROM (SELECT state, max(ds) AS m FROM z GROUP BY state), range(1, 31) r(step)
"""


def series_future_dates_until(spark: SparkSession, root: str) -> DataFrame:
    """Days after each state's last date through 2023-04-30 inclusive."""
    return horizon.future_dates_until(province_panel_filled(spark, root), STATE, "2023-04-30")


SERIES_FUTURE_DATES_UNTIL_SQL = "WITH " + FILLED_CTE + r"""
SELECT state, CAST(d AS DATE) AS ds FROM (SELECT state, max(ds) AS m FROM z GROUP BY state),
  unnest(generate_series(CAST(m + 1 AS TIMESTAMP), TIMESTAMP '2023-04-30', INTERVAL 1 DAY)) t(d)
"""


def series_future_dates_from(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen slots dated from 2022-01-01 for every state."""
    return horizon.future_dates_from(province_panel_filled(spark, root), STATE, "2022-01-01", 15)


SERIES_FUTURE_DATES_FROM_SQL = "WITH " + FILLED_CTE + r"""
SELECT state, CAST(step AS INTEGER) AS step, CAST(DATE '2022-01-01' + CAST(step AS INTEGER) - 1 AS DATE) AS ds
FROM (SELECT DISTINCT state FROM z), range(1, 16) r(step)
"""


def series_scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    """History dates and 30 future dates per state, flagged by ``is_future``."""
    return horizon.history_plus_future(province_panel_filled(spark, root), STATE, 30)


SERIES_SCORING_FRAME_SQL = "WITH " + FILLED_CTE + r"""
SELECT state, ds, false AS is_future FROM z
UNION ALL
SELECT state, CAST(m + CAST(step AS INTEGER) AS DATE), true
FROM (SELECT state, max(ds) AS m FROM z GROUP BY state), range(1, 31) r(step)
"""


# ------------------------------------------------------------ diagnostics


def province_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each state's series at lags 1..40."""
    return evaluate.acf(province_panel_filled(spark, root), STATE, 40)


PROVINCE_ACF_SQL = "WITH " + FILLED_CTE + r""",
c AS (SELECT state, ds, y - avg(y) OVER (PARTITION BY state) AS c,
             row_number() OVER (PARTITION BY state ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY state) AS n FROM z),
d AS (SELECT state, sum(c * c) AS s0 FROM c GROUP BY state),
l AS (SELECT a.state, CAST(b.t - a.t AS INTEGER) AS lag, sum(a.c * b.c) AS s
      FROM c a JOIN c b ON a.state = b.state AND b.t - a.t BETWEEN 1 AND 40 AND b.t - a.t <= a.n - 1
      GROUP BY a.state, b.t - a.t)
SELECT l.state, l.lag, CASE WHEN d.s0 > 0 THEN l.s / d.s0 END AS acf FROM l JOIN d USING (state)
"""


def province_pacf(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation of each state's series at lags 1..40."""
    return evaluate.pacf(province_acf(spark, root), STATE)


# Durbin-Levinson over each state's autocorrelations: phi_k holds the order-k
# autoregression; its last coefficient is the partial autocorrelation at lag k.
PROVINCE_PACF_SQL = "WITH RECURSIVE " + FILLED_CTE + r""",
c AS (SELECT state, ds, y - avg(y) OVER (PARTITION BY state) AS c,
             row_number() OVER (PARTITION BY state ORDER BY ds) AS t,
             count(*) OVER (PARTITION BY state) AS n FROM z),
d AS (SELECT state, sum(c * c) AS s0 FROM c GROUP BY state),
l AS (SELECT a.state, CAST(b.t - a.t AS INTEGER) AS lag, sum(a.c * b.c) AS s
      FROM c a JOIN c b ON a.state = b.state AND b.t - a.t BETWEEN 1 AND 40
      GROUP BY a.state, b.t - a.t),
acf AS (SELECT l.state, l.lag, CASE WHEN d.s0 > 0 THEN l.s / d.s0 END AS acf FROM l JOIN d USING (state)),
r AS (SELECT state, list(acf ORDER BY lag) AS r FROM acf GROUP BY state),
dl AS (
  SELECT state, r, 1 AS k, [r[1]] AS phi, 1 - r[1] * r[1] AS v, r[1] AS a
  FROM r WHERE r[1] IS NOT NULL
  UNION ALL
  SELECT state, r, k + 1,
         list_concat(list_transform(range(1, k + 1), lambda j: phi[j] - a_new * phi[k + 1 - j]), [a_new]),
         v * (1 - a_new * a_new), a_new
  FROM (SELECT *, (r[k + 1] - list_sum(list_transform(range(1, k + 1), lambda j: phi[j] * r[k + 1 - j]))) / v AS a_new
        FROM dl WHERE k < len(r) AND v <> 0 AND r[k + 1] IS NOT NULL)
)
SELECT acf.state, acf.lag, dl.a AS pacf FROM acf LEFT JOIN dl ON dl.state = acf.state AND dl.k = acf.lag
"""


def training_scalers(spark: SparkSession, root: str) -> DataFrame:
    """The stored min-max scaler of each state over the training range."""
    sliced = panel.filter_date_range(province_panel_filled(spark, root), TRAIN_START, TRAIN_END)
    return features.scaler_table(sliced, STATE)


def province_minmax_inverse(scaled: DataFrame, scalers: DataFrame) -> DataFrame:
    """Scaled forecasts ``(state, step, z)`` mapped back to counts, unclipped."""
    out = features.minmax_inverse(scaled, scalers, STATE, "z", "value")
    return out.select("state", F.col("step").cast("int"), "z", "value")


def province_panel_wide(spark: SparkSession, root: str) -> DataFrame:
    """The zero-filled panel as a date by province matrix for export: one row
    per panel date, one column per province of the province list (all null
    for a province without valid values).

    The province names are passed to the pivot, so Spark does not run a job
    to discover them; the list is the small province dimension table.
    """
    names = [r[0] for r in read_table(spark, root, "provinces").select("province_name").orderBy("province_name").collect()]
    return panel.pivot_wide(province_panel_filled(spark, root), "state", names)


def province_panel_feed_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """The province panel without the jumps that appear when a feed that counts higher or lower
    than the others starts or stops."""
    return feed.feed_adjusted_panel(classified_feed(spark, root))
