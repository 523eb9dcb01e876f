"""SQL for DuckDB spelling out the inputs the jobs start from.

The jobs' own SQL constants, which state what each deterministic job returns
over the source tables registered as views under their own names, build on
these common table expressions.
"""

# P: valid province feed rows averaged per state and day.
PANEL_CTE = r"""
p AS (
  SELECT state, CAST(date AS DATE) AS ds, avg(CAST(cases AS DOUBLE)) AS y
  FROM province_daily
  WHERE state IN (SELECT province_name FROM provinces)
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(cases, '[0-9]+(\.[0-9]+)?')
  GROUP BY state, CAST(date AS DATE)
)"""

# Z: P zero-filled on every date that any state has.
FILLED_CTE = PANEL_CTE + r""",
z AS (
  SELECT s.state, d.ds, coalesce(p.y, 0.0) AS y
  FROM (SELECT DISTINCT state FROM p) s
  CROSS JOIN (SELECT DISTINCT ds FROM p) d
  LEFT JOIN p ON p.state = s.state AND p.ds = d.ds
)"""

# R: the current version of each county report; S: its series with a case count.
CURRENT_CTE = r"""
r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY province, county, report_date
                                 ORDER BY loaded_at DESC, report_id DESC) AS rn
    FROM county_reports)
  WHERE rn = 1
),
s AS (
  SELECT province, county, report_date AS ds, CAST(cases AS DOUBLE) AS y
  FROM r WHERE cases IS NOT NULL
)"""
