"""Jobs over the wide national file: one row per sub-region, one column per day.

The day columns are unpivoted into rows first, so every aggregate has a
single measure whatever the number of days, and the unpivot itself is a
narrow transformation (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import panel
from panelcast.sources.tables import read_table

LARGE_COUNTRIES = ["Valdoria", "Cressland", "Ostrevia", "Marandu"]


def country_wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per file row and non-null day cell; lat and lon are dropped."""
    wide = read_table(spark, root, "country_wide")
    long = panel.unpivot_dates(wide, ["province_state", "country_region"], value_name="cases")
    return long.select("province_state", F.col("country_region").alias("country"), "ds",
                       F.col("cases").cast("bigint"))


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day, the sum over all its rows (0 when all are null)."""
    return panel.sum_wide_by_key(read_table(spark, root, "country_wide"), "country_region", alias="country")


def country_wide_rollup(spark: SparkSession, root: str, countries=None) -> DataFrame:
    """Per-country daily totals of the wide file, for the four large countries.

    The country filter is applied to the long rows; Catalyst pushes it below
    the unpivot to the scan, so the other countries' rows are never
    unpivoted. Sub-region, latitude and longitude columns are not read.
    """
    countries = list(countries or LARGE_COUNTRIES)
    totals = panel.sum_wide_by_key(read_table(spark, root, "country_wide"), "country_region", alias="country")
    return panel.select_series(totals, "country", countries)


COUNTRY_WIDE_TO_LONG_SQL = r"""
SELECT province_state, country_region AS country, CAST(strptime(col, 'd%Y_%m_%d') AS DATE) AS ds,
       CAST(cases AS BIGINT) AS cases
FROM (UNPIVOT (SELECT * EXCLUDE (lat, lon) FROM country_wide)
      ON COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME col VALUE cases)
"""

COUNTRY_DAILY_TOTALS_SQL = r"""
WITH w AS (SELECT country_region AS country, coalesce(COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$'), 0)
           FROM country_wide)
SELECT country, CAST(strptime(col, 'd%Y_%m_%d') AS DATE) AS ds, CAST(sum(cases) AS BIGINT) AS cases
FROM (UNPIVOT w ON COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME col VALUE cases)
GROUP BY ALL
"""

COUNTRY_WIDE_ROLLUP_SQL = "SELECT * FROM (" + COUNTRY_DAILY_TOTALS_SQL + r""")
WHERE country IN ('Valdoria', 'Cressland', 'Ostrevia', 'Marandu')
"""
