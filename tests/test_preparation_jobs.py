"""Preparation jobs against SQL that states what they return."""

from __future__ import annotations

import pytest

from panelcast.plans import country, county, province
from tests.compare import assert_same_rows

CASES = [
    (province.province_feed_quarantine, province.PROVINCE_FEED_QUARANTINE_SQL),
    (province.raw_date_parse, province.RAW_DATE_PARSE_SQL),
    (province.raw_value_coerce, province.RAW_VALUE_COERCE_SQL),
    (province.series_sample_status, province.SERIES_SAMPLE_STATUS_SQL),
    (province.panel_zero_fill_daily, province.PANEL_ZERO_FILL_DAILY_SQL),
    (province.panel_complete_dates, province.PANEL_COMPLETE_DATES_SQL),
    (province.panel_complete_series, province.PANEL_COMPLETE_SERIES_SQL),
    (province.panel_day_offset, province.PANEL_DAY_OFFSET_SQL),
    (province.panel_date_range, province.PANEL_DATE_RANGE_SQL),
    (province.series_first_appearance, province.SERIES_FIRST_APPEARANCE_SQL),
    (province.series_extend_with_nulls, province.SERIES_EXTEND_WITH_NULLS_SQL),
    (province.series_future_dates, province.SERIES_FUTURE_DATES_SQL),
    (province.series_future_dates_until, province.SERIES_FUTURE_DATES_UNTIL_SQL),
    (province.series_future_dates_from, province.SERIES_FUTURE_DATES_FROM_SQL),
    (province.series_scoring_frame, province.SERIES_SCORING_FRAME_SQL),
    (province.province_acf, province.PROVINCE_ACF_SQL),
    (province.province_pacf, province.PROVINCE_PACF_SQL),
    (county.county_current_reports, county.COUNTY_CURRENT_REPORTS_SQL),
    (county.national_daily_totals, county.NATIONAL_DAILY_TOTALS_SQL),
    (county.province_rollup_from_counties, county.PROVINCE_ROLLUP_FROM_COUNTIES_SQL),
    (county.late_report_audit, county.LATE_REPORT_AUDIT_SQL),
    (county.province_totals_as_known, county.PROVINCE_TOTALS_AS_KNOWN_SQL),
    (county.county_report_validation, county.COUNTY_REPORT_VALIDATION_SQL),
    (county.county_series_diagnostics, county.COUNTY_SERIES_DIAGNOSTICS_SQL),
    (county.county_panel_zero_fill_daily, county.COUNTY_PANEL_ZERO_FILL_DAILY_SQL),
    (county.series_row_index, county.SERIES_ROW_INDEX_SQL),
    (county.series_bounds, county.SERIES_BOUNDS_SQL),
    (county.series_minmax_scale, county.SERIES_MINMAX_SCALE_SQL),
    (county.series_sliding_windows, county.SERIES_SLIDING_WINDOWS_SQL),
    (county.series_tail_window, county.SERIES_TAIL_WINDOW_SQL),
    (county.series_nth_from_end, county.SERIES_NTH_FROM_END_SQL),
    (county.series_tail_slope, county.SERIES_TAIL_SLOPE_SQL),
    (country.country_wide_to_long, country.COUNTRY_WIDE_TO_LONG_SQL),
    (country.country_daily_totals, country.COUNTRY_DAILY_TOTALS_SQL),
    (country.country_wide_rollup, country.COUNTRY_WIDE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    n = assert_same_rows(job(spark, sf), sf, sql)
    assert n > 0


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_job_matches_sql_on_tiny_scale(spark, tiny, job, sql):
    assert_same_rows(job(spark, tiny), tiny, sql)
