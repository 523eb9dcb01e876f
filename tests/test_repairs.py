"""Result tables, streams and fits where a silent fault would lose rows. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from panelcast.functions.parsing import plain_number, strict_iso_date
from panelcast.models.poly import poly_fit, poly_fitted
from panelcast.operators.evaluate import acf
from panelcast.plans import county, streaming_jobs
from panelcast.sources import store


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_single_file_and_a_folder_alike(spark, tiny):
    want = _rows(county.county_current_reports(spark, tiny))
    folder = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{tiny}/county_reports.parquet").repartition(3).write.parquet(f"{folder}/county_reports.parquet")
    for root in (tiny, folder):
        table = streaming_jobs.stream_county_upsert(spark, root)
        assert _rows(table.select(county.county_current_reports(spark, tiny).columns)) == want
    assert _rows(streaming_jobs.stream_daily_load_counts(spark, folder)) == _rows(streaming_jobs.stream_daily_load_counts(spark, tiny))


def test_an_unreadable_commit_log_stops_a_merge(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "p")
    store.write_partitions(spark.createDataFrame([(1, "a")], "k int, m string"), path, "m")
    log = os.path.join(path, store.COMMITS)
    hidden = os.stat(log).st_mode
    for name in os.listdir(log):
        if name.endswith(".txt"):  # contents that no longer fit their checksum
            with open(os.path.join(log, name), "a") as f:
                f.write("damaged for the test")
    with pytest.raises(Exception):
        store.read_partitions(spark, path, "m", "k int").count()
    assert os.stat(log).st_mode == hidden


def test_versions_are_numbered(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    names = [store.write_table(spark.range(n + 1), path) for n in range(11)]
    assert names == sorted(names) and store.read_table(spark, path).count() == 11


def test_polynomial_of_clustered_dates(spark):
    days = [*range(30), 429]
    y = [100.0 + 3 * d + (d % 7) for d in days]
    start = dt.date(2021, 1, 1)
    p = spark.createDataFrame([("a", start + dt.timedelta(d), d, v) for d, v in zip(days, y)], "k string, ds date, x int, y double")
    p = p.union(spark.createDataFrame([("b", start, 0, 1.0)], p.schema))
    models = poly_fit(p, ["k"], 9)
    assert {r["k"]: r["status"] for r in models.collect()} == {"a": "ok", "b": "too_short"}
    got = [r["fit"] for r in poly_fitted(p.where("k = 'a'"), models, ["k"], 9).orderBy("ds").collect()]
    want = np.polynomial.Legendre.fit(days, y, 9)(np.array(days))
    assert np.abs(np.array(got) - want).max() <= 1e-6 * max(y)


def test_constant_series_have_no_autocorrelation(spark):
    start = dt.date(2021, 1, 1)
    p = spark.createDataFrame([(str(v), start + dt.timedelta(i), v) for v in (7.7, 12345.1) for i in range(9)], "k string, ds date, y double")
    assert [r["acf"] for r in acf(p, ["k"], 3).collect()] == [None] * 6


def test_a_trailing_newline_is_no_part_of_a_number_or_date(spark):
    df = spark.createDataFrame([("123\n", "2021-01-01\n"), ("123", "2021-01-01")], "n string, d string")
    assert [tuple(r) for r in df.select(plain_number("n"), strict_iso_date("d")).collect()] == [(None, None), (123.0, dt.date(2021, 1, 1))]
