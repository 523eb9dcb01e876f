"""CSV feeds, growth, row numbers, kept forecasts and backtests against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import evaluate, growth, overlay, panel
from panelcast.plans import forecast_store, streaming_jobs
from panelcast.plans.backtest_jobs import rolling_backtest
from panelcast.sources import store
from panelcast.sources.csv import scan_csv_long, write_csv
from panelcast.sources.tables import COUNTY_REPORT_SCHEMA
from tests.compare import assert_same_rows

DAY = dt.date(2021, 1, 1)


def test_requests_for_one_series_are_spread(spark):
    requests = spark.createDataFrame([(i, "a" if i % 10 else "b") for i in range(500)], "request_id long, state string")
    lines = spark.createDataFrame([(k, v) for k in "abc" for v in range(4)], "state string, value int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        got = overlay.answers(requests, lines, "state")
        tasks = got.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got.count() == got.distinct().count() == 2000
    assert max(r["count"] for r in tasks) < 1000


def test_answers_repeat_an_overlay_row_for_many_requests(spark):
    requests = spark.createDataFrame([(i, "a") for i in range(2000)], "request_id long, state string")
    lines = spark.createDataFrame([("a", v) for v in range(20)], "state string, value int")
    got = overlay.answers(requests, lines, "state").collect()
    assert len(got) == len({*got}) == 40_000
    assert sum(a.value != b.value for a, b in zip(got, got[1:])) < 400


def test_texts_survive_csv(spark, tmp_path):
    texts = [None, "", " a ", 'q"x",\\', "two\nlines", "#c", "é", "\\", '"', '""', "\t"]
    df = spark.createDataFrame([*enumerate(texts)], "i int, t string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, scan_csv_long(spark, str(tmp_path / "out"), df.schema).collect())) == [*enumerate(texts)]


def test_row_numbers_follow_the_order(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 50), draw.choice("abcé")) for _ in range(5000)]
    got = panel.number_rows(spark.createDataFrame(rows, "a int, b string").repartition(7), ["b", "a"]).orderBy("line").collect()
    assert [r.line for r in got] == [*range(1, 5001)]
    assert [(r.b, r.a) for r in got] == sorted((b, a) for a, b in rows)


def test_all_series_are_ranked_by_first_appearance(spark):
    rows = [(k, DAY + dt.timedelta(d)) for k, d in [("b", 3), ("b", 9), ("a", 3), ("c", 1)]]
    ranked = panel.distinct_keys(spark.createDataFrame(rows, "k string, ds date"), "k")
    assert {r.k: r["rank"] for r in ranked.collect()} == {"c": 1, "a": 2, "b": 3}


def test_days_since_half_looks_at_every_earlier_day():
    draw = random.Random(4)
    for _ in range(200):
        totals = [draw.randint(0, 40) for _ in range(draw.randint(1, 30))]
        days = sorted(draw.sample(range(100), len(totals)))
        plain = [max((days[j] for j in range(i) if 2 * totals[j] <= t), default=None) for i, t in enumerate(totals)]
        assert growth.days_since_half(days, totals) == [None if p is None else d - p for d, p in zip(days, plain)]


def test_best_model_is_the_first_of_equals(spark):
    rows = [(1, 2.0, 2.0, 3.0), (2, 5.0, 1e-7, None), (3, None, None, 4.0)]
    got = evaluate.best_of(spark.createDataFrame(rows, "i int, a double, b double, c double"), ["a", "b", "c"], ["i"])
    assert {(r.i, r.model): (r.mse, r.best) for r in got.collect()} == {
        (1, "a"): (2.0, True), (1, "b"): (2.0, False), (1, "c"): (3.0, False),
        (2, "a"): (5.0, False), (2, "b"): (0.0, True), (3, "c"): (4.0, True),
    }


def plain_forecasts(days: list[dt.date], y: np.ndarray) -> dict[str, np.ndarray]:
    n = len(y)
    slope, start = np.polyfit(np.arange(n), y, 1) if n > 1 else (0.0, y[0])
    found = {"last": np.full(15, y[-1]), "linear": start + slope * (n + np.arange(15))}
    if n >= 8 and (days[-1] - days[0]).days == n - 1:
        z = np.diff(y, 2)
        lags = np.column_stack([z[4 - k : len(z) - k] for k in range(1, 5)])
        phi = np.linalg.pinv(lags.T @ lags, rcond=1e-10, hermitian=True) @ (lags.T @ z[4:])
        levels = [*y]
        for _ in range(15):
            levels.append(2 * levels[-1] - levels[-2] + phi @ np.diff(levels[-6:], 2)[::-1])
        found["arima"] = np.array(levels[n:])
    return found


def test_rolling_backtest_equals_separate_fits(spark):
    draw = random.Random(6)
    series = {}
    for key, keep in (("whole", 1.0), ("gaps", 0.8), ("sparse", 0.03), ("flat", 1.0)):
        level, series[key] = 10.0, {}
        for d in range(200):
            level += 0 if key == "flat" else draw.randint(0, 9)
            if draw.random() < keep:
                series[key][DAY + dt.timedelta(d)] = level
    rows = [(k, d, y) for k, s in series.items() for d, y in s.items()]
    got = {(r.k, r.cutoff, r.model): r for r in rolling_backtest(spark.createDataFrame(rows, "k string, ds date, y double"), ["k"]).collect()}
    expected = {}
    for key, s in series.items():
        for month in range(1, 13):
            cutoff = dt.date(2021, month, 1)
            days = sorted(d for d in s if cutoff - dt.timedelta(75) <= d < cutoff)
            scored = [i for i in range(15) if days and days[-1] + dt.timedelta(i + 1) in s]
            if scored:
                for model, f in plain_forecasts(days, np.array([s[d] for d in days])).items():
                    error = np.mean([(s[days[-1] + dt.timedelta(i + 1)] - f[i]) ** 2 for i in scored])
                    expected[key, cutoff, model] = (len(scored), error if error >= 1e-6 else 0.0)
    assert got.keys() == expected.keys()
    for key, (n, error) in expected.items():
        assert got[key].n_scored == n and got[key].mse == pytest.approx(error, rel=1e-6)


def test_only_changed_series_are_refitted(spark, tmp_path):
    at = lambda d: dt.datetime(2021, 3, d)
    report = lambda i, county, day, cases, loaded: (i, DAY + dt.timedelta(day), "P", county, None, cases, None, at(loaded))
    base = [report(100 * c + d, f"c{c}", d, d * d + c, 1) for c in range(6) for d in range(12)]
    batch = [report(900, "c1", 4, 99, 2), report(901, "c2", 12, 200, 2), report(1, "c3", 3, 7, 1)]  # the last one is older
    batch.append(report(903, "c4", 5, 29, 2))  # a correction that repeats the count
    tables = str(tmp_path / "reports"), str(tmp_path / "forecasts")
    frame = lambda rows: spark.createDataFrame(rows, COUNTY_REPORT_SCHEMA)
    forecast_store.create_forecasts(*tables, frame(base))
    before = store.partition_versions(spark, tables[1])
    assert {r.county for r in forecast_store.refresh_forecasts(*tables, frame(batch)).collect()} == {"c1", "c2"}
    after = store.partition_versions(spark, tables[1])
    assert 1 <= sum(after[p] != v for p, v in before.items()) <= 2
    assert forecast_store.refresh_forecasts(*tables, frame(batch)).count() == 0
    assert store.partition_versions(spark, tables[1]) == after


def test_monitor_matches_sql(spark, sf):
    assert assert_same_rows(streaming_jobs.stream_forecast_monitor(spark, sf), sf, streaming_jobs.STREAM_FORECAST_MONITOR_SQL, 1e-7) > 0


def test_csv_files_stay_small_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("panelcast.sources.csv.CELLS", 20)
    write_csv(spark.range(95).selectExpr("id", "-id AS b").coalesce(1), str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    rows = [f.read_text().splitlines()[1:] for f in files]
    assert len(files) == 10 and sum(rows, []) == [f"{i},{-i}" for i in range(95)]
