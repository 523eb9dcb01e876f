"""Repaired totals, growth phases, feed levels, silences and chosen forecasts against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import feed, growth, phases
from panelcast.plans import streaming_jobs
from panelcast.plans.backtest_jobs import best_model_forecast, rolling_backtest
from panelcast.sources.tables import COUNTY_REPORT_SCHEMA
from panelcast.streaming import reports as streams
from tests.compare import assert_same_rows
from tests.test_feeds_and_backtests import plain_forecasts

DAY = dt.date(2021, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_repaired_totals_are_the_nearest_rising_ones():
    draw = random.Random(1)
    for _ in range(200):
        t = [draw.randint(-3, 20) for _ in range(draw.randint(1, 12))]
        mean = lambda i, j: sum(t[i : j + 1]) / (j + 1 - i)
        plain = [max(min(mean(i, j) for j in range(k, len(t))) for i in range(k + 1)) for k in range(len(t))]
        assert growth.nearest_rising(t) == pytest.approx(plain)


def test_repaired_totals_give_no_negative_cases(spark):
    rows = [("a", day(0), 5), ("a", day(4), 9), ("a", day(5), 7), ("a", day(6), 20), ("b", day(0), 3)]
    got = growth.repaired_totals(spark.createDataFrame(rows, "k string, ds date, cases long"), "k").orderBy("k", "ds")
    assert [tuple(r)[3:] for r in got.collect()] == [
        (5.0, 5.0, False), (8.0, 3.0, True), (8.0, 0.0, True), (20.0, 12.0, False), (3.0, 3.0, False),
    ]
    assert growth.repaired_totals(spark.createDataFrame([], "k string, ds date, cases long"), "k").count() == 0


def cheapest(y: np.ndarray) -> float:
    """The cost of the best split, by trying every last phase."""
    if not len(y):
        return 0.0
    costs = [np.inf]
    for start in range(len(y) - 3):
        x = np.arange(start, len(y))
        left = y[start:] - np.polyval(np.polyfit(x, y[start:], 1), x)
        costs.append(cheapest(y[:start]) + left @ left + 3)
    return min(costs)


def test_no_split_is_cheaper():
    draw = np.random.default_rng(3)
    for n in range(4, 17):
        y = draw.normal(0, 3, n) + np.where(np.arange(n) < n // 2, np.arange(n) * 4.0, 0)
        cost, found = phases.best_split(y)
        assert cost == pytest.approx(cheapest(y))
        assert [f[0] for f in found] == [0, *[f[1] for f in found[:-1]]] and found[-1][1] == n
        assert cost == pytest.approx(sum(((y[a:b] - fit) ** 2).sum() + 3 for a, b, _, fit in found))
        assert all(b - a >= 4 for a, b, _, _ in found)


def test_phases_of_whole_weeks(spark):
    totals = {d: 10 * d for d in range(0, 70) if d % 5}
    rows = [("a", day(d), float(t)) for d, t in totals.items()] + [("short", day(d), 1.0) for d in range(20)]
    got = phases.growth_phases(spark.createDataFrame(rows, "k string, ds date, y double"), "k").orderBy("ds").collect()
    last = lambda when: totals[max(d for d in totals if d <= when)]
    sundays = [d for d in range(8, 70) if day(d).isoweekday() == 7]
    assert [(r.k, r.ds) for r in got] == [("a", day(d)) for d in sundays]
    assert [r.y for r in got] == pytest.approx([np.log(1 + last(d) - last(d - 7)) for d in sundays])
    assert {r.phase for r in got} == {1} and len({r.cost for r in got}) == 1


def test_feed_levels_equal_plain_least_squares(spark):
    draw = random.Random(5)
    # Feed 3 counts double; feeds 8 and 9 share days with each other only, feed 7 with none.
    rows = [(f, s, day(d), draw.randint(0, 50) * (2.0 if f == 3 else 1.0)) for s in "ab" for d in range(12) for f in (1, 2, 3) if draw.random() < 0.6]
    rows += [(f, "c", day(d), draw.randint(5, 9) * 1.0) for d in range(4) for f in (8, 9, 9)] + [(7, "d", DAY, 4.0)]
    source = spark.createDataFrame(rows, "source_id long, state string, ds date, value double")
    got = {(r.state, r.ds): r for r in feed.feed_adjusted_panel(source.withColumn("reason", F.lit(None).cast("string"))).collect()}
    cells, feeds = sorted({r[1:3] for r in rows}), sorted({r[0] for r in rows})
    in_cell = np.array([[r[1:3] == c for c in cells] for r in rows], dtype=float)
    of_feed = np.array([[r[0] == f for f in feeds] for r in rows], dtype=float)
    logs = np.log1p([r[3] for r in rows])
    day_mean = in_cell / in_cell.sum(0)
    within = lambda v: v - in_cell @ (day_mean.T @ v)
    levels = np.linalg.lstsq(within(of_feed), within(logs), rcond=1e-10)[0]
    expected = np.expm1(day_mean.T @ (logs - of_feed @ levels))
    assert got.keys() == set(cells)
    for i, cell in enumerate(cells):
        members = [r for r in rows if r[1:3] == cell]
        assert got[cell].y == pytest.approx(expected[i], rel=1e-6, abs=1e-6)
        assert got[cell].y_plain == pytest.approx(np.mean([r[3] for r in members]))
        assert got[cell].feeds == len({r[0] for r in members})


def test_silent_counties_match_sql(spark, data_dir, sf):
    for root in (sf, f"{data_dir}/sf0.001"):
        assert_same_rows(streaming_jobs.stream_silent_counties(spark, root), root, streaming_jobs.STREAM_SILENT_COUNTIES_SQL)


def test_late_reports_end_silences_after_a_restart(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "days", "checkpoint"))

    def receive(*reports):
        rows = [(i, day(d), "P", county, code, None, None, dt.datetime(2021, 3, 1)) for i, (county, d, code) in enumerate(reports)]
        spark.createDataFrame(rows, COUNTY_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        streams.record_report_days(streams.read_report_stream(spark, landing), table, checkpoint).awaitTermination()
        return {(r.county, r.last_day, r.resumed, r.days) for r in streams.silences(streams.report_day_table(spark, table)).collect()}

    assert receive(("a", 0, "1"), (" b ", 20, "2"), ("c", 90, None)) == {("a", day(0), None, 20)}
    assert receive(("a", 10, "1"), ("b", 20, "2")) == {("a", day(0), day(10), 10), ("a", day(10), None, 10)}
    assert receive(*[("a", d, "1") for d in (3, 6, 9, 13, 16, 19)]) == set()


def test_chosen_forecasts_follow_past_errors(spark):
    draw = random.Random(8)
    series = {}
    for key, keep in (("whole", 1.0), ("gaps", 0.7), ("new", 1.0), ("line", 1.0), ("ended", 1.0)):
        level, series[key] = 10.0, {}
        for d in range(195 if key == "new" else 0, 90 if key == "ended" else 200):
            level += 3 if key == "line" else draw.randint(0, 9)
            if draw.random() < keep:
                series[key][day(d)] = level
    rows = spark.createDataFrame([(k, d, y) for k, s in series.items() for d, y in s.items()], "k string, ds date, y double")
    cutoff = day(200)
    past = rolling_backtest(rows, ["k"]).collect()
    got = best_model_forecast(rows, ["k"], F.lit(cutoff)).orderBy("k", "step").collect()
    assert {r.k for r in got} == {"whole", "gaps", "new", "line"} and len(got) == 60

    def forecasts(s, until):
        days = sorted(d for d in s if until - dt.timedelta(75) <= d < until)
        return days[-1], plain_forecasts(days, np.array([s[d] for d in days]))

    for key in ("whole", "gaps", "new", "line"):
        s, mine = series[key], [r for r in got if r.k == key]
        last, final = forecasts(s, cutoff)
        errors = {c: {r.model: r.mse for r in past if (r.k, r.cutoff) == (key, c)} for c in {r.cutoff for r in past if r.k == key}}
        whole = [e for e in errors.values() if final.keys() <= e.keys()]
        means = {m: np.mean([e[m] for e in whole]) for m in final} if whole else {"last": 0.0}
        model = next(m for m in means if means[m] <= min(means.values()) * (1 + 1e-6) + 1e-6)
        sizes = []
        for c in (c for c, e in errors.items() if model in e):
            end, f = forecasts(s, c)
            sizes += [abs(s[end + dt.timedelta(i + 1)] - f[model][i]) for i in range(15) if end + dt.timedelta(i + 1) in s]
        width = sorted(sizes)[-(-4 * len(sizes) // 5) - 1] if sizes else None
        assert [(r.step, r.ds, r.model) for r in mine] == [(i + 1, last + dt.timedelta(i + 1), model) for i in range(15)]
        assert [r.yhat for r in mine] == pytest.approx(final[model], rel=1e-6)
        if width is None:
            assert {(r.lower, r.upper) for r in mine} == {(None, None)}
        else:
            assert [r.upper - r.yhat for r in mine] == pytest.approx([width] * 15, rel=1e-6, abs=1e-6)
            assert [r.yhat - r.lower for r in mine] == pytest.approx([width] * 15, rel=1e-6, abs=1e-6)
