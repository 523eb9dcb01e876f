"""Forecasts that add up, against a plain constrained least-squares solution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import reconcile

DAY = dt.date(2021, 1, 1)


def test_levels_carry_totals_forward(spark):
    rows = [("P", "a", 0, 5.0), ("P", "a", 2, 7.0), ("P", "b", 1, 1.0), ("Q", "a", 3, 4.0)]
    totals = spark.createDataFrame([(p, c, DAY + dt.timedelta(d), y) for p, c, d, y in rows], "province string, county string, ds date, y double")
    got = {}
    for r in reconcile.daily_levels(totals).orderBy("ds").collect():
        got.setdefault((r.level, r.province, r.county), []).append(r.y)
    assert got == {
        ("county", "P", "a"): [5, 5, 7, 7], ("county", "P", "b"): [0, 1, 1, 1], ("county", "Q", "a"): [0, 0, 0, 4],
        ("province", "P", ""): [5, 6, 8, 8], ("province", "Q", ""): [0, 0, 0, 4], ("country", "", ""): [5, 6, 8, 12],
    }


def test_forecasts_add_up_at_the_least_distance(spark):
    draw = np.random.default_rng(7)
    counties = [("P", "a"), ("P", "b"), ("P", "c"), ("Q", "a"), ("R", "x"), ("R", "y")]
    series = [("county", *c) for c in counties] + [("province", p, "") for p in "PQR"] + [("country", "", "")]
    sums = np.array([[float(level == "country" or (p == cp and c in ("", cc))) for cp, cc in counties] for level, p, c in series])
    base = {step: draw.normal(100, 30, len(series)) for step in (1, 2)}
    rows = [(*s, step, DAY, float(b)) for step, values in base.items() for s, b in zip(series, values)]
    got = reconcile.add_up(spark.createDataFrame(rows, "level string, province string, county string, step int, ds date, base double"))
    found = {(r.level, r.province, r.county, r.step): r.yhat for r in got.collect()}
    assert len(found) == len(rows)
    weight = 1 / np.sqrt(sums.sum(1))
    for step, values in base.items():
        best = sums @ np.linalg.lstsq(sums * weight[:, None], values * weight, rcond=None)[0]
        assert [found[(*s, step)] for s in series] == pytest.approx(best)
