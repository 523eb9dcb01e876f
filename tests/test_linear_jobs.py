"""Straight-line jobs: SQL where the result is fixed, properties where the
holdout members are open."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from panelcast.plans import linear_trend as lt
from tests.compare import assert_same_rows

CASES = [
    (lt.province_linear_forecast_30, lt.PROVINCE_LINEAR_FORECAST_30_SQL),
    (lt.province_backtest_linear, lt.PROVINCE_BACKTEST_LINEAR_SQL),
    (lt.forecast_slope_difference, lt.FORECAST_SLOPE_DIFFERENCE_SQL),
    (lt.forecast_connector, lt.FORECAST_CONNECTOR_SQL),
    (lt.county_backtest_linear_at_scale, lt.COUNTY_BACKTEST_LINEAR_AT_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_linear_job_matches_sql(spark, sf, job, sql):
    assert assert_same_rows(job(spark, sf), sf, sql, rel=1e-7) > 0


def test_holdout_mse_sizes_and_sign(spark, sf):
    out = lt.county_linear_holdout_mse(spark, sf).toPandas()
    n = out["n_train"] + out["n_test"]
    assert (out["n_test"] == np.ceil(0.2 * n).astype(int)).all()
    assert (out["mse"] >= 0).all()
    again = lt.county_linear_holdout_mse(spark, sf).toPandas()
    key = ["province", "county"]
    a = out.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert np.allclose(a["mse"], b["mse"])


def test_holdout_forecast_lies_on_a_training_line(spark, sf):
    out = lt.county_linear_holdout_forecast(spark, sf).orderBy("step").toPandas()
    assert list(out["step"]) == list(range(1, 31))
    assert out["test_mse"].nunique() == 1 and out["test_mse"].iloc[0] >= 0
    d = np.diff(out["yhat"].to_numpy())
    assert np.allclose(d, d[0], rtol=1e-9, atol=1e-6)
    assert all((b - a).days == 1 for a, b in zip(out["ds"][:-1], out["ds"][1:]))
    assert all(math.isfinite(v) for v in out["yhat"])


def _line(x, y):
    if len(x) < 2 or np.ptp(x) == 0:
        return 0.0, float(np.mean(y))
    slope, intercept = np.polyfit(x, y, 1)
    return slope, intercept


def test_holdout_mse_matches_brute_force(spark, sf):
    from panelcast.plans import county

    split = county.county_holdout_split(spark, sf).toPandas()
    series = county.series_row_index(spark, sf).toPandas()
    rows = split.merge(series, on=["province", "county", "ds", "pos"])
    got = lt.county_linear_holdout_mse(spark, sf).toPandas().set_index(["province", "county"])
    n_checked = 0
    for key, g in rows.groupby(["province", "county"]):
        if len(g) < 2:
            assert key not in got.index
            continue
        train, test = g[~g["is_test"]], g[g["is_test"]]
        slope, intercept = _line(train["pos"].to_numpy(float), train["y"].to_numpy(float))
        mse = float(np.mean((test["y"] - (intercept + slope * test["pos"])) ** 2))
        row = got.loc[key]
        assert row["n_train"] == len(train) and row["n_test"] == len(test)
        assert math.isclose(row["mse"], mse, rel_tol=1e-6, abs_tol=1e-6)
        n_checked += 1
    assert n_checked > 0


def test_holdout_split_sizes_and_positions(spark, sf):
    from panelcast.plans import county

    split = county.county_holdout_split(spark, sf).toPandas()
    for _, g in split.groupby(["province", "county"]):
        g = g.sort_values("ds")
        assert list(g["pos"]) == list(range(len(g)))
        assert int(g["is_test"].sum()) == math.ceil(0.2 * len(g))
    again = county.county_holdout_split(spark, sf).toPandas()
    key = ["province", "county", "ds"]
    assert split.sort_values(key)["is_test"].tolist() == again.sort_values(key)["is_test"].tolist()


def test_named_county_forecast_matches_brute_force(spark, sf):
    from panelcast.operators import evaluate, features
    from panelcast.plans.inputs import current_reports

    totals = features.row_index(lt.named_county_totals(current_reports(spark, sf)), ["county"])
    split = evaluate.holdout_split(totals, ["county"], 0.2, 42).toPandas().sort_values("ds")
    train, test = split[~split["is_test"]], split[split["is_test"]]
    slope, intercept = _line(train["pos"].to_numpy(float), train["y"].to_numpy(float))
    mse = float(np.mean((test["y"] - (intercept + slope * test["pos"])) ** 2))
    out = lt.county_linear_holdout_forecast(spark, sf).orderBy("step").toPandas()
    n = len(split)
    want = intercept + slope * (n + np.arange(1, 31) - 1)
    assert np.allclose(out["yhat"], want, rtol=1e-7, atol=1e-6)
    assert math.isclose(out["test_mse"].iloc[0], mse, rel_tol=1e-7, abs_tol=1e-6)
    assert out["ds"].iloc[0] == max(split["ds"]) + datetime.timedelta(days=1)
