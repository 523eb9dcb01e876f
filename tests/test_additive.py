"""Additive model: recovery of a known weekly pattern and trend break, and
the structure of the Spark jobs' output."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelcast.models import additive
from panelcast.models.additive import AdditiveFit
from panelcast.plans import seasonal_jobs


def test_recovers_weekly_pattern_and_trend_break():
    ds = pd.Series(pd.date_range("2021-01-01", periods=400, freq="D"))
    t = np.arange(400, dtype=float)
    weekly = np.array([0, 3, 5, 2, -1, -4, -5], float)[ds.dt.dayofweek.to_numpy()]
    trend = np.where(t < 200, 100 + 2 * t, 500 + 0.5 * (t - 200))
    rng = np.random.default_rng(0)
    y = trend + weekly + rng.normal(scale=0.5, size=400)
    fit = AdditiveFit(ds, y)
    pred = fit.predict(ds)
    assert np.sqrt(np.mean((pred["yhat"] - (trend + weekly)) ** 2)) < 1.5
    future = pd.Series(pd.date_range(ds.iloc[-1] + pd.Timedelta(days=1), periods=30, freq="D"))
    fc = fit.predict(future)
    slope = np.polyfit(np.arange(30), fc["yhat"], 1)[0]
    assert abs(slope - 0.5) < 0.15
    assert (fc["yhat_lower"] <= fc["yhat"]).all() and (fc["yhat"] <= fc["yhat_upper"]).all()
    width = fc["yhat_upper"] - fc["yhat_lower"]
    assert width.iloc[-1] >= width.iloc[0]


def test_province_and_national_jobs(spark, sf):
    out = seasonal_jobs.province_additive_forecast(spark, sf).toPandas()
    assert out[["yhat", "yhat_lower", "yhat_upper"]].notna().all().all()
    assert np.isfinite(out[["yhat", "yhat_lower", "yhat_upper"]].to_numpy()).all()
    assert ((out["yhat_lower"] <= out["yhat"]) & (out["yhat"] <= out["yhat_upper"])).all()
    nat = seasonal_jobs.national_additive_forecast(spark, sf).toPandas().sort_values("ds")
    assert nat["is_future"].sum() == 30
    hist = nat[~nat["is_future"]]
    y = seasonal_jobs.national_series(spark, sf).toPandas().sort_values("ds")
    assert len(hist) == len(y)
    resid = hist["yhat"].to_numpy() - y["y"].to_numpy()
    assert np.sqrt(np.mean(resid ** 2)) < 0.05 * np.abs(y["y"]).max()


def test_county_jobs_cover_every_series(spark, sf):
    from panelcast.plans.inputs import county_series

    out = seasonal_jobs.county_additive_forecast_at_scale(spark, sf).toPandas()
    s = county_series(spark, sf).toPandas()
    assert len(out) == len(s) + 30 * s.groupby(["province", "county"]).ngroups
    assert np.isfinite(out[["yhat", "yhat_lower", "yhat_upper"]].to_numpy()).all()
    assert ((out["yhat_lower"] <= out["yhat"]) & (out["yhat"] <= out["yhat_upper"])).all()


def test_unfinished_fits_give_no_forecast(monkeypatch):
    ds = pd.Series(pd.date_range("2021-01-01", periods=60))
    y = np.arange(60.0) + 5 * np.sin(np.arange(60) / 4)
    assert additive.AdditiveFit(ds, y).predict(ds)["yhat"].notna().all()
    monkeypatch.setattr(additive, "MOST_STEPS", 2)
    assert additive.AdditiveFit(ds, y).predict(ds)["yhat"].isna().all()


def test_rate_changes_settle_in_few_steps(monkeypatch):
    """Reweighting alone takes 80 steps for this series with a clear and a faint break."""
    solve, solved = np.linalg.solve, []
    monkeypatch.setattr(np.linalg, "solve", lambda *a: solved.append(1) or solve(*a))
    days = np.arange(700)
    y = days + 2.0 * np.maximum(days - 300, 0) + 0.02 * np.maximum(days - 450, 0) + 5 * np.sin(days * days)
    model = additive.AdditiveFit(pd.Series(pd.date_range("2021-01-01", periods=700)), y)
    assert np.isfinite(model.w).all() and len(solved) < 40
