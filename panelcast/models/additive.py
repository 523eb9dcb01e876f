"""Additive trend and seasonality model per series.

``y(t) = g(t) + s(t) + e``: a piecewise-linear trend ``g`` whose rate may
change at potential changepoints, plus Fourier seasonality ``s``, fitted by
maximum a posteriori estimation as in Taylor and Letham (2018), *Forecasting
at Scale*:

* ``y`` is divided by its largest absolute value and time is mapped to
  ``[0, 1]`` over the history;
* 25 potential changepoints sit at evenly spaced history rows within the
  first 80% of the history; rate changes have a Laplace prior of scale 0.05
  (an L1 penalty), so most of them stay at zero;
* weekly seasonality of Fourier order 3, and yearly of order 10 when the
  history spans at least two years; coefficients have a normal prior of
  scale 10;
* base rate and offset have normal priors of scale 5 and the noise scale a
  half-normal prior of scale 0.5.

The L1 term is handled by iteratively reweighted ridge regression, alternated
with the closed-form update of the noise scale. Intervals (80% by default) are
a normal approximation: noise plus the variance of future rate changes that
occur as often, and as large on average, as in the history.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import _keys, map_series

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
INTERVAL = 0.8

_Z = {0.8: 1.2815515655446004, 0.9: 1.6448536269514722, 0.95: 1.959963984540054}


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        arg = 2.0 * math.pi * n * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


MOST_STEPS = 50_000
SMALLEST_CHANGE = 1e-8  # rate changes below it have a ridge prior instead of the Laplace prior


def _noise(n: int, rss: float) -> float:
    """The noise variance at the optimum of n log s + rss / (2 s^2) + s^2 / (2 * 0.5^2)."""
    return max((-n + math.sqrt(n * n + 16.0 * rss)) / 8.0, 1e-12)


def _leap(x, y, xtx, xty, ridge, cp: slice, w: np.ndarray, sigma2: float) -> tuple[np.ndarray, float]:
    """Where the reweighted steps lead, or ``(w, sigma2)`` if that is not found.

    Those steps take thousands of rounds to bring a rate change to zero. With the signs of the rate
    changes known, the optimum solves one linear system; where it contradicts a sign, that change
    becomes zero, and a zero that is pulled away gets the sign of the pull.
    """
    found, noise = w, sigma2
    sign = np.sign(w[cp])
    for _ in range(60):
        prec, pull = ridge.copy(), xty / noise
        prec[cp] = np.where(sign == 0, 1.0 / (CHANGEPOINT_SCALE * SMALLEST_CHANGE), 0.0)
        pull[cp] -= sign / CHANGEPOINT_SCALE
        try:
            new = np.linalg.solve(xtx / noise + np.diag(prec), pull)
        except np.linalg.LinAlgError:
            return w, sigma2
        change = new[cp]
        new_sign = np.where(sign == 0, np.where(np.abs(change) > SMALLEST_CHANGE, np.sign(change), 0.0),
                            np.where(change * sign > SMALLEST_CHANGE, sign, 0.0))
        new_noise = _noise(len(y), float(np.sum((y - x @ new) ** 2)))
        if np.array_equal(new_sign, sign) and np.max(np.abs(new - found)) < 1e-10 and abs(new_noise - noise) < 1e-13:
            return new, new_noise
        found, noise, sign = new, new_noise, new_sign
    return w, sigma2


class AdditiveFit:
    """A fitted model of one series; ``predict`` scores any dates."""

    def __init__(self, ds: pd.Series, y: np.ndarray, interval: float = INTERVAL):
        ds = pd.to_datetime(pd.Series(ds)).reset_index(drop=True)
        order = np.argsort(ds.to_numpy())
        self.ds = ds.iloc[order].reset_index(drop=True)
        y = np.asarray(y, dtype=float)[order]
        self.start = self.ds.iloc[0]
        span = (self.ds.iloc[-1] - self.start).days
        self.span = max(span, 1)
        self.scale = float(np.max(np.abs(y))) or 1.0
        self.yearly = span >= 730
        n = len(y)
        cp_rows = int(math.floor(n * CHANGEPOINT_RANGE))
        if n > 1 and cp_rows > 1:
            idx = np.unique(np.linspace(0, cp_rows - 1, min(N_CHANGEPOINTS, cp_rows - 1) + 1).round().astype(int))[1:]
        else:
            idx = np.zeros(0, dtype=int)
        self.changepoints = self._t(self.ds.iloc[idx]) if len(idx) else np.zeros(0)
        self.z = _Z.get(interval, 1.2815515655446004)
        self._fit(self._design(self.ds), y / self.scale)

    def _t(self, ds) -> np.ndarray:
        return ((pd.to_datetime(pd.Series(ds)) - self.start).dt.days.to_numpy(float)) / self.span

    def _design(self, ds) -> np.ndarray:
        t = self._t(ds)
        days = (pd.to_datetime(pd.Series(ds)) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
        a = (t[:, None] >= self.changepoints[None, :]).astype(float)
        trend = np.column_stack([np.ones_like(t), t, a * (t[:, None] - self.changepoints[None, :])])
        season = [_fourier(days, 7.0, WEEKLY_ORDER)]
        if self.yearly:
            season.append(_fourier(days, 365.25, YEARLY_ORDER))
        return np.column_stack([trend, *season])

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        n, p = x.shape
        n_cp = len(self.changepoints)
        cp = slice(2, 2 + n_cp)
        ridge = np.full(p, 1.0 / SEASONALITY_SCALE ** 2)
        ridge[:2] = 1.0 / 25.0
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        w[cp] = 0.0
        sigma2 = max(float(np.var(y - x @ w)), 1e-8)
        xtx, xty = x.T @ x, x.T @ y
        for step in range(MOST_STEPS):
            if n_cp and step >= 8 and step & (step - 1) == 0:  # 8, 16, 32, ...
                w, sigma2 = _leap(x, y, xtx, xty, ridge, cp, w, sigma2)
            prec = ridge.copy()
            # |d| / b  ~  d^2 / (2 b |d_old|): the reweighted ridge of an L1 prior.
            prec[cp] = 1.0 / (CHANGEPOINT_SCALE * np.maximum(np.abs(w[cp]), SMALLEST_CHANGE))
            w_new = np.linalg.solve(xtx / sigma2 + np.diag(prec), xty / sigma2)
            rss = float(np.sum((y - x @ w_new) ** 2))
            sigma2_new = _noise(n, rss)
            done = np.max(np.abs(w_new - w)) < 1e-9 and abs(sigma2_new - sigma2) < 1e-12
            w, sigma2 = w_new, sigma2_new
            if done:
                break
        else:
            w[:] = np.nan  # never settled: no forecast rather than an unfinished one
        w[cp] = np.where(np.abs(w[cp]) < 1e-6, 0.0, w[cp])
        self.w, self.sigma = w, math.sqrt(sigma2)
        self.rate_scale = float(np.mean(np.abs(w[cp]))) if n_cp else 0.0
        self.rate_freq = n_cp  # changepoints per unit of scaled time

    def predict(self, ds) -> pd.DataFrame:
        ds = pd.to_datetime(pd.Series(ds)).reset_index(drop=True)
        yhat = self._design(ds) @ self.w
        t = self._t(ds)
        h = np.maximum(t - 1.0, 0.0)
        trend_var = 2.0 * self.rate_freq * self.rate_scale ** 2 * h ** 3 / 3.0
        sd = np.sqrt(self.sigma ** 2 + trend_var)
        return pd.DataFrame({"ds": ds.dt.date, "yhat": yhat * self.scale,
                             "yhat_lower": (yhat - self.z * sd) * self.scale,
                             "yhat_upper": (yhat + self.z * sd) * self.scale})


def additive_forecast(p: DataFrame, keys, horizon: int = 30, interval: float = INTERVAL,
                      partitions: int | None = None) -> DataFrame:
    """Per series: ``(keys, ds, yhat, yhat_lower, yhat_upper, is_future)``
    over its history dates and ``horizon`` days after its last date. A series whose fit does not
    settle has nulls.

    Each series is gathered into one row (bounded by the time span) and the
    rows are spread over tasks (:func:`panelcast.operators.panel.map_series`).
    """
    keys = _keys(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in p.select(*keys).schema.fields)
    schema = key_schema + ", ds date, yhat double, yhat_lower double, yhat_upper double, is_future boolean"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        model = AdditiveFit(pdf["ds"], pdf["y"].to_numpy(float), interval)
        last = model.ds.iloc[-1]
        future = pd.Series(pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D"))
        out = model.predict(pd.concat([model.ds, future], ignore_index=True))
        out["is_future"] = [False] * len(model.ds) + [True] * horizon
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "ds", "yhat", "yhat_lower", "yhat_upper", "is_future"]]

    return map_series(p, keys, fit, schema, partitions)
