"""Polynomial trend jobs against an independent least-squares fit (NumPy's
SVD-based Legendre fit on the same rows) and SQL for the row sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelcast.models import poly
from panelcast.plans import poly_trend as pt
from panelcast.plans.shared_sql import CURRENT_CTE, PANEL_CTE
from tests.compare import duckdb_rows


def _check_fit(out: pd.DataFrame, keys, degree, origin, fit_col="fit", y_col="y"):
    out = out.copy()
    out["x"] = [(d - origin).days for d in out["ds"]]
    for _, g in out.groupby(keys):
        g = g.sort_values("ds")
        ref = np.polynomial.Legendre.fit(g["x"].to_numpy(float), g[y_col].to_numpy(float), degree)
        want = ref(g["x"].to_numpy(float))
        scale = max(1.0, np.abs(g[y_col]).max())
        assert np.max(np.abs(g[fit_col].to_numpy(float) - want)) <= 1e-6 * scale


def test_county_poly9(spark, sf):
    out = pt.county_poly9_trend(spark, sf).toPandas()
    s = duckdb_rows(sf, "WITH " + CURRENT_CTE + """
        SELECT province, county, ds, y FROM s
        WHERE (province, county) IN (SELECT (province, county) FROM s GROUP BY ALL HAVING count(*) >= 10)""")
    assert len(out) == len(s)
    origin = duckdb_rows(sf, "WITH " + CURRENT_CTE + " SELECT min(ds) AS m FROM s")["m"][0].date()
    _check_fit(out, ["province", "county"], 9, origin)


def test_poly4_with_gaps(spark, sf):
    out = pt.province_poly4_trend_with_gaps(spark, sf).toPandas()
    p = duckdb_rows(sf, "WITH " + PANEL_CTE + " SELECT count(DISTINCT state) AS s, count(DISTINCT ds) AS d, min(ds) AS m FROM p")
    assert len(out) == p["s"][0] * p["d"][0]
    complete = out.groupby("state")["y"].apply(lambda v: v.notna().all())
    status = out.groupby("state")["status"].first()
    assert ((status == "ok") == complete).all()
    assert out.loc[out["status"] == "has_nulls", "fit"].isna().all()
    ok = out[out["status"] == "ok"]
    _check_fit(ok, ["state"], 4, p["m"][0].date())


def test_poly6_complete_dates_and_extrapolation(spark, sf):
    out = pt.province_poly6_complete_dates(spark, sf).toPandas()
    if out.empty:
        pytest.skip("no complete days at this scale")
    origin = min(out["ds"])
    _check_fit(out, ["state"], 6, origin)
    ext = pt.province_poly6_extrapolate_to_date(spark, sf).toPandas()
    assert (ext["label"] == ext["state"] + " (prediction)").all()
    for state, g in out.groupby("state"):
        x = np.array([(d - origin).days for d in g["ds"]], float)
        ref = np.polynomial.Legendre.fit(x, g["y"].to_numpy(float), 6)
        e = ext[ext["state"] == state].sort_values("ds")
        assert e["ds"].iloc[0] == max(g["ds"]) + pd.Timedelta(days=1)
        assert str(e["ds"].iloc[-1]) == "2023-04-30"
        xe = np.array([(d - origin).days for d in e["ds"]], float)
        assert np.allclose(e["yhat"], ref(xe), rtol=1e-6, atol=1e-6 * max(1.0, np.abs(g["y"]).max()))


def test_poly6_from_county_means(spark, sf):
    out = pt.province_poly6_from_county_means(spark, sf).toPandas()
    q = duckdb_rows(sf, "WITH " + CURRENT_CTE + """,
        q AS (SELECT province, report_date AS ds, avg(cases) AS y FROM r WHERE cases IS NOT NULL GROUP BY ALL)
        SELECT province, ds, y FROM q WHERE province IN (
          SELECT province FROM q GROUP BY province HAVING count(*) = (SELECT count(DISTINCT ds) FROM q))""")
    assert len(out) == len(q)
    if len(out):
        origin = duckdb_rows(sf, "WITH " + CURRENT_CTE + " SELECT min(report_date) AS m FROM r WHERE cases IS NOT NULL")["m"][0].date()
        _check_fit(out, ["province"], 6, origin)


def test_poly6_of_province_totals(spark, sf):
    out = pt.province_rollup_poly6(spark, sf).toPandas()
    q = duckdb_rows(sf, "WITH " + CURRENT_CTE + """
        SELECT province, report_date AS ds, coalesce(sum(cases), 0) AS y FROM r GROUP BY ALL""")
    assert len(out) == len(q) and out["y"].sum() == q["y"].sum()
    sizes = q.groupby("province")["ds"].nunique()
    assert (out["complete"] == out["province"].map(sizes == q["ds"].nunique())).all()
    long = out["province"].map(sizes) >= 7
    assert (out["fit"].notna() == long).all()
    _check_fit(out[long], ["province"], 6, q["ds"].min().date())


def test_solver_takes_arrays_of_numbers():
    """Days and values come as arrays: as pairs, a batch of long series would fill a worker's memory."""
    x = np.arange(5.0)
    found = poly._solve.func(pd.Series([x, x[:2]]), pd.Series([3 * x, x[:2]]), pd.Series([2, 2]))
    assert np.allclose(found[0], [6, 6, 0]) and found[1] is None
