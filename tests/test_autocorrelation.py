"""Autocorrelation and partial autocorrelation on hand-computed series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.operators import evaluate


def _panel(spark, values, key="a"):
    ds = pd.date_range("2021-01-01", periods=len(values), freq="D").date
    pdf = pd.DataFrame({"state": key, "ds": ds, "y": [float(v) for v in values]})
    return spark.createDataFrame(pdf, "state string, ds date, y double")


def test_acf_and_pacf_of_one_to_five(spark):
    p = _panel(spark, [1, 2, 3, 4, 5])
    acf = evaluate.acf(p, ["state"], 40).orderBy("lag").toPandas()
    assert list(acf["lag"]) == [1, 2, 3, 4]
    assert math.isclose(acf["acf"][0], 0.4) and math.isclose(acf["acf"][1], -0.1)
    pacf = evaluate.pacf(evaluate.acf(p, ["state"], 40), ["state"]).orderBy("lag").toPandas()
    assert math.isclose(pacf["pacf"][0], 0.4)
    assert math.isclose(pacf["pacf"][1], -13 / 42)


def test_constant_series_has_null_correlations(spark):
    p = _panel(spark, [3, 3, 3, 3], key="flat")
    acf = evaluate.acf(p, ["state"], 40)
    assert acf.where(F.col("acf").isNotNull()).count() == 0
    pacf = evaluate.pacf(acf, ["state"])
    assert pacf.count() == 3 and pacf.where(F.col("pacf").isNotNull()).count() == 0


def test_pacf_matches_yule_walker_solutions(spark):
    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(size=200))
    p = _panel(spark, y)
    acf = evaluate.acf(p, ["state"], 10).orderBy("lag").toPandas()["acf"].to_numpy()
    pacf = evaluate.pacf(evaluate.acf(p, ["state"], 10), ["state"]).orderBy("lag").toPandas()["pacf"].to_numpy()
    r = np.concatenate([[1.0], acf])
    for k in range(1, 11):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert math.isclose(phi[-1], pacf[k - 1], rel_tol=1e-8, abs_tol=1e-10)
