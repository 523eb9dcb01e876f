"""Shipping the package to the Python workers."""

from __future__ import annotations

import panelcast
from panelcast.operators import evaluate


def test_ship_once_per_application(spark):
    panelcast.ship_to_executors(spark)
    panelcast.ship_to_executors(spark)
    assert spark.sparkContext.applicationId in panelcast._SHIPPED
    df = spark.createDataFrame([([0.5, -0.1],)], "r array<double>")
    got = df.select(evaluate._durbin_levinson_batch("r").alias("p")).first()["p"]
    assert abs(got[0] - 0.5) < 1e-12
