"""Least-squares polynomial trend per series.

The regressor ``x`` (days since an origin) is mapped per series onto
``t in [-1, 1]`` and the polynomial is expressed in the Legendre basis
``P0(t) .. Pd(t)``. Normal equations on raw powers of day offsets are
hopeless (a condition number near 1e61 at degree 9 over a few years of days);
on the Legendre basis they stay well conditioned, and the fitted values are the
same polynomial.

Each series is gathered into one row and solved in an Arrow pandas UDF. Fitted values and extrapolations are
plain column expressions on the model's coefficients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelcast.operators.panel import _keys

def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    span = (hi - lo).cast("double")
    return F.when(span > 0, (F.lit(2.0) * x - lo - hi) / span).otherwise(F.lit(0.0))


def legendre(t: Column, degree: int) -> list[Column]:
    """``[P0(t), ..., P_degree(t)]``, each written out as a sum of powers of
    ``t`` with its fixed coefficients, so the expression of ``P_k`` grows
    linearly with ``k`` (the three-term recurrence would repeat ``P_(k-1)``
    and ``P_(k-2)`` inside every later polynomial)."""
    t = t.cast("double")
    powers = [F.lit(1.0), t] + [F.pow(t, j) for j in range(2, degree + 1)]
    basis = []
    for k in range(degree + 1):
        coefs = np.polynomial.legendre.leg2poly(np.eye(degree + 1)[k])
        terms = [F.lit(float(c)) * powers[j] for j, c in enumerate(coefs) if c != 0]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        basis.append(total)
    return basis


@pandas_udf(T.ArrayType(T.DoubleType()))
def _solve(xs: pd.Series, ys: pd.Series, degree: pd.Series) -> pd.Series:
    """Legendre coefficients of each series by singular value decomposition of
    its design matrix, which also serves series whose dates lie in clusters;
    NULL for a series with too few rows. Days and values come as two arrays of numbers: an array
    of pairs would take 20 times their memory in Python."""
    out = []
    for x, y, d in zip(xs, ys, degree):
        if len(x) <= d:
            out.append(None)
            continue
        t = (2 * x - x.min() - x.max()) / (np.ptp(x) or 1.0)
        design = np.polynomial.legendre.legvander(t, d)
        size = np.sqrt((design**2).sum(axis=0))
        coef = np.linalg.lstsq(design / size, y, rcond=len(x) * np.finfo(float).eps)[0]
        out.append((coef / size).tolist())
    return pd.Series(out, dtype=object)


def poly_fit(p: DataFrame, keys, degree: int, x: str = "x", y: str = "y") -> DataFrame:
    """Per series: ``n_obs``, ``x_lo``, ``x_hi``, ``coef`` (Legendre, on the
    series' own ``[x_lo, x_hi]``) and ``status``: ``too_short`` with fewer than
    ``degree + 1`` rows, else ``ok``.

    Rows with a null ``y`` are left out of the fit. ``p`` is a panel (unique
    on keys and ``ds``), so the number of rows is the number of distinct
    ``x``, and a gathered series is bounded by the time span.
    """
    keys = _keys(keys)
    value = F.col(y).cast("double")
    series = p.where(F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n_obs"), F.min(x).alias("x_lo"), F.max(x).alias("x_hi"),
        F.collect_list(F.struct(F.col(x).cast("double").alias("x"), value.alias("y"))).alias("_s"))
    status = F.when(F.col("n_obs") > degree, F.lit("ok")).otherwise(F.lit("too_short"))
    return series.select(*keys, "n_obs", "x_lo", "x_hi", _solve("_s.x", "_s.y", F.lit(degree)).alias("coef"), status.alias("status"))


def poly_value(x: Column, x_lo: Column, x_hi: Column, coef: Column, degree: int) -> Column:
    """The fitted polynomial at ``x`` (any ``x``, inside or beyond the fitted range)."""
    basis = legendre(_scaled(x, x_lo, x_hi), degree)
    terms = [coef.getItem(i) * b for i, b in enumerate(basis)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def poly_fitted(df: DataFrame, models: DataFrame, keys, degree: int, x: str = "x", out: str = "fit",
                how: str = "left") -> DataFrame:
    """``df`` with the model's value at each row's ``x``; NULL where the
    series has no usable model (``how="inner"`` keeps only series with a
    model row)."""
    keys = _keys(keys)
    m = models.select(*keys, F.col("x_lo").alias("_xlo"), F.col("x_hi").alias("_xhi"),
                      F.col("coef").alias("_coef"))
    joined = df.join(m, keys, how)
    value = poly_value(F.col(x), F.col("_xlo"), F.col("_xhi"), F.col("_coef"), degree)
    return joined.withColumn(out, value).drop("_xlo", "_xhi", "_coef")
