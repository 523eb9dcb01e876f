"""One LSTM for all series, trained across the cluster.

Every step, each task sums the gradient over the windows of its series, Spark adds the tasks'
sums up by parameter, and the driver takes one Adam step. Only the network (some 17,000
numbers) passes through the driver, whatever the number of series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.lstm_net import LSTMConfig, forward, init_params, loss_and_grad, windows
from panelcast.operators.panel import _keys

BATCH = 512  # windows in memory at a time; more no longer fit a core's cache


def loss_and_gradient(arrays: DataFrame, theta: np.ndarray, cfg: LSTMConfig, dtype=np.float64) -> tuple[float, np.ndarray]:
    """Mean squared error over the windows of all series of ``arrays``, and its gradient. Each batch
    is computed in ``dtype``, and their sums in double precision."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(theta) + 2)  # windows, squared error, gradient
        network = theta[None].astype(dtype)
        for batch in batches:
            for at in range(0, len(batch), BATCH // 64):
                parts = [windows(np.asarray(v, dtype), cfg.lookback) for v in batch["values"].iloc[at : at + BATCH // 64]]
                x, y = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                if len(y):
                    loss, grad = loss_and_grad(network, x[None], y[None], np.ones((1, len(y)), dtype), cfg)
                    total += len(y) * np.concatenate([[1.0], loss, grad[0]])
        yield pd.DataFrame({"sums": [total]})

    parts = arrays.select("values").mapInPandas(summed, "sums array<double>").select(F.posexplode("sums").alias("i", "v"))
    found = parts.groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy()
    if not len(found) or not found[0]:
        return 0.0, np.zeros(len(theta))
    return found[1] / found[0], found[2:] / found[0]


def fit_shared(arrays: DataFrame, cfg: LSTMConfig, seed: int = 1, rate: float = 0.01) -> np.ndarray:
    """Train on all windows at once for up to ``cfg.epochs`` steps; ends after ``cfg.patience`` steps
    without a lower loss and returns the network with the lowest. Gradients longer than 1 are cut
    to that length, as this kind of network can take off. Passes over the windows run in single
    precision, which halves their cost."""
    theta = init_params(np.random.default_rng(seed), cfg)
    best, kept, waited = np.inf, theta, 0
    m1, m2 = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, cfg.epochs + 1):
        loss, grad = loss_and_gradient(arrays, theta, cfg, np.float32)
        if loss < best:
            best, kept, waited = loss, theta, 0
        else:
            waited += 1
        if not np.isfinite(loss) or loss == 0 or waited == cfg.patience:
            break
        grad /= max(1.0, np.linalg.norm(grad))
        m1, m2 = 0.9 * m1 + 0.1 * grad, 0.999 * m2 + 0.001 * grad**2
        theta = theta - rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.999**step)) + 1e-7)
    return kept


def forecast_shared(arrays: DataFrame, theta: np.ndarray, keys, horizon: int, cfg: LSTMConfig) -> DataFrame:
    """``(keys, step, ds, z, yhat)`` of each series with ``cfg.lookback`` rows or more: the scaled
    forecast, fed back for the next step, and the same in the series' own units."""
    keys = _keys(keys)
    fields = [*keys, "last_ds", "y_min", "y_max"]
    source = arrays.where(F.col("n") >= cfg.lookback).select(*fields, F.slice("values", -cfg.lookback, cfg.lookback).alias("tail"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*fields).schema.fields)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = np.stack([*batch.pop("tail")]) if len(batch) else np.zeros((0, cfg.lookback))
            for _ in range(horizon):
                z = forward(theta[None], seen[None, :, -cfg.lookback :], cfg)[0]
                seen = np.column_stack([seen, z])
            yield batch.assign(path=[*seen[:, cfg.lookback :]])

    rows = source.mapInPandas(predict, f"{schema}, path array<double>").select(*fields, F.posexplode("path").alias("i", "z"))
    span = F.when(F.col("y_max") == F.col("y_min"), 1.0).otherwise(F.col("y_max") - F.col("y_min"))
    step = F.col("i") + 1
    return rows.select(*keys, step.alias("step"), F.date_add("last_ds", step).alias("ds"), "z", (F.col("y_min") + F.col("z") * span).alias("yhat"))
