"""Labelled result lines and lookups over them.

An overlay is the long table behind a chart of many series:
``(keys..., kind, ds, value, label)`` with ``kind`` one of ``actual``,
``fit``, ``forecast`` or ``prediction``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.labels import series_label
from panelcast.operators.panel import _keys, task_count

OVERLAY_KINDS = ("actual", "fit", "forecast")
REQUESTS_PER_GROUP = 250
REQUESTS_PER_TASK = 5_000


def overlay_series(key: str | list[str], name=None, **lines: tuple[DataFrame, str]) -> DataFrame:
    """Union of labelled lines: ``kind=(df, value_column)`` for each kind.

    The label is the series name for actuals and the name with the kind's
    suffix otherwise (see :func:`panelcast.functions.labels.series_label`).
    The name is the key column, or the ``name`` expression for compound keys.
    """
    keys = _keys(key)
    name = F.col(keys[0]) if name is None else name
    parts = []
    for kind, (df, col) in lines.items():
        parts.append(df.select(*keys, F.lit(kind).alias("kind"), "ds",
                               F.col(col).cast("double").alias("value"),
                               series_label(name, kind).alias("label")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def complete_kinds(overlay: DataFrame, keys, kinds=OVERLAY_KINDS) -> DataFrame:
    """The keys whose overlay has rows of every kind in ``kinds``."""
    keys = _keys(keys)
    present = overlay.where(F.col("kind").isin(list(kinds))).groupBy(*keys).agg(
        F.count_distinct("kind").alias("_k"))
    return present.where(F.col("_k") == len(kinds)).select(*keys)


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without white space at their ends and without case, by Unicode's rules."""
    return names.str.strip().str.casefold()


def match_names(requests: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``requests`` with the names that their ``key`` means, and ``normalised``.

    A text that is a name of ``names`` means that one. Any other means every name that equals
    it apart from case and outer white space (``normalised`` is true); one that equals none is
    left out.
    """
    exact = requests.join(names, key, "left_semi").withColumn("normalised", F.lit(False))
    typed = requests.join(names, key, "left_anti").withColumn("_folded", folded_name(key)).drop(key)
    loose = typed.join(names.select(key, folded_name(key).alias("_folded")), "_folded").drop("_folded")
    return exact.unionByName(loose.withColumn("normalised", F.lit(True)))


def answers(requests: DataFrame, overlay: DataFrame, key: str, request_id: str = "request_id") -> DataFrame:
    """Each request with all overlay rows of the series that it names.

    There are many times more answers than requests. They come in groups of requests for one
    series, with each overlay row once for the whole group: in this order they take a small part of
    the space in a file that answers request by request take. As most requests may name one series,
    the groups are what is dealt into tasks.
    """
    groups = requests.groupBy(key).agg(F.ceil(F.count("*") / REQUESTS_PER_GROUP).alias("_groups"))
    group = F.pmod(F.xxhash64(request_id), F.col("_groups")).alias("_group")
    asked = F.struct(*[c for c in requests.columns if c != key])
    grouped = requests.join(groups, key).groupBy(key, group).agg(F.collect_list(asked).alias("_asked"))
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_groups") - 1))
    dealt = overlay.join(groups, key).withColumn("_group", numbers).drop("_groups")
    dealt = dealt.repartition(task_count(requests, REQUESTS_PER_TASK), key, "_group")
    # A merge join goes through the overlay rows one by one, so a task never holds more than one row's answers.
    both = dealt.join(grouped.hint("merge"), [key, "_group"])
    return both.select(key, F.inline("_asked"), *[c for c in overlay.columns if c != key])


def lookup_series(overlay: DataFrame, keys, names=None, kinds=OVERLAY_KINDS) -> DataFrame:
    """Overlay rows of the series that have every kind; ``names`` (exact key
    text) narrows the result and an unknown name gives no rows."""
    keys = _keys(keys)
    out = overlay.join(complete_kinds(overlay, keys, kinds), keys, "left_semi")
    if names is not None:
        names = [names] if isinstance(names, str) else list(names)
        out = out.where(F.col(keys[0]).isin(names))
    return out
