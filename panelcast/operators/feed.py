"""Validating the province text feed and building the province panel from it.

The feed arrives as text: ``(source_id, date, state, cases)``. A row is
usable when its state is a known province name (exact text), its date is a
real ``YYYY-MM-DD`` day and its count is a plain decimal numeral. Rejected
rows are kept with the first reason they fail, so nothing disappears silently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import plain_number, strict_iso_date

FEED_COLUMNS = ["source_id", "date", "state", "cases"]


def classify_feed(feed: DataFrame, provinces: DataFrame) -> DataFrame:
    """The feed with ``ds``, ``value`` and ``reason`` (NULL for a valid row).

    The province list is a dimension table of one row per province; the join
    to it is planned by Spark, which broadcasts it after checking its size.
    """
    names = provinces.select(F.col("province_name").alias("_name"), F.lit(True).alias("_known")).distinct()
    joined = feed.join(names, feed["state"] == names["_name"], "left")
    ds = strict_iso_date("date")
    value = plain_number("cases")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_state"))
        .when(ds.isNull(), F.lit("bad_date"))
        .when(value.isNull(), F.lit("bad_value"))
    )
    return joined.select(*FEED_COLUMNS, ds.alias("ds"), value.alias("value"), reason.alias("reason"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected feed row, as given, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def panel_mean(classified: DataFrame) -> DataFrame:
    """One value per state and day: the mean of the valid values, so that
    repeated feeds and resends are averaged (partial aggregation map-side)."""
    valid = classified.where(F.col("reason").isNull())
    return valid.groupBy("state", "ds").agg(F.avg("value").alias("y"))


def sample_status(feed: DataFrame) -> DataFrame:
    """Per raw state text: number of usable samples and ``empty``/``ok``."""
    usable = strict_iso_date("date").isNotNull() & plain_number("cases").isNotNull()
    out = feed.groupBy("state").agg(F.count(F.when(usable, True)).alias("n_usable"))
    return out.withColumn("status", F.when(F.col("n_usable") == 0, F.lit("empty")).otherwise(F.lit("ok")))


def date_text_parse(feed: DataFrame) -> DataFrame:
    """Each distinct date text (NULL included) with its strict date and row count."""
    out = feed.groupBy(F.col("date").alias("date_text")).agg(F.count("*").alias("rows"))
    return out.select("date_text", strict_iso_date("date_text").alias("ds"), "rows")


def value_text_coerce(feed: DataFrame) -> DataFrame:
    """Each distinct count text (NULL included) with its numeric value and row count."""
    out = feed.groupBy(F.col("cases").alias("cases_text")).agg(F.count("*").alias("rows"))
    return out.select("cases_text", plain_number("cases_text").alias("value"), "rows")


def _feed_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve for one level per feed; of equally good solutions, the one nearest to zero."""
    feeds, place = np.unique(pairs["source_id"], return_inverse=True)
    equations, right = np.zeros((len(feeds), len(feeds))), np.zeros(len(feeds))
    equations[place, np.searchsorted(feeds, pairs["other"])] = pairs["weight"]
    np.add.at(right, place, pairs["excess"])
    return pd.DataFrame({"source_id": feeds, "level": np.linalg.pinv(equations, rcond=1e-10, hermitian=True) @ right})


def feed_adjusted_panel(classified: DataFrame) -> DataFrame:
    """``(state, ds, y, y_plain, feeds)``: the panel without the level at which each feed counts.

    Every valid row is explained as ``ln(1 + value) = day + feed``, with one number per state and
    day and one per feed, by least squares. ``y`` comes from the day's number alone; ``y_plain``
    is the plain mean. Days are eliminated first, so what is solved in one task has the size of
    the list of feeds, squared, whatever the number of rows.
    """
    valid = classified.where(F.col("reason").isNull())
    by_feed = valid.groupBy("state", "ds", "source_id").agg(
        F.count("*").alias("n"), F.sum(F.log1p("value")).alias("logs"), F.sum("value").alias("total")
    )
    days = by_feed.groupBy("state", "ds").agg(
        F.sum("n").alias("n"), F.sum("logs").alias("logs"), F.sum("total").alias("total"),
        F.collect_list(F.struct("source_id", "n", "logs")).alias("feeds"),
    )
    one = days.select(F.col("n").alias("day_n"), (F.col("logs") / F.col("n")).alias("mean"), "feeds", F.explode("feeds").alias("a"))
    both = one.select("day_n", "mean", "a", F.explode("feeds").alias("b"))
    same = F.col("a.source_id") == F.col("b.source_id")
    pairs = both.groupBy(F.col("a.source_id").alias("source_id"), F.col("b.source_id").alias("other")).agg(
        F.sum(F.when(same, F.col("a.n")).otherwise(0) - F.col("a.n") * F.col("b.n") / F.col("day_n")).alias("weight"),
        F.sum(F.when(same, F.col("a.logs") - F.col("a.n") * F.col("mean")).otherwise(0.0)).alias("excess"),
    )
    levels = pairs.groupBy().applyInPandas(_feed_levels, "source_id bigint, level double")
    explained = by_feed.join(levels, "source_id").groupBy("state", "ds").agg(
        (F.sum(F.col("logs") - F.col("n") * F.col("level")) / F.sum("n")).alias("day"),
        (F.sum("total") / F.sum("n")).alias("y_plain"), F.count("*").alias("feeds"),
    )
    y = F.expm1("day")
    return explained.select("state", "ds", F.when(F.abs(y) < 1e-6, 0.0).otherwise(y).alias("y"), "y_plain", "feeds")
