"""Panel construction, alignment and reshaping.

A panel is a long DataFrame ``(keys..., ds date, y double)``, unique on
``(keys, ds)``. It stays long: a wide matrix is produced only for export.
Operators that need a panel-wide quantity (first date, number of series,
number of dates) read it through a scalar subquery, which Spark evaluates once
and folds into the plan instead of joining every row to a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.tables import fresh_path

ROWS_PER_TASK = 100_000


def _keys(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------- projections


def select_rename(df: DataFrame, keys, date: str, value: str) -> DataFrame:
    """Keep the key, date and value columns, naming the last two ``ds`` and ``y``."""
    return df.select(*[F.col(k) for k in _keys(keys)], F.col(date).alias("ds"), F.col(value).alias("y"))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have (Spark would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals a literal (exact text for strings)."""
    return df.where(F.col(col) == F.lit(value))


def filter_date_range(p: DataFrame, start, end, col: str = "ds") -> DataFrame:
    """Half-open range ``start <= ds < end``; the end day is excluded."""
    return p.where((F.col(col) >= F.lit(start).cast("date")) & (F.col(col) < F.lit(end).cast("date")))


def select_series(p: DataFrame, key: str, names) -> DataFrame:
    """One series or a list of them, by exact key text."""
    names = [names] if isinstance(names, str) else list(names)
    return p.where(F.col(key).isin(names))


def drop_null_values(p: DataFrame, value: str = "y") -> DataFrame:
    """Remove missing observations."""
    return p.dropna(subset=[value])


def check_min_samples(df: DataFrame, keys, value: str = "y", min_obs: int = 1, strict: bool = False) -> DataFrame:
    """Per series, its number of usable samples and ``ok`` or ``empty``.

    With ``strict`` the job fails on the first series below ``min_obs``.
    """
    keys = _keys(keys)
    out = df.groupBy(*keys).agg(F.count(value).alias("n_usable"))
    status = F.when(F.col("n_usable") < min_obs, F.lit("empty")).otherwise(F.lit("ok"))
    if strict:
        status = F.when(
            F.col("n_usable") < min_obs, F.raise_error(F.lit(f"a series has fewer than {min_obs} samples"))
        ).otherwise(F.lit("ok"))
    return out.withColumn("status", status)


# ------------------------------------------------------------- aggregations


def panel_mean(df: DataFrame, keys, date: str, value: str, agg: str = "mean") -> DataFrame:
    """One value per key and date; duplicates are averaged (or summed with
    ``agg='sum'``). Rows with a null key, date or value are left out, so a key
    or date with no value vanishes."""
    keys = _keys(keys)
    clean = df.where(F.col(date).isNotNull() & F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    fn = {"mean": F.avg, "sum": F.sum}[agg]
    return clean.groupBy(*[F.col(k) for k in keys], F.col(date).alias("ds")).agg(
        fn(F.col(value)).cast("double").alias("y")
    )


def distinct_keys(df: DataFrame, keys, order_by: str = "ds", limit: int | None = None) -> DataFrame:
    """The series in order of first appearance: ``first_ds`` and ``rank``
    (ties broken by key in binary order).

    With ``limit`` only the first ``limit`` series are ranked: a distributed
    top-n (each task keeps its best ``limit`` keys) feeds the final ranking,
    so no task ever holds more than ``limit`` keys per partition. Without it,
    the key table is sorted and numbered in parallel (:func:`number_rows`).
    """
    keys = _keys(keys)
    firsts = df.groupBy(*keys).agg(F.min(order_by).alias("first_ds"))
    if limit is None:
        return number_rows(firsts, ["first_ds", *keys], "rank").withColumn("rank", F.col("rank").cast("int"))
    firsts = firsts.orderBy("first_ds", *keys).limit(limit)
    w = Window.orderBy("first_ds", *keys)
    return firsts.withColumn("rank", F.row_number().over(w).cast("int"))


def first_series(p: DataFrame, keys, n: int = 1) -> DataFrame:
    """Rows of the first ``n`` series in order of first appearance, with
    ``first_ds`` and ``rank``."""
    keys = _keys(keys)
    ranked = distinct_keys(p, keys, limit=n)
    return p.join(ranked, keys, "inner")


def sort_panel(df: DataFrame, keys, date: str = "ds") -> DataFrame:
    """Ascending sort by keys, then date, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in _keys(keys)], F.asc_nulls_last(date))


def number_rows(df: DataFrame, order: Sequence, out: str = "line") -> DataFrame:
    """``df`` with the place of each row in the given order, from 1.

    The rows are sorted in ranges and written to the shared folder with their place in their
    range; the ranges' sizes then give what to add to it. No task sees all rows.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "numbered-rows")
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(offsets), "_range").select(*df.columns, place.alias(out))


def sum_by_date(df: DataFrame, date: str, measures: Sequence[str]) -> DataFrame:
    """Daily totals of the named measures over all places; an all-null day is 0."""
    return df.groupBy(F.col(date).alias("ds")).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]
    )


def sum_all_numeric(df: DataFrame, by: str) -> DataFrame:
    """As :func:`sum_by_date` over every numeric column; text columns are left out."""
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != by]
    return sum_by_date(df, by, measures)


# ------------------------------------------------------------- alignment


def _calendar_between(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))


def _fill_to_next(p: DataFrame, keys: list[str], fill: float | None, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Every series on all days from ``lo`` (or its first date) to ``hi`` (or its last), from one
    window: each row gives the days up to the next row, and the first one also those before it."""
    w = Window.partitionBy(*keys).orderBy("ds")
    last_day = F.coalesce(F.date_sub(F.lead("ds").over(w), 1), F.col("ds") if hi is None else hi)
    first_day = F.col("ds") if lo is None else F.when(F.row_number().over(w) == 1, lo).otherwise(F.col("ds"))
    days = p.withColumns({"_first": first_day, "_last": F.greatest(last_day, "ds")})
    days = days.withColumn("_day", _calendar_between(F.col("_first"), F.col("_last"))).drop("_first")
    filled = F.col("_day") != F.col("ds")
    others = [F.when(~filled, F.col(c)).alias(c) for c in p.columns if c not in (*keys, "ds", "y")]
    y = F.col("y") if fill is None else F.coalesce(F.col("y"), F.lit(float(fill)))
    gap = F.lit(None if fill is None else float(fill)).cast("double")
    return days.select(*keys, F.col("_day").alias("ds"), F.when(filled, gap).otherwise(y).alias("y"), *others, filled.alias("filled"))


def densify(p: DataFrame, keys, fill: float | None = 0.0, calendar: str = "observed", tasks: int | None = None) -> DataFrame:
    """Give every series every date of a calendar; holes get ``fill``.

    ``calendar``:
      * ``observed``: every date that any series has (a date no series has
        stays absent), from the panel's first to last date;
      * ``daily``: every day from the panel's first to last date;
      * ``series``: every day from each series' own first to last date.

    The output carries ``filled`` (true on added rows). With ``series`` and
    ``daily``, each row gives the days up to the next one, so nothing is joined.
    With ``observed``, each series' dates are generated with ``sequence`` on its
    own row, so no key table is crossed with a date table; observed dates are
    kept by a semi join against the distinct date list, whose size is bounded by
    the time span. ``tasks`` deals the series of a ``daily`` calendar into so
    many tasks (see :func:`task_count`).
    """
    keys = _keys(keys)
    if calendar == "series":
        return _fill_to_next(p, keys, fill)
    lo = p.select(F.min("ds")).scalar()
    hi = p.select(F.max("ds")).scalar()
    if calendar == "daily" and keys:
        dated = p.where(F.col("ds").isNotNull())
        return _fill_to_next(dated.repartition(tasks, *keys) if tasks else dated, keys, fill, lo, hi)
    series = p.select(*keys).distinct() if keys else p.sparkSession.range(1).select()
    grid = series.select(*keys, _calendar_between(lo, hi).alias("ds"))
    if calendar == "observed":
        grid = grid.join(p.select("ds").distinct(), "ds", "left_semi")
    elif calendar != "daily":
        raise ValueError(f"unknown calendar {calendar!r}")
    joined = grid.join(p.withColumn("_seen", F.lit(True)), [*keys, "ds"], "left")
    y = F.col("y") if fill is None else F.coalesce(F.col("y"), F.lit(float(fill)))
    others = [c for c in p.columns if c not in (*keys, "ds", "y")]
    return joined.select(*keys, "ds", y.alias("y"), *others, F.col("_seen").isNull().alias("filled"))


def densify_zero_fill(p: DataFrame, keys, fill: float | None = 0.0, calendar: str = "observed") -> DataFrame:
    """:func:`densify` without the ``filled`` flag."""
    return densify(p, keys, fill, calendar).drop("filled")


def complete_dates(p: DataFrame, keys) -> DataFrame:
    """Keep the dates on which every series of the panel has a value."""
    keys = _keys(keys)
    n_series = p.select(F.count_distinct(*keys) if keys else F.lit(1)).scalar()
    counted = p.where(F.col("y").isNotNull()).groupBy("ds").agg(F.count("*").alias("_n"))
    kept = counted.where(F.col("_n") == n_series).select("ds")
    return p.join(kept, "ds", "left_semi").select(*p.columns)


def complete_series(p: DataFrame, keys) -> DataFrame:
    """Keep the series that have a value on every date of the panel."""
    keys = _keys(keys)
    n_dates = p.select(F.count_distinct("ds")).scalar()
    counted = p.where(F.col("y").isNotNull()).groupBy(*keys).agg(F.count_distinct("ds").alias("_n"))
    kept = counted.where(F.col("_n") == n_dates).select(*keys)
    return p.join(kept, keys, "left_semi").select(*p.columns)


# ------------------------------------------------------------- reshaping


def pivot_wide(p: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Date x series matrix for export; absent cells are NULL. The series
    names are passed in so Spark does not have to discover them."""
    return p.groupBy("ds").pivot(key, list(values)).agg(F.avg("y")).orderBy("ds")


def day_columns(df: DataFrame, prefix: str = "d") -> list[str]:
    """Columns named ``<prefix>YYYY_MM_DD`` (one per day in a wide file)."""
    import re

    pat = re.compile(rf"^{re.escape(prefix)}\d{{4}}_\d{{2}}_\d{{2}}$")
    return [c for c in df.columns if pat.match(c)]


def unpivot_dates(wide: DataFrame, id_cols: Sequence[str], fmt: str = "'d'yyyy_MM_dd",
                  value_name: str = "cases", date_cols: Sequence[str] | None = None,
                  keep_nulls: bool = False) -> DataFrame:
    """Turn one column per day into rows ``(id_cols..., ds, value)``.

    The header text is parsed with ``fmt``. ``unpivot`` is a narrow
    transformation (no shuffle); ``DataFrame.transpose`` would collect. The
    wide frame is unpivoted directly: every extra step on a frame with
    thousands of columns costs a full analysis of its plan.
    """
    date_cols = list(date_cols) if date_cols is not None else day_columns(wide)
    long = wide.unpivot(list(id_cols), date_cols, "_col", value_name)
    if not keep_nulls:
        long = long.where(F.col(value_name).isNotNull())
    return long.select(*id_cols, F.to_date("_col", fmt).alias("ds"), value_name)


def sum_wide_by_key(wide: DataFrame, key: str, date_cols: Sequence[str] | None = None,
                    fmt: str = "'d'yyyy_MM_dd", alias: str | None = None) -> DataFrame:
    """Roll rows up to their parent key in every day column, in long form:
    ``(key, ds, cases)``; nulls are ignored and an all-null cell sums to 0.

    The wide rows are unpivoted first, so the aggregate has one measure
    whatever the number of day columns, and partial aggregation applies.
    ``alias`` renames the key in the output.
    """
    long = unpivot_dates(wide, [key], fmt, "cases", date_cols, keep_nulls=True)
    out = long.groupBy(key, "ds").agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("cases"))
    return out.withColumnRenamed(key, alias) if alias else out


def spread_series(df: DataFrame, keys, partitions: int | None = None) -> DataFrame:
    """Hash-partition the rows of each series into one of ``partitions``
    tasks, for CPU-heavy per-series work that follows (a Python fit).

    The partitioning is on a hash of the keys rather than on the keys
    themselves: an input already partitioned on the keys (an aggregate's
    output) would otherwise let the optimizer drop the repartition, and
    adaptive execution would then merge that small shuffle into a single task
    and run every fit serially. An explicit partition count is not merged.

    The default count is twice the cluster's default parallelism (its total
    executor cores): the work is CPU-bound, so one or two tasks per core, with
    the extra tasks evening out series of unequal cost.
    """
    keys = _keys(keys)
    n = partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    bucket = F.xxhash64(*[F.col(k) for k in keys]) if keys else F.lit(0)
    return df.repartition(n, bucket)


def task_count(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """Into how many tasks to repartition ``df`` so that each gets about ``rows`` rows.

    Left to itself, adaptive execution merges tasks by compressed bytes. Sorted daily series shrink
    to a few bytes a row, so that one task would get millions of rows to sort. Rows read straight
    from Parquet files are counted from the files' footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def map_series(p: DataFrame, keys, fit, schema: str, partitions: int | None = None, value: str = "y") -> DataFrame:
    """Run ``fit`` on every series of a panel, spread over tasks.

    Each series (its non-null values, in date order) is first gathered into
    one row by a grouped aggregate: a daily series is bounded by the time
    span, whatever the data volume. The rows are spread by
    :func:`spread_series` and ``mapInPandas`` calls ``fit`` with one small
    pandas DataFrame ``(keys..., ds, y)`` per series; ``fit`` returns the
    output rows of that series as a pandas DataFrame matching ``schema``.
    """
    import pandas as pd

    keys = _keys(keys)
    packed = p.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("ds", F.col(value).cast("double").alias("v")))).alias("_s"))
    packed = packed.select(*keys, F.col("_s.ds").alias("_ds"), F.col("_s.v").alias("_y"))

    def run(batches):
        for pdf in batches:
            outs = []
            for row in pdf.itertuples(index=False):
                values = dict(zip(pdf.columns, row))
                one = pd.DataFrame({"ds": list(values["_ds"]), "y": list(values["_y"])})
                for k in keys:
                    one.insert(len(one.columns) - 2, k, values[k])
                outs.append(fit(one))
                if len(outs) == 32:  # a batch holds thousands of series
                    yield pd.concat(outs, ignore_index=True)
                    outs = []
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return spread_series(packed, keys, partitions).mapInPandas(run, schema)
