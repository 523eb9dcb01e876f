"""Reading observation feeds delivered as CSV files with a header row.

With a declared schema nothing is inferred (and a malformed value becomes
NULL in permissive mode); without one, Spark infers types in an extra pass
over the files. Paths may be any file-system URI the cluster can read, a
folder or a glob, so a feed split into many files is read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.panel import unpivot_dates


# Nulls are written as nothing and empty texts as "", blanks at the ends are kept, quotes are
# doubled, and times keep their microseconds, so that a table survives the way through files.
DIALECT = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

EMPTY = "\0"  # what the reader gives for "", which it would otherwise take for a null


CELLS = 8_000_000  # of one file at most


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, in its row order from file to file.

    Quoted texts may hold line breaks, so one task has to read a whole file. Files are therefore
    kept small, however many rows a task writes.
    """
    df.write.options(**DIALECT, maxRecordsPerFile=max(CELLS // len(df.columns), 1)).csv(path)


def scan_csv_long(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A long CSV feed (one row per place and date)."""
    reader = spark.read.options(**DIALECT, multiLine=True, mode="PERMISSIVE", emptyValue=EMPTY)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    column = lambda c: F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`")
    return df.select(*map(column, df.columns))


def scan_csv_wide(spark: SparkSession, path: str, id_cols: Sequence[str], date_format: str = "M/d/yy",
                  value_name: str = "cases", long: bool = True) -> DataFrame:
    """A wide CSV feed: identifier columns, then one column per day whose
    header is a date in ``date_format``.

    The identifier columns are read as text and the day columns as integers
    (no inference pass). With ``long`` the day columns are turned into rows
    ``(id_cols..., ds, value)`` with the header parsed as the date; headers
    that contain ``/`` need no quoting this way, as no SQL text names them.
    """
    header = spark.read.options(**DIALECT).csv(path).columns
    day_cols = [c for c in header if c not in id_cols]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header if c in id_cols and c in header]
                          + [T.StructField(c, T.LongType()) for c in day_cols])
    ordered = T.StructType([schema[c] for c in header])
    wide = spark.read.options(**DIALECT, multiLine=True).schema(ordered).csv(path)
    if not long:
        return wide
    return unpivot_dates(wide, list(id_cols), date_format, value_name, date_cols=day_cols)

