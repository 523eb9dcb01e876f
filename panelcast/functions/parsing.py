"""Column expressions that turn raw feed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise under ANSI mode: text that does not parse
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: one or more digits, optionally '.' and more digits.
PLAIN_NUMERAL = r"^[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date written exactly as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c: str | Column) -> Column:
    """The date named by text written exactly ``YYYY-MM-DD``, else NULL.

    The shape check rejects blanks and one-digit fields; ``try_to_date`` then
    rejects days that do not exist, such as ``2021-02-30``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def plain_number(c: str | Column) -> Column:
    """The value of a plain decimal numeral as a double, else NULL.

    ``NaN``, ``n/a``, ``<5``, empty text and NULL all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMERAL), c.try_cast("double"))


def parse_dates(df, col: str, fmt: str | None = None, strict: bool = True):
    """Replace a text column by a date column.

    With ``strict`` a text that does not parse raises (ANSI ``to_date``);
    otherwise it becomes NULL.
    """
    c = F.col(col)
    if strict:
        parsed = F.to_date(c, fmt) if fmt else F.to_date(c)
    else:
        parsed = F.try_to_date(c, fmt) if fmt else F.try_to_date(c)
    return df.withColumn(col, parsed)


def coerce_numeric(df, col: str):
    """Replace a column by its numeric value; anything that is not a finite
    number becomes NULL (the text ``NaN`` survives a bare cast, so NaN is
    mapped to NULL explicitly)."""
    v = F.col(col).try_cast("double")
    return df.withColumn(col, F.when(~F.isnan(v), v))
