"""Labels and captions attached to result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that marks each kind of line in a labelled overlay; actuals carry the bare key.
KIND_SUFFIX = {"actual": "", "fit": " (fit)", "forecast": " (forecast)", "prediction": " (prediction)"}


def series_label(key: str | Column, kind: str | Column) -> Column:
    """The series key with the suffix of its line kind."""
    key = F.col(key) if isinstance(key, str) else key
    kind = F.lit(kind) if isinstance(kind, str) else kind
    suffix = F.coalesce(
        *[F.when(kind == F.lit(k), F.lit(s)) for k, s in KIND_SUFFIX.items()], F.lit("")
    )
    return F.concat(key, suffix)


def format_metric(name: str, value: str | Column, digits: int | None = 2) -> Column:
    """A ``name: value`` caption; NULL when the value is NULL.

    With ``digits`` the value is rounded half away from zero and printed with
    exactly that many decimals; with ``None`` it is printed unrounded.
    """
    v = F.col(value) if isinstance(value, str) else value
    if digits is None:
        text = v.cast("string")
    else:
        text = F.format_string(f"%.{digits}f", F.round(v, digits))
    return F.when(v.isNotNull(), F.concat(F.lit(f"{name}: "), text))
