"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.tables import fresh_path

# White space between words: blank, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"

# ASCII other than letters and digits separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in lower case, as UTF-8; none for a null."""
    return (text or "").lower().encode().translate(WORD_BYTES).split()


def in_groups(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``: a step that turns texts into lists of words
    then holds few of them at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor repeats no earlier step.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def document_ref(id_col: str, text_col: str) -> Column:
    """What identifies a document: its id and a hash of its text.

    The struct orders by id (missing ids last), then by hash, so the smallest reference is
    the earliest document. Rows equal in id and text are one document; it is never null.
    """
    return F.struct(
        F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    )


def let(value: Column, body) -> Column:
    """``body`` over ``value``, which is computed once per row.

    A lambda that refers to an outer expression would compute it again for each element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
