"""Removing text blocks that a document shares with an earlier one.

A block is a row of adjacent lines with enough words. Documents are matched by the shortest such
stretches of lines: each is looked up once, by its first holder, which becomes a partner of all
later documents with it. The document is then aligned with its partners by patience sorting,
beginning with the one that shares the rarest stretch, and the aligned blocks are deleted from
it. What is left is aligned again until no shared stretch remains, so moved and repeated blocks
go too, and no number of partners is too large.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import document_ref, in_groups, stored


def stretches(text: str, min_words: int) -> list[tuple[list[int], bytes]]:
    """The places and the text of the shortest stretches of ``min_words`` words that start or end
    at each line. Lines without a word are passed over."""
    lines = [(i, line) for i, x in enumerate(text.encode().split(b"\n")) if (line := x.strip())]
    total = [0]  # words before each line
    for _, line in lines:
        total.append(total[-1] + len(line.split()))
    least = max(1, min_words)
    found = {(a, bisect_left(total, n + least)) for a, n in enumerate(total) if n + least <= total[-1]}
    found |= {(bisect_right(total, n - least) - 1, b) for b, n in enumerate(total) if n >= least}
    return [([i for i, _ in lines[a:b]], b"\n".join(line for _, line in lines[a:b])) for a, b in sorted(found)]


def alignments(here: list[int], there: list[int]) -> list[list[int]]:
    """Deals shared stretches, at the places ``here`` in one text and ``there`` in the other, into
    alignments: the stretches of each, given by number, rise in both texts.

    This is patience sorting. A stretch joins the alignment that ends closest before it, which
    needs as few alignments as possible; each one is what the ones before it leave.
    """
    ends: list[int] = []  # where the alignments end, in rising order
    open_at: list[list[int]] = []
    found = []
    for i in sorted(range(len(here)), key=lambda i: (here[i], there[i])):
        at = bisect_left(ends, there[i]) - 1
        if at < 0:
            at = 0
            ends.insert(0, 0)
            open_at.insert(0, [])
            found.append(open_at[0])
        ends[at] = there[i]
        open_at[at].append(i)
    return found


def shared_blocks(partners: list[int], holders: list[int], there: list[int], places: list[list[int]]) -> tuple[list[int], int, int]:
    """The lines of a document in blocks that it shares with its partners, how many of these it
    took to find them, and the number of aligned blocks. Stretches with few holders are rare."""
    of_partner: dict[int, list[int]] = {}
    for i in sorted(range(len(partners)), key=lambda i: (holders[i], there[i], partners[i])):
        of_partner.setdefault(partners[i], []).append(i)
    gone: set[int] = set()
    sources = blocks = 0
    for shared in of_partner.values():
        left = [i for i in shared if not gone.issuperset(places[i])]
        sources += bool(left)
        for alignment in alignments([places[i][0] for i in left], [there[i] for i in left]):
            end = (-1, -1)
            for i in (left[k] for k in alignment):
                blocks += places[i][0] > end[0] or there[i] > end[1]
                end = (places[i][-1] + 1, there[i] + len(places[i]))
                gone.update(places[i])
    return sorted(gone), sources, blocks


BLOCKS = T.StructType().add("gone", T.ArrayType(T.IntegerType())).add("sources", T.LongType()).add("blocks", T.LongType())


@F.pandas_udf(BLOCKS)
def _shared_blocks(partners: pd.Series, holders: pd.Series, there: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = [shared_blocks(a.tolist(), b.tolist(), c.tolist(), [p.tolist() for p in d]) for a, b, c, d in zip(partners, holders, there, places)]
    return pd.DataFrame(rows, columns=BLOCKS.names)


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    def rest(text, gone):
        gone = {*gone}
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([None if t is None else rest(t, p) for t, p in zip(texts, places)], dtype=object)


def shared_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, gone, sources, blocks)`` per document with deleted lines: its reference, the places
    of those lines (from 0), with how many earlier documents they were aligned, and in how many blocks.

    Lines are split at newlines and compared exactly, without white space at their ends. Lines
    without a word never match and do not part a block.
    """
    source = docs.select(document_ref(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    schema = T.StructType([source.schema["doc"], T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("stretch", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in in_groups(batches):
            rows, places, hashes = [], [], []
            for row, text in enumerate(batch.column(1)):
                for where, lines in stretches(text.as_py(), min_words):
                    rows.append(row)
                    places.append(where)
                    hashes.append(xxh64_intdigest(lines) - (1 << 63))
            columns = [pa.array(places, pa.list_(pa.int32())), pa.array(hashes, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), *columns], names=schema.names)

    found = stored(source.mapInArrow(hashed, schema), "stretches")
    firsts = found.groupBy("stretch").agg(F.min(F.struct("doc", F.col("places")[0].alias("at"))).alias("first"), F.count("*").alias("holders"))
    # Stored, so that both sides of the join come from a plain shuffle and Spark can split a
    # very frequent stretch over several tasks.
    firsts = stored(firsts.where("holders > 1").select("stretch", "first.*", "holders").withColumnRenamed("doc", "partner"), "first-stretches")
    shared = found.join(firsts, "stretch").where("doc != partner").select("doc", F.xxhash64("partner").alias("partner"), "holders", "at", "places")
    columns = ["partner", "holders", "at", "places"]
    matches = shared.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("shared"))
    return matches.select("doc", _shared_blocks(*(F.col(f"shared.{c}") for c in columns)).alias("found")).select("doc", "found.*")


def drop_shared_lines(
    docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text", out: str = "line_dedup"
) -> DataFrame:
    """``docs`` with shortened texts and four more columns in the struct ``out``: ``n_lines`` before,
    ``n_removed``, ``n_sources`` and ``n_blocks``. A column of that name is replaced.

    Each shared block stays in the earliest document that has it, by id and then by text.
    An exact copy of ``min_words`` or more keeps no line with a word. Null texts stay null with 0 lines, an empty text is one
    line, rows equal in id and text are one document and treated alike, and an empty table
    gives no rows.
    """
    gone = shared_lines(docs, min_words, id_col, text_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), document_ref(id_col, text_col).alias("doc"))
    joined = rows.join(gone, "doc", "left")
    text = F.col("row").getField(text_col)
    cut = F.when(F.col("gone").isNotNull(), text)  # other texts need not go to Python
    joined = joined.withColumn("cut", _without(cut, F.coalesce("gone", F.array().cast("array<int>"))))
    kept = [
        (F.when(F.col("gone").isNull(), text).otherwise(F.col("cut")) if c == text_col else F.col("row").getField(c)).alias(c)
        for c in docs.columns
        if c != out
    ]
    report = F.struct(
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.coalesce("sources", F.lit(0)).alias("n_sources"),
        F.coalesce("blocks", F.lit(0)).alias("n_blocks"),
    )
    return joined.select(*kept, report.alias(out))
