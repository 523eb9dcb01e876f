"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of a document's word shingles,
so small edits change few bits. Two fingerprints within a distance of 2r have a fingerprint
within r of both. Each one therefore emits every variant in its ball of radius r, and
fingerprints that share a variant meet there: no pair is missed, whatever bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import document_ref, stored
from panelcast.llm.components import connected_components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z
HASH_SEED = 42
SLICE = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of ``text``, unsigned; 0 if it has no word.

    Words are runs between ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle is one shingle. Repeated shingles count each time.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of ``text`` as a long (its 64 bits, signed)."""

    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return hashed(text)


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``) at most ``distance``
    bits apart, enough of them to connect all that are.

    Fingerprints that share a variant form a chain in their order, not all pairs; each link
    is then verified. The fingerprints of one variant differ from it by at most half the
    distance, so for an even distance every link of the chain holds. For an odd one,
    variants of the next even distance are used, and all pairs of a variant are compared;
    a ball's size bounds their number.
    """
    radius = (distance + 1) // 2
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    signed = F.array(*(F.lit(f - (1 << 64) if f >> 63 else f) for f in flips))
    variants = prints.select("print").distinct().select("print", F.explode(signed).alias("flip"))
    variants = variants.select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    met = Window.partitionBy("variant").orderBy("print")
    if distance % 2 == 0:
        pairs = variants.select(F.lag("print").over(met).alias("a"), F.col("print").alias("b"))
    else:
        earlier = F.collect_list("print").over(met.rowsBetween(Window.unboundedPreceding, -1))
        pairs = variants.select(earlier.alias("earlier"), "print").select(F.explode("earlier").alias("a"), F.col("print").alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc`` (its reference, see ``document_ref``), its id,
    ``print`` (long) and ``first``, the reference of the earliest document that can be
    reached over links of at most ``distance`` bits.

    Null and empty texts have fingerprint 0 and link like any other; documents without an
    id come last among those of a group; repeated rows belong to the same document; an empty
    table gives no rows. Exact copies meet as one fingerprint before any link is sought.
    """
    read = docs.select(document_ref(id_col, text_col).alias("doc"), F.col(id_col), simhash(F.col(text_col), shingle_words).alias("print"))
    read = stored(read, "fingerprints")
    prints = read.groupBy("print").agg(F.min("doc").alias("first"))
    groups = connected_components(close_pairs(prints, distance))
    named = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    named = named.select("print", "first", F.coalesce("component", "print").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.select("print", "component").join(firsts, "component").select("print", "first")
    return read.join(named, "print").select("doc", id_col, "print", "first")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the earliest document of each group of near duplicates; of rows equal in
    id and text one stays. Columns are those of ``docs``."""
    kept = near_duplicates(docs, shingle_words, distance, id_col, text_col).where("doc = first").select("doc").distinct()
    names = docs.columns
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), document_ref(id_col, text_col).alias("doc"))
    return marked.join(kept, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")
