"""Finding passages of test items in training documents.

Three words in order, with up to two edits between them, serve as seeds. A document that has
enough seeds of a test item close together is compared with it by local alignment
(Smith-Waterman), which also scores copies with changed, missing or added words.

No copy that scores half or more is missed. Half means that the matched words are at least as
many as the item's words outside the alignment, plus the added words, plus twice the changed and
missing ones. So between neighbouring matched words lies, on average, little more than one added
word, and enough triples of neighbouring matched words have few edits between them to be seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import document_ref, in_groups, stored, words_of

MATCH, MISMATCH, GAP = 2, -1, -1
MIX = np.uint64(0x9E3779B97F4A7C15)

GRAM = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("gram", T.LongType())])


# Places of a seed's second and third word after its first. A changed or missing word lies between
# words of the item; a changed word, or one or two added ones, between words of the document.
ITEM_SHAPES = ((1, 2), (1, 3), (2, 3))
DOCUMENT_SHAPES = (*ITEM_SHAPES, (2, 4), (1, 4), (3, 4))


def seeds(words: list[bytes], shapes: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
    """The places of the first words of all seeds, rising, and a hash of each seed's words."""
    from xxhash import xxh64_intdigest

    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    places, grams = [], []
    for second, third in shapes:
        n = max(0, len(words) - third)
        places.append(np.arange(n))
        grams.append((hashes[:n] * MIX + hashes[second : second + n]) * MIX + hashes[third : third + n])
    at, gram = np.concatenate(places), np.concatenate(grams)
    order = np.argsort(at, kind="stable")
    return at[order], ((gram ^ gram >> np.uint64(29)) * MIX)[order]


def least_seeds(size: int) -> int:
    """At how many places of an item of ``size`` words a copy that scores 0.5 has seeds, at least."""
    return max(1, -((18 - 2 * size) // 9))


def local_alignment(item: list[bytes], passage: list[bytes]) -> tuple[float, int, int]:
    """The best alignment of a part of ``item`` with a part of ``passage``: its score as a
    share of a full match of the item, and the first and last word in the passage.

    The table is filled row by row. Gaps within a row are a running maximum, so each row takes
    a few array operations.
    """
    names: dict[bytes, int] = {}
    a = np.array([names.setdefault(w, len(names)) for w in item])
    b = np.array([names.setdefault(w, len(names)) for w in passage])

    def end(a, b) -> tuple[int, int]:
        slope = GAP * np.arange(len(b) + 1)
        row, best, place = np.zeros(len(b) + 1, int), 0, 0
        for word in a:
            new = np.maximum(row + GAP, 0)
            np.maximum(new[1:], row[:-1] + np.where(b == word, MATCH, MISMATCH), out=new[1:])
            row = np.maximum.accumulate(new - slope) + slope
            if (top := int(row.max())) > best:
                best, place = top, int(row.argmax())
        return best, place

    best, last = end(a, b)
    if not best:
        return 0.0, 0, 0
    _, back = end(a[::-1], b[:last][::-1])  # the same alignment from its other end
    return best / (MATCH * len(item)), last - back, last - 1


def _item_grams(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, size, least, grams)`` of each distinct item: its words, the places at which a copy
    has seeds at least, and its seeds."""
    source = items.select(document_ref(id_col, text_col).alias("item"), F.col(text_col).alias("text")).dropDuplicates(["item"])
    counts = [T.StructField("size", T.IntegerType()), T.StructField("least", T.IntegerType())]
    schema = T.StructType([source.schema["item"], source.schema["text"], *counts, T.StructField("grams", T.ArrayType(GRAM))])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(t) for t in batch.column(1).to_pylist()]
            pairs = [zip(at.tolist(), grams.view(np.int64).tolist()) for at, grams in (seeds(w, ITEM_SHAPES) for w in words)]
            found = [[{"at": i, "gram": g} for i, g in p] for p in pairs]
            columns = [batch.column(0), batch.column(1), pa.array([len(w) for w in words], pa.int32())]
            columns.append(pa.array([least_seeds(len(w)) for w in words], pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.struct({"at": pa.int32(), "gram": pa.int64()})))], names=schema.names)

    return stored(source.mapInArrow(grams, schema), "items")


def _gram_filter(items: DataFrame, bits: int) -> np.ndarray:
    """A bit map of fixed size of the items' grams. Grams of other texts that fall on a set
    bit are told apart later, so its size decides speed only."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, bool)
        for batch in batches:
            seen[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - bits)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(seen).tobytes()])], names=["bits"])

    parts = items.select(F.explode("grams.gram").alias("gram")).coalesce(4).mapInArrow(mapped, "bits binary")
    total = np.zeros(1 << bits - 3, np.uint8)
    for row in parts.toLocalIterator():
        total |= np.frombuffer(row.bits, np.uint8)
    return total


def _passages(docs: DataFrame, seen: np.ndarray, bits: int, margin: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc, start, words, grams)``: the stretches of documents around possible seeds, with
    ``margin`` words on both sides; stretches that overlap are one. ``grams`` are distinct."""
    source = docs.select(document_ref(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["doc"], T.StructField("start", T.IntegerType()), T.StructField("words", T.StringType()), T.StructField("grams", T.ArrayType(T.LongType()))])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches):
            rows, starts, texts, grams = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())
                at, hashes = seeds(words, DOCUMENT_SHAPES)
                slots = hashes >> np.uint64(64 - bits)
                hits = np.flatnonzero(seen[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8) & 1)
                for group in np.split(hits, np.flatnonzero(np.diff(at[hits]) > 2 * margin) + 1) if len(hits) else ():
                    start = max(0, int(at[group[0]]) - margin)
                    rows.append(row)
                    starts.append(start)
                    texts.append(b" ".join(words[start : int(at[group[-1]]) + margin]).decode())
                    grams.append(np.unique(hashes[group]).view(np.int64))
            columns = [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(starts, pa.int32()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(grams, pa.list_(pa.int64()))], names=schema.names)

    return stored(source.mapInArrow(passages, schema), "passages")


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = 0.5,
    filter_bits: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item found in it: ``doc`` and ``item`` (references, see
    ``document_ref``), ``score`` and the document's words ``first_word`` to ``last_word``.

    ``score`` is 1 for a whole copy; 0.5 is half an item, or a whole one in which every third
    word was changed or a word was added after each. ``least_score`` is 0.5 or more. Every copy
    with that score is found, whatever else the corpus holds and however often the item or its
    words occur. Only items of fewer than 9 words need a seed besides: three of their words in
    order, with at most one changed or missing word or two added ones between. Null, empty and
    shorter texts match nothing; rows equal in id and text are one document; empty tables give
    no rows.
    """
    if least_score < 0.5:
        raise ValueError("least_score must be 0.5 or more: seeds do not find all copies with lower scores")
    items = _item_grams(items, id_col=item_id_col, text_col=item_text_col)
    # With half its words added ones, a copy is twice as long as the item.
    margin = 2 * (items.agg(F.max("size")).first()[0] or 0)
    passages = _passages(docs, _gram_filter(items, filter_bits), filter_bits, margin, id_col, text_col)
    hits = passages.select("doc", "start", F.explode("grams").alias("gram"))
    places = hits.join(items.select("item", "least", F.inline("grams")), "gram").groupBy("doc", "start", "item", "least")
    pairs = places.agg(F.countDistinct("at").alias("places")).where("places >= least").select("doc", "start", "item")
    pairs = pairs.join(passages.select("doc", "start", "words"), ["doc", "start"])
    pairs = pairs.join(items.select("item", F.col("text").alias("item_text")), "item")
    spans = [("score", T.DoubleType()), ("first_word", T.LongType()), ("last_word", T.LongType())]
    schema = T.StructType([pairs.schema["doc"], pairs.schema["item"], *(T.StructField(*s) for s in spans)])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches):
            start, words, text = (batch.column(c).to_pylist() for c in ("start", "words", "item_text"))
            found = [local_alignment(words_of(t), w.encode().split()) for t, w in zip(text, words)]
            columns = [pa.array([f[0] for f in found], pa.float64())]
            columns += [pa.array([f[i] + s for f, s in zip(found, start)], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("item"), *columns], names=schema.names)

    best = pairs.select("doc", "item", "start", "words", "item_text").mapInArrow(aligned, schema).where(F.col("score") >= least_score)
    top = F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("top")
    return best.groupBy("doc", "item").agg(top).select(
        "doc", "item", "top.score", (-F.col("top").getItem("col2")).alias("first_word"), "top.last_word"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which ``contaminated`` finds a test item."""
    found = contaminated(docs, items, **options).select("doc").distinct()
    ref = document_ref(options.get("id_col", "doc_id"), options.get("text_col", "text"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), ref.alias("doc"))
    return rows.join(found, "doc", "left_anti").select("row.*")
