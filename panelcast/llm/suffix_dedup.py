"""Removing every string of a given length that occurs more than once in a corpus.

A suffix array over the whole corpus would show the repeated strings as neighbours, but no
machine holds it. Each string therefore belongs to the byte run inside it whose hash is
lowest. Equal strings have equal runs, so they meet when documents' segments are distributed
by that run, and a suffix array for each share of the segments finds them exactly.

Segments that occur once need no sorting, and equal segments are sorted as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import document_ref, stored
from panelcast.llm.suffix_array import common_prefixes, suffix_array

RUN = 40  # bytes whose hash decides where a string belongs
BLOCK_BITS = 20  # texts are cut into segments this many string starts at a time
PRIME = 0x100000001B3
INVERSE = pow(PRIME, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)
SHARD_BYTES = 1 << 19  # segments sorted together
OUT_ROWS = 1 << 15  # rows that a task gathers before it passes them on
CROWD = 4096  # different segments around one run, from which on strings are counted instead

RUNS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))
ARROW_RUNS = pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS, INVERSES = (_powers(b, (1 << BLOCK_BITS) + (1 << 16)) for b in (PRIME, INVERSE))


def segments(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(run, start, count)``: the hash of the run to which the ``count`` strings of ``length``
    bytes from ``start`` on belong, in text order. A tie goes to the first of equal runs."""
    width = length - RUN + 1
    for base in range(0, len(text) - length + 1, (1 << BLOCK_BITS) - width):
        block = np.frombuffer(text, np.uint8)[base : base + (1 << BLOCK_BITS) + RUN - 1]
        if len(block) < length:
            break
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * POWERS[: len(block)], out=sums[1:])
        runs = (sums[RUN:] - sums[:-RUN]) * INVERSES[: len(block) - RUN + 1]
        runs = (runs ^ runs >> np.uint64(31)) * MIX
        runs ^= runs >> np.uint64(29)
        low = runs >> np.uint64(BLOCK_BITS) << np.uint64(BLOCK_BITS) | np.arange(len(runs), dtype=np.uint64)
        span = 1
        while 2 * span <= width:  # the lowest of 1, 2, 4, ... neighbours
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[: len(low) - width + span], low[width - span :])
        at = (low & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        counts = np.diff(np.append(starts, min(len(at), (1 << BLOCK_BITS) - width)))
        yield from zip(runs[at[starts]].view(np.int64).tolist(), (starts + base).tolist(), counts.tolist())


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, at which of its places a string of ``length`` bytes starts that also
    starts elsewhere in the parts."""
    ends = np.cumsum([len(p) + 1 for p in parts])
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int16) + 2
    text[ends - 1] = 1  # parts end with a letter of their own
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length)
    found = np.zeros(len(text), bool)
    same = shared[order] >= length
    found[order[same]] = True
    found[order[np.flatnonzero(same) - 1]] = True
    return [np.flatnonzero(found[e - len(p) - 1 : e - length]) for p, e in zip(parts, ends)]


def as_runs(places: np.ndarray) -> list[dict]:
    """Sorted places as first and last of each unbroken run."""
    groups = np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []
    return [{"first": int(g[0]), "last": int(g[-1])} for g in groups]


def _cut_into_segments(texts: DataFrame, length: int) -> DataFrame:
    names = [("run", T.LongType()), ("start", T.LongType()), ("count", T.IntegerType()), ("segment", T.LongType())]
    schema = T.StructType([texts.schema["doc"], *(T.StructField(*n) for n in names)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def rows(refs, own: list[tuple]) -> pa.RecordBatch:
            row, run, start, count, digest = zip(*own) if own else ((),) * 5
            columns = [pa.array(run, pa.int64()), pa.array(start, pa.int64()), pa.array(count, pa.int32())]
            columns += [pa.array(np.array(digest, np.uint64).view(np.int64))]
            return pa.RecordBatch.from_arrays([refs.take(pa.array(row, pa.int64())), *columns], names=schema.names)

        for batch in batches:
            found = []
            for row, value in enumerate(batch.column(1)):
                text = (value.as_py() or "").encode()
                found += [(row, r, s, c, xxh64_intdigest(text[s : s + c - 1 + length])) for r, s, c in segments(text, length)]
                if len(found) >= OUT_ROWS:
                    yield rows(batch.column(0), found)
                    found = []
            yield rows(batch.column(0), found)

    return texts.mapInArrow(cut, schema)


def _sorted_shards(parts: DataFrame, length: int) -> DataFrame:
    """``(run, segment, runs)`` of the segments with repeated strings. Rows come sorted by run,
    and a shard ends where a run does."""
    schema = T.StructType([T.StructField("run", T.LongType()), T.StructField("segment", T.LongType()), T.StructField("runs", RUNS)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0

        def searched() -> pa.RecordBatch:
            found = [as_runs(p) for p in repeated_starts([s[2] for s in shard], length)]
            kept = [(s[0], s[1], f) for s, f in zip(shard, found) if f]
            run, segment, runs = zip(*kept) if kept else ((),) * 3
            return pa.RecordBatch.from_arrays([pa.array(run, pa.int64()), pa.array(segment, pa.int64()), pa.array(runs, ARROW_RUNS)], names=schema.names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != shard[-1][0]:
                    yield searched()
                    shard, size = [], 0
                shard.append(row)
                size += len(row[2])
        if shard:
            yield searched()

    return parts.repartition("run").sortWithinPartitions("run").select("run", "segment", "bytes").mapInArrow(search, schema)


def _counted_strings(parts: DataFrame, length: int) -> DataFrame:
    """The same for runs with so many different segments around them that one task could not
    sort them: their strings are hashed one by one and counted."""
    place = F.explode(F.sequence(F.lit(1), F.length("bytes") - length + 1))
    string = F.substring("bytes", F.col("place"), F.lit(length))
    strings = parts.select("run", "segment", "bytes", place.alias("place")).select(
        "run", "segment", (F.col("place") - 1).cast("int").alias("place"), F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b")
    )
    often = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1")
    single = F.struct(F.col("place").alias("first"), F.col("place").alias("last"))
    return strings.join(often, ["a", "b"], "left_semi").groupBy("run", "segment").agg(F.collect_list(single).alias("runs"))


def repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, runs)``: for each document with repeated strings, the places in its UTF-8 bytes
    at which they start, as runs of first and last place in any order."""
    texts = docs.select(document_ref(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    cut = stored(_cut_into_segments(texts, length), "segments")
    # Stored, so that both sides of the join come from a plain shuffle and Spark can split a
    # run with very many segments over several tasks.
    often = stored(cut.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "shared-runs")
    shared = stored(cut.join(often, "run", "left_semi"), "shared-segments")
    kinds = shared.groupBy("run", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "count")).alias("one"))
    kinds = stored(kinds, "segment-kinds")
    mixed = kinds.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "run").select("one.*", "run", "segment", "kinds")
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "run", "segment", "kinds")).alias("wanted"))
    in_bytes = texts.where(F.octet_length("text") >= length).select("doc", F.encode("text", "utf-8").alias("bytes"))
    parts = by_doc.join(in_bytes.dropDuplicates(["doc"]), "doc").select("bytes", F.explode("wanted").alias("w"))
    part = F.substring("bytes", (F.col("w.start") + 1).cast("int"), F.col("w.count") - 1 + length)
    parts = stored(parts.select("w.run", "w.segment", "w.kinds", part.alias("bytes")), "mixed-segments")
    found = _sorted_shards(parts.where(F.col("kinds") < CROWD), length).union(_counted_strings(parts.where(F.col("kinds") >= CROWD), length))
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("one.count") - 1).alias("last")))
    copied = kinds.where("copies > 1").select("run", "segment", whole.alias("runs"))
    once = kinds.where("copies = 1").select("run", "segment").join(found, ["run", "segment"])
    places = shared.join(copied.union(once), ["run", "segment"]).select("doc", "start", F.explode("runs").alias("r"))
    span = F.struct((F.col("start") + F.col("r.first")).alias("first"), (F.col("start") + F.col("r.last")).alias("last"))
    return places.groupBy("doc").agg(F.collect_set(span).alias("runs"))


def drop_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    UTF-8 bytes that no string of ``length`` bytes covers that starts anywhere else too.

    All occurrences go, the first included; they are sought in the input, not in what is left.
    Null texts count as empty. A repeated row is a copy like any other. An empty table gives no
    rows.
    """
    if length < 2 * RUN:
        raise ValueError(f"length must be at least {2 * RUN}")
    found = repeated_strings(docs, length, id_col, text_col)
    rows = docs.select(document_ref(id_col, text_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = rows.join(found, "doc", "left").select(F.col("doc.id").alias("id"), F.encode("text", "utf-8").alias("bytes"), "runs")

    @F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())]))
    def without(texts, runs):
        import pandas as pd

        kept, spans = [], []
        for text, own in zip(texts, runs):
            rest, end, n = [], 0, 0
            for first, last in sorted((r["first"], r["last"]) for r in own) if own is not None else ():
                if first > end or not n:
                    rest.append(text[end:first])
                    n += 1
                end = max(end, last + length)
            kept.append(None if own is None else b"".join(rest) + text[end:])
            spans.append(n)
        return pd.DataFrame({"kept": kept, "n_spans": spans})

    cut = joined.withColumn("cut", without(F.when(F.col("runs").isNotNull(), F.col("bytes")), F.col("runs")))
    kept = F.coalesce("cut.kept", "bytes")
    return cut.select(
        F.col("id").alias(id_col),
        F.length("bytes").cast("long").alias("n_bytes"),
        (F.length("bytes") - F.length(kept)).cast("long").alias("n_removed"),
        F.col("cut.n_spans").alias("n_spans"),
        kept.alias("kept"),
    )
