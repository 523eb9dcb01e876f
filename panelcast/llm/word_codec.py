"""Encoding texts into token ids, and ids back into text, through one table of distinct words.

Tokens never cross white space, so the ids of a text are the ids of its words in a row. A corpus
repeats its words, and each distinct one is encoded once. Texts are kept in blocks, as places in
the block's list of distinct words. Only these lists are shuffled, dealt into buckets by word:
the task with a bucket meets all words in it, and sends their ids back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.pretokens import load_tokenizer, tokenizer_text
from panelcast.sources.tables import fresh_path

# Packed lists are compressed; their sizes stand beside them.
PACKED = {"data": pa.binary(), "size": pa.int64()}
PACKED_DDL = "struct<data: binary, size: long>"


def packed(data: bytes) -> dict:
    return {"data": pa.compress(data, codec="zstd", asbytes=True), "size": len(data)}


def unpacked(value: dict) -> bytes:
    return pa.decompress(value["data"], value["size"], codec="zstd", asbytes=True) if value["size"] else b""


def text_blocks(docs: DataFrame, buckets: int, block_bytes: int, id_col: str, text_col: str) -> DataFrame:
    """``(block, ids, lengths, places, lists)``: the documents of each block, their numbers of words,
    the place of each word among the block's distinct ones, and those, as a list for each bucket.

    A block ends with the text that brings it to ``block_bytes``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    ddl = f"block long, ids array<{kind}>, lengths array<int>, places {PACKED_DDL}, lists array<struct<bucket: int, words: {PACKED_DDL}>>"
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    lists_type = pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.struct(PACKED)}))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, words, places, size, id_type = [], [], {}, [], 0, None

        def block() -> pa.RecordBatch:
            listed = sorted(words)  # neighbours alike compress well
            bucket = np.fromiter((crc32(w) % buckets for w in listed), np.int32, len(listed))
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(listed), np.uint32)
            place[np.fromiter(map(words.__getitem__, listed), np.int64, len(listed))[order]] = np.arange(len(listed))
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist() + [len(listed)]
            lists = [{"bucket": int(bucket[order[a]]), "words": packed(b" ".join([listed[i] for i in order[a:b]]))} for a, b in zip(cuts, cuts[1:])]
            columns = [[number], [ids], [lengths], [packed(place[np.concatenate(places)].tobytes())], [lists]]
            kinds = [pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.struct(PACKED), lists_type]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "ids", "lengths", "places", "lists"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                found = [words.setdefault(w, len(words)) for w in text.split()]
                ids.append(doc)
                lengths.append(len(found))
                places.append(np.array(found, np.uint32))
                size += len(text)
                if size >= block_bytes:
                    yield block()
                    number, ids, lengths, words, places, size = number + 1, [], [], {}, [], 0
        if ids:
            yield block()

    return source.mapInArrow(blocks, ddl)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` written once as a table in buckets of ``key``: joins on it then shuffle only the other
    side. The files lie in the shared folder, and the table stays in the session's catalog."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    table = "".join(c if c.isalnum() else "_" for c in path.rsplit("/", 1)[-1])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.option("path", path).bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)


def encoded_lists(lists: DataFrame, tokenizer: str) -> DataFrame:
    """``(block, bucket, tokens, counts)``: the ids of all words of each list, and how many each
    word has. Lists of a bucket meet in one task, which encodes each distinct word once."""
    source = lists.select("block", "bucket", "words").repartition("bucket").sortWithinPartitions("bucket")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table, current = load_tokenizer(tokenizer), {}, None
        for batch in batches:
            tokens, counts = [], []
            for bucket, words in zip(batch.column(1).to_pylist(), batch.column(2)):
                if bucket != current:
                    table, current = {}, bucket
                words = unpacked(words.as_py()).split(b" ")
                new = [w for w in words if w not in table]
                for word, found in zip(new, encoder.encode_batch([w.decode() for w in new], add_special_tokens=False)):
                    table[word] = np.array(found.ids, np.uint32).tobytes()
                ids = [table[w] for w in words]
                tokens.append(packed(b"".join(ids)))
                counts.append(packed(np.array([len(i) // 4 for i in ids], np.uint32).tobytes()))
            columns = [*batch.columns[:2], pa.array(tokens, pa.struct(PACKED)), pa.array(counts, pa.struct(PACKED))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "tokens", "counts"])

    return source.mapInArrow(encode, f"block long, bucket int, tokens {PACKED_DDL}, counts {PACKED_DDL}")


def pieces_of(tokenizer: str) -> pa.Array:
    """The piece of every id, added tokens included: as many as the tokenizer has ids."""
    ids = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(ids.values()) + 1)
    for piece, number in ids.items():
        pieces[number] = piece
    return pa.array(pieces, pa.string())


def decode(sequences: DataFrame, tokenizer_path: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``sequences`` with the text of the token ids in ``ids_col``: their pieces with blanks between
    them. Ids are joined with the vocabulary batch by batch, as it is small. An empty list gives
    an empty text, a null a null, an unknown id an error."""
    tokenizer = tokenizer_text(tokenizer_path)
    schema = T.StructType([*sequences.schema.fields, T.StructField(out, T.StringType())])
    place = sequences.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(place)
                lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(ids.flatten())), " ")
                texts = pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return sequences.mapInArrow(decoded, schema)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    buckets: int | None = None,
    block_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id and ``ids``, the tokens of its whole text.

    The tokenizer must never join characters across white space, like ``word_bpe_49k.json``.
    ``buckets`` spreads the distinct words, by default over as many as the session has shuffle
    partitions. Null texts count as empty and have no tokens, repeated rows are encoded each, an
    empty table gives no rows.
    """
    tokenizer = tokenizer_text(tokenizer_path)
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = bucketed(text_blocks(docs, buckets, block_bytes, id_col, text_col), "text_blocks", "block")
    lists = encoded_lists(blocks.select("block", F.explode("lists").alias("list")).select("block", "list.*"), tokenizer)
    entries = lists.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "tokens", "counts"))).alias("entries"))
    source = blocks.drop("lists").join(entries, "block", "left").select("ids", "lengths", "places", "entries.tokens", "entries.counts")
    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda parts: np.frombuffer(b"".join(map(unpacked, parts or ())), np.uint32)
        for batch in batches:
            for row in range(len(batch)):
                docs_of, lengths = (batch.column(i).slice(row, 1).flatten() for i in (0, 1))
                places, tokens, counts = numbers([batch.column(2)[row].as_py()]), *(numbers(batch.column(i)[row].as_py()) for i in (3, 4))
                starts = np.cumsum(counts, dtype=np.int64) - counts
                ends = np.concatenate([[0], np.cumsum(lengths.to_numpy(), dtype=np.int64)])
                for first in range(0, len(docs_of), 256):
                    last = min(first + 256, len(docs_of))
                    words = places[ends[first] : ends[last]]
                    sizes = counts[words]
                    before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                    ids = tokens[np.repeat(starts[words] - before[:-1], sizes) + np.arange(before[-1])]
                    offsets = pa.array(before[ends[first : last + 1] - ends[first]], pa.int32())
                    found = pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))
                    yield pa.RecordBatch.from_arrays([docs_of.slice(first, last - first), found], names=schema.names)

    return source.mapInArrow(texts, schema)
