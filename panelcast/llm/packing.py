"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence fill whole sequences first. What remains of them, and the
shorter documents, are combined by minimum bin slack: a subset-sum table over the remaining
lengths, kept as the bits of one integer, finds the lengths that fill each sequence closest
to its capacity. Documents are cut only where no combination fits exactly.

Each task packs its own rows as it reads them: nothing is shuffled, and a task holds one
pool of documents at a time.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.pretokens import byte_characters, is_plain, load_tokenizer, tokenizer_text

# How the tokenizer cuts text into pre-tokens. Runs never give characters back, which halves
# the time that encoding takes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
ID_BYTES = 4


def closest_fill(counts: dict[int, int], present: int, capacity: int) -> dict[int, int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum comes closest to
    ``capacity`` without exceeding it and which has the largest length. Bit n of ``present``
    says that ``counts`` has length n; one of them is at most ``capacity``.

    Bit s of ``reach`` says that some multiset sums to s. The table before each step is kept,
    and walking back through the steps gives the count of each length.
    """
    first = (present & (2 << capacity) - 1).bit_length() - 1
    room = capacity - first
    mask, reach, steps = (2 << room) - 1, 1, []
    lengths = present & mask & ~1
    while lengths and not reach >> room:
        n = lengths.bit_length() - 1
        lengths ^= 1 << n
        left, block = min(counts[n] - (n == first), room // n), 1
        while left > 0 and not reach >> room:
            block = min(block, left)  # blocks of 1, 2, 4, ... copies make every count
            steps.append((n, block, reach))
            reach |= reach << n * block & mask
            left, block = left - block, block * 2
    total, used = reach.bit_length() - 1, Counter({first: 1})
    for n, block, before in reversed(steps):
        if not before >> total & 1:
            used[n] += block
            total -= n * block
    return used


class Packer:
    """Fills sequences from a pool of pieces; a piece is (document, start, length)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)  # pieces by length
        self.counts: Counter = Counter()
        self.present = self.size = 0

    def add(self, document, length: int) -> Iterator[tuple]:
        """Whole sequences of a long document are given out at once, its rest is pooled."""
        start = 0
        while length - start >= self.capacity:
            yield from self.fill([(document, start, self.capacity)])
            start += self.capacity
        if start < length:
            self.put(document, start, length - start)

    def put(self, document, start: int, length: int) -> None:
        self.pool[length].append((document, start, length))
        self.counts[length] += 1
        self.present |= 1 << length
        self.size += length

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length
        self.size -= length
        return self.pool[length].pop()

    def fill(self, pieces: list[tuple]) -> Iterator[tuple]:
        """(document, start, length, sequence, offset) of each piece of the next sequence."""
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.sequence, offset
            offset += length
        self.sequence += 1

    def cut(self, length: int) -> Iterator[tuple]:
        """Pieces of ``length`` tokens in all, from the longest that remain; the last is cut."""
        while length:
            document, start, size = self.take(self.present.bit_length() - 1)
            part = min(length, size)
            if part < size:
                self.put(document, start + part, size - part)
            yield document, start, part
            length -= part

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until fewer than ``keep`` tokens, or than a sequence takes, remain.
        Where no combination fits exactly, the slack takes a part of another piece."""
        while self.size >= max(keep, self.capacity):
            used = closest_fill(self.counts, self.present, self.capacity)
            pieces = [self.take(n) for n, k in used.items() for _ in range(k)]
            pieces += self.cut(self.capacity - sum(p[2] for p in pieces))
            yield from self.fill(pieces)

    def finish(self) -> Iterator[tuple]:
        """Pack all that remains. The last tokens, fewer than a sequence takes, go to sequences
        of falling powers of two, which need no padding."""
        yield from self.pack()
        while self.size:
            yield from self.fill(list(self.cut(1 << self.size.bit_length() - 1)))


@lru_cache(maxsize=2)
def token_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Gives a text's ids (little-endian, 4 bytes each) without any added ones.

    Plain texts go through the same vocabulary in tiktoken, which encodes faster; ids rise with
    the order of merges, as it expects.
    """
    import tiktoken

    byte = {c: b for b, c in enumerate(byte_characters())}
    added = {t["content"] for t in json.loads(tokenizer)["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, v)): i for v, i in json.loads(tokenizer)["model"]["vocab"].items() if v not in added}
    merger = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        ids = merger.encode_ordinary(text) if is_plain(text) else load_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return encode


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    pool_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its id, ``start`` (ids before it in its document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (ids before it in its sequence).

    A document is its text's ids and ``end_id``. Sequences hold ``capacity`` tokens; only the
    last few of each task are shorter, and those are powers of two. Null texts count as
    empty, repeated rows are packed each, an empty table gives no rows. ``pool_tokens``
    bounds what a task holds besides its longest document.
    """
    tokenizer = tokenizer_text(tokenizer_path)
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fields = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = {"ids": T.BinaryType()}
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, types.get(n, T.LongType())) for n in fields)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        end = end_id.to_bytes(ID_BYTES, "little")
        id_type = None

        def rows(pieces) -> Iterator[pa.RecordBatch]:
            found = list(pieces)
            for at in range(0, len(found), 4096):
                part = found[at : at + 4096]
                columns = [pa.array([p[0][0] for p in part], id_type)]
                columns += [pa.array([p[1] for p in part], pa.int64()), pa.array([p[2] for p in part], pa.int64())]
                columns += [pa.array([p[0][1][ID_BYTES * p[1] : ID_BYTES * (p[1] + p[2])] for p in part], pa.binary())]
                columns += [pa.array([len(p[0][1]) // ID_BYTES for p in part], pa.int64())]
                columns += [pa.array([p[3] for p in part], pa.int64()), pa.array([p[4] for p in part], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                long = list(packer.add((doc, ids), len(ids) // ID_BYTES))
                if long:
                    yield from rows(long)
                if packer.size >= pool_tokens:
                    yield from rows(packer.pack(keep=pool_tokens // 8))
        if id_type is not None:
            yield from rows(packer.finish())

    return source.mapInArrow(pack, schema)
