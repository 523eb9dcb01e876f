"""Ranked lexical search: the best documents for each of a set of texts.

Scores are exact integers. A term counts by its rarity and by its impact in a document, which
rises with its occurrences there and falls with the document's length.

Each task lays the impacts of its documents out as a grid of terms and documents and keeps it as
a compressed quadtree, whose cells hold the greatest impact below them. A search walks down the
rows of all its terms together, over ever smaller ranges of documents, the most promising ones
first, and leaves out every range whose greatest impacts cannot reach the best scores so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

QUADRANTS = np.arange(4)
HAS = (np.arange(16)[:, None] >> QUADRANTS & 1).astype(bool)  # by a cell's mask and the quadrant
BEFORE = np.cumsum(HAS, axis=1) - HAS  # filled quadrants before it


def terms_of(text: Column) -> Column:
    """All terms of ``text`` in order; only A-Z are lower-cased. A null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0)), F.array().cast("array<string>"))


def spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit ``numbers`` moved to the even places of 64-bit ones."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x.astype(np.int64)


class ImpactGrid:
    """A grid of terms (rows) and documents (columns) as a quadtree of greatest impacts.

    Cells are numbered from the root down, level by level. A cell keeps a mask of its filled
    quadrants, and the number of its first one follows from the masks before it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        self.height = max(n_rows - 1, n_columns - 1, 1).bit_length()
        code = spread(rows) << 1 | spread(columns)
        order = np.argsort(code)
        code, greatest = code[order], impacts[order]
        masks, levels = [np.zeros(len(code), np.uint8)], [greatest]
        for _ in range(self.height):
            firsts = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            masks.append(np.bitwise_or.reduceat((1 << (code & 3)).astype(np.uint8), firsts))
            greatest, code = np.maximum.reduceat(greatest, firsts), code[firsts] >> 2
            levels.append(greatest)
        # One more cell without impact stands for all that are missing.
        self.masks = np.concatenate([*masks[::-1], np.zeros(1, np.uint8)])
        self.greatest = np.concatenate([*levels[::-1], np.zeros(1, greatest.dtype)])
        filled = HAS.sum(axis=1)[self.masks]
        self.first = 1 + np.cumsum(filled) - filled

    def halves(self, cells: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """The quadrants of ``cells`` on the given side (0 or 2, by row), for both halves of the columns."""
        masks, first = self.masks[cells], self.first[cells]
        return np.concatenate(
            [np.where(HAS[masks, q], first + BEFORE[masks, q], len(self.masks) - 1) for q in (sides, sides + 1)]
        )

    def best(self, rows: np.ndarray, weights: np.ndarray, top: int, floor: int, block: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of all documents that can be among the ``top`` best with at least
        ``floor``; the score is the sum of weighted impacts over ``rows``."""
        found, scores, n = [np.zeros(0, np.int64)], np.zeros(0, np.int64), 0
        # Ranges of one width wait together: (-best bound, tie-break, level, columns, cells, bounds).
        waiting = [(-np.inf, 0, self.height, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), np.full(1, np.iinfo(np.int64).max))]
        while waiting and -waiting[0][0] >= floor:
            _, _, level, columns, cells, bounds = heappop(waiting)
            live = np.flatnonzero(bounds >= floor)
            if len(live) > block:
                live = live[np.argsort(-bounds[live], kind="stable")]
                rest, live = live[block:], live[:block]
                n += 1
                heappush(waiting, (-int(bounds[rest[0]]), n, level, columns[rest], cells[rest], bounds[rest]))
            columns, cells = columns[live], cells[live]
            if level == 0:
                found.append(columns)
                scores = np.concatenate([scores, bounds[live]])
                if len(scores) >= top:
                    floor = max(floor, int(np.partition(scores, -top)[-top]))
                continue
            cells = self.halves(cells, (rows >> level - 1 & 1) * 2)
            columns = np.concatenate([columns * 2, columns * 2 + 1])
            bounds = self.greatest[cells] @ weights
            n += 1
            heappush(waiting, (-int(bounds.max()), n, level - 1, columns, cells, bounds))
        columns = np.concatenate(found)
        return columns[scores >= floor], scores[scores >= floor]


def corpus_counts(docs: DataFrame, terms: frozenset[bytes], text_col: str) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms with repeats, and how many have each of ``terms``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        holders: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = text.as_py().translate(TERM_BYTES).split()
                documents, length = documents + (len(words) > 0), length + len(words)
                holders.update(terms.intersection(words))
        rows = [(None, documents, length), *((term, n, 0) for term, n in holders.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))], names=["term", "n", "length"])

    texts = docs.select(F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    sums = texts.mapInArrow(counted, "term binary, n long, length long").groupBy("term").agg(F.sum("n"), F.sum("length"))
    found = {None if term is None else bytes(term): (n, length) for term, n, length in sums.collect()}
    documents, length = found.pop(None, (0, 0))
    return documents, length, {term: n for term, (n, _) in found.items()}


def search_block(docs: DataFrame, items: list, item_type: T.DataType, top: int, shard_bytes: int, id_col: str, text_col: str) -> DataFrame:
    """Each task's best documents for each of ``items``, which are (id, terms)."""
    documents, length, holders = corpus_counts(docs, frozenset(t.encode() for _, terms in items for t in terms), text_col)
    # Terms of like frequency have like impacts, so they stand in neighbouring rows.
    row_of = {term: row for row, term in enumerate(sorted(holders, key=lambda t: (-holders[t], t)))}
    weight = np.array([int(1000 * np.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in row_of], np.int64)
    searches = [np.array(sorted(row_of[b] for t in terms if (b := t.encode()) in row_of), np.int64) for _, terms in items]
    schema = T.StructType([T.StructField("item", T.IntegerType()), T.StructField("doc", docs.schema[id_col].dataType), T.StructField("score", T.LongType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in searches]  # (-score, no id, id), the best first

        def search(ids: list, lengths: list[int], rows: list[np.ndarray]) -> None:
            columns = np.repeat(np.arange(len(ids)), [len(r) for r in rows])
            pairs, times = np.unique(np.concatenate(rows) * len(ids) + columns, return_counts=True)
            if not len(pairs):
                return
            norm = 50 + 50 * np.array(lengths, np.int64) * documents // length
            columns = pairs % len(ids)
            impacts = 1_000_000_000 * times // (1000 * times + 20 * norm[columns])
            grid = ImpactGrid(pairs // len(ids), columns, impacts, len(row_of), len(ids))
            for found, terms in zip(best, searches):
                if len(terms):
                    floor = -found[-1][0] if len(found) == top else 1
                    for column, score in zip(*(a.tolist() for a in grid.best(terms, weight[terms], top, floor))):
                        found.append((-score, ids[column] is None, ids[column]))
                    found.sort(key=lambda f: f if not f[1] else f[:2])
                    del found[top:]

        ids, lengths, rows, size, id_type = [], [], [], 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().translate(TERM_BYTES).split()
                ids.append(doc)
                lengths.append(len(words))
                rows.append(np.array([row for w in words if (row := row_of.get(w)) is not None], np.int64))
                size += len(words)
                if size * 8 >= shard_bytes or len(ids) == 1 << 16:
                    search(ids, lengths, rows)
                    ids, lengths, rows, size = [], [], [], 0
        if ids:
            search(ids, lengths, rows)
        for number, found in enumerate(best):
            columns = [pa.array([number] * len(found), pa.int32()), pa.array([f[2] for f in found], id_type), pa.array([-f[0] for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    texts = docs.select(F.col(id_col), F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    names = docs.sparkSession.createDataFrame(
        [(number, item) for number, (item, _) in enumerate(items)],
        T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]),
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = texts.mapInArrow(searched, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 50,
    block_terms: int = 500_000,
    shard_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents with the highest score above 0
    for each item, the best first and equal scores by id.

    Items are searched for in blocks of about ``block_terms`` terms, each in one run over all
    documents, so what a task holds does not grow with their number. Rows with the same item
    id are one item with the terms of all. Items without a known term, null and empty texts have
    no rows; repeated documents are ranked each; an empty table gives no rows.
    """
    listed = items.select(F.col(item_col).alias("item"), F.explode(terms_of(F.col(item_text_col))).alias("term")).distinct()
    n_blocks = max(1, -(-listed.count() // block_terms))
    result = None
    for number in range(n_blocks):
        block = listed.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == number).groupBy("item").agg(F.collect_list("term"))
        found = search_block(docs, [tuple(r) for r in block.collect()], items.schema[item_col].dataType, top, shard_bytes, id_col, text_col)
        result = found if result is None else result.union(found)
    return result
