"""Ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from panelcast.llm.pretokens import tokenizer_path
from panelcast.llm.word_codec import decode, encode


def test_equals_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(1)  # odd texts made up for the test
    parts = [*"abcXYZ .,'!?\n\t\x1c\x85\xa0　́​1٣", "É", "漢字", "Σς", "😀", "<|endoftext|>", "<|startoftext|>", "'s", " the "]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 60))), "x") for i in range(1000)]
    rows += [(5000, None, "x"), (5001, "", "x"), (5001, "", "x"), (5002, "　", "x"), (None, "word " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = decode(encode(docs, path, buckets=5, block_bytes=2000), path).collect()
    expected = []
    for doc, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(((r.doc_id, list(r.ids), r.decoded) for r in got), key=order) == sorted(expected, key=order)


def test_empty_table_and_null_ids(spark):
    path = tokenizer_path("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert decode(encode(docs.limit(0), path), path).count() == 0
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert sorted(r.decoded or "null" for r in decode(ids, path).collect() if r.decoded != "") == ["null"]
