"""Ranked search gives exactly what scoring every document for every item gives."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelcast.llm.ranked_search import search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, items, top):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        wanted = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms(text)}
        found = []
        for doc, c in counted:
            norm = 50 + 50 * c.total() * n_docs // length if length else 0
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in wanted.items() if c[t])
            if score > 0:
                found.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_terms,shard_bytes", [(500_000, 1 << 24), (40, 2000)])
def test_equals_scoring_every_document(spark, block_terms, shard_bytes):
    draw = random.Random(5)  # the words are made up for the test
    words = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(2000)] + ["Éa", "éa", "X-y", "Zz", "漢字"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.choice([1, 5, 40, 400]))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(60)]  # more ties than places
    docs += [(600, None), (601, ""), (602, "--"), (7, docs[7][1])]
    items = [(i, text(12)) for i in range(15)] + [(90, None), (91, "unheard"), (92, docs[3][1])]
    got = search_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), top=20, block_terms=block_terms, shard_bytes=shard_bytes,
    )
    assert sorted(map(tuple, got.collect())) == scored(docs, items, 20)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
