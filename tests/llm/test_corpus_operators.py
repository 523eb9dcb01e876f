"""The corpus operators against brute force on small tables. All texts are made up for the
tests, the insulting and repeated ones too."""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from panelcast import ship_to_executors
from panelcast.llm import decontaminate, license_scan, line_dedup, packing, quality, quality_rules
from panelcast.llm import simhash, subwords, suffix_dedup, token_counts, toxicity
from panelcast.llm.components import connected_components
from panelcast.llm.pretokens import load_tokenizer, tokenizer_text
from panelcast.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, doc string, `row` string, score double"
WORDS = "the of and river stone lamp garden window market letter Paper silver mountain écoute über niño 12 7 a".split()


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    out = {i: "\n".join(prose(rng.randint(1, 40)) for _ in range(rng.randint(1, 5))) for i in range(60)}
    shared = prose(90)
    out |= {100: shared, 101: shared, 102: prose(9) + "\n" + shared + "\n" + prose(9), 103: shared[:-9] + "lamp"}
    return out | {110: "", 111: " \t\n ", 112: "a a a a a a", 113: "x" * 700, 114: "##** || <>", 115: prose(4000), 116: "\x1c odd   blanks \n\n end "}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, a row without an id or text, and a
    repeated row."""
    ship_to_executors(spark)
    rows = [(i, t, "x", None, 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, None, None, None, None), (5, texts[5], "x", None, 0.5)], SCHEMA).repartition(3)


def by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_quality_rule_counts(docs, texts):
    judged = quality_rules.apply_rules(docs)
    assert judged.count() == len(texts) + 2
    found = by_id(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in {**texts, None: ""}.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        often = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if often[w[k], w[k + 1], w[k + 2]] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 50 or 2 * len(repeated) > len(w)
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len({*lines}), len(repeated), failed)
        assert found[i][:6] == want, i
        assert not (failed and found[i][6])
    assert found[0][6] or found[0][5]


def test_license_phrases_and_edited_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(1, "The MIT  License, the mit-license"), (2, notice.replace("free of", "wholly free of")), (3, "general public, license"), (4, None), (4, None), (5, "MIT is no license")]
    rows.append((6, "x " * 30 + "general public house"))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 7
    got = {r.doc_id: [(f.label, f.phrase, f.first_word) for f in r.found] for r in found}
    assert got == {1: [("mit", True, 1), ("mit", True, 4)], 2: [("mit", False, 0)], 3: [("gpl", True, 0)], 4: [], 5: [], 6: []}


def test_each_licence_gets_its_own_label(spark):
    long = "one of the notices that is much longer than most others " + " ".join(f"word{i}" for i in range(150))
    notices = [*license_scan.PHRASES, *license_scan.NOTICES, license_scan.Notice("long", long)]
    rows = [(i, f"some words before. {n.text}, and after it") for i, n in enumerate(notices)]
    rows.append((100, "\n".join(n.text + " . - next file" for n in notices)))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    got = {r.doc_id: {f.label for f in r.found} for r in found}
    assert got == {i: {n.label} for i, n in enumerate(notices)} | {100: {n.label for n in notices}}
    assert all(f.share == 1 for r in found for f in r.found)


def common_blocks(here: list[int], there: list[int], words: list[int], min_words: int) -> list[int]:
    """Patience diff: positions ``here`` of the lines in the aligned blocks of two documents.

    ``here[i]`` and ``there[i]`` are the places of the same line in both, each place once. The
    longest sequence that rises on both sides is the alignment (patience sorting finds it);
    neighbouring lines of it form blocks, and blocks of fewer than ``min_words`` words stay.
    """
    pairs = sorted(zip(here, there, words))
    tops: list[int] = []  # the lowest last place of a rising sequence, by its length
    ends: list[int] = []  # the pair that it ends with
    before = []
    for i, (_, place, _) in enumerate(pairs):
        at = bisect_left(tops, place)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [place], [i]
    aligned, i = [], ends[-1] if ends else -1
    while i >= 0:
        aligned.append(pairs[i])
        i = before[i]
    found, block, size = [], [], 0
    for h, t, n in reversed(aligned):
        if block and (h != block[-1] + 1 or t != last + 1):
            found += block if size >= min_words else []
            block, size = [], 0
        block.append(h)
        size, last = size + n, t
    return found + (block if size >= min_words else [])


def test_line_dedup(spark):
    block = "one two three\nfour five six"
    rows = [(1, f"{block}\nseven"), (2, f"new line here\n{block}"), (3, f"four five six\nmore\none two three"), (4, block), (None, None), (5, ""), (6, "seven")]
    cut = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "new line here", 3: rows[2][1], 4: "", None: None, 5: "", 6: "seven"}
    rng = random.Random(2)
    for _ in range(200):  # the alignment is a longest rising one
        there = rng.sample(range(9), 9)
        best = max(len(s) for m in range(512) if (s := [there[i] for i in range(9) if m >> i & 1]) == sorted(s))
        assert len(common_blocks([*range(9)], there, [1] * 9, 1)) == best


def test_line_dedup_looks_at_every_earlier_document(spark):
    p, q = "a long passage of seven words here", "another passage that has seven words too"
    texts = [f"{p}\n{q}", q, f"{q}\n{p}", "one two", "three four", "x\none two\nthree four\nfive", "one two\n\nthree four\nfive\ny"]
    rng = random.Random(8)
    texts += ["\n".join(" ".join([f"line{rng.randrange(12)}"] * rng.randint(1, 2)) for _ in range(rng.randint(3, 14))) for _ in range(150)]
    cut = line_dedup.drop_shared_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5))
    left = {r.doc_id: r.text for r in cut.collect()}
    assert [left[i] for i in range(7)] == [texts[0], "", "", *texts[3:6], "\ny"]
    split = [t.split("\n") for t in texts]
    runs = lambda d: {(i, j): tuple(d[i:j]) for i in range(len(d)) for j in range(i + 1, len(d) + 1) if len(" ".join(d[i:j]).split()) >= 5}
    seen = set()
    for k, lines in enumerate(split[7:], 7):
        mine = runs(lines)
        gone = {i for (a, b), run in mine.items() if run in seen for i in range(a, b)}
        assert left[k] == "\n".join(x for i, x in enumerate(lines) if i not in gone)
        seen |= {*mine.values()}
        for other in split[7:k]:  # no alignment with any earlier document deletes more
            once = [x for x in {*lines} & {*other} if lines.count(x) == other.count(x) == 1]
            both = [[*map(lines.index, once)], [*map(other.index, once)], [len(x.split()) for x in once]]
            assert gone >= {*common_blocks(*both, 5)}


def test_alignments_of_stretches():
    assert line_dedup.alignments([0, 1, 2, 3], [5, 6, 0, 1]) == [[0, 1], [2, 3]]
    # Two lines moved to the front: two blocks with one partner. The other one shares nothing more.
    assert line_dedup.shared_blocks([7, 7, 7, 8], [2, 2, 2, 9], [5, 6, 0, 3], [[0], [1], [3, 4], [1]]) == ([0, 1, 3, 4], 1, 2)
    rng = random.Random(9)
    for _ in range(200):
        there = rng.sample(range(20), 12)
        dealt = line_dedup.alignments([*range(12)], there)
        assert sorted(sum(dealt, [])) == [*range(12)]
        assert all([there[i] for i in part] == sorted(there[i] for i in part) for part in dealt)
        falling = max(len(s) for m in range(1 << 12) if (s := [there[i] for i in range(12) if m >> i & 1]) == sorted(s, reverse=True)) if _ < 5 else 0
        assert len(dealt) >= falling and (_ >= 5 or len(dealt) == falling)


def test_simhash_groups(docs, texts):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        w = re.findall(r"[^\x20\x09-\x0D]+", w)
        h = [xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    groups = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    found = by_id(simhash.near_duplicates(docs), "print", "first.id")
    assert {i: (p % (1 << 64), f) for i, (p, f) in found.items() if i is not None} == {i: (prints[i], min(groups[i])) for i in prints}
    assert simhash.drop_near_duplicates(docs).count() == len({min(g) for g in groups.values()})


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(63) for _ in range(5)]
    prints = sorted({b ^ sum(1 << k for k in rng.sample(range(63), rng.randint(0, 3))) for b in base for _ in range(12)})
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), distance).collect()
    assert all((r.a ^ r.b).bit_count() <= distance for r in links)

    def groups(pairs):
        name = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                name[a] = name[b] = min(name[a], name[b])
        return name

    assert groups([(r.a, r.b) for r in links]) == groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= distance])


def test_components_of_a_path_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 70), (60, 60), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 70, 80: 70, 70: 70, 60: 60}


def test_decontamination_finds_copies_and_edits(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    edited = " ".join("changed" if k % 5 == 0 else w for k, w in enumerate(item.split()))
    rows = [(1, f"before it {item.upper()} after"), (2, edited), (3, "alpha beta gamma and nothing else"), (4, None), (5, ""), (6, item), (6, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc.id, r.item.id, r.first_word, r.last_word) for r in found) == [(1, 7, 2, 21), (2, 7, 1, 19), (6, 7, 0, 19)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5]


def test_decontamination_finds_every_copy_that_scores_half(spark):
    item = [f"word{k}" for k in range(40)]
    changed = lambda every: " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(item))
    added = lambda every: " ".join(w + " added" * (k % every == every - 1) for k, w in enumerate(item))
    # A whole copy elsewhere makes no edited one harder to find. The edits are made up for the test.
    rows = [(1, " ".join(item)), (2, changed(4)), (3, changed(3)), (4, added(2)), (5, added(1)), (6, " ".join(item[:20])), (7, changed(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert sorted(r.doc.id for r in found.collect()) == [1, 2, 3, 4, 5, 6]
    rng, scored = random.Random(4), 0
    for _ in range(4000):
        words = [b"w%d" % k for k in range(rng.randint(9, 30))]
        chances = [rng.random() * rng.random() for _ in range(3)]
        copy = []
        for w in words:
            copy += [] if rng.random() < chances[0] / 2 else [b"x"] if rng.random() < chances[1] / 2 else [w]
            copy += [b"y"] * (rng.random() < chances[2])
        if copy and decontaminate.local_alignment(words, copy)[0] >= 0.5:
            at, grams = decontaminate.seeds(words, decontaminate.ITEM_SHAPES)
            shared = np.isin(grams, decontaminate.seeds(copy, decontaminate.DOCUMENT_SHAPES)[1])
            assert len({*at[shared].tolist()}) >= decontaminate.least_seeds(len(words))
            scored += 1
    assert scored > 1000


def test_packing_is_an_exact_round_trip(docs, texts):
    path = tokenizer("byte_bpe_50k.json")
    library = load_tokenizer(tokenizer_text(path))
    pieces = packing.pack_documents(docs, path, capacity=64, pool_tokens=512).collect()
    joined = {}
    for i, own in groupby(sorted((p for p in pieces if p.doc_id not in (None, 5)), key=lambda p: (p.doc_id, p.start)), lambda p: p.doc_id):
        joined[i] = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
    assert joined == {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items() if i != 5}
    for _, own in groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        end = 0
        for p in own:
            assert p.offset == end
            end += p.length
        assert end <= 64 and end.bit_count() == 1


def test_encoding_equals_the_library():
    text = tokenizer_text(tokenizer("byte_bpe_50k.json"))
    library, encode = load_tokenizer(text), packing.token_encoder(text)
    parts = [" ", "  ", "\n", "\t", "\r\n", "don't", "we've", "'sx", "'S", "'", "123", "4 5", "é", "ñandú", "…", "?!", "<|", "_", "“q”", "word"]
    rng = random.Random(3)
    for _ in range(5000):
        made = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(encode(made), "<u4").tolist() == library.encode(made, add_special_tokens=False).ids


def test_closest_fill_is_the_best_multiset():
    rng = random.Random(4)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 7)))
        capacity = rng.randint(max(counts), 60)
        used = packing.closest_fill(counts, sum(1 << n for n in counts), capacity)
        items = [*counts.elements()]
        sums = {sum(n for k, n in enumerate(items) if m >> k & 1) for m in range(1 << len(items)) if any(n == max(counts) for k, n in enumerate(items) if m >> k & 1)}
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= capacity)
        assert all(k <= counts[n] for n, k in used.items())


def test_token_counts_equal_the_library(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    library = load_tokenizer(tokenizer_text(path))
    found = by_id(token_counts.document_tokens(docs, path), "n_bytes", "n_tokens", "over_limit")
    for i, text in {**texts, None: ""}.items():
        n = len(library.encode(text, add_special_tokens=False))
        assert found[i] == (len(text.encode()), n, n > 2048)
    costs = token_counts.WordCosts(library, token_counts.whole_tokens(tokenizer_text(path)))
    rng, parts = random.Random(8), ["a", " ", "\n", "'s", "The", "é", "12", "<|endoftext|>", "!", "İ", "日本", "x.y", "’", "\x1c", "DON'T", "²"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert costs.count(text) == len(library.encode(text, add_special_tokens=False)), text


def test_suffix_arrays():
    rng = random.Random(3)
    for _ in range(500):
        text = bytes(rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 40)))
        letters = np.frombuffer(text, np.uint8)
        order = suffix_array(letters, len(text) + 1)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(letters, order, len(text))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 3])
def test_repeated_strings(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    found = by_id(suffix_dedup.drop_repeated_strings(docs, length=200), "n_bytes", "n_removed", "n_spans", "kept")
    all_bytes = [t.encode() for t in [*texts.values(), texts[5]]]
    often = Counter(t[i : i + 200] for t in all_bytes for i in range(len(t) - 199))
    for i, text in texts.items():
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 199):
            if often[raw[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g for g, _ in groupby(gone))
        assert found[i][:3] == (len(raw), sum(gone), spans) and hashlib.sha256(found[i][3]).digest() == hashlib.sha256(kept).digest()


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(6)
    endings = ["", "s", "y", "ish", "ing", "ed", "o", "er", "en", "est"]
    clean = lambda n: [rng.choice(WORDS) + rng.choice(endings) for _ in range(n)]

    def made(toxic, endings):
        words = clean(rng.randint(20, 150))
        if toxic:
            words[rng.randrange(len(words))] = "blorgwit" + rng.choice(endings)
        return " ".join(words)

    truth = [k % 4 == 0 for k in range(400)]
    model = toxicity.train_toxicity([made(t, endings[:6]) for t in truth], np.array(truth))
    rows = [(k, made(t, endings[6:])) for k, t in enumerate(truth)] + [(-1, None), (-2, "")]
    scores = by_id(toxicity.with_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model), "score")
    assert np.mean([(scores[k][0] >= 0.5) == t for k, t in enumerate(truth)]) > 0.95
    assert scores[-1] == scores[-2] and 0 <= scores[-1][0] <= 1

    junk = lambda: rng.choice([lambda w: [x.upper() + "!!" for x in w], lambda w: [x for x in w[:9] for _ in range(9)]])(clean(60))
    texts = [" ".join(clean(60) if t else junk()) for t in truth]
    model = quality.train_quality(texts[:200], np.array(truth[:200]))
    rows = [*enumerate(texts[200:]), (-1, None)]
    scores = by_id(quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string"), model), "score")
    assert np.mean([(scores[k][0] >= 0.5) == t for k, t in enumerate(truth[200:])]) > 0.95


def test_empty_tables(docs, spark):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert quality_rules.apply_rules(none).count() == license_scan.scan_licenses(none).count() == line_dedup.drop_shared_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == suffix_dedup.drop_repeated_strings(none).count() == 0
    assert decontaminate.contaminated(none, items).count() == decontaminate.contaminated(docs, items).count() == 0
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert token_counts.document_tokens(none, tokenizer("word_bpe_49k.json")).count() == 0
    model = toxicity.fit_toxicity(docs, labels)
    assert {r.score for r in toxicity.with_toxicity(docs, model).select("score").collect()} == {0.5}
    assert isinstance(quality.fit_quality(docs, labels), subwords.SubwordModel)
