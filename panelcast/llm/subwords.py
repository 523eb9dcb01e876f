"""Word vectors made of subword vectors, learned together with a softmax on top of them.

A word is the mean of the vectors of its character n-grams and of itself, all hashed into one
table, so a word that was never seen shares the vectors of its parts. A text, or a stretch of
it, is the mean of its words.

With two classes the softmax depends on one number, the difference of the two outputs, and
that is linear in the vectors: after training each word has a single score, and the score of
a stretch is the mean of its words' scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Table rows of all words, word by word, and where each word's begin."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def word_features(words: list[bytes], buckets: int, shortest: int, longest: int) -> Features:
    """The hashed n-grams of ``shortest`` to ``longest`` bytes of each word between the marks
    < and >, and the whole word."""
    text = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    powers = PRIME ** np.arange(sizes.max(initial=0), dtype=np.uint64)
    spread = text * powers[np.arange(len(text)) - np.repeat(ends - sizes, sizes)]
    hashes, owners = [np.add.reduceat(spread, ends - sizes) + np.uint64(1)], [np.arange(len(words))]
    gram = np.zeros(len(text), np.uint64)
    for n in range(1, min(longest, len(text)) + 1):
        gram = gram[: len(text) - n + 1] * PRIME + text[n - 1 :] + np.uint64(n)
        if n >= shortest:
            inside = owner[: len(gram)] == owner[n - 1 :]
            hashes.append(gram[inside])
            owners.append(owner[: len(gram)][inside])
    owned = np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    rows = ((np.concatenate(hashes) * MIX) >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)[order]
    counts = np.bincount(owned, minlength=len(words))
    return Features(rows, np.cumsum(counts) - counts, counts)


class SubwordModel(NamedTuple):
    """The trained classifier in its scoring form: one number per table row, and a bias."""

    scores: np.ndarray
    bias: float
    shortest: int
    longest: int

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        f = word_features(words, len(self.scores), self.shortest, self.longest)
        return np.add.reduceat(self.scores[f.rows], f.starts) / f.counts


def train(
    texts: list[list[bytes]],
    labels: np.ndarray,
    pooled: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    epochs: int = 30,
    batch: int = 256,
    rate: float = 0.05,
    size: int = 8,
    buckets: int = 1 << 17,
    shortest: int = 3,
    longest: int = 6,
    seed: int = 1,
) -> SubwordModel:
    """Learn subword vectors and softmax weights together by stochastic gradient descent with
    steps scaled per weight (Adam).

    ``texts`` are lists of words. ``pooled(word_scores, starts, epoch)`` gives, for the texts of
    a batch laid end to end, the weight with which each word enters its text's mean.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (buckets, size)).astype(np.float32)
    weights = {"vectors": vectors, "out": random.normal(0, 0.5, (size, 2)).astype(np.float32), "bias": np.zeros(2, np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    order = random.permutation([i for i, t in enumerate(texts) if t])
    parts = []
    for at in range(0, len(order), batch):
        chosen = order[at : at + batch]
        place: dict[bytes, int] = {}
        words = np.fromiter((place.setdefault(w, len(place)) for i in chosen for w in texts[i]), np.int64)
        sizes = np.array([len(texts[i]) for i in chosen])
        f = word_features([*place], buckets, shortest, longest)
        rows, at_row = np.unique(f.rows, return_inverse=True)
        parts.append((rows.astype(np.int32), f._replace(rows=at_row.astype(np.int32)), words.astype(np.int32), sizes, labels[chosen]))
    step = 0
    for epoch in range(epochs):
        for k in random.permutation(len(parts)):
            rows, f, words, sizes, truth = parts[k]
            step += 1
            table = weights["vectors"][rows]
            slope = weights["out"][:, 1] - weights["out"][:, 0]
            scores = np.add.reduceat((table @ slope)[f.rows], f.starts) / f.counts
            share = pooled(scores[words], np.cumsum(sizes) - sizes, epoch)
            used = np.flatnonzero(share)  # only these words need their vectors
            chosen, word = np.unique(words[used], return_inverse=True)
            counts = f.counts[chosen]
            ends = np.cumsum(counts)
            own = f.rows[np.arange(ends[-1]) + np.repeat(f.starts[chosen] - ends + counts, counts)]
            means = np.add.reduceat(table[own], ends - counts, axis=0) / counts[:, None]
            text = np.repeat(np.arange(len(sizes)), sizes)[used]
            weight = share[used]
            hidden = np.stack([np.bincount(text, weight * means[word, d], len(sizes)) for d in range(size)], 1)
            logits = hidden @ weights["out"] + weights["bias"]
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = error @ weights["out"].T
            by_word = np.stack([np.bincount(word, weight * back[text, d], len(chosen)) for d in range(size)], 1) / counts[:, None]
            by_row = np.stack([np.bincount(own, np.repeat(by_word[:, d], counts), len(rows)) for d in range(size)], 1)
            for name, at, change in (("vectors", rows, by_row), ("out", slice(None), hidden.T @ error), ("bias", slice(None), error.sum(0))):
                first, second = moments[name]
                first[at] = 0.9 * first[at] + 0.1 * change
                second[at] = 0.999 * second[at] + 0.001 * change**2
                scale = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[name][at] -= rate * scale * first[at] / (np.sqrt(second[at]) + 1e-8)
    slope = (weights["out"][:, 1] - weights["out"][:, 0]) * (step > 0)  # untrained, nothing counts
    return SubwordModel((weights["vectors"] @ slope).astype(np.float32), float(weights["bias"][1] - weights["bias"][0]), shortest, longest)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str, text_col: str
) -> pd.DataFrame:
    """At most ``rows`` labelled texts (``text``, ``label``), chosen by a hash of their ids.

    Rows without a label, an id or a text are left out. A document with several labels has
    the largest of them.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(rows)  # so few that they can go to every task
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col), F.xxhash64("text")).limit(rows)
    return found.select("text", "label").toPandas()


GROUP = 64  # texts whose new words are scored at once
TABLE_SIZE = 250_000  # scored words that a task keeps, some 40 MB


def scored(
    text: Column, model: SubwordModel, split: Callable[[str | None], list[bytes]], pool: Callable[[np.ndarray], float]
) -> Column:
    """The chance of class 1 for ``text``: ``pool`` turns the scores of its words into one.

    Each distinct word is scored once and kept for the texts that follow in its task. Texts
    without words get the chance that the bias alone gives.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for batch in batches:
            found = []
            for at in range(0, len(batch), GROUP):
                texts = [split(t) for t in batch.iloc[at : at + GROUP]]
                if len(known) > TABLE_SIZE:
                    known.clear()
                if new := [w for w in {*chain.from_iterable(texts)} if w not in known]:
                    known.update(zip(new, model.word_scores(new).tolist()))
                found += [pool(np.fromiter(map(known.__getitem__, t), np.float64, len(t))) if t else 0.0 for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(found, float) + model.bias, -50, 50))))

    return score(text)
