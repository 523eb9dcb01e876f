"""Scoring documents for quality with a classifier of hashed word and n-gram vectors."""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.subwords import SubwordModel, labelled_sample, scored, train

# Stands for the pair of a word and itself. Hashed like other pairs, each repeated word would
# be a feature of its own, and none would tell anything about the next one.
REPEATED = b"\x00\x00"


def quality_words(text: str | None) -> list[bytes]:
    """Words as written, with case and punctuation, and a mark for each word that repeats the
    one before it."""
    words = (text or "").encode().split()
    return words + [REPEATED] * sum(map(eq, words, words[1:]))


def train_quality(texts: list[str], labels: np.ndarray, **options) -> SubwordModel:
    """Learn from labelled texts; each text is the average of all its words."""

    def pooled(scores: np.ndarray, starts: np.ndarray, epoch: int) -> np.ndarray:
        sizes = np.diff([*starts, len(scores)])
        return np.repeat(1 / sizes, sizes)

    return train([quality_words(t) for t in texts], np.asarray(labels, int), pooled, **({"epochs": 8, "shortest": 2, "longest": 4} | options))


def with_quality(docs: DataFrame, model: SubwordModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the column ``out``: the chance, 0 to 1, that the text is of good quality.
    Null and empty texts get the chance of a text without any evidence."""
    return docs.withColumn(out, scored(F.col(text_col), model, quality_words, lambda s: float(s.mean())))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 1500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> SubwordModel:
    """A model trained on at most ``sample_rows`` labelled documents. Without any, every text
    scores 0.5."""
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    return train_quality(sample["text"].tolist(), sample["label"].to_numpy(int))
