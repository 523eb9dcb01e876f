"""Scoring documents for toxicity.

A few insulting words make a document toxic, however long it is, so a document is as toxic as
its worst stretch of words. Misspelled and inflected insults share character n-grams with
those in the training texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import words_of
from panelcast.llm.subwords import SubwordModel, labelled_sample, scored, train


def stretch_means(scores: np.ndarray, words: int) -> np.ndarray:
    """The mean score of each run of ``words`` words; of all of them if there are fewer."""
    words = min(words, len(scores))
    total = np.concatenate([[0.0], np.cumsum(scores)])
    return (total[words:] - total[:-words]) / words


def train_toxicity(texts: list[str], labels: np.ndarray, words: int = 2, warm_up: int = 5, **options) -> SubwordModel:
    """Learn from whole labelled texts which of their stretches are toxic.

    The first ``warm_up`` epochs average all words of a text. After that only its stretch with
    the highest score counts, so the model learns from what made the text toxic, and from the
    most suspicious stretch of each clean text.
    """

    def pooled(scores: np.ndarray, starts: np.ndarray, epoch: int) -> np.ndarray:
        share = np.zeros(len(scores))
        for a, b in zip(starts, [*starts[1:], len(scores)]):
            if epoch < warm_up:
                share[a:b] = 1 / (b - a)
            else:
                means = stretch_means(scores[a:b], words)
                at = a + int(means.argmax())
                share[at : min(at + words, b)] = 1 / min(words, b - a)
        return share

    return train([words_of(t) for t in texts], np.asarray(labels, int), pooled, **({"epochs": 20} | options))


def with_toxicity(docs: DataFrame, model: SubwordModel, words: int = 2, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the column ``out``: the chance, 0 to 1, that the text is toxic. Null and
    empty texts get the chance of a text without any evidence."""
    return docs.withColumn(out, scored(F.col(text_col), model, words_of, lambda s: float(stretch_means(s, words).max())))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> SubwordModel:
    """A model trained on at most ``sample_rows`` labelled documents. Without any, every text
    scores 0.5."""
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    return train_toxicity(sample["text"].tolist(), sample["label"].to_numpy(int))
