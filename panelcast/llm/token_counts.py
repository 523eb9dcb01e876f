"""Counting the tokens of whole texts without encoding them whole.

Most words of a corpus are single entries of the vocabulary. Which entries encode alone as
one token is proved once, where the job is planned, by encoding each of them. Such words
then count as one token each, and only the other words go through the merges, once per
worker and distinct word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.pretokens import TABLE_SIZE, byte_characters, is_plain, load_tokenizer, tokenizer_text

# How the tokenizer cuts lower-case text into pre-tokens; white space separates and is dropped.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def whole_tokens(tokenizer: str) -> frozenset[str]:
    """The words that ``tokenizer`` (the text of its file) encodes as exactly one token.

    Candidates are the vocabulary entries that end a word. Merges may reach an entry's
    parts in another order and stop before the entry itself, so each one is encoded.
    """
    model = json.loads(tokenizer)["model"]
    end = model.get("end_of_word_suffix") or ""
    words = [w for w in (v.removesuffix(end) for v in model["vocab"] if v.endswith(end)) if w.isascii() and w]
    encoded = load_tokenizer(tokenizer).encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1 and PATTERN.findall(w) == [w])


class WordCosts(dict):
    """Tokens per white-space separated word, filled on first use."""

    def __init__(self, tokenizer, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.merger, self.whole = tokenizer, tokenizer.model, whole
        self.byte = byte_characters()

    def __missing__(self, word: str) -> int:
        n = 0
        for part in PATTERN.findall(word):
            n += 1 if part in self.whole else len(self.merger.tokenize("".join(map(self.byte.__getitem__, part.encode()))))
        if len(self) >= TABLE_SIZE:
            self.clear()
        self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not is_plain(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, text.lower().split()))


_COSTS: dict[int, WordCosts] = {}  # kept by a worker from task to task


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text``, as the tokenizers library counts them with its defaults and no
    added special tokens. The tokenizer must lower-case, drop white space and end words with
    a suffix, like ``word_bpe_49k.json``. Null and empty texts have 0 tokens.
    """
    tokenizer = tokenizer_text(tokenizer_path)
    whole = whole_tokens(tokenizer)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(tokenizer)
        costs = _COSTS.get(key) or _COSTS.setdefault(key, WordCosts(load_tokenizer(tokenizer), whole))
        for batch in texts:
            yield pd.Series([costs.count(t) for t in batch], dtype="int64")

    return count(text)


def document_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null texts count as empty; repeated rows are counted each; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        id_col, F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
