"""Filtering documents by rules on their words, lines and symbols.

The rules run as a cascade: a document that one of them rejects is not tested by the next.
Which order is cheapest depends on the corpus, so each rule's run time and share of rejected
documents are measured on a sample, and those that reject most per second come first. The
order changes the time a job takes, never its result.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import SPACES, let

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A name and a condition on the columns of ``text_counts`` and the text; true rejects."""

    name: str
    rejects: Column


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def removed_length(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_run_words(words: Column, run: int = 3) -> Column:
    """Words within runs of ``run`` words that the text has twice or more, each word once.

    The runs' hashes are sorted with their places; equal neighbours are repeated runs. Of each
    repeated run, the words up to the next repeated one count.
    """

    def runs(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - run)
        return F.transform(places, lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(run))).alias("hash"), i.alias("place")))

    def repeated(r: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(r, i)["hash"]
        return F.transform(F.filter(r, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False))), lambda x: x["place"])

    def covered(p: Column) -> Column:
        return F.aggregate(p, F.struct(F.lit(0).alias("n"), F.lit(-run).alias("last")), lambda s, x: F.struct((s["n"] + F.least(F.lit(run), x - s["last"])).alias("n"), x.alias("last")))["n"]

    some = let(words, lambda w: F.when(F.size(w) > run, let(F.sort_array(runs(w)), lambda r: covered(F.sort_array(repeated(r))))))
    return F.coalesce(some, F.lit(0))


def text_counts(text: Column) -> dict[str, Column]:
    """What the rules look at, by name. A null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols`` (see SYMBOLS), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in repeated runs of three).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": F.size(split_words(text)),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": removed_length(text, SYMBOLS),
        "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))),
        "n_repeat_words": repeated_run_words(split_words(text)),
    }
    return {name: count.cast("long").alias(name) for name, count in counts.items()}


def base_rule() -> Column:
    """Too short, or more than half of the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules(text_col: str = "text") -> list[Rule]:
    """Limits that prose in any language with an alphabet keeps; rejected are lists of symbols,
    tables, texts in capitals, strings without blanks, and pages of one repeated line."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("word length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("capitals", 2 * removed_length(text, CAPITALS) > F.col("word_chars")),
        Rule("exclamations", 5 * removed_length(text, "!") > F.col("n_words")),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
    ]


def order_rules(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejected documents per second, measured on the first ``sample_rows`` rows of
    ``texts (id, text)``; only as many partitions are read as hold them."""
    sample = texts.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)
    sample = sample.select("text", *text_counts(F.col("text")).values()).where(~base_rule()).persist()
    sample.count()
    gains = {}
    for rule in rules:
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        gains[rule.name] = rejected / (time.perf_counter() - begun)
    sample.unpersist()
    return sorted(rules, key=lambda rule: (-gains[rule.name], rule.name))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """One row per input row: its id, the columns of ``text_counts``, ``base_failed`` and
    ``kept``, which is false if the base rule or any of ``rules`` rejects the document.

    Null and empty texts have no words and fail the base rule. Repeated rows are judged each;
    an empty table gives no rows.
    """
    rules = default_rules() if rules is None else rules
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.select("id", "text", *text_counts(F.col("text")).values()).withColumn("base_failed", base_rule())
    ordered = order_rules(texts, rules, sample_rows)
    cascade = reduce(lambda rest, rule: F.when(rule.rejects, False).otherwise(rest), reversed(ordered), F.lit(True))
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(cascade, F.lit(True)))
    return counted.withColumn("kept", kept).drop("text").withColumnRenamed("id", id_col)
