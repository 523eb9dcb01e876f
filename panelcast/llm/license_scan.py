"""Finding licence notices in documents, word for word or edited.

Every pair of neighbouring words of every document is joined to the places of the same pair
in the notices. A notice that stands in a document puts many such hits on one diagonal: the
document's position less the notice's. Words added or left out move the rest of it to a
neighbouring diagonal, so neighbours are merged before the share of the notice found is taken.
Notices can differ by one word, so of those found at the same words only the closest count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import document_ref, let


class Notice(NamedTuple):
    """A text of 2 words or more that shows a licence. A ``phrase`` counts only word for word."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
]

# The sentences by which files declare common licences.
NOTICES = [
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Creative Commons licences by the terms that their names list.
TERMS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
for terms in ([], ["nc"], ["sa"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
    code, name = "-".join(["by", *terms]), "-".join(["Attribution", *(TERMS[t] for t in terms)])
    NOTICES.append(Notice(f"cc-{code}", f"This work is licensed under a Creative Commons {name} 4.0 International License"))
    NOTICES.append(Notice(f"cc-{code}", f"Licensed under CC {code.upper()} 4.0"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters, digits and all other non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(words: Column) -> Column:
    """A hash of each word and the next, by the place of the first; null for the last word."""
    return F.transform(words, lambda w, i: F.when(i + 1 < F.size(words), F.xxhash64(w, F.get(words, i + 1))))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = tuple(PHRASES + NOTICES),
    least_share: float = 0.7,
    shift: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``n_words`` and ``found``, an array of the notices in it:
    ``label``, ``phrase``, ``first_word`` (from 0) and ``share`` of the notice's word pairs.

    A notice counts from ``least_share`` on, with diagonals at most ``shift`` words apart taken
    together; a phrase needs all its words in a row. Where notices overlap, those with the greatest
    share stay; phrases always do. Null and empty texts have no words and
    find nothing; repeated rows are returned as often as they occur; an empty table gives none.
    The notices are a short list, so they are sent to every task.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, label string, notice_text string, phrase boolean")
    pairs = listed.withColumn("pairs", let(license_words(F.col("notice_text")), word_pairs)).withColumn("n_pairs", F.size("pairs") - 1)
    placed = pairs.select("notice", "n_pairs", F.posexplode("pairs").alias("there", "pair")).where("pair is not null")
    # The last word has no next one. Its row has this pair and keeps documents without a hit.
    last = spark.createDataFrame([(-1, 1, 0, 0)], "notice int, n_pairs int, there int, pair long")
    words = docs.select(document_ref(id_col, text_col).alias("doc"), license_words(F.col(text_col)).alias("words"))
    read = words.select("doc", F.posexplode_outer(let(F.col("words"), word_pairs)).alias("place", "pair"))
    hits = read.withColumn("pair", F.coalesce("pair", F.lit(0))).join(F.broadcast(placed.union(last)), "pair")

    diagonals = hits.groupBy("doc", "notice", "n_pairs", F.when(F.col("notice") >= 0, F.col("place") - F.col("there")).alias("diagonal")).agg(
        F.collect_set("there").alias("seen"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_pair"),
        F.count("*").alias("votes"),
    )
    by_place = Window.partitionBy("doc", "notice").orderBy("diagonal")
    jump = F.when(F.col("diagonal") - F.lag("diagonal").over(by_place) <= shift, 0).otherwise(1)
    is_phrase = F.col("notice").isin([i for i, n in enumerate(notices) if n.phrase])
    diagonals = diagonals.withColumn("jump", F.when(is_phrase, 1).otherwise(jump))
    merged = diagonals.withColumn("group", F.sum("jump").over(by_place)).groupBy("doc", "notice", "n_pairs", "group").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("n_pairs")).alias("share"),
        F.min("first_word").alias("first_word"),
        F.max("last_pair").alias("last_pair"),
        F.max("votes").alias("rows"),
    )
    verified = merged.where(F.when(is_phrase, F.col("share") == 1).otherwise((F.col("notice") < 0) | (F.col("share") >= least_share)))
    # Overlapping notices form a cluster.
    rival = (F.col("notice") >= 0) & ~is_phrase
    in_order = Window.partitionBy("doc").orderBy("first_word", "last_pair", "notice")
    reached = F.max(F.when(rival, F.col("last_pair"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(rival & (F.col("first_word") <= reached), 0).when(rival, 1).otherwise(0)
    clusters = verified.withColumn("apart", apart).withColumn("cluster", F.sum("apart").over(in_order))
    closest = F.max(F.when(rival, F.col("share"))).over(Window.partitionBy("doc", "cluster"))
    verified = clusters.withColumn("closest", closest).where(~rival | (F.col("share") == F.col("closest")))
    named = verified.join(F.broadcast(listed.select("notice", "label", "phrase")), "notice", "left")
    found = F.when(F.col("notice") >= 0, F.struct("label", "phrase", F.col("first_word").cast("long").alias("first_word"), "share"))
    own = F.col("notice") < 0
    per_doc = named.groupBy("doc").agg(
        F.max(F.when(own, F.coalesce(F.col("first_word") + 1, F.lit(0)))).cast("long").alias("n_words"),
        F.max(F.when(own, F.col("rows"))).cast("int").alias("rows"),
        F.sort_array(F.collect_list(found)).alias("found"),
    )
    return per_doc.select(F.col("doc.id").alias(id_col), "n_words", "found", F.explode(F.sequence(F.lit(1), "rows")).alias("copy")).drop("copy")
