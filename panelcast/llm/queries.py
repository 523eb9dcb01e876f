"""The corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each takes ``(spark, sf_dir)`` and runs its operator over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.conversation_repair import repair_conversations, text_digests, turns_text
from panelcast.llm.decontaminate import contaminated
from panelcast.llm.license_scan import scan_licenses
from panelcast.llm.line_dedup import drop_shared_lines
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import fit_quality, with_quality
from panelcast.llm.quality_rules import apply_rules
from panelcast.llm.ranked_search import search_documents
from panelcast.llm.simhash import near_duplicates
from panelcast.llm.suffix_dedup import drop_repeated_strings
from panelcast.llm.pretokens import tokenizer_path
from panelcast.llm.token_counts import document_tokens
from panelcast.llm.toxicity import fit_toxicity, with_toxicity
from panelcast.llm.word_codec import decode, encode
from panelcast.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rule_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether the rules keep it."""
    return apply_rules(read_table(spark, sf_dir, "documents"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the blocks that it shares with earlier ones."""
    cut = drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "line_dedup.*", "text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being toxic; one fold of four is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(4) != 2))
    scores = with_toxicity(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a test item or an edited copy of one, with the item."""
    found = contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("doc.id").alias("doc_id"), F.col("item.id").alias("item_id"), "score", "first_word", "last_word")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or declares."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    phrases = F.filter("found", lambda f: f["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    places = F.transform(phrases, lambda f: f["first_word"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance of being good text; one fold of three is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.where(fold(3) != 1))
    scores = with_quality(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group of near duplicates."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed 2048."""
    return document_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur twice."""
    cut = drop_repeated_strings(read_table(spark, sf_dir, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_and_decoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    return decode(encode(read_table(spark, sf_dir, "documents"), tokenizer), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each test item best."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each conversation in ``ids``;
    those without a turn in ``turns`` have no faults and no text."""
    short, long = repair_conversations(turns)
    short = short.select("conversation", "report.*", F.sha2(turns_text(F.col("turns")), 256).alias("sha256"))
    reports = long.where("report is not null").select("conversation", "report.*")
    found = short.unionByName(reports.join(text_digests(long), "conversation", "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.distinct().join(found, F.col("conv_id") == F.col("conversation"), "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
