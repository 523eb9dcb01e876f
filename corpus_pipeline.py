"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result to the shared folder, so a failed stage starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import ship_to_executors
from panelcast.llm.common import SPACES, new_name, stored
from panelcast.llm.decontaminate import drop_contaminated
from panelcast.llm.line_dedup import drop_shared_lines
from panelcast.llm.packing import pack_documents
from panelcast.llm.pretokens import tokenizer_path
from panelcast.llm.quality import fit_quality, with_quality
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.sources.tables import read_table

LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, after training on the labelled ones."""
    ship_to_executors(spark)
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = new_name(docs, "quality_score")
    return with_quality(docs, model, out=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks that an earlier one has; those with nothing else go."""
    ship_to_executors(spark)
    report = new_name(docs, "line_dedup")
    cut = drop_shared_lines(docs, out=report)
    left = (F.col(report)["n_removed"] == 0) | (F.btrim("text", F.lit(SPACES)) != "")
    return cut.where(left).drop(report).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    ship_to_executors(spark)
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    ship_to_executors(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, one row per piece of a document, with its ids."""
    ship_to_executors(spark)
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
