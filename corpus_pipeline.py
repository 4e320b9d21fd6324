"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last returns the pieces of the packed sequences. Every stage's
result is written to shared storage, so that a failed run has lost one stage at
most.

Null and empty texts pass the first three stages like others, where the
classifier thinks so; the mix leaves out documents without words. Rows that
repeat an ID are judged, mixed and packed as often as they come. An empty table
gives an empty result. Further columns are kept up to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import line_dedup, mixing, near_dedup, packing, quality
from curata.llm.common import stored, table
from curata.llm.queries import LEAST_QUALITY, SOURCE_WEIGHTS


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier, fitted on the labelled ones among them, finds good enough; it scores null as empty text."""
    return quality.keep_good(docs, quality.fit(docs, table(spark, sf_dir, "labels")), LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document of smaller ID holds too; every document stays, and ``n_chars`` follows its text."""
    kept = line_dedup.without_repeated_lines(docs, line_dedup.insert_in_turn(docs))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and all that are in none."""
    copies = near_dedup.find_near_copies(docs).where("not kept").select("doc_id")
    return docs.hint("merge").join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target; one that is taken more than once comes as often.

    Documents without words would only become lone end marks in the sequences, so they go.
    """
    return mixing.mix_sources(docs.where(mixing.word_count(F.col("text")) > 0), SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_weight),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
