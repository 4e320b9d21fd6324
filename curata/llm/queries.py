"""The operators of this package applied to the landed tables, with production parameters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import (exact_dedup, html_text, line_dedup, mixing, near_dedup, packing, prefix_trie, quality, sharding, url_filter,
                        vector_dedup, warc, whitening)
from curata.llm.common import show_package, table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
LEAST_QUALITY = 0.3
SHARDS = 8
COMPONENTS = 32


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, base, "documents"), packing.default_tokenizer())


def mix_to_weights(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from each document."""
    return mixing.mix_report(table(spark, base, "documents"), SOURCE_WEIGHTS)


def filter_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, base, "pages"), rules)


def dedup_exact(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space."""
    return exact_dedup.find_copies(table(spark, base, "documents"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives and list the records that reading them back gives."""
    records = warc.read_archives(warc.write_archives(table(spark, base, "pages")))
    page = lambda column: F.when(F.col(column).startswith(warc.PAGE), F.substring_index(column, ":", -1)).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def dedup_lines(spark: SparkSession, base: str) -> DataFrame:
    """Index the lines of all documents and drop those that a document of smaller id holds."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    kept = line_dedup.without_repeated_lines(docs, line_dedup.insert_in_turn(docs), report=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, base, "pages"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, base, "documents")
    scored = quality.score_documents(docs, quality.fit(docs, table(spark, base, "labels")))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def dedup_near(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return near_dedup.find_near_copies(table(spark, base, "documents"))


def dedup_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of vectors of equal label with nearly the same direction."""
    return vector_dedup.link_vectors(table(spark, base, "embeddings"))


def describe_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of ``turns``, each with a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    digests = digest_ends(trie.ends)
    nothing = F.sha2(F.lit(""), 256)
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation IDs, joined by commas; read piece by piece, so that a node may have any number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(batch.conv_id.tolist(), batch.depth.tolist(), batch.ids, strict=True):
                if node != (conv_id, depth):
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    pieces = ends.select("conv_id", "depth", "piece", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    show_package(ends)
    return (pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
            .mapInPandas(run, "conv_id long, depth long, ends_sha256 string"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents to eight shards of equal row counts, in random order."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whiten_vectors(vectors: DataFrame) -> DataFrame:
    """Whitened coordinates of all vectors on their first 32 components."""
    return whitening.whiten(vectors, COMPONENTS)
