"""The text jobs as queries: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_ledger.llm import (
    decontamination,
    graph_search,
    host_reputation,
    neighbour_quality,
    pieces,
    simhash_dedup,
    source_divergence,
    suffix_dedup,
    token_records,
    toxicity,
    warc_segments,
    window_dedup,
)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(read(spark, base, "documents"), read(spark, base, "benchmark"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its url.

    The outcome of a page is the label of the document of the same id: good if it is of
    quality and not toxic.
    """
    outcomes = read(spark, base, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") * (1 - F.col("toxic"))).alias("good")
    )
    return host_reputation.judge_urls(read(spark, base, "pages"), outcomes)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token records and read them back."""
    index = token_records.write_token_records(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_records.read_token_records(spark, index)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What long repeated passages take from each document."""
    return suffix_dedup.removal_report(read(spark, base, "documents"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return simhash_dedup.near_duplicates(read(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    return warc_segments.page_payloads(spark, warc_segments.write_archives(read(spark, base, "pages")))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of all documents."""
    return pieces.encode_pieces(read(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of all documents."""
    return toxicity.score_toxicity(read(spark, base, "documents"), read(spark, base, "labels"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, base, "embeddings")
    return graph_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of all documents."""
    return neighbour_quality.score_quality(read(spark, base, "documents"), read(spark, base, "labels"))


def earlier_passages(spark: SparkSession, base: str) -> DataFrame:
    """What passages of earlier documents take from each document, in words."""
    kept = window_dedup.drop_earlier_windows(read(spark, base, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["begin"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return source_divergence.source_divergence(read(spark, base, "documents"))
