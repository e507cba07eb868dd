"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import (context_tree, jaccard_join, language_id, mixing, multi_index, pieces, quality,
                         secrets, shards)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen contiguous shards of nearly equal bytes."""
    return shards.document_shards(_documents(spark, folder))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text counts, and which documents survive the loss of shared lines."""
    return quality.line_rules(_documents(spark, folder))


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word-unigram and context-tree probabilities of all documents."""
    return context_tree.document_scores(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.document_languages(_documents(spark, folder))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' pieces, by the model
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.digests(pieces.encode_texts(_documents(spark, folder), model))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.secret_report(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return multi_index.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return jaccard_join.document_groups(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a weighted mix of the sources takes."""
    return mixing.mixed_documents(_documents(spark, folder))
