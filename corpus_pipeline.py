"""From raw documents to a tokenised training corpus.

Each stage works on all documents that the stage before it kept. ``run``
writes every stage's result to the shared folder and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import jaccard_join, language_id, mixing, pieces, secrets
from cadenza.llm.common import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, or whose language is a mere guess.

    A NULL text has no letter. Repeated rows share one verdict. Without any
    labelled document, as in an empty table, all rows stay."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = language_id.fit_languages(docs.where(~held_out))
    if model is None:  # nothing to learn from, so nothing to reject by
        return docs
    # Other columns travel in one struct, so that none clashes with a result.
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"])
    named = language_id.predict_languages(docs.select("text", others.alias("row")), model)
    known = named.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= 0.5))
    return known.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies.

    Different texts under one id are all kept if one of them is."""
    groups = jaccard_join.document_groups(docs)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    ratios = secrets.fit_character_models(secrets.labelled_strings(docs))
    masked = secrets.redact_secrets(docs, ratios)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents without a word, NULL included, have no size and stay out. An
    empty table stays empty."""
    return mixing.apply_mix(docs, mixing.mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids: ``doc_id`` and ``ids``. A NULL or empty text
    has no ids; repeated rows are each encoded."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, model).select("doc_id", "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
