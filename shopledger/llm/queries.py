"""The operators of this package applied to whole tables, each as (spark, folder) -> DataFrame.

The folder holds documents, pages, benchmark and labels as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (
    decontamination,
    hyperminhash,
    language,
    line_chunks,
    packing,
    page_text,
    passages,
    quality,
    similar_documents,
    source_divergence,
    toxicity,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """Which part of the documents a row belongs to, for holding one part out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out of training."""
    docs = table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(_fold(5) != 0))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return page_text.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return similar_documents.similar_documents(table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file())
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality.text_quality(table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one document in four is held out of training."""
    docs = table(spark, folder, "documents")
    network = language.learn_languages(docs.where(_fold(4) != 2))
    return language.predicted_languages(docs, network).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier one has."""
    return line_chunks.without_repeated_chunks(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words depart from its language and from the language's other sources."""
    return source_divergence.source_divergences(table(spark, folder, "documents"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 main components of all of them, scaled to variance 1."""
    return whitening.whitened_embeddings(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one of each group that stays."""
    return hyperminhash.near_duplicates(table(spark, folder, "documents"))
