"""A training corpus from raw documents: drop toxic ones, cut repeated passages, keep one of each group of near copies,
drop leaked benchmark text, and pack the rest into sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes
it as Parquet and hands it to the next stage. `docs` has doc_id and text, and
may have other columns of any name, which all stages but the last return.
Null and empty texts go through all stages and end up as single end marks.
Rows that repeat a doc_id share its fate. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import decontamination, line_chunks, packing, similar_documents, toxicity
from shopledger.llm.queries import table, tokenizer_file
from shopledger.llm.stored import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity, learnt from all labelled documents."""
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    # The other columns travel as one, so that a column named `score` is not lost and each text is sent to Python once.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    calm = toxicity.toxicity_scores(docs.select("text", others.alias("rest")), model).where("score < 0.5")
    return calm.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has. One that held nothing else is dropped."""
    cleaned = line_chunks.without_repeated_chunks(docs)
    left = cleaned.where("removed_lines = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    groups = similar_documents.similar_documents(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(decontamination.contained_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file())
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated passages", without_repeated_passages),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in `folder`; returns the last one's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
