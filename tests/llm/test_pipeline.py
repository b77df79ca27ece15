"""The corpus pipeline, stage by stage and as a whole, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, score string, component_id int, sequence_id int"


def _sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


TEXTS = {0: None, 1: "", 2: " \n ", 3: "odd", 10: _sentence(1, 200), 11: _sentence(1, 200), 12: _sentence(1, 200) + " more", 20: _sentence(2, 30_000),
         30: f"{_sentence(3, 40)}\n{_sentence(9, 60)}\n{_sentence(4, 40)}", 31: f"{_sentence(5, 40)}\n{_sentence(9, 60)}\n{_sentence(6, 40)}",
         40: f"{_sentence(7, 50)} {_sentence(8, 30)} {_sentence(10, 50)}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(1000 + i, f"{_sentence(100 + i, 30)} vilest insult {_sentence(200 + i, 30)}") for i in range(60)]
    clean = [(2000 + i, _sentence(300 + i, 62)) for i in range(60)]
    rows = [*TEXTS.items(), (10, TEXTS[10]), *toxic, *clean]
    spark.createDataFrame([(i, t, "kept", 5, None) for i, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 2000)) for i, _ in toxic + clean], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _sentence(8, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {"start": {r["doc_id"] for r in docs.collect()}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and {r["score"] for r in docs.select("score").distinct().collect()} == {"kept"}
        ids[name] = {r["doc_id"] for r in docs.collect()}
    known = set(TEXTS)
    assert ids["toxicity"] & known == known and len([i for i in ids["toxicity"] if i >= 2000]) >= 58
    assert len([i for i in ids["toxicity"] if 1000 <= i < 2000]) <= 2
    assert ids["repeated passages"] & known == known - {11}
    assert ids["near copies"] & known == known - {11, 12} and ids["benchmark"] & known == known - {11, 12, 40}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[30] == TEXTS[30] and texts[31] == f"{_sentence(5, 40)}\n{_sentence(6, 40)}" and texts[20] == TEXTS[20] and texts[0] is None
    packed = corpus_pipeline.sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == ids["benchmark"]


def test_texts_are_scored_without_a_second_copy(spark, folder, monkeypatch):
    given = []
    monkeypatch.setattr(corpus_pipeline.toxicity, "learn_toxicity", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "toxicity_scores", lambda docs, _: given.append(docs) or docs.withColumn("score", F.lit(0.0)))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, folder).schema == docs.schema
    assert given[0].schema.simpleString().count("text:") == 1


def test_empty_tables(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
