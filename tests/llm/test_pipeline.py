"""Stages of the corpus pipeline: what each removes, with and without ids."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sketchwatch.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp") + str(rng.randrange(50)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], SCHEMA)


def _texts(found):
    return sorted((r.text for r in found.collect()), key=str)


def test_toxic_documents_go_with_or_without_an_id(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    monkeypatch.setattr(toxicity, "fit", lambda *_: model)
    kept = _texts(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert 0 < len(kept) < docs.count()
    assert _texts(corpus_pipeline.drop_toxic(spark, docs.withColumn("doc_id", F.lit(None).cast("long")), folder)) == kept


def test_one_document_of_each_group_stays(spark):
    near = _prose(1).replace(" ", "  ", 1) + " end"
    rows = [(5, _prose(1)), (2, near), (None, _prose(1)), (None, _prose(2)), (None, _prose(2)), (None, _prose(3)), (7, _prose(4)), (8, ""), (9, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), "")
    assert found.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert _texts(found) == sorted([near, _prose(2), _prose(3), _prose(4), ""])


def test_benchmark_passages_go_with_or_without_an_id(spark, scratch):
    spark.createDataFrame([("q1", _prose(9, 30))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leak = f"{_prose(5)} {_prose(9, 30)}"
    rows = [(1, leak), (None, leak), (None, _prose(6)), (3, _prose(7)), (3, leak), (4, None), (5, "")]
    found = corpus_pipeline.drop_benchmark_passages(spark, _docs(spark, rows), scratch)
    assert _texts(found) == sorted([_prose(6), _prose(7), None, ""], key=str)


def test_lines_go_and_every_document_is_encoded(spark):
    line = _prose(1, 12)
    rows = [(1, f"{line}\n{_prose(2, 9)}"), (2, f"{_prose(3, 9)}\n{line}"), (3, None), (4, "")]
    kept = corpus_pipeline.drop_repeated_lines(spark, _docs(spark, rows), "")
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1] == rows[0][1] and texts[2].strip() == _prose(3, 9)
    ids = {r.doc_id: r for r in corpus_pipeline.encode(spark, kept, "").collect()}
    assert {i: r.n_bytes for i, r in ids.items()} == {i: len((t or "").encode()) for i, t in texts.items()}


def test_stages_follow_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line dedup", "near dedup", "decontamination", "byte-pair encoding"]
