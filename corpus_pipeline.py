"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept. Stages are written as Parquet in the session's shared folder and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm import bytepairs, decontaminate, lines, neardup, toxicity
from sketchwatch.plans.workspace import run_dir


def _row() -> Column:
    """Tells rows apart by id and text, so that verdicts also reach documents without an id."""
    return F.xxhash64("doc_id", F.xxhash64("text"))


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts under the keys of their rows, for operators that return ids."""
    return docs.select(_row().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row isn't among the keys ``gone`` of ``rejected``."""
    return docs.join(rejected.select("gone").distinct(), _row() == F.col("gone"), "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject. Null and empty texts stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score(_by_row(docs), model)
    return _without(docs, scored.where(F.col("score") >= toxicity.THRESHOLD).select(F.col("doc_id").alias("gone")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier one has. ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-equal texts; of equal texts without an id, one."""
    others = neardup.classes(docs).where(~F.col("first")).select(F.xxhash64("doc_id", "print").alias("gone"))
    kept = _without(docs, others)
    return kept.where("doc_id is not null").unionByName(kept.where("doc_id is null").dropDuplicates(["text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Null and empty texts stay."""
    found = decontaminate.find_passages(_by_row(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where(F.size("items") > 0).select(F.col("doc_id").alias("gone")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ranks = bytepairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANK_FILE))
    return bytepairs.decode(bytepairs.encode(docs, ranks), ranks).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.octet_length("content").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
