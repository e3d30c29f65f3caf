"""The detector on texts: find documents whose wording doesn't fit the usual.

A document is a vector of counts of the words that most training documents hold. Most
counts are zero, so vectors stay sparse in tables and shuffles and only become dense
inside a task, a slice of rows at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.points import table
from .detector import MONITOR, TRAIN, Detector, DetectorConfig, DetectorTables, read_results
from .workspace import run_dir

WORDS = 1_024
#: Documents are dealt into so many batches by id; the first one trains.
BATCHES = 5
THRESHOLD = 0.7

_WORD = re.compile(r"[^ \t\r\n]+")


def common_words(texts: DataFrame, size: int = WORDS) -> list[str]:
    """The words that most texts hold, ties by their bytes."""
    held = texts.select(F.explode(F.array_distinct(F.split("text", r"[ \t\r\n]+"))).alias("word")).where("word != ''")
    return [r.word for r in held.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def count_words(texts: DataFrame, words: list[str]) -> DataFrame:
    """Replace ``text`` by ``features``: positions in ``words`` and how often each occurs in the text."""
    at = {word: i for i, word in enumerate(words)}
    others = [field for field in texts.schema.fields if field.name != "text"]
    kind = pa.struct([("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                counts = Counter(at[word] for word in _WORD.findall(text.as_py()) if word in at)
                found.append({"indices": list(counts), "values": [float(n) for n in counts.values()]})
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in others), pa.array(found, kind)],
                                             names=[*(field.name for field in others), "features"])

    columns = [f"`{field.name}` {field.dataType.simpleString()}" for field in others]
    return texts.mapInArrow(run, ", ".join([*columns, "features struct<indices:array<int>,values:array<double>>"]))


def detect_unusual_wording(documents: DataFrame, root: str, size: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """Verdicts on all documents but those of the training batch; null texts are skipped."""
    spark = documents.sparkSession
    batch = F.pmod(F.col("doc_id"), F.lit(BATCHES)).cast("long")
    texts = documents.where("text is not null").select("doc_id", batch.alias("batch_id"), "text").withColumn(
        "role", F.when(F.col("batch_id") == 0, TRAIN).otherwise(MONITOR))
    words = common_words(texts.where(F.col("role") == TRAIN), size)
    tables = DetectorTables(root)
    config = DetectorConfig(width=size, threshold=threshold, k=min(32, size), l=min(32, size), id_cols=("doc_id",), run_name="wording")
    Detector(spark, config, tables).process(count_words(texts, words), epoch=0)
    return read_results(spark, tables)


def unusual_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose counts of 1,024 common words lie far from those of the others."""
    return detect_unusual_wording(table(spark, folder, "documents"), run_dir(spark, "wording")).select(
        "doc_id", "batch_id", "score", "is_outlier")
