"""Remove word sequences that an earlier document has, by factoring against it.

As in relative Lempel-Ziv parsing, a document is covered with factors: runs of words
that also occur in the reference, here all documents with a smaller id. The reference
is indexed in blocks around anchors; a factor is the union of the windows through an
anchor that a reference block holds too. Windows that reach over the end of one factor
into the next are compared like all others, so none is lost between two factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.repeats import MEMBERS, Symbols, hit_symbols, repeated_runs, row_id
from sketchwatch.llm.textarrays import Texts, encoded

WORDS = 50
#: Bytes of a word's hash that are sent to the buckets.
_SIZE = 5


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = Texts(texts)
    prints = data.word_prints()
    return prints, prints.view(np.uint8).reshape(-1, 8)[:, :_SIZE], data.bounds


def _kept(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for print_, text, found in zip(batch["print"], batch["text"], batch["runs"]):
                words = encoded(text).split()
                hit = hit_symbols(found, len(words), length)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
                kept = b" ".join([word for word, gone in zip(words, hit.tolist()) if not gone]) if len(edges) else b" ".join(words)
                out.append((print_, len(words), [{"start": a, "end": b} for a, b in edges.tolist()], kept.decode()))
            yield pd.DataFrame(out, columns=["of", "n_words", "spans", "kept"])
    return run


def drop_earlier_passages(documents: DataFrame, length: int = WORDS, members: int = MEMBERS) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` of words removed and the words ``kept`` of every document.

    A word goes if a window of ``length`` words that covers it also starts in a document
    with a smaller id; windows are judged on the input. Null and empty texts have no
    words. Null ids come last, as one id; rows that repeat an id don't count against
    each other. Other columns are ignored.
    """
    kind = Symbols(_words, _SIZE, length, length // 4, earlier_only=True)
    found = repeated_runs(documents, kind, members).mapInPandas(
        _kept(length), "of long, n_words long, spans array<struct<start:long,end:long>>, kept string")
    first = documents.groupBy(F.xxhash64("text").alias("first_of")).agg(F.min(row_id()).alias("first"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), F.xxhash64("text").alias("print"))
    # A later copy of a text is covered from end to end.
    copy = (F.col("id") > F.col("first")) & (F.col("n_words") >= length)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return rows.join(first, F.col("print") == F.col("first_of")).join(found, F.col("print") == F.col("of")).select(
        "doc_id", "n_words", F.when(copy, whole).otherwise(F.col("spans")).alias("spans"),
        F.when(copy, "").otherwise(F.col("kept")).alias("kept"))


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    found = drop_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
