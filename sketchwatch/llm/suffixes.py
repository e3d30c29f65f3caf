"""Remove long byte strings that occur anywhere else in the corpus, by sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.repeats import MEMBERS, Symbols, hit_symbols, repeated_runs
from sketchwatch.llm.textarrays import byte_values, encoded

LENGTH = 400


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return byte_values(data), data, np.cumsum([0, *map(len, texts)])


def _kept(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for print_, text, copies, found in zip(batch["print"], batch["text"], batch["copies"], batch["runs"]):
                data = np.frombuffer(encoded(text), dtype=np.uint8)
                hit = np.ones(len(data), bool) if copies > 1 and len(data) >= length else hit_symbols(found, len(data), length)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
                out.append((print_, len(data), [{"start": a, "end": b} for a, b in edges.tolist()], data[~hit].tobytes()))
            yield pd.DataFrame(out, columns=["of", "n_bytes", "spans", "kept"])
    return run


def drop_repeated_bytes(documents: DataFrame, length: int = LENGTH, members: int = MEMBERS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` removed and the bytes ``kept`` of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same document or another; strings are judged on the input. Null and
    empty texts have no bytes. Rows that repeat a text are occurrences of their own;
    other columns are ignored.
    """
    kind = Symbols(_bytes, 1, length, length // 4, earlier_only=False)
    found = repeated_runs(documents, kind, members).mapInPandas(
        _kept(length), "of long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"))
    return rows.join(found, F.col("print") == F.col("of")).select("doc_id", "n_bytes", "spans", "kept")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    found = drop_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
