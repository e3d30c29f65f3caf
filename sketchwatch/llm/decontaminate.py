"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Benchmark texts and documents are normalised alike: A-Z in lower case, words of
ASCII letters, digits and all characters beyond ASCII, one space between words.
Every window of ``window`` consecutive item words becomes a pattern, and the
automaton reads each document once. Matches are mapped back to word positions and
to byte offsets of the original text.

The benchmark is read in blocks whose size is bounded, one automaton for each, so
neither the driver nor a task ever holds more than ``block_bytes`` of it. Nearly
always a single block holds the whole benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import encoded

WINDOW = 10
BLOCK_BYTES = 8 << 20

#: Lower-cases A-Z and turns what is no word character into a space.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
              for b in range(256))
_WORD = np.array([b != 0x20 for b in _FOLD])


def words(text) -> list[bytes]:
    """Normalised words of a text; none for null."""
    return encoded(text).translate(_FOLD).split()


def automaton(items: list[tuple[str, str | None]], window: int) -> ahocorasick.Automaton | None:
    """An automaton whose patterns carry (number of words, items holding the window).

    An item shorter than the window, but not empty, is a single pattern.
    """
    holders: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            piece = found[i:i + window]
            holders.setdefault(b" " + b" ".join(piece) + b" ", (len(piece), set()))[1].add(item)
    if not holders:
        return None
    built = ahocorasick.Automaton()
    for pattern, (n, names) in holders.items():
        built.add_word(pattern.decode("latin-1"), (n, tuple(sorted(names))))
    built.make_automaton()
    return built


def matches(built, text) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them are hit, and the items found in one text."""
    found = words(text)
    hit = np.zeros(len(found), dtype=bool)
    items: set[str] = set()
    if found and built is not None:
        line = (b" " + b" ".join(found) + b" ").decode("latin-1")
        ends = list(built.iter(line))
        if ends:
            blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
            for (_, (n, names)), last in zip(ends, np.searchsorted(blanks, [e for e, _ in ends])):
                hit[last - n:last] = True
                items.update(names)
    return len(found), hit, items


def _runs(hit: np.ndarray) -> np.ndarray:
    """Start and end of every run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """Items in blocks of about ``block_bytes``, each read by its own small query."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("body")).where(
        "item is not null and body is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    count = -(-size // block_bytes) or 1
    for k in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("item", "body"), F.lit(count)) == k)
        yield [(r.item, r.body) for r in part.toLocalIterator()]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in each document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_words``, ``hits`` (array of [start, end) word positions), ``spans`` (the same
    runs as byte offsets in the original UTF-8 text) and ``items`` (sorted ids).
    Null and empty texts have no words and no hits; repeated rows are judged alike;
    an empty benchmark hits nothing. Items without id or text are ignored.
    """
    span = "array<struct<start:long,end:long>>"
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.expr(f"cast(array() as {span})").alias("hits"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    blocks = _blocks(benchmark, block_bytes)
    items = next(blocks)
    while items is not None:
        after = next(blocks, None)
        scan = _scanner(documents.sparkSession.sparkContext.broadcast(items), window, after is None)
        columns = f"n_words long, spans {span}" if after is None else "text string"
        found = found.mapInPandas(scan, f"doc_id long, hits {span}, items array<string>, {columns}")
        items = after
    return found.select("doc_id", "n_words", "hits", "spans", "items")


def _scanner(items: Broadcast, window: int, last: bool):
    """Adds the matches of one block; the last one also counts words and maps offsets."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built = automaton(items.value, window)
        for batch in batches:
            rows = []
            for text, before, known in zip(batch["text"], batch["hits"], batch["items"]):
                n, hit, new = matches(built, text)
                for run in before:
                    hit[run["start"]:run["end"]] = True
                hits = _runs(hit) if hit.any() else []
                rows.append((_pairs(hits), sorted(new.union(known)),
                             *((n, _pairs(_offsets(text, hits))) if last else (text,))))
            more = ["n_words", "spans"] if last else ["text"]
            out = pd.DataFrame(rows, columns=["hits", "items", *more])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
    return scan


def _pairs(runs) -> list[dict]:
    return [{"start": int(a), "end": int(b)} for a, b in runs]


def _offsets(text, hits) -> list[tuple[int, int]]:
    """Byte offsets in the original text of runs of words."""
    if not len(hits):
        return []
    edges = np.diff(np.concatenate([[False], _WORD[np.frombuffer(encoded(text), np.uint8)], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return [(starts[a], ends[b - 1]) for a, b in hits]


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "spans")
