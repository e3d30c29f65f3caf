"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once. Mergeable quantile sketches of the measures, one for
each language and source, replace fixed cut-offs: a text is rejected when a measure
lies far beyond what is usual among its own kind. Sketches are merged from partial
ones built inside the tasks, so a source with most of the rows costs no more than
others, and the thresholds are joined back to the rows that they judge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import SPACES, Texts, covered, encoded, grouped, mix, prefix, windows

#: Characters that prose has few of.
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: How far beyond the upper quartile a share may lie: so many times the distance from
#: median to upper quartile, and this much in any case.
SPREAD, LEAST = 8.0, {"symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.2, "word_length": 6.0}

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_LETTER_START = (np.arange(256) & 0xC0) != 0x80
_BLANKS = "".join(chr(b) for b in np.flatnonzero(SPACES))


def _repeated_lines(text) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = text.split("\n") if text else []
    seen = [line for line in lines if line.strip(_BLANKS)] if len(lines) > 1 else []
    return len(seen) - len(set(seen))


def measures(texts: list) -> pd.DataFrame:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    data = Texts([encoded(text) for text in texts])
    n = np.diff(data.bounds)
    total = lambda flags: (sums := np.concatenate([[0], np.cumsum(flags)]))[data.last] - sums[data.first]
    whole = windows(prefix(data.word_prints()), WINDOW)
    owner = data.owner
    starts = np.flatnonzero(owner[:len(whole)] == owner[WINDOW - 1:]) if len(whole) else np.zeros(0, dtype=np.int64)
    keys = mix(whole[starts] ^ mix(owner[starts].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else starts
    repeated = np.concatenate([[0], np.cumsum(covered(twice, WINDOW, len(owner)))])
    return pd.DataFrame({
        "n_words": n, "word_chars": total(_LETTER_START[data.data] & ~SPACES[data.data]),
        "n_symbols": total(_SYMBOL[data.data]), "n_dup_lines": [_repeated_lines(text) for text in texts],
        "n_repeat_words": repeated[data.bounds[1:]] - repeated[data.bounds[:-1]],
    }).astype("int64")


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the measures and ``n_lines`` of every text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in grouped([text or "" for text in texts]):
                rows = batch[["doc_id", "lang", "source"]].iloc[a:b].reset_index(drop=True)
                yield pd.concat([rows, measures(texts[a:b])], axis=1).assign(
                    n_lines=[text.count("\n") + 1 if text else 0 for text in texts[a:b]])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                            F.col("source").cast("string").alias("source"), "text").mapInPandas(
        run, f"doc_id long, lang string, source string, {counts}")


def judge(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, spread: float = SPREAD) -> DataFrame:
    """Measures and verdict (``kept``) of every document.

    ``base_failed`` marks texts with under ``min_words`` words or too many repeated
    ones; null and empty texts have no words and fail. The rest pass if no share lies
    beyond the threshold of their language and source; rows without either form a
    group of their own. Repeated rows are judged alike; other columns are ignored.
    """
    found = measure(documents)
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    shares = {"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
              "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    found = found.withColumns({**shares, "base_failed": failed})
    sketches = found.where("n_words > 0").groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        *(F.kll_sketch_agg_double(name).alias(name) for name in shares))
    middle, upper = (lambda name: F.kll_sketch_get_quantile_double(name, F.lit(0.5)),
                     lambda name: F.kll_sketch_get_quantile_double(name, F.lit(0.75)))
    limits = sketches.select("of_lang", "of_source", *(
        (upper(name) + F.greatest(spread * (upper(name) - middle(name)), F.lit(LEAST[name]))).alias(f"{name}_limit")
        for name in shares))
    usual = F.lit(True)
    for name in shares:
        usual &= F.coalesce(F.col(name) <= F.col(f"{name}_limit"), F.lit(True))
    return found.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
                      "left").withColumn("kept", ~F.col("base_failed") & usual)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "symbol_share_limit", "dup_line_share_limit", "repeat_share_limit",
                         "word_length_limit")
