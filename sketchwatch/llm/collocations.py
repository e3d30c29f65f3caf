"""Find phrases whose words occur together far more often than apart, per language.

Phrases are counted by length, shortest first. A phrase can only be frequent if the two
phrases within it that are one word shorter are, so all others are passed over; a bitmap
of fixed size tells nearly all of them, and never a frequent one.

Each task counts in a trie over word ids whose leaves are hash containers. A container that
outgrows its limit bursts into two, cut between leading words, or between second words
where it holds a single leading one. When the trie is full, its largest subtrees leave it
as sorted runs. Spark merges the runs by phrase, so a frequent leading word is no burden to
one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import add
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import Texts, mix
from sketchwatch.plans.workspace import run_dir

WORDS = 3
LEAST = 10
#: Percent of a phrase's occurrences within one longer phrase from which only the longer one counts.
WITHIN = 50
TOP = 2_000

#: Phrases in a container before it bursts, and in a whole trie before subtrees are spilled.
BURST, FULL = 1 << 16, 1_500_000
#: Words that a task knows by id before it starts anew.
VOCABULARY = 500_000
#: Bytes of text whose phrases are counted together.
_PART = 2 << 20
#: Bits of the map that tells frequent phrases: 8 MB, whatever the corpus.
_BITS = 26
#: Salted groups that each language's candidates are ranked in before the final ranking.
_GROUPS = 64

_END = b"\xff"
#: Lower-cases A-Z, makes a tab a blank and what ends a piece a byte that no text has.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 9 else 0xFF if b in b".,;:!?\n\v\f\r" else b for b in range(256))


class Trie:
    """Counts phrases given as packed word ids of ``bits`` bits each."""

    def __init__(self, bits: int, size: int, burst: int = BURST):
        self.cuts = [bits * i for i in range(size - 1, -1, -1)]
        self.burst = burst
        self.starts, self.containers = np.zeros(1, dtype=np.int64), [{}]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different phrases in rising order."""
        bounds = [*np.searchsorted(keys, self.starts).tolist(), len(keys)]
        full = []
        for i, (held, a, b) in enumerate(zip(self.containers, bounds, bounds[1:])):
            if a < b:
                own = keys[a:b].tolist()
                held.update(zip(own, map(add, map(held.get, own, repeat(0)), counts[a:b].tolist())))
                if len(held) > self.burst:
                    full.append(i)
        for i in reversed(full):
            self._burst(i)

    def _burst(self, i: int) -> None:
        """Cut a container in the middle, at the shallowest level that parts its phrases."""
        keys = np.sort(np.fromiter(self.containers[i], dtype=np.int64))
        middle = int(keys[len(keys) // 2])
        at = next(start for cut in self.cuts if (start := middle >> cut << cut) > keys[0])
        held = self.containers[i]
        self.containers[i:i + 1] = [{k: n for k, n in held.items() if k < at}, {k: n for k, n in held.items() if k >= at}]
        self.starts = np.insert(self.starts, i + 1, at)
        for j in (i + 1, i):
            if len(self.containers[j]) > self.burst:
                self._burst(j)

    def spill(self, left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees, each as a sorted run, until at most ``left`` phrases are left."""
        held = len(self)
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if held <= left:
                break
            own = self.containers[i]
            keys, counts = np.fromiter(own, dtype=np.int64), np.fromiter(own.values(), dtype=np.int64)
            order = np.argsort(keys)
            yield keys[order], counts[order]
            held -= len(own)
            own.clear()


class Vocabulary(dict):
    """Gives every new word the next id; 0 ends a piece."""

    def __init__(self):
        super().__init__({_END: 0})
        self.words, self.prints = [_END], np.zeros(1, dtype=np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = new = len(self.words)
        self.words.append(word)
        return new

    def known_prints(self) -> np.ndarray:
        """A fingerprint of each word, by id."""
        if len(self.prints) < len(self.words):
            self.prints = np.concatenate([self.prints, Texts(self.words[len(self.prints):]).word_prints()])
        return self.prints


def _place(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Where the bitmap tells of phrases, given the fingerprints of their first, second ... words."""
    found = np.full(len(words[0]), crc32(lang.encode("utf-8", "surrogatepass")), dtype=np.uint64)
    for prints in words:
        found = mix(found ^ prints) + np.uint64(1)
    return (found >> np.uint64(64 - _BITS)).astype(np.int64)


class Counter:
    """Counts all phrases of ``size`` words whose shorter parts may be frequent."""

    def __init__(self, size: int, frequent: np.ndarray | None, full: int = FULL, vocabulary: int = VOCABULARY):
        self.size, self.frequent, self.full = size, frequent, full
        self.bits = min(31, 63 // size)
        # A part of a text has a word for every two bytes at most, and all must get ids.
        self.part = min(_PART, 1 << self.bits)
        self.most = min(vocabulary, (1 << self.bits) - self.part // 2 - 4)
        self.known, self.tries = Vocabulary(), {}

    def count(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of some texts; yields what has to leave the tries."""
        data = _END.join(texts).translate(_FOLD).replace(_END, b" \xff ")
        # The last words of a part begin the next one; their ids may have changed by then.
        at, tail, total = 0, [], 0
        while at < len(data):
            end = data.find(b" ", at + self.part)
            end = len(data) if end < 0 else end
            words = tail + data[at:end].split()
            ids = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
            total += np.count_nonzero(ids[len(tail):])
            tail, at = words[len(words) - min(self.size - 1, len(words)):], end
            self._add(lang, ids)
            if len(self.known.words) > self.most:
                yield from self.rest()
            elif sum(map(len, self.tries.values())) > self.full:
                for name, trie in self.tries.items():
                    yield from self._runs(name, trie, len(trie) // 2)
                self.tries = {name: trie for name, trie in self.tries.items() if len(trie)}
        if self.size == 1 and total:
            yield _run(lang, pa.nulls(1, pa.string()), np.array([total]))

    def _add(self, lang: str, ids: np.ndarray) -> None:
        n = len(ids) - self.size + 1
        if n <= 0:
            return
        inside = np.ones(n, dtype=bool)
        keys = np.zeros(n, dtype=np.int64)
        for i in range(self.size):
            inside &= ids[i:i + n] > 0
            keys = keys << self.bits | ids[i:i + n]
        if self.frequent is not None:
            prints = self.known.known_prints()[ids]
            places = _place(lang, [prints[i:i + n + 1] for i in range(self.size - 1)])
            told = self.frequent[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0
            inside &= told[:-1] & told[1:]
        keys, counts = np.unique(keys[inside], return_counts=True)
        if len(keys):
            if lang not in self.tries:
                self.tries[lang] = Trie(self.bits, self.size)
            self.tries[lang].add(keys, counts)

    def _runs(self, lang: str, trie: Trie, left: int) -> Iterator[pa.RecordBatch]:
        words = pa.array(self.known.words, pa.binary())
        for keys, counts in trie.spill(left):
            ids = [keys >> self.bits * i & (1 << self.bits) - 1 for i in range(self.size - 1, -1, -1)]
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(i)) for i in ids), b" ") if self.size > 1 else words.take(pa.array(ids[0]))
            yield _run(lang, phrases.view(pa.string()), counts)

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Everything that is still in the tries; word ids start anew."""
        for lang, trie in self.tries.items():
            yield from self._runs(lang, trie, 0)
        self.known, self.tries = Vocabulary(), {}


def _run(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(counts)), "phrase": phrases, "n": counts})


def _count(size: int, frequent: Broadcast | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(size, None if frequent is None else frequent.value)
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text")
            own: dict[str, list[int]] = {}
            for i, lang in enumerate(langs):
                own.setdefault(lang, []).append(i)
            for lang, rows in own.items():
                held = size_ = 0
                for at, i in enumerate(rows):
                    size_ += len(texts[i].as_buffer())
                    if size_ > _PART or at == len(rows) - 1:
                        yield from counter.count(lang, [texts[j].as_buffer().to_pybytes() for j in rows[held:at + 1]])
                        held, size_ = at + 1, 0
        yield from counter.rest()
    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the map that frequent phrases set, as 64-bit words."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        phrases = [phrase.encode("utf-8", "surrogatepass").split(b" ") for phrase in batch.column("phrase").to_pylist()]
        for lang in set(langs):
            own = [phrases[i] for i in np.flatnonzero(langs == lang)]
            places = _place(lang, [Texts(words).word_prints() for words in zip(*own)])
            yield pa.RecordBatch.from_pydict({"slot": (places >> 6).astype(np.int32), "bits": (np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64)})


def _bitmap(frequent: DataFrame) -> np.ndarray:
    slots = frequent.select("lang", "phrase").mapInArrow(_mark, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(1 << _BITS - 6, dtype="<i8")
    found[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return found.view(np.uint8)


def frequent_phrases(documents: DataFrame, most_words: int = WORDS, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases with at least ``least`` occurrences.

    A row without a phrase holds the number of all words of its language.
    """
    spark = documents.sparkSession
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path, told = run_dir(spark, "phrases"), None
    for size in range(1, most_words + 1):
        runs = texts.mapInArrow(_count(size, told), "lang string, phrase string, n long")
        counts = runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())
        counts.write.parquet(f"{path}/size={size}")
        if size < most_words:
            told = spark.sparkContext.broadcast(_bitmap(spark.read.parquet(f"{path}/size={size}").where("phrase is not null")))
    return spark.read.schema("lang string, phrase string, n long, size int").parquet(path)


def _part(first, length) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, most_words: int = WORDS, least: int = LEAST, within: int = WITHIN, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words keep together.

    A phrase of 2 to ``most_words`` words with ``a`` occurrences is cut in two where that
    lowers its score most: a million times ``a * a / (l * r)``, rounded down, with ``l`` and
    ``r`` the occurrences of its parts. Phrases of which a longer one holds ``within``
    percent or more are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``.

    A-Z count as lower case; punctuation and line ends part phrases. Null and empty texts
    have no words, a null language is ``und``, and repeated rows count each time. Texts of
    any length are read in parts. Other columns are ignored.
    """
    phrases = frequent_phrases(documents, most_words, least)
    known = phrases.where("phrase is not null")
    longer = known.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "k", F.col("n").alias("a"), _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")).select("lang", "phrase", "cut.*")
    # All phrases of two words or more within a longer one, with the occurrences of the longer one.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda first: _part(first, length))))
    held = longer.where("size > 2").select("lang", F.explode(spans).alias("phrase"), F.col("n").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # The best of each salted group first, so that no task ranks a whole language.
    some = kept.withColumn("at", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_GROUPS))).orderBy(*order)))
    ranked = some.where(F.col("at") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = phrases.where("phrase is null").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
