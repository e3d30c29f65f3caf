"""Find every run of a given length that occurs elsewhere in the corpus.

Sorting all suffixes of a corpus would move each byte hundreds of times, so only some
suffixes take part. In any window of the wanted length, the pieces of a fixed smaller
length ("grams") are ranked by hash and the least one is its anchor. Equal windows have
equal anchors at equal places, so only suffixes that begin at anchors need to meet.

1. Anchors of every text are written once, without text.
2. Grams that occur once can't belong to a repeated window and drop out.
3. The others are cut out with the symbols left and right of the gram. Sampled
   splitters spread them over range partitions by the gram that their suffixes begin
   with; each bucket sorts all windows through its anchors and compares neighbours.
4. Anchors of a very frequent gram are split over several buckets, and windows that
   one bucket can't settle are compared across buckets.

Equal texts are one text here. What a symbol is (a byte, a word) is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import encoded, grouped, mix, prefix, runs, windows
from sketchwatch.plans.workspace import run_dir

#: Texts with one gram that a bucket compares at once; more are split.
MEMBERS = 32_000
#: Windows that are sorted together, about.
AT_ONCE = 500_000
_ODD = np.uint64(0xD6E8FEB86659FD93)
_LAST = (1 << 63) - 1


@dataclass(frozen=True)
class Symbols:
    """How texts become sequences of symbols, and which repeats count.

    ``read`` turns encoded texts into 64-bit values of all symbols, the ``size`` bytes
    that tell each symbol apart in a bucket, and the bounds of each text.
    """

    read: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]
    size: int
    window: int
    gram: int
    #: Only windows that also occur in a text with a smaller id count.
    earlier_only: bool

    @property
    def around(self) -> int:
        return self.window - self.gram


def anchors(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the grams that are least in some window within a text."""
    many = window - gram + 1
    hashes = mix(windows(prefix(values), gram))
    starts = len(hashes) - many + 1
    if starts <= 0:
        return np.zeros(0, dtype=np.int64), hashes[:0]
    # The place is part of the number, so that of equal grams the first is the least.
    bits = np.uint64(len(hashes).bit_length())
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(hashes) // many) * many, np.iinfo(np.uint64).max)
    blocks[:len(hashes)] = ranked
    blocks = blocks.reshape(-1, many)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(behind[:starts], ahead[many - 1:many - 1 + starts])
    whole = np.zeros(starts + 1, dtype=np.int8)
    sizes = np.diff(bounds)
    fit = sizes >= window
    np.add.at(whole, bounds[:-1][fit], 1)
    np.add.at(whole, (bounds[1:][fit] - window + 1), -1)
    least = least[np.cumsum(whole[:starts]) > 0]
    places = (np.unique(least) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    places.sort()
    return places, hashes[places]


def _find_anchors(kind: Symbols):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [encoded(text) for text in batch["text"]]
            for a, b in grouped(texts):
                values, _, bounds = kind.read(texts[a:b])
                places, grams = anchors(values, bounds, kind.window, kind.gram)
                owner = np.searchsorted(bounds, places, side="right") - 1
                new = np.zeros(len(places), dtype=bool)
                new[np.unique(mix(grams ^ mix(owner.astype(np.uint64))), return_index=True)[1]] = True
                yield pd.DataFrame({"gram": grams.view(np.int64), "print": batch["print"].to_numpy()[a:b][owner],
                                    "place": (places - bounds[owner]).astype(np.int32), "new": new})
    return run


def _cut(kind: Symbols):
    """Symbols left and right of each anchor that may belong to a repeated window.

    Where a text repeats itself, one row stands for all places with the same
    surroundings, so texts that go on and on with one phrase stay small.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [encoded(text) for text in batch["text"]]
            for a, b in grouped(texts):
                values, packed, bounds = kind.read(texts[a:b])
                sums, packed = prefix(values), packed.tobytes()
                out = []
                for i in range(b - a):
                    row, first, last = batch.iloc[a + i], int(bounds[i]), int(bounds[i + 1])
                    places = np.array([x["place"] for x in row["found"]], dtype=np.int64) + first
                    low, high = np.maximum(places - kind.around, first), np.minimum(places + kind.window, last)
                    alike = runs(sums, low, high) ^ mix((places - low).astype(np.uint64))
                    order = np.argsort(alike, kind="stable")
                    for same in np.split(order, np.flatnonzero(np.diff(alike[order])) + 1):
                        k = same[0]
                        gram, parts, place = row["found"][k]["gram"], row["found"][k]["parts"], int(places[k])
                        out.append((gram, row["print"] % parts, parts > 1, row["print"], row["id"], places[same] - first,
                                    packed[int(low[k]) * kind.size:place * kind.size],
                                    packed[(place + kind.gram) * kind.size:int(high[k]) * kind.size]))
                yield pd.DataFrame(out, columns=["gram", "part", "split", "print", "id", "places", "before", "after"])
    return run


class _Sums:
    """Fingerprints of the nearest 0, 1, 2 ... symbols beside each gram, a few lengths at a time.

    Only the symbols are held for all lengths, so memory doesn't grow with their number.
    """

    def __init__(self, pieces: list[bytes], kind: Symbols, backwards: bool, odd: int):
        self.size, self.backwards = kind.size, backwards
        fill = bytes.rjust if backwards else bytes.ljust
        data = b"".join([fill(piece, kind.around * kind.size, b"\0") for piece in pieces])
        self.symbols = np.frombuffer(data, dtype=np.uint8).reshape(len(pieces), kind.around, kind.size)
        self.steps = np.array([pow(odd, i, 1 << 64) for i in range(kind.around)], dtype=np.uint64)
        self.lengths = np.array([len(piece) // kind.size for piece in pieces])

    def _terms(self, first: int, last: int) -> np.ndarray:
        """What each symbol adds, from the ``first`` nearest to before the ``last``."""
        wide = self.symbols.shape[1]
        some = self.symbols[:, wide - last:wide - first][:, ::-1] if self.backwards else self.symbols[:, first:last]
        values = np.zeros((*some.shape[:2], 8), dtype=np.uint8)
        values[:, :, :self.size] = some
        return mix(values.view("<u8")[:, :, 0] + _ODD) * self.steps[first:last]

    def total(self, length: int, most: int) -> np.ndarray:
        found = np.zeros(len(self.symbols), dtype=np.uint64)
        for first in range(0, length, most):
            found += self._terms(first, min(first + most, length)).sum(axis=1, dtype=np.uint64)
        return found

    def more(self, shortest: np.ndarray, first: int, last: int) -> np.ndarray:
        """Fingerprints of ``first`` to ``last`` symbols, given that of ``first``."""
        found = np.empty((len(self.symbols), last - first + 1), dtype=np.uint64)
        found[:, 0] = 0
        np.cumsum(self._terms(first, last), axis=1, out=found[:, 1:])
        found += shortest[:, None]
        return found

    def fewer(self, longest: np.ndarray, first: int, last: int) -> np.ndarray:
        """The same, given that of ``last``."""
        found = self.more(np.zeros(len(self.symbols), dtype=np.uint64), first, last)
        found += (longest - found[:, -1])[:, None]
        return found


def _settle(rows: pd.DataFrame, kind: Symbols) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare all windows through the anchors of whole buckets.

    Yields rows, first and last start relative to the anchor, and a key: 0 for windows
    that are repeated for certain, else that of a window to compare across buckets.
    """
    wide = kind.around
    before = _Sums(rows["before"].tolist(), kind, True, 0x9E3779B97F4A7C15)
    after = _Sums(rows["after"].tolist(), kind, False, 0xC2B2AE3D27D4EB4F)
    gram, part, split = rows["gram"].to_numpy().view(np.uint64), rows["part"].to_numpy().view(np.uint64), rows["split"].to_numpy()
    ids, times = rows["id"].to_numpy(), rows["places"].map(len).to_numpy()
    most, least = np.full(len(rows), -1), np.full(len(rows), wide + 1)
    several = max(1, AT_ONCE // len(rows))
    nearest, whole = np.zeros(len(rows), dtype=np.uint64), after.total(wide, several)
    for begin in range(0, wide + 1, several):
        # Windows that reach `left` symbols to the left of the gram, and so far to its right.
        left = np.arange(begin, min(begin + several, wide + 1))
        end = int(left[-1])
        behind, ahead = before.more(nearest, begin, end), after.fewer(whole, wide - end, wide - begin)
        if end < wide:
            nearest, whole = before.more(behind[:, -1], end, end + 1)[:, 1], after.fewer(ahead[:, 0], wide - end - 1, wide - end)[:, 0]
        row, column = np.nonzero((left <= before.lengths[:, None]) & (wide - left <= after.lengths[:, None]))
        if not len(row):
            continue
        at = left[column]
        own = mix(mix(behind[row, column] ^ mix(ahead[row, end - at] + at.astype(np.uint64))) ^ gram[row])
        del ahead, behind, column
        parted = mix(own ^ part[row])
        order = np.argsort(parted)
        row, at, own, parted = row[order], at[order], own[order], parted[order]
        first = np.flatnonzero(np.concatenate([[True], parted[1:] != parted[:-1]]))
        sizes = np.diff(np.append(first, len(row)))
        if kind.earlier_only:
            repeated = np.repeat(np.minimum.reduceat(ids[row], first), sizes) < ids[row]
            open_ = ~repeated
        else:
            repeated = np.repeat(np.add.reduceat(times[row], first), sizes) > 1
            open_ = np.zeros(len(row), dtype=bool)
            open_[first] = True
        np.maximum.at(most, row[repeated], at[repeated])
        np.minimum.at(least, row[repeated], at[repeated])
        open_ &= split[row]
        if open_.any():
            yield row[open_], -at[open_], -at[open_], own[open_].view(np.int64) | 1
    hit = np.flatnonzero(most >= 0)
    if len(hit):
        yield hit, -most[hit], -least[hit], np.zeros(len(hit), dtype=np.int64)


def _compare(kind: Symbols):
    """Read a sorted range partition bucket by bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = max(1, AT_ONCE // (kind.around + 1))
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(held) < most:
                continue
            bucket = held["gram"].to_numpy(), held["part"].to_numpy()
            whole = np.flatnonzero((bucket[0] != bucket[0][-1]) | (bucket[1] != bucket[1][-1]))
            if len(whole):
                yield from settled(held.iloc[:whole[-1] + 1].reset_index(drop=True), most)
                held = held.iloc[whole[-1] + 1:].reset_index(drop=True)
        if held is not None and len(held):
            yield from settled(held, most)

    def settled(rows: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
        new = (np.diff(rows["gram"]) != 0) | (np.diff(rows["part"]) != 0)
        cuts = [0]
        ends = [*(np.flatnonzero(new) + 1).tolist(), len(rows)]
        for end, after in zip(ends, [*ends[1:], None]):
            if after is None or after - cuts[-1] > most:
                cuts.append(end)
        for a, b in zip(cuts, cuts[1:]):
            some = rows.iloc[a:b].reset_index(drop=True)
            if len(some) < 2 and not some["split"].any() and len(some["places"].iloc[0]) < 2:
                continue
            for row, low, high, key in _settle(some, kind):
                yield pd.DataFrame({"print": some["print"].to_numpy()[row], "id": some["id"].to_numpy()[row],
                                    "places": some["places"].to_numpy()[row], "low": low, "high": high, "key": key})
    return run


def row_id() -> Column:
    """Document id as a number; null ones come last, as one id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))


def repeated_runs(documents: DataFrame, kind: Symbols, members: int = MEMBERS) -> DataFrame:
    """Distinct texts with the windows that occur elsewhere.

    Returns ``print`` (hash of the text), ``text``, ``id`` (the least id with this text),
    ``copies`` and ``runs``: array of anchors' ``places`` with the first and last start
    (``low``, ``high``) of a repeated window, relative to the place.
    """
    spark = documents.sparkSession
    keyed = documents.select(row_id().alias("id"), F.xxhash64("text").alias("print"), "text")
    table = f"{run_dir(spark, 'anchors')}/anchors"
    keyed.select("print", "text").mapInPandas(_find_anchors(kind), "gram long, print long, place int, new boolean").write.parquet(table)
    found = spark.read.parquet(table)
    frequent = found.groupBy("gram").agg(F.count("*").alias("n"), F.count_if("new").alias("texts")).where("n > 1").select(
        "gram", F.ceil(F.col("texts") / members).cast("int").alias("parts"))
    shared = found.join(frequent, "gram").groupBy("print").agg(F.collect_set(F.struct("gram", "place", "parts")).alias("found"))
    # Both uses below take all columns, so that the texts are shuffled once.
    texts = keyed.groupBy("print").agg(F.first("text").alias("text"), F.min("id").alias("id"), F.count("*").alias("copies"))
    cut = texts.join(shared, "print").mapInPandas(
        _cut(kind), "gram long, part long, split boolean, print long, id long, places array<int>, before binary, after binary")
    laid = cut.repartitionByRange("gram", "part").sortWithinPartitions("gram", "part")
    settled = laid.mapInPandas(_compare(kind), "print long, id long, places array<int>, low int, high int, key long")
    # Windows to compare across buckets: each bucket sends a different one once, so a key has few rows.
    key = F.when(F.col("key") == 0, F.xxhash64("print", "places", "low")).otherwise(F.col("key"))
    across = Window.partitionBy(key, F.col("key") == 0)
    again = F.min("id").over(across) < F.col("id") if kind.earlier_only else F.count("*").over(across) > 1
    sure = settled.withColumn("again", again).where("key = 0 or again")
    runs_ = sure.groupBy("print").agg(F.collect_list(F.struct("places", "low", "high")).alias("runs"))
    return texts.join(runs_, "print", "left")


def hit_symbols(found, n: int, window: int) -> np.ndarray:
    """Which of a text's ``n`` symbols a repeated window covers, from its ``runs``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    for run in found if found is not None else ():
        places = np.asarray(run["places"], dtype=np.int64)
        np.add.at(edges, places + run["low"], 1)
        np.add.at(edges, places + run["high"] + window, -1)
    return np.cumsum(edges[:n]) > 0
