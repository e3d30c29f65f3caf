"""Near-duplicate documents by BagMinHash signatures over multisets of word shingles.

Each shingle's count is cut into intervals [0, 1), [1, 2), [2, 4), [4, 8) ... and each
interval runs a Poisson process whose rate is its length. The points have a time, a
place within the interval and one of the signature's components; those beyond the
count are left out. Each component keeps its earliest point, so two texts agree in a
component with a probability that equals their weighted Jaccard similarity. Only the
first few points of each process are ever drawn.

Texts that agree in a band of components meet in a bucket. Each bucket's members are
compared with its pivot, the member that shares most buckets with others, and the
multisets themselves decide. Linked texts form classes. Where a bucket still holds
several classes, their members are compared with each other in blocks, save for those
that their similarities to the pivot rule out: 1 - similarity is a metric. So every two
texts of a bucket are in one class, or known to be unlike. Equal texts are one text
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.llm.textarrays import Texts, by_size, encoded, mix, prefix, runs, windows
from sketchwatch.plans.workspace import checkpoint_reliably

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares a band with probability 0.9999.
BANDS, ROWS = 24, 5
#: Members that one task compares with a copy of their pivot.
MEMBERS = 2_000
#: Members and bytes of text in a block; a task compares two blocks with each other.
BLOCK, BLOCK_BYTES = 1_000, 4 << 20
#: Columns of the matrix that counts common shingles.
_COLUMNS = 4_096

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every shingle; a text of fewer words is a single shingle."""
    data = Texts(texts)
    sums = prefix(data.word_prints())
    whole, owner = windows(sums, SHINGLE), data.owner
    inside = owner[:len(whole)] == owner[SHINGLE - 1:] if len(whole) else np.zeros(0, dtype=bool)
    owners, prints = owner[:len(whole)][inside], mix(whole[inside])
    n = np.diff(data.bounds)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        alone = mix(runs(sums, data.bounds[short], data.bounds[short + 1]) ^ n[short].astype(np.uint64))
        owners, prints = np.concatenate([owners, short]), np.concatenate([prints, alone])
    return owners, prints


def counted(owners: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles with their counts."""
    order = np.lexsort((prints, owners))
    owners, prints = owners[order], prints[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owners) != 0) | (np.diff(prints) != 0)])) if len(owners) else order
    return owners[first], prints[first], np.diff(np.append(first, len(owners)))


def signatures(owners: np.ndarray, prints: np.ndarray, counts: np.ndarray, n: int, size: int) -> np.ndarray:
    """BagMinHash signatures of ``n`` texts: the times of the earliest points."""
    found = np.full((n, size), np.inf)
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(counts)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.where(level == 0, 1, low).astype(float)
    seed = mix(prints[which] + level.astype(np.uint64) * _GOLDEN)
    owner, weight = owners[which], counts[which]
    total = np.bincount(owners, counts, minlength=n)
    until = size * (np.log(size) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        # All points before `until`; a text with an empty component gets a longer span.
        found[todo] = np.inf
        at = np.flatnonzero(todo[owner])
        time, draw = np.zeros(len(at)), 0
        while len(at):
            draw += 1
            chance = mix(seed[at] + np.uint64(draw * int(_GOLDEN) % (1 << 64)))
            time = time - np.log(((chance >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / length[at]
            alive = time < until[owner[at]]
            at, time, chance = at[alive], time[alive], chance[alive]
            place = mix(chance)
            inside = low[at] + (place >> np.uint64(40)).astype(float) / (1 << 24) * length[at] < weight[at]
            component = (mix(place) % np.uint64(size)).astype(np.int64)
            np.minimum.at(found.reshape(-1), owner[at][inside] * size + component[inside], time[inside])
        todo = todo & np.isinf(found).any(axis=1)
        until = until * 2
    return found


def bands(found: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    bits = mix(found.view(np.uint64)).reshape(len(found), BANDS, ROWS)
    odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * _GOLDEN | np.uint64(1)
    return mix((bits * odd).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _parts(texts: pd.Series) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of rows with their encoded texts, a few at a time."""
    for a, b in by_size([len(text) if isinstance(text, str) else 0 for text in texts]):
        yield a, b, [encoded(text) for text in texts.iloc[a:b]]


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for a, b, texts in _parts(batch["text"]):
            owners, prints, counts = counted(*shingles(texts))
            keys = bands(signatures(owners, prints, counts, b - a, BANDS * ROWS))
            empty = np.bincount(owners, minlength=b - a) == 0
            yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "print": batch["print"].iloc[a:b].to_numpy(),
                                "bands": [[] if none else row for none, row in zip(empty, keys)],
                                "size": [len(text) for text in texts]})


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets, given as sorted hashes and counts."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    both = np.minimum(a[1][at], b[1])[a[0][at] == b[0]].sum()
    return both / (a[1].sum() + b[1].sum() - both)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the members of each group with the pivot that heads it."""
    pivot, bag = None, None
    for batch in batches:
        out = []
        for a, b, texts in _parts(batch["text"]):
            owners, prints, counts = counted(*shingles(texts))
            cuts = np.searchsorted(owners, np.arange(b - a + 1))
            for i, (id_, head, group) in enumerate(zip(batch["id"].iloc[a:b], batch["pivot"].iloc[a:b],
                                                       batch["part"].iloc[a:b])):
                own = prints[cuts[i]:cuts[i + 1]], counts[cuts[i]:cuts[i + 1]]
                if id_ == head:
                    pivot, bag = (head, group), own
                elif pivot == (head, group):
                    out.append((id_, head, overlap(bag, own)))
        yield pd.DataFrame(out, columns=["id", "pivot", "near"]).astype({"id": "int64", "pivot": "int64", "near": float})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of id and pivot with their similarity ``near``; each text is sent once for each pivot it is compared with."""
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    members = pairs.join(sizes, "pivot").select("id", "pivot", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    heads = sizes.select(F.col("pivot").alias("id"), "pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = members.unionByName(heads).join(texts, "id").select("id", "pivot", "part", "text")
    laid = rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", F.col("id") != F.col("pivot"))
    return laid.mapInPandas(_compare, "id long, pivot long, near double")


def _pivots(buckets: DataFrame) -> DataFrame:
    """Each bucket's members beside its pivot, for buckets with company."""
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(sizes, "band")
    popular = shared.groupBy("id").agg(F.sum("n").alias("company"))
    heads = shared.join(popular, "id").groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("pivot"))
    return shared.select("band", "id").join(heads, "band").where("id != pivot")


def similarities(texts: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of every two texts."""
    owners, prints, counts = counted(*shingles(texts))
    total = np.bincount(owners, counts, minlength=len(texts))
    # The n-th occurrence of a shingle is an element of its own, so that common elements count the lesser of two counts.
    which = np.repeat(np.arange(len(counts)), counts)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    _, element, held = np.unique(mix(prints[which] + turn.astype(np.uint64) * _GOLDEN), return_inverse=True, return_counts=True)
    shared = held > 1
    owner, column = owners[which][shared[element]], (np.cumsum(shared) - 1)[element[shared[element]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(texts), len(texts)))
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        holds = np.zeros((len(texts), min(_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        both += holds @ holds.T
    return both / np.maximum(total[:, None] + total - both, 1)


def joining(alike: np.ndarray, roots: np.ndarray) -> list[tuple[int, int]]:
    """Fewest pairs of ``alike`` members that join all classes ``roots`` with such a pair between them."""
    roots, found = roots.copy(), []
    for i in range(len(roots)):
        for j in np.flatnonzero(alike[i, :i] & (roots[:i] != roots[i])):
            if roots[j] != roots[i]:
                found.append((i, int(j)))
                roots[roots == roots[j]] = roots[i]
    return found


def _join_classes(similarity: float):
    """Compares all members of each group that are of different classes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
            ids, roots = rows["id"].to_numpy(), rows["root"].to_numpy()
            if (roots != roots[0]).any():
                alike = similarities([encoded(text) for text in rows["text"]]) >= similarity
                yield from ((ids[i], ids[j]) for i, j in joining(alike, roots))

        rest = None
        for batch in batches:
            # The last group may go on in the next batch.
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["band", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            rest = rows.iloc[cuts[-1]:]
            out = [link for a, b in zip(cuts, cuts[1:]) for link in links(rows.iloc[a:b])]
            yield pd.DataFrame(out, columns=["id", "pivot"], dtype="int64")
        if rest is not None and len(rest):
            yield pd.DataFrame(list(links(rest)), columns=["id", "pivot"], dtype="int64")
    return run


def _unsettled(members: DataFrame, similarity: float) -> DataFrame:
    """Members of buckets that hold several classes, without those unlike all members of other classes.

    ``main`` tells the members of a bucket's largest class. Of buckets with the same members, one is left.
    """
    held = members.groupBy("band", "root").agg(F.count("*").alias("n"), F.min("near").alias("least"), F.max("near").alias("most"))
    largest = held.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("n")).where(
        "n > 1").select("band", "largest")
    others = held.join(largest, "band").where("root != largest").groupBy("band", "largest").agg(
        F.min("least").alias("least"), F.max("most").alias("most"))
    # By the triangle inequality, alike texts are about equally near to the pivot.
    apart = 1 - similarity + 1e-9
    left = members.join(others, "band").withColumn("main", F.col("root") == F.col("largest")).where(
        ~F.col("main") | F.col("near").between(F.col("least") - apart, F.col("most") + apart))
    sizes = left.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"), (F.min("root") != F.max("root")).alias("open"),
        *(_blocks(F.when(F.col("main") == side, F.col("size"))).alias(name) for name, side in (("of_main", True), ("of_others", False))),
        _blocks(F.col("size")).alias("of_all")).where("open")
    once = sizes.groupBy("n", "who").agg(F.min_by(F.struct("band", "of_main", "of_others", "of_all"), "band").alias("of")).select("of.*")
    return left.select("band", "id", "root", "main").join(once, "band")


def _blocks(size: Column) -> Column:
    """Number of blocks for texts of the given sizes."""
    return F.ceil(F.greatest(F.count(size) / BLOCK, F.coalesce(F.sum(size), F.lit(0)) / BLOCK_BYTES)).cast("int")


def _joined(left: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``id``, ``pivot`` between the classes of each bucket.

    Each block of the smaller classes meets every other block; blocks of the largest class don't meet each other.
    """
    small = F.col("of_all") <= 1
    others = F.when(small, 1).otherwise(F.col("of_others"))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    block = F.when(small, 0).when(F.col("main"), F.col("of_others") + spread(F.col("of_main"))).otherwise(spread(F.col("of_others")))
    count = F.when(small, 1).otherwise(F.col("of_others") + F.col("of_main"))
    placed = left.select("band", "id", "root", block.alias("block"), others.alias("others"), count.alias("count"))
    met = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.when(F.col("block") < F.col("others"), F.col("count")).otherwise(
        F.col("others")) - 1))).where("count = 1 or block != with")
    rows = met.select("band", F.least("block", "with").cast("long").alias("low"), F.greatest("block", "with").cast("long").alias("high"),
                      "id", "root").join(texts, "id")
    laid = rows.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "id")
    return laid.mapInPandas(_join_classes(similarity), "id long, pivot long")


def components(links: DataFrame) -> DataFrame:
    """Least id (``root``) that each id is connected to, over links ``a``, ``b``.

    Alternates two steps until nothing changes: every node ties its larger, then its
    smaller neighbours to the least one. No step gathers a node's neighbours.
    """
    edges = checkpoint_reliably(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").union(
            least.select("a", F.col("root").alias("b"))).distinct()
        edges = checkpoint_reliably(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        state = now


def _id() -> Column:
    """The document's id. Rows without one get it from their text, so that unlike texts stay apart; it comes after others."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), from_text)


def classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` (its least doc_id), ``n_links``, ``first`` and ``print``.

    Equal texts are always of one class; ``n_links`` counts the other texts that a text
    was found similar to. ``first`` marks the row that stands for its class; of rows
    that repeat its id and text, all are marked. Texts without words, null ones included,
    are alike only if equal. Rows without an id count by their text and come after all
    others. Texts of any length are compared whole. An id should belong to one text; other
    columns are ignored.
    """
    keyed = documents.select(_id().alias("id"), F.xxhash64("text").alias("print"), "text")
    signed = keyed.mapInPandas(_sign, "id long, print long, bands array<long>, size long")
    texts = checkpoint_reliably(signed.groupBy("print").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("size").alias("size")))
    buckets = texts.select("id", F.explode("bands").alias("band"))
    near = checkpoint_reliably(_pivots(buckets))
    compared = checkpoint_reliably(_verified(near.select("id", "pivot").distinct(), keyed.select("id", "text")).dropDuplicates(
        ["id", "pivot"]))
    alike = compared.where(F.col("near") >= similarity).select("id", "pivot")
    roots = components(alike.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    members = near.join(compared, ["id", "pivot"]).join(texts.select("id", "size"), "id").join(roots, "id", "left").select(
        "band", "id", "near", "size", F.coalesce("root", "id").alias("root"))
    left = checkpoint_reliably(_unsettled(members, similarity))
    more = checkpoint_reliably(_joined(left, keyed.select("id", "text"), similarity).distinct())
    roots = components(roots.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
    links = alike.union(more).select(F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("pivot")).distinct()
    degree = links.select(F.explode(F.array("id", "pivot")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    known = texts.join(roots, "id", "left").join(degree, "id", "left").select(
        F.col("print").alias("of"), F.coalesce("root", "id").alias("root"), "n_links")
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _id().alias("id"), F.xxhash64("text").alias("print"))
    class_id = F.coalesce("root", "id")
    return found.join(known, F.col("print") == F.col("of"), "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (class_id == F.col("id")).alias("first"), "print")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-equal texts that each document belongs to."""
    return classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "n_links", "first")
