"""Distributed sums of outer products: the shared core of every update mode.

Each task sums ``y y'`` over its own rows with one BLAS call per Arrow batch and
emits one partial per key; a Spark aggregation adds the partials. The shuffle
carries ``partitions x keys x width^2`` numbers, independent of the row count, and
a hot key costs no more than any other because rows are never grouped by key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.kernels import BLOCK_CELLS, add_blocks, gram_partials

_PARTIAL_SCHEMA = "key bigint, block int, n bigint, gap double, values array<double>"

# While partitions x keys x matrix cells stay below this many numbers, the Spark
# driver adds the partials itself, which saves a shuffle for each small batch; beyond
# it they are added on the executors, block by block.
DIRECT_SUM_MAX_CELLS = 500_000


@dataclass(frozen=True)
class GramSum:
    """Row count and summed product matrix of one key.

    ``gap`` tells how close any row's score came to the limit that chose the rows.
    """
    n: int
    matrix: np.ndarray
    gap: float = math.inf


def keyed_products(df: DataFrame, *, features: str = "features", width: int,
                   key: str | None = None, normalize: bool = True,
                   basis_by_key: dict | None = None, max_score: float | None = None,
                   right: np.ndarray | None = None, max_keys: int | None = None,
                   max_partitions: int | None = None) -> dict[int, GramSum]:
    """Sum ``Y'Y`` (or ``Y'(Y right)``) per key over the rows of ``df``.

    ``features`` must hold exactly ``width`` finite values per row, or a struct of
    ``indices`` and ``values`` for sparse rows. With ``normalize`` each row is scaled
    to unit length first. ``basis_by_key`` and ``max_score`` restrict each key to rows
    scoring below ``max_score`` against that key's basis, or each of its bases if it
    has a list. Returns {key: GramSum}; keys without rows are absent, and those whose
    rows all score too high have ``n`` = 0.

    ``max_partitions`` is an upper bound on the partitions of ``df`` when the
    caller knows one (a filter over a table whose partitions it has counted);
    it spares planning ``df`` again just to count them. ``max_keys`` bounds the keys
    likewise where no ``basis_by_key`` tells how many there are.
    """
    cols = [features] + ([key] if key else [])
    cols_df = df.select(*cols)

    def run(batches):
        return gram_partials(batches, features=features, width=width, key=key,
                             normalize=normalize, basis_by_key=basis_by_key,
                             max_score=max_score, right=right)

    partials = cols_df.mapInArrow(run, _PARTIAL_SCHEMA)
    shape = (width, width if right is None else right.shape[1])
    parts = max_partitions if max_partitions is not None else cols_df.rdd.getNumPartitions()
    # Without a basis for each key or a bound, nothing tells how many keys there are.
    keys = 1 if key is None else len(basis_by_key) if basis_by_key is not None else max_keys
    if keys is None or parts * keys * shape[0] * shape[1] > DIRECT_SUM_MAX_CELLS:
        partials = partials.repartition("key", "block").mapInArrow(add_blocks, _PARTIAL_SCHEMA)
    found = partials.toArrow()
    counts, sums, gaps = {}, {}, {}
    small = (found.column(name).to_pylist() for name in ("key", "block", "n", "gap"))
    for k, block, n, gap, values in zip(*small, found.column("values")):
        total = sums.setdefault(k, np.zeros(shape[0] * shape[1]))
        total[block * BLOCK_CELLS:(block + 1) * BLOCK_CELLS] += values.values.to_numpy()
        counts[k] = counts.get(k, 0) + (n if block == 0 else 0)
        gaps[k] = min(gaps.get(k, math.inf), gap)
    return {k: GramSum(counts[k], total.reshape(shape), gaps[k]) for k, total in sums.items()}


def gram_matrix(df: DataFrame, *, features: str = "features", width: int,
                normalize: bool = True) -> GramSum:
    """Sum of outer products of all rows (after unit scaling when ``normalize``)."""
    res = keyed_products(df, features=features, width=width, normalize=normalize)
    return res.get(0, GramSum(0, np.zeros((width, width))))


def gram_long(df: DataFrame, *, features: str = "features", width: int,
              normalize: bool = True, key: str | None = None) -> DataFrame:
    """The Gram matrix as a DataFrame with one row per (key, i, j), zeros included.

    Stays distributed end to end: partial sums per task, then a keyed sum.
    """
    cols = [features] + ([key] if key else [])

    def run(batches):
        return gram_partials(batches, features=features, width=width, key=key,
                             normalize=normalize)

    sums = (df.select(*cols).mapInArrow(run, _PARTIAL_SCHEMA)
            .select("key", "block", F.posexplode("values").alias("at", "value"))
            .withColumn("cell", F.col("block") * BLOCK_CELLS + F.col("at"))
            .groupBy("key", "cell").agg(F.sum("value").alias("value")))
    out = sums.select(
        F.col("key"),
        (F.col("cell") / width).cast("int").alias("i"),
        (F.col("cell") % width).cast("int").alias("j"),
        F.col("value"),
    )
    return out if key else out.drop("key")
