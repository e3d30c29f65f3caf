"""The lowest-scoring share of several batches, kept exact while the model turns.

Which rows of a batch are its lowest-scoring share depends on the model, and the
model learns from every batch. Yet it turns only little from one to the next, so
one pass tells most rows of many batches apart for good: those far below a batch's
cut are summed inside the tasks, and those far above it are left out. Only the few
rows close to the cut come back, to be ranked with the model in force at their batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.kernels import batch_matrix, residual_scores, unit_rows
from .gram import GramSum, keyed_products
from .score import residual_score

# Scores lie in [0, 1] and are counted in this many steps to find a batch's cut.
STEPS = 4096

# Rows near the cuts that one pass may bring back, and how many of one batch: this
# share, or that number if the batch is small.
NEAR_ROWS = 50_000
NEAR_SHARE = 0.25
NEAR_LEAST = 100


@dataclass(frozen=True)
class CutSum:
    """The ``keep`` lowest-scoring rows of a batch, under any model near the one it was made with.

    ``below`` sums the rows that are surely among them and ``near`` holds those that
    may be. This is right while no score moves by ``gap`` or more.
    """
    keep: int
    below: GramSum
    near: pa.Table
    gap: float
    features: str
    order: tuple[str, ...] = field(default=())

    def under(self, basis: np.ndarray) -> GramSum:
        """Sum of the rows kept by score against ``basis``, ties by the ids."""
        wanted = self.keep - self.below.n
        if not wanted:
            return self.below
        y = unit_rows(batch_matrix(self.near, self.features, basis.shape[1]))
        table = self.near.select(list(self.order)).add_column(0, "_score", pa.array(residual_scores(y, basis)))
        ranked = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in table.column_names], null_placement="at_start")
        y = y[ranked.to_numpy()[:wanted]]
        return GramSum(self.keep, self.below.matrix + y.T @ y)


def _near_cut(counts: np.ndarray, keep: int, most: int) -> tuple[int, int, float] | None:
    """First and last step of the rows near the cut, and how far a score may move.

    ``counts`` has the rows of each step. None if even the step of the cut holds over ``most`` rows.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    if keep in (0, upto[-1]):
        edge = 0 if keep == 0 else counts.size
        return edge, edge - 1, math.inf
    at = int(np.searchsorted(upto, keep)) - 1
    reach = np.arange(counts.size)
    held = upto[np.minimum(at + reach + 1, counts.size)] - upto[np.maximum(at - reach, 0)]
    fits = int(np.searchsorted(held, most, side="right"))
    if not fits:
        return None
    # The cut itself moves as far as the scores do, so half of the distance is left to each.
    return max(at - fits + 1, 0), at + fits - 1, (fits - 1) / STEPS / 2


def _by_key(key: str, values: dict[int, int]) -> Column:
    return F.create_map(*(F.lit(x).cast("bigint") for pair in values.items() for x in pair))[F.col(key)]


def cut_sums(rows: DataFrame, basis: np.ndarray, keep: dict[int, int], *, key: str, ids: tuple[str, ...],
             features: str, width: int, max_partitions: int | None = None) -> dict[int, CutSum]:
    """A :class:`CutSum` of the ``keep[b]`` lowest-scoring rows for each batch ``b`` of ``rows``.

    Batches are left out when too many of their rows score alike at the cut.
    """
    scored = residual_score(rows.select(key, *ids, features), basis, features=features, width=width)
    stepped = scored.withColumn("_step", F.floor(F.col("score") * STEPS).cast("int")).drop("score")
    stepped = stepped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {b: np.zeros(STEPS + 2, dtype=np.int64) for b in keep}
        for b, step, n in zip(*stepped.groupBy(key, "_step").count().toArrow().to_pydict().values()):
            counts[b][step] = n
        cuts = {}
        for b, of_step in counts.items():
            most = min(NEAR_ROWS // len(keep), max(NEAR_LEAST, int(NEAR_SHARE * of_step.sum())))
            cut = _near_cut(of_step, keep[b], most)
            if cut is not None:
                cuts[b] = cut
        if not cuts:
            return {}
        first, last = (_by_key(key, {b: cut[i] for b, cut in cuts.items()}) for i in (0, 1))
        sums = keyed_products(stepped.where(F.col("_step") < first), features=features, width=width, key=key,
                              max_keys=len(cuts), max_partitions=max_partitions)
        near = stepped.where(F.col("_step").between(first, last)).drop("_step").toArrow()
    finally:
        stepped.unpersist()
    nothing = GramSum(0, np.zeros((width, width)))
    return {b: CutSum(keep[b], sums.get(b, nothing), near.filter(pc.equal(near[key], b)), cut[2], features, ids)
            for b, cut in cuts.items()}
