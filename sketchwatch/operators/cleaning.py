"""Find training rows that aren't normal, and the model that is left without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.kernels import batch_matrix, in_slices, residual_scores, unit_rows
from .gram import GramSum, keyed_products
from .update import SubspaceModel, fold_gram


def clean_rows(rows: DataFrame, model: SubspaceModel, threshold: float, features: str = "features") -> tuple[DataFrame, SubspaceModel]:
    """Refit without rows that score ``threshold`` or more, round by round, until none is left.

    ``model`` gives the width and rank and must be an untrained ``exact`` one. Each round is
    one pass: a row is still in if it scored below the threshold under the models of all
    rounds before, so the products of the rows that are left are summed afresh and no
    rounding error builds up from taking rows out. Row order doesn't matter.

    Returns the rows with ``score`` under the final model and ``dropped_round``, the round
    (from 1) that dropped the row, null if kept; and the final model.
    """
    width, bases, left = model.m, [], None
    while True:
        kept = keyed_products(rows, features=features, width=width, basis_by_key={0: bases}, max_score=threshold).get(
            0, GramSum(0, np.zeros((width, width))))
        if kept.n == left:
            break
        final, left = fold_gram(model, kept.matrix), kept.n
        bases.append(final.basis)
    fields = [*rows.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("dropped_round", T.IntegerType())]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, width):
            unit = unit_rows(batch_matrix(batch, features, width))
            scores = np.array([residual_scores(unit, basis) for basis in bases])
            dropped = scores >= threshold
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores[-1]), pa.array((dropped.argmax(axis=0) + 1).astype(np.int32), mask=~dropped.any(axis=0))],
                names=[field.name for field in fields])

    return rows.mapInArrow(judge, T.StructType(fields)), final
