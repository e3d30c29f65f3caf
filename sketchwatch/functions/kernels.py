"""NumPy kernels that run inside Spark tasks on Arrow record batches.

Each kernel turns a ``mapInArrow`` iterator of record batches into a small
result: a partial Gram matrix per key, or the rows with a score attached. Rows
never leave their task; partial sums are combined by a Spark aggregation.
Only NumPy and PyArrow are used so the functions ship to executors as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


#: Cells of a dense matrix that a kernel works on at once.
CELLS_AT_ONCE = 2_000_000

#: Cells of a partial sum in one row, so that wide matrices are added by many tasks.
BLOCK_CELLS = 65_536


def in_slices(batches, width: int):
    """Record batches cut so that the dense matrix of each stays small however wide the rows are."""
    rows = max(1, CELLS_AT_ONCE // width)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batch_matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """The feature column of a record batch as an (n, width) float64 matrix.

    Dense rows are lists and must already be validated to have exactly ``width``
    non-null elements. Sparse rows are structs of ``indices`` and ``values``.
    """
    arr = batch.column(column)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width))
    if pa.types.is_struct(arr.type):
        indices, values = arr.field("indices"), arr.field("values")
        dense = np.zeros((n, width))
        sizes = indices.value_lengths().to_numpy(zero_copy_only=False)
        dense[np.repeat(np.arange(n), sizes), indices.flatten().to_numpy()] = values.flatten().to_numpy()
        return dense
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, width)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Scale each row to unit length; zero rows stay zero."""
    # Scaled first, so that squares of very large or small values neither overflow nor vanish.
    largest = np.abs(x).max(axis=1, initial=0.0)
    x = x / np.where(largest == 0.0, 1.0, largest)[:, None]
    norms = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x / np.where(norms == 0.0, 1.0, norms)[:, None]


def residuals(y: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """y minus its projection onto the span of the orthonormal basis rows."""
    if basis.shape[0] == 0:
        return y.copy()
    return y - (y @ basis.T) @ basis


def residual_scores(y: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Length of the residual of each unit row: the sine of its angle to the subspace."""
    r = residuals(y, basis)
    return np.sqrt(np.einsum("ij,ij->i", r, r))


def _key_groups(keys: np.ndarray):
    if keys.size == 0:
        return []
    uniq, inverse = np.unique(keys, return_inverse=True)
    return [(uniq[g], np.nonzero(inverse == g)[0]) for g in range(len(uniq))]


def gram_partials(batches, *, features: str, width: int, key: str | None,
                  normalize: bool, basis_by_key=None, max_score=None,
                  right=None):
    """Per-partition sums of outer products, one output row per key.

    ``basis_by_key`` with ``max_score`` keeps only rows scoring below
    ``max_score`` against their key's basis (the normal rows of a batch), or
    against each basis of a list.
    ``right`` (width x p) turns the product into ``Y' (Y right)``; otherwise the
    result is ``Y'Y``. Output: for each key seen by the partition, key (bigint),
    n (bigint, rows summed), gap (double, how close any score came to ``max_score``)
    and the flattened matrix in blocks of ``BLOCK_CELLS`` values, numbered from 0.
    """
    acc: dict = {}
    for batch in in_slices(batches, width):
        x = batch_matrix(batch, features, width)
        y = unit_rows(x) if normalize else x
        if key is None:
            groups = [(0, np.arange(batch.num_rows))]
        else:
            keys = batch.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
            groups = _key_groups(keys)
        for k, idx in groups:
            yk, gap = y[idx], np.inf
            if basis_by_key is not None:
                basis = basis_by_key.get(int(k))
                if basis is None:
                    continue
                for own in basis if isinstance(basis, list) else [basis]:
                    scores = residual_scores(yk, own)
                    gap = np.abs(scores - max_score).min(initial=gap)
                    yk = yk[scores < max_score]
            prod = yk.T @ yk if right is None else yk.T @ (yk @ right)
            if k in acc:
                acc[k][0] += yk.shape[0]
                acc[k][1] = min(acc[k][1], gap)
                acc[k][2] += prod
            else:
                acc[k] = [yk.shape[0], gap, prod]
    if acc:
        blocks = [(k, block, n, gap, cells) for k, (n, gap, total) in acc.items()
                  for block, cells in enumerate(np.split(total.ravel(), range(BLOCK_CELLS, total.size, BLOCK_CELLS)))]
        yield block_rows(blocks)


def block_rows(blocks: list[tuple]) -> pa.RecordBatch:
    keys, numbers, counts, gaps, cells = zip(*blocks)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys, dtype=np.int64)), pa.array(numbers, pa.int32()), pa.array(np.array(counts, dtype=np.int64)),
         pa.array(gaps, pa.float64()), pa.array(cells, type=pa.list_(pa.float64()))],
        names=["key", "block", "n", "gap", "values"])


def add_blocks(batches):
    """Sum of the partial sums of each (key, block) in a partition."""
    acc: dict = {}
    for batch in batches:
        names = (batch.column(name).to_pylist() for name in ("key", "block", "n", "gap"))
        for k, block, n, gap, values in zip(*names, batch.column("values")):
            cells = values.values.to_numpy()
            if (k, block) in acc:
                acc[k, block][0] += n
                acc[k, block][1] = min(acc[k, block][1], gap)
                acc[k, block][2] += cells
            else:
                acc[k, block] = [n, gap, cells.copy()]
    if acc:
        yield block_rows([(*at, *total) for at, total in acc.items()])


def score_batches(batches, *, features: str, width: int, key: str | None,
                  basis_by_key, out_fields, keep_residuals: bool = False):
    """Attach ``score`` (and optionally the signed ``residual`` array) to each row.

    Rows whose key has no basis get a null score. All input columns named in
    ``out_fields`` pass through unchanged.
    """
    for batch in in_slices(batches, width):
        n = batch.num_rows
        scores = np.full(n, np.nan)
        has = np.zeros(n, dtype=bool)
        resid = np.zeros((n, width)) if keep_residuals else None
        if n:
            y = unit_rows(batch_matrix(batch, features, width))
            if key is None:
                groups = [(0, np.arange(n))]
            else:
                keys = batch.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
                groups = _key_groups(keys)
            for k, idx in groups:
                basis = basis_by_key.get(int(k))
                if basis is None:
                    continue
                r = residuals(y[idx], basis)
                scores[idx] = np.sqrt(np.einsum("ij,ij->i", r, r))
                has[idx] = True
                if keep_residuals:
                    resid[idx] = r
        arrays = [batch.column(f) for f in out_fields]
        names = list(out_fields)
        arrays.append(pa.array(scores, mask=~has))
        names.append("score")
        if keep_residuals:
            offsets = np.arange(0, (n + 1) * width, width, dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(resid.ravel()),
                                                   mask=pa.array(~has)))
            names.append("residual")
        yield pa.RecordBatch.from_arrays(arrays, names=names)
