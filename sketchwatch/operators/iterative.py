"""Leading eigenpairs of ``A'A`` by distributed block subspace iteration.

For vectors too wide for an ``m x m`` Gram matrix, each iteration makes one pass
over the rows computing ``A'(A V)`` for an ``m x b`` block ``V``: every task
multiplies its own rows, and only ``m x b`` partial sums are added up. The
driver orthonormalizes the block and takes Ritz pairs from the ``b x b``
projected matrix, until every wanted pair has a small residual.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from .gram import GramSum, keyed_products

DEFAULT_TOLERANCE = 1e-11
DEFAULT_MAX_ITERATIONS = 2000


class NotConverged(RuntimeError):
    pass


# Up to this width the block spans the whole space, so one pass gives the exact
# spectrum (Rayleigh-Ritz on all of R^m); wider vectors use an oversampled block.
FULL_BLOCK_MAX_WIDTH = 64


def block_size(m: int, wanted: int) -> int:
    """Block width: the whole space for narrow vectors, else the wanted pairs plus
    oversampling."""
    if m <= FULL_BLOCK_MAX_WIDTH:
        return m
    return min(m, 2 * wanted + 4)


def subspace_eigenpairs(rows: DataFrame | GramSum, *, width: int, wanted: int,
                        features: str = "features", normalize: bool = False,
                        sketch: np.ndarray | None = None, start: np.ndarray | None = None,
                        seed: int = 0, tol: float = DEFAULT_TOLERANCE,
                        max_iterations: int = DEFAULT_MAX_ITERATIONS, block: int | None = None,
                        max_partitions: int | None = None):
    """Top ``wanted`` eigenpairs of ``C = A'A`` where ``A`` holds the rows, and those of
    ``sketch`` (few) below them.

    Returns (eigenvalues descending, eigenvectors as columns, iterations). ``start``
    (m x j) seeds the block, e.g. with the previous model's directions; ``block``
    overrides the block width. ``max_partitions`` bounds the partitions of ``rows`` when
    the caller knows; rows that come from a shuffle are otherwise computed once more to
    count them. Raises :class:`NotConverged` rather than return an unconverged answer.

    Instead of the rows themselves, ``rows`` may be their product with a block that spans
    the whole space, which gives the product with any other. One pass over the rows of
    many batches makes it for each of them.
    """
    b = block_size(width, wanted) if block is None else min(width, max(block, wanted))
    rng = np.random.default_rng(seed)
    v = rng.standard_normal((width, b))
    if start is not None and start.size:
        j = min(start.shape[1], b)
        v[:, :j] = start[:, :j]
    v, _ = np.linalg.qr(v)
    multiplied = isinstance(rows, GramSum)
    cached = None if multiplied else rows.select(features)
    try:
        for it in range(1, max_iterations + 1):
            if it == 2 and not multiplied:  # often one pass is enough
                cached.persist(StorageLevel.MEMORY_AND_DISK)
            w = rows.matrix @ v if multiplied else _apply(cached, v, width, features, normalize, max_partitions)
            if sketch is not None:
                w = w + sketch.T @ (sketch @ v)
            h = v.T @ w
            h = (h + h.T) / 2.0
            theta, z = np.linalg.eigh(h)
            order = np.argsort(theta)[::-1]
            theta, z = theta[order], z[:, order]
            x = v @ z
            resid = w @ z - x * theta
            scale = max(abs(theta[0]), 1e-300)
            norms = np.linalg.norm(resid[:, :wanted], axis=0)
            if theta[0] <= 0 or np.all(norms <= tol * scale):
                return theta[:wanted], x[:, :wanted], it
            v, _ = np.linalg.qr(w @ z)
        raise NotConverged(f"subspace iteration did not converge in {max_iterations} passes")
    finally:
        if not multiplied:
            cached.unpersist()


def _apply(df: DataFrame, v: np.ndarray, width: int, features: str, normalize: bool,
           max_partitions: int | None = None) -> np.ndarray:
    res = keyed_products(df, features=features, width=width, normalize=normalize, right=v,
                         max_partitions=max_partitions)
    if 0 not in res:
        return np.zeros_like(v)
    return res[0].matrix


def range_finder_fold(rows: DataFrame, model, *, features: str = "features",
                      normalize: bool = True):
    """Randomized update with ``p`` probes, for vectors too wide for an ``m x m``
    matrix on the driver: two passes over the batch rows ``A``.

    1. ``Y = (A'A + S'S) Omega`` from ``A'(A Omega)``; ``Q`` = orthonormal basis of ``Y``.
    2. ``B = Q'(A'A + S'S)Q`` from ``A'(A Q)``; the eigenpairs of the ``p x p`` matrix
       ``B`` mapped back through ``Q`` give the basis and the shrunk sketch.
    Only ``m x p`` and ``p x p`` matrices reach the driver.
    """
    from .update import fold_spectrum, probe_matrix, top_eigenpairs
    omega = probe_matrix(model)
    s = model.state if model.state is not None else np.zeros((0, model.m))
    cached = rows.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        y = _apply_right(cached, omega, model.m, features, normalize) + s.T @ (s @ omega)
        q, _ = np.linalg.qr(y)
        z = _apply_right(cached, q, model.m, features, normalize) + s.T @ (s @ q)
    finally:
        cached.unpersist()
    b = q.T @ z
    vals, v = top_eigenpairs(b)
    return fold_spectrum(model, vals, q @ v)


def _apply_right(df: DataFrame, right: np.ndarray, width: int, features: str, normalize: bool) -> np.ndarray:
    res = keyed_products(df, features=features, width=width, normalize=normalize, right=right)
    return res[0].matrix if 0 in res else np.zeros((width, right.shape[1]))
