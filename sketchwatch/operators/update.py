"""The subspace model and its four update modes.

Every mode folds a batch of accepted unit rows ``N`` into the model through a
matrix that is a sum over rows, so the rows stay on the executors:

* ``exact``: ``C = C_prev + N'N``; nothing is forgotten (state is the Gram matrix).
* ``deterministic``: Frequent Directions, ``C = S'S + N'N`` with the ``l x m``
  sketch ``S`` shrunk once per batch to rows ``sqrt(lambda_i - lambda_l) u_i``.
* ``randomized``: the same shrink, with the eigenpairs taken in the range of
  ``C Omega`` for a seeded Gaussian probe matrix ``Omega``.
* ``distributed``: the same shrink, with the top right singular vectors of the
  batch rows plus the sketch rows found by distributed subspace iteration
  (see :mod:`sketchwatch.operators.iterative`).

The basis used for scoring is ``u_1..u_k``, taken before the shrink, minus any
direction whose eigenvalue is at most ``1e-12`` times the largest. Nothing is
mean-centred. The driver only ever holds ``m x m`` (or ``m x p``) matrices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np

UPDATES = ("exact", "deterministic", "randomized", "distributed")

# Eigenvalues at most this fraction of the largest give no basis direction.
RELATIVE_EIGEN_FLOOR = 1e-12

# Probe columns per sketch row for the randomized range finder, and the
# standard deviation of the Gaussian probes.
PROBES_PER_SKETCH_ROW = 100
PROBE_STDDEV = 0.1


def default_sizes(m: int) -> tuple[int, int]:
    """Rank ``k`` and sketch size ``l`` for width ``m``: l = floor(sqrt(m)),
    k = min(floor(m / 5), l)."""
    l = math.isqrt(m)
    return min(m // 5, l), l


@dataclass(frozen=True)
class SubspaceModel:
    """An immutable model version.

    ``state`` is the ``l x m`` sketch (``exact``: the ``m x m`` Gram matrix);
    ``basis`` holds the orthonormal rows used for scoring; ``eigenvalues`` are
    those of the matrix decomposed by the last update, descending.
    """
    update: str
    m: int
    k: int
    l: int
    n_updates: int = 0
    detect_seq: int = 0
    batch_id: int | None = None
    eigenvalues: np.ndarray = field(default_factory=lambda: np.zeros(0))
    basis: np.ndarray | None = None
    state: np.ndarray | None = None
    seed: int = 0
    probes: int | None = None

    def __post_init__(self):
        if self.update not in UPDATES:
            raise ValueError(f"update must be one of {UPDATES}, got {self.update!r}")
        if self.k < 1:
            raise ValueError(f"rank k must be at least 1 (width {self.m} gives none); pass k explicitly")
        if not 1 <= self.l <= self.m or self.k > self.m:
            raise ValueError(f"need 1 <= l <= m and k <= m, got m={self.m} k={self.k} l={self.l}")

    @classmethod
    def empty(cls, update: str, m: int, k: int | None = None, l: int | None = None,
              seed: int = 0, probes: int | None = None) -> "SubspaceModel":
        dk, dl = default_sizes(m)
        return cls(update=update, m=m, k=dk if k is None else k, l=dl if l is None else l,
                   seed=seed, probes=probes)

    @property
    def trained(self) -> bool:
        return self.basis is not None

    def sketch_gram(self) -> np.ndarray:
        """``S'S`` of the carried state (the Gram matrix itself for ``exact``)."""
        if self.state is None:
            return np.zeros((self.m, self.m))
        if self.update == "exact":
            return self.state
        return self.state.T @ self.state

    def projector(self) -> np.ndarray:
        if self.basis is None:
            return np.zeros((self.m, self.m))
        return self.basis.T @ self.basis

    def with_counters(self, **kw) -> "SubspaceModel":
        return replace(self, **kw)


def top_eigenpairs(c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors (columns) of a symmetric matrix."""
    sym = (c + c.T) / 2.0
    vals, vecs = np.linalg.eigh(sym)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def basis_from(vals: np.ndarray, vecs: np.ndarray, k: int) -> np.ndarray:
    """First ``k`` eigenvectors as rows, without directions of negligible eigenvalue."""
    if vals.size == 0 or vals[0] <= 0:
        return np.zeros((0, vecs.shape[0]))
    keep = [i for i in range(min(k, vals.size)) if vals[i] > RELATIVE_EIGEN_FLOOR * vals[0]]
    return vecs[:, keep].T.copy()


def turn(a: np.ndarray, b: np.ndarray) -> float:
    """Sine of the largest angle between the spans of two sets of orthonormal rows.

    No unit row's distance from one span differs from that to the other by more.
    """
    if a.shape != b.shape:
        return 1.0
    return float(np.linalg.norm(b - (b @ a.T) @ a, 2)) if a.size else 0.0


def shrink(vals: np.ndarray, vecs: np.ndarray, l: int) -> np.ndarray:
    """Frequent Directions shrink: rows ``sqrt(lambda_i - lambda_l) u_i``, i = 1..l.
    Missing eigenvalues count as zero."""
    m = vecs.shape[0]
    lam = np.zeros(l)
    lam[: min(l, vals.size)] = vals[:l]
    u = np.zeros((m, l))
    u[:, : min(l, vecs.shape[1])] = vecs[:, :l]
    scale = np.sqrt(np.maximum(lam - lam[l - 1], 0.0))
    return (u * scale).T


def probe_matrix(model: SubspaceModel) -> np.ndarray:
    """Seeded Gaussian probes for the next randomized update (reproducible on replay)."""
    p = model.probes if model.probes is not None else PROBES_PER_SKETCH_ROW * model.l
    rng = np.random.default_rng([model.seed, model.n_updates])
    return rng.normal(0.0, PROBE_STDDEV, size=(model.m, p))


def _finish(model: SubspaceModel, vals, vecs, new_state) -> SubspaceModel:
    return replace(model, eigenvalues=vals.copy(), basis=basis_from(vals, vecs, model.k),
                   state=new_state, n_updates=model.n_updates + 1)


def fold_gram(model: SubspaceModel, gram: np.ndarray) -> SubspaceModel:
    """Fold the Gram matrix ``N'N`` of a non-empty batch of accepted unit rows."""
    if model.update == "exact":
        c = model.sketch_gram() + gram
        vals, vecs = top_eigenpairs(c)
        return _finish(model, vals, vecs, c)
    c = model.sketch_gram() + gram
    if model.update == "randomized":
        omega = probe_matrix(model)
        q, _ = np.linalg.qr(c @ omega)
        vals, v = top_eigenpairs(q.T @ c @ q)
        vecs = q @ v
    else:
        vals, vecs = top_eigenpairs(c)
    return _finish(model, vals, vecs, shrink(vals, vecs, model.l))


def fold_spectrum(model: SubspaceModel, vals: np.ndarray, vecs: np.ndarray) -> SubspaceModel:
    """Fold a batch whose leading eigenpairs of ``S'S + N'N`` were found elsewhere
    (distributed modes). ``vecs`` holds at least ``l`` columns."""
    return _finish(model, vals, vecs, shrink(vals, vecs, model.l))
