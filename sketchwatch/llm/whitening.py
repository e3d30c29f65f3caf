"""Whiten embeddings: centred, uncorrelated components of unit variance.

The covariance is summed on the executors and is as large as a vector is wide, squared.
Its eigenvectors come from spectral divide and conquer. The orthogonal polar factor of
``V - shift * I`` has eigenvalue 1 where those of ``V`` lie above the shift and -1 below,
so it gives the projector onto the invariant subspace above. Each subspace is split again
at a shift of its own, until single components are left. The polar factors come from
dynamically weighted Halley steps (QDWH), which use products and factorisations alone.
The few components wanted are then sent to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchwatch.operators.gram import keyed_products
from sketchwatch.plans.workspace import checkpoint_reliably

COMPONENTS = 4
#: Entries become whole steps of 1 / SCALE, so that equal vectors are equal in every bit.
SCALE = 256
#: Steps beyond this can't be told apart in double precision.
_MOST = float(1 << 52)
_HALF = 26
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a symmetric matrix without an eigenvalue of zero."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the least singular value.
    low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))
    eye = np.eye(n)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        w = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        before = x
        if c > 100:
            q = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))[0]
            x = b / c * x + (w - b / c) / np.sqrt(c) * (q[:n] @ q[n:].T)
        else:
            x = b / c * x + (w - b / c) * np.linalg.solve(eye + c * (x.T @ x), x.T).T
        x = (x + x.T) / 2
        low = min(1.0, low * (w + b * low ** 2) / (1 + c * low ** 2))
        if 1 - low < 10 * _EPS and np.linalg.norm(x - before) < np.cbrt(_EPS):
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a shift; none if ``a`` is a multiple of the identity."""
    n = len(a)
    centre, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    if spread <= 4 * n * _EPS * scale:
        return None
    probe = np.random.default_rng(n).standard_normal((n, n))
    # The mean lies strictly between the outer eigenvalues; the others avoid an eigenvalue that equals it.
    for shift in (np.median(np.diag(a)), centre, *(centre + f * spread / n for f in (0.1, -0.1, 0.03, -0.03, 0.01, -0.01))):
        try:
            projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        except np.linalg.LinAlgError:
            continue
        above = round(np.trace(projector))
        if not np.isfinite(projector).all() or not 0 < above < n:
            continue
        q = np.linalg.qr(projector @ probe[:, :above], mode="complete")[0]
        q = np.linalg.qr(np.hstack([projector @ q[:, :above], q[:, above:] - projector @ q[:, above:]]))[0]
        if np.linalg.norm(q[:, :above].T @ a @ q[:, above:]) <= 100 * n * _EPS * scale:
            return q[:, :above], q[:, above:]
    raise np.linalg.LinAlgError("no shift splits the matrix")


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Subspaces below those that hold the wanted components are never split.
    """
    n, scale = len(covariance), np.linalg.norm(covariance)
    waiting, found = [np.eye(n)], []
    while waiting and len(found) < wanted:
        basis = waiting.pop()
        own = basis.T @ covariance @ basis
        parts = _split((own + own.T) / 2, scale) if basis.shape[1] > 1 else None
        if parts is None:
            found += basis.T.tolist()
        else:
            waiting += [basis @ parts[1], basis @ parts[0]]
    vectors = np.array(found).reshape(-1, n).T
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)


def _steps(vector: str) -> Column:
    """A vector's entries in whole steps; null if the vector or one of its entries is of no use."""
    scaled = F.transform(F.col(vector), lambda c: c.cast("double") * SCALE)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < _MOST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(scaled, lambda c: F.floor(c).cast("long")))


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _partial_sums(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(width, dtype=np.int64), np.zeros(width, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0))
                n, high, low = n + len(x), high + (x >> _HALF).sum(axis=0), low + (x & (1 << _HALF) - 1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(width, dtype=np.int32), "n": np.full(width, n), "high": high, "low": low})
    return run


def _exact_sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each entry, without rounding."""
    parts = fit.select("x").mapInArrow(_partial_sums(width), "at int, n long, high long, low long")
    rows = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("at").collect()
    return (rows[0].n if rows else 0), [(r.high << _HALF) + r.low for r in rows]


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the entries of ``(n * x - sum) ** 2`` for each row, exactly; none beyond 64 bits."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if most ** 2 * max(x.shape[1], 1) < 1 << 63:
        return ((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, dtype=object)) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return x - np.array([s / n for s in sums])


def _project(n: int, sums: list[int], matrix: np.ndarray):
    """Replaces ``x`` by the whitened components and the deviation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("x"))
                white = _centred(x, n, sums) @ matrix
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "white": pa.array(white.tolist()),
                                                  "deviation": pa.array(deviations(x, n, sums), pa.int64())})
    return run


def _centre(n: int, sums: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"features": pa.array(_centred(_rows(batch.column(0)), n, sums).tolist())})
    return run


def whiten(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """Whitened components of every usable vector: ``vec_id``, ``white`` (array), ``deviation``, ``n``, ``explained``, ``identity_error``.

    Entries count in whole steps of 1/256. Mean and covariance are those of the ``n``
    different vectors, so copies weigh nothing. ``white`` holds at most ``components``
    values in order of falling variance, fewer where the vectors span fewer dimensions;
    ``explained`` holds the share of each in the total variance. ``identity_error`` tells
    how far the whitened vectors' covariance is from the identity. ``deviation`` is the
    squared distance from the mean, times ``n`` squared; null beyond 64 bits.

    Left out are vectors that are null, empty or hold an entry that is null, not finite or
    beyond 2**44 in size, and those of another width than most. Repeated rows and null ids stay;
    other columns are ignored. Without two different vectors there is nothing to whiten
    and no row.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), _steps(vector).alias("x")).where("x is not null")
    result = "vec_id long, white array<double>, deviation long"
    more = ("n long", "explained array<double>", "identity_error double")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], ", ".join([result, *more]))
    width = widths.width
    rows = rows.where(F.size("x") == width)
    fit = checkpoint_reliably(rows.select("x").distinct())
    n, sums = _exact_sums(fit, width)
    centred = fit.mapInArrow(_centre(n, sums), "features array<double>")
    covariance = keyed_products(centred, width=width, normalize=False)[0].matrix / n
    total = np.trace(covariance)
    if not total > 0:
        return spark.createDataFrame([], ", ".join([result, *more]))
    values, vectors = leading_components(covariance, min(components, width))
    held = values > width * _EPS * values[0]
    values, vectors = values[held], vectors[:, held]
    matrix = vectors / np.sqrt(values)
    project = _project(n, sums, matrix)
    white = fit.select(F.lit(None).cast("long").alias("vec_id"), "x").mapInArrow(project, result).select(F.col("white").alias("features"))
    error = np.abs(keyed_products(white, width=len(values), normalize=False)[0].matrix / n - np.eye(len(values))).max()
    return rows.mapInArrow(project, result).select(
        "*", F.lit(n).cast("long").alias("n"), F.array(*(F.lit(float(v / total)) for v in values)).alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding, one row each."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", F.posexplode("white").alias("at", "whitened"), "n", "deviation", "explained", "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"),
        "identity_error")
