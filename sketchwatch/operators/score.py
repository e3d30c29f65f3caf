"""Scoring, verdicts and exact ranking within batches.

* :func:`residual_score` attaches each row's distance from the subspace: the
  length of its unit vector minus the projection onto the basis rows, in [0, 1].
* :func:`threshold_split` flags scores at or above a threshold (a narrow filter).
* :func:`percentage_split` flags an exact share of each batch by rank.
* :func:`approx_percentage_split` flags about that share from an approximate
  quantile, without ordering the rows.

Ranking never sorts a whole batch in one task unless the batch is known to be
small: large batches are range-partitioned on (batch, score, tie-break) and each
row's rank is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.kernels import score_batches
from ..plans.workspace import checkpoint_reliably

# Largest batch ranked by a single window task; larger batches use the
# range-partitioned rank.
MAX_WINDOW_GROUP_ROWS = 2_000_000

# Rows per range partition in the distributed rank.
RANK_ROWS_PER_PARTITION = 1_000_000


def residual_score(df: DataFrame, basis, *, features: str = "features", width: int,
                   key: str | None = None, keep_residuals: bool = False) -> DataFrame:
    """Attach ``score`` to every row.

    ``basis`` is a ``k x width`` array of orthonormal rows, or a dict from the
    value of ``key`` to such an array (one model per batch). Rows whose key has
    no basis get a null score. ``features`` must hold ``width`` finite values.
    """
    basis_by_key = basis if isinstance(basis, dict) else {0: np.asarray(basis)}
    basis_by_key = {int(k): np.asarray(v, dtype=np.float64).reshape(-1, width)
                    for k, v in basis_by_key.items()}
    if not isinstance(basis, dict):
        key = None
    out_fields = [f.name for f in df.schema.fields]
    fields = list(df.schema.fields) + [T.StructField("score", T.DoubleType())]
    if keep_residuals:
        fields.append(T.StructField("residual", T.ArrayType(T.DoubleType())))
    schema = T.StructType(fields)

    def run(batches):
        return score_batches(batches, features=features, width=width, key=key,
                             basis_by_key=basis_by_key, out_fields=out_fields,
                             keep_residuals=keep_residuals)

    return df.mapInArrow(run, schema)


def threshold_split(df: DataFrame, threshold: float, score: str = "score") -> DataFrame:
    """``is_outlier`` is true when the score is at least ``threshold``."""
    if threshold is None or not threshold >= 0:
        raise ValueError(f"threshold must be >= 0, got {threshold}")
    return df.withColumn("is_outlier", F.col(score) >= F.lit(float(threshold)))


def normal_count(n, fraction: float):
    """Rows kept normal in a batch of ``n``: floor(n * (1 - fraction)) in double arithmetic."""
    check_fraction(fraction)
    if isinstance(n, int):
        return int(math.floor(n * (1.0 - fraction)))
    return F.floor(n.cast("double") * F.lit(1.0 - fraction)).cast("bigint")


def check_fraction(fraction: float) -> None:
    if fraction is None or not 0.0 <= fraction <= 1.0:
        raise ValueError(f"outlier fraction must lie in [0, 1], got {fraction}")


def rank_within(df: DataFrame, keys: list[str], order: list[str], *, rank_col: str = "score_rank",
                max_group_rows: int | None = None, group_sizes: dict | None = None) -> DataFrame:
    """Zero-based rank of each row within its ``keys`` group, ascending by ``order``.

    ``order`` must make rows unique within a group (end it with an id). Groups
    known to be at most ``max_group_rows`` are ranked with a window; otherwise
    the rows are range-partitioned so no task holds more than about
    ``RANK_ROWS_PER_PARTITION`` rows, however skewed the groups are.
    """
    limit = MAX_WINDOW_GROUP_ROWS if max_group_rows is None else max_group_rows
    if group_sizes is None:
        group_sizes = {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).count().collect()}
    largest = max(group_sizes.values(), default=0)
    if largest <= limit:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w) - F.lit(1))
    total = sum(group_sizes.values())
    parts = max(2, math.ceil(total / RANK_ROWS_PER_PARTITION))
    spark = df.sparkSession
    ranged = (df.repartitionByRange(parts, *keys, *order)
              .sortWithinPartitions(*keys, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    ranged = checkpoint_reliably(ranged)
    pieces = (ranged.groupBy(*keys, "_pid")
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
              .collect())
    running: dict = {}
    offsets = []
    for r in sorted(pieces, key=lambda r: (tuple(r[k] for k in keys), r["_pid"])):
        g = tuple(r[k] for k in keys)
        start = running.get(g, 0)
        offsets.append((*g, r["_pid"], start - r["_first"]))
        running[g] = start + r["_cnt"]
    key_fields = [df.schema[k] for k in keys]
    off_schema = T.StructType(key_fields + [T.StructField("_pid", T.IntegerType()),
                                            T.StructField("_shift", T.LongType())])
    off_df = spark.createDataFrame(offsets, off_schema)
    out = ranked_join(ranged, off_df, keys + ["_pid"])
    return (out.withColumn(rank_col, F.col("_pos") + F.col("_shift"))
            .drop("_pid", "_pos", "_shift"))


def running_totals(df: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """Add ``<v>_run``: the sum of ``v`` over this row and all rows before it in
    ``order`` (which must be unique), across the whole DataFrame.

    Rows are range-partitioned on ``order``; each partition's totals (one row per
    partition) give its starting offsets, and sums inside a partition run over
    at most about ``RANK_ROWS_PER_PARTITION`` rows.
    """
    spark = df.sparkSession
    total = df.count()
    parts = max(1, math.ceil(total / RANK_ROWS_PER_PARTITION))
    ranged = checkpoint_reliably(df.repartitionByRange(parts, *order)
                                 .withColumn("_pid", F.spark_partition_id()))
    sums = ranged.groupBy("_pid").agg(*[F.sum(v).alias(v) for v in values]).collect()
    offsets, acc = [], {v: 0 for v in values}
    for r in sorted(sums, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], *[acc[v] for v in values]))
        for v in values:
            acc[v] += r[v] or 0
    off_schema = T.StructType([T.StructField("_pid", T.IntegerType())]
                              + [T.StructField(f"_off_{v}", df.schema[v].dataType) for v in values])
    off_df = spark.createDataFrame(offsets, off_schema)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranked_join(ranged, off_df, ["_pid"])
    for v in values:
        out = out.withColumn(f"{v}_run", F.sum(v).over(w) + F.col(f"_off_{v}"))
    return out.drop("_pid", *[f"_off_{v}" for v in values])


def ranked_join(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Join a small lookup table whose row count is bounded by the partition count."""
    return big.join(F.broadcast(small), on=on, how="inner")


def percentage_split(df: DataFrame, fraction: float, *, keys: list[str], tie_break: list[str],
                     score: str = "score", max_group_rows: int | None = None,
                     group_sizes: dict | None = None) -> DataFrame:
    """Rank each group by ascending score (ties by ``tie_break``) and flag ranks at or
    beyond floor(n * (1 - fraction)) as outliers. Adds ``score_rank`` and ``is_outlier``.
    ``group_sizes`` ({key tuple: rows}) skips counting when the sizes are known."""
    check_fraction(fraction)
    sizes = group_sizes
    if sizes is None:
        sizes = {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).count().collect()}
    ranked = rank_within(df, keys, [score] + tie_break, max_group_rows=max_group_rows,
                         group_sizes=sizes)
    # One row per group: bounded by the number of batches, not by their size.
    cut_schema = T.StructType([df.schema[k] for k in keys]
                              + [T.StructField("_keep", T.LongType())])
    cut = df.sparkSession.createDataFrame(
        [(*g, normal_count(int(n), fraction)) for g, n in sizes.items()], cut_schema)
    return (ranked.join(F.broadcast(cut), on=keys, how="inner")
            .withColumn("is_outlier", F.col("score_rank") >= F.col("_keep"))
            .drop("_keep"))


def approx_percentage_split(df: DataFrame, fraction: float, *, keys: list[str],
                            score: str = "score", accuracy: int = 10_000) -> DataFrame:
    """Flag about ``fraction`` of each group: scores above the group's approximate
    (1 - fraction) quantile. One aggregation with partial merges, no sort; the
    count is off by at most about n / accuracy rows plus ties at the cut."""
    check_fraction(fraction)
    if fraction == 0.0:
        return df.withColumn("is_outlier", F.lit(False))
    if fraction == 1.0:
        return df.withColumn("is_outlier", F.lit(True))
    cuts = df.groupBy(*keys).agg(
        F.percentile_approx(score, 1.0 - fraction, accuracy).alias("_cut"))
    return (df.join(F.broadcast(cuts), on=keys, how="inner")
            .withColumn("is_outlier", F.col(score) > F.col("_cut"))
            .drop("_cut"))


def top_residual_features(df: DataFrame, n_top: int = 3, residual: str = "residual") -> DataFrame:
    """Explode each row's ``n_top`` largest residual components by magnitude, ties by
    smaller index: adds ``rank`` (1-based), ``feature_idx`` and signed ``residual``."""
    ranked = F.slice(
        F.array_sort(
            F.transform(F.col(residual), lambda v, i: F.struct(
                (-F.abs(v)).alias("neg_mag"), i.alias("feature_idx"), v.alias("value")))),
        1, n_top)
    return (df.select("*", F.posexplode(ranked).alias("pos", "top"))
            .select(*[c for c in df.columns if c != residual],
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("top.feature_idx").cast("int").alias("feature_idx"),
                    F.col("top.value").alias(residual)))
