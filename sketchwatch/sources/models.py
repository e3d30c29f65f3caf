"""The versioned model table: one row per committed batch of a detector run.

Columns: model_id, run_name, update, batch_id, n_updates, detect_seq, m, k, l,
eigenvalues, basis (k rows of length m), state (the l x m sketch, or the m x m
Gram matrix for ``exact``), committed, written_at.

A restart loads the *version in force* of its run: among usable rows (committed,
with a basis and state of the declared shapes), only the latest ``written_at``
counts for a repeated ``batch_id``, and the highest ``batch_id`` wins.
"""

from __future__ import annotations

import datetime as _dt
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.update import SubspaceModel
from ..plans.workspace import small_table

MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("run_name", T.StringType(), False),
    T.StructField("update", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("n_updates", T.LongType(), False),
    T.StructField("detect_seq", T.LongType(), False),
    T.StructField("m", T.IntegerType(), False),
    T.StructField("k", T.IntegerType(), False),
    T.StructField("l", T.IntegerType(), False),
    T.StructField("eigenvalues", T.ArrayType(T.DoubleType()), False),
    T.StructField("basis", T.ArrayType(T.ArrayType(T.DoubleType())), True),
    T.StructField("state", T.ArrayType(T.ArrayType(T.DoubleType())), False),
    T.StructField("committed", T.BooleanType(), False),
    T.StructField("written_at", T.TimestampType(), False),
])


def _rows_of_length(arr: Column, n_rows: Column, length: Column) -> Column:
    return (arr.isNotNull() & (F.size(arr) == n_rows)
            & F.forall(arr, lambda r: r.isNotNull() & (F.size(r) == length)
                       & F.forall(r, lambda x: x.isNotNull())))


def is_corrupt() -> Column:
    """Basis not k rows of length m, or state not m ('exact') / l rows of length m."""
    state_rows = F.when(F.col("update") == "exact", F.col("m")).otherwise(F.col("l"))
    good = (_rows_of_length(F.col("basis"), F.col("k"), F.col("m"))
            & _rows_of_length(F.col("state"), state_rows, F.col("m")))
    return ~F.coalesce(good, F.lit(False))


def counted_versions(models: DataFrame) -> DataFrame:
    """Usable versions, keeping the latest ``written_at`` per run and batch."""
    usable = models.where(F.col("committed") & ~is_corrupt())
    w = Window.partitionBy("run_name", "batch_id").orderBy(F.col("written_at").desc(),
                                                           F.col("model_id").desc())
    return (usable.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r"))


def versions_in_force(models: DataFrame, before_batch: int | None = None) -> DataFrame:
    """The version each run must load: its counted version with the highest batch_id
    (below ``before_batch`` when given)."""
    counted = counted_versions(models)
    if before_batch is not None:
        counted = counted.where(F.col("batch_id") < F.lit(before_batch))
    w = Window.partitionBy("run_name").orderBy(F.col("batch_id").desc())
    return counted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def audit_versions(models: DataFrame) -> DataFrame:
    """Status of every stored version: uncommitted, corrupt, replaced, in_force or superseded."""
    ok = models.withColumn("_corrupt", is_corrupt())
    good = F.col("committed") & ~F.col("_corrupt")
    w_batch = Window.partitionBy("run_name", "batch_id")
    latest_good = F.max(F.when(good, F.col("written_at"))).over(w_batch)
    ok = ok.withColumn("_latest", latest_good)
    replaced = good & (F.col("written_at") < F.col("_latest"))
    remaining = good & ~replaced
    top = F.max(F.when(remaining, F.col("batch_id"))).over(Window.partitionBy("run_name"))
    status = (F.when(~F.col("committed"), "uncommitted")
              .when(F.col("_corrupt"), "corrupt")
              .when(replaced, "replaced")
              .when(F.col("batch_id") == top, "in_force")
              .otherwise("superseded"))
    return ok.select("model_id", "run_name", "batch_id", status.alias("status"))


def model_from_row(row, *, seed: int = 0, probes: int | None = None) -> SubspaceModel:
    m = row["m"]
    return SubspaceModel(
        update=row["update"], m=m, k=row["k"], l=row["l"],
        n_updates=row["n_updates"], detect_seq=row["detect_seq"], batch_id=row["batch_id"],
        eigenvalues=np.asarray(row["eigenvalues"], dtype=np.float64),
        basis=np.asarray(row["basis"], dtype=np.float64).reshape(-1, m),
        state=np.asarray(row["state"], dtype=np.float64).reshape(-1, m),
        seed=seed, probes=probes)


def load_in_force(models: DataFrame, run_name: str, before_batch: int | None = None,
                  **kw) -> SubspaceModel | None:
    """The run's version in force as a model, or None when it has no usable version."""
    rows = versions_in_force(models.where(F.col("run_name") == run_name), before_batch).collect()
    return model_from_row(rows[0], **kw) if rows else None


def require_in_force(models: DataFrame, run_name: str, **kw) -> SubspaceModel:
    model = load_in_force(models, run_name, **kw)
    if model is None:
        raise RuntimeError(f"no usable committed model version for run {run_name!r}")
    return model


def version_row(model: SubspaceModel, run_name: str, written_at: _dt.datetime) -> tuple:
    """A model as a row of :data:`MODEL_SCHEMA`."""
    basis = model.basis if model.basis is not None else np.zeros((0, model.m))
    state = model.state if model.state is not None else np.zeros((0, model.m))
    model_id = (zlib.crc32(run_name.encode()) << 24) + int(model.batch_id) % (1 << 24)
    return (int(model_id), run_name, model.update, int(model.batch_id), int(model.n_updates),
            int(model.detect_seq), model.m, model.k, model.l,
            [float(x) for x in model.eigenvalues],
            [[float(x) for x in r] for r in basis],
            [[float(x) for x in r] for r in state], True, written_at)


def write_versions(spark: SparkSession, models: list[SubspaceModel], run_name: str,
                   path: str, epoch: int = 0) -> None:
    """Commit model versions, one partition per micro-batch (``epoch``).

    A replayed micro-batch replaces its own versions and no others.
    """
    if not models:
        return
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [version_row(mdl, run_name, now) for mdl in models]
    (small_table(spark, rows, MODEL_SCHEMA).withColumn("epoch", F.lit(epoch)).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table written by :func:`write_versions`."""
    df = spark.read.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint")).select(
        *[f.name for f in MODEL_SCHEMA.fields])


# Reference SQL (DuckDB) over a view named saved_models.
_USABLE_SQL = """
usable AS (
  SELECT * FROM saved_models
  WHERE committed AND basis IS NOT NULL AND len(basis) = k
    AND list_bool_and(list_transform(basis, lambda r: r IS NOT NULL AND len(r) = m))
    AND len(state) = CASE WHEN "update" = 'exact' THEN m ELSE l END
    AND list_bool_and(list_transform(state, lambda r: r IS NOT NULL AND len(r) = m))
)"""

IN_FORCE_SQL = f"""
WITH {_USABLE_SQL.strip()},
counted AS (SELECT DISTINCT ON (run_name, batch_id) * FROM usable
            ORDER BY run_name, batch_id, written_at DESC, model_id DESC)
SELECT DISTINCT ON (run_name) run_name, model_id, batch_id, "update", m, k, n_updates, detect_seq
FROM counted ORDER BY run_name, batch_id DESC
"""

AUDIT_SQL = f"""
WITH {_USABLE_SQL.strip()},
flags AS (
  SELECT s.*, u.model_id IS NOT NULL AS good FROM saved_models s LEFT JOIN usable u USING (model_id)
),
latest AS (SELECT *, max(CASE WHEN good THEN written_at END) OVER (PARTITION BY run_name, batch_id) AS lw FROM flags),
rem AS (SELECT *, good AND written_at < lw AS replaced FROM latest),
top AS (SELECT *, max(CASE WHEN good AND NOT replaced THEN batch_id END) OVER (PARTITION BY run_name) AS tb FROM rem)
SELECT model_id, run_name, batch_id,
  CASE WHEN NOT committed THEN 'uncommitted' WHEN NOT good THEN 'corrupt' WHEN replaced THEN 'replaced'
       WHEN batch_id = tb THEN 'in_force' ELSE 'superseded' END AS status
FROM top
"""
