"""One detector per key: thousands of small sketches advanced together, batch by batch.

Every key (say, a machine) has a model of its own, trained on and judged by its own rows.
A batch costs one job, however many keys there are:

1. the models after the batch before are brought up to date: the normal rows of that
   batch, summed as outer products, and this batch's training rows are folded in;
2. each model meets its key's monitored rows, which are scored, and the outer products of
   the normal ones are summed.

Models are rows of a table, never held on the Spark driver. Training rows are summed
before they are shuffled. A key with many monitored rows in a batch is dealt over several
tasks, each with a copy of its model, and the sums meet again in the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.kernels import residual_scores, unit_rows
from .update import RELATIVE_EIGEN_FLOOR

#: Monitored rows of one key and batch that a task takes.
ROWS_PER_PART = 100_000
#: Keys whose models are decomposed together.
TOGETHER = 1_000
#: Training sums that a task holds before it passes them on.
_HELD = 20_000

# A row is a model (id is null) or a reading. `values` holds summed outer products of `n` rows, or features.
# Before models are brought up to date, a row with `part` alone tells over how many parts a key is dealt.
_ROWS = "key string, part int, id long, n long, state array<double>, basis array<double>, values array<double>, score double"
_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "array<double>": pa.list_(pa.float64())}
_FIELDS = [(field.split()[0], _TYPES[field.split()[1]]) for field in _ROWS.split(", ")]


def _record(**columns) -> pa.RecordBatch:
    n = len(columns["key"])
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in _FIELDS],
                                      names=[name for name, _ in _FIELDS])


def fold_many(states: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent Directions updates of many sketches at once.

    ``states`` is (keys, l, m) and ``products`` (keys, m, m). Returns the new sketches and
    the (keys, k, m) bases; directions without weight are rows of zeros.
    """
    l = states.shape[1]
    values, vectors = np.linalg.eigh(states.transpose(0, 2, 1) @ states + (products + products.transpose(0, 2, 1)) / 2)
    values, vectors = values[:, ::-1], vectors[:, :, ::-1].transpose(0, 2, 1)
    held = (values[:, :k] > RELATIVE_EIGEN_FLOOR * values[:, :1]) & (values[:, :1] > 0)
    scale = np.sqrt(np.maximum(values[:, :l] - values[:, l - 1:l], 0))
    return vectors[:, :l] * scale[:, :, None], vectors[:, :k] * held[:, :, None]


def _sum_training(width: int):
    """Outer products of unit training rows, summed per batch and key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def rest() -> pa.RecordBatch:
            keys = list(held)
            found = pa.RecordBatch.from_pydict({
                "batch": pa.array([b for b, _ in keys], pa.int64()), "key": pa.array([k for _, k in keys], pa.string()),
                "n": pa.array([held[k][0] for k in keys], pa.int64()), "values": pa.array([held[k][1].ravel() for k in keys], _TYPES["array<double>"])})
            held.clear()
            return found

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit_rows(batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            own: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column("batch").to_pylist(), batch.column("key").to_pylist())):
                own.setdefault(key, []).append(i)
            for key, at in own.items():
                total = held.setdefault(key, [0, np.zeros((width, width))])
                total[0] += len(at)
                total[1] += rows[at].T @ rows[at]
            if len(held) > _HELD:
                yield rest()
        yield rest()
    return run


def _advance(width: int, k: int, l: int):
    """Fold what the last batch left behind, then this batch's training rows, into each key's model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = keys, states, bases, sums, counts, parts = [], [], [], [], [], []

        def folded() -> pa.RecordBatch:
            state, basis = np.array(states).reshape(-1, l, width), np.array(bases).reshape(-1, k, width)
            total, n = np.array(sums), np.array(counts)
            for turn in (0, 1):
                at = np.flatnonzero(n[:, turn])
                if len(at):
                    state[at], basis[at] = fold_many(state[at], total[at, turn], k)
            copies = np.repeat(np.arange(len(keys)), parts)
            return _record(key=[keys[i] for i in copies], part=[p for n in parts for p in range(n)],
                           state=list(state.reshape(len(keys), -1)[copies]), basis=list(basis.reshape(len(keys), -1)[copies]))

        for batch in batches:
            arrays = (batch.column(name) for name in ("state", "basis", "values"))
            for key, part, n, state, basis, values in zip(*(batch.column(name).to_pylist() for name in ("key", "part", "n")), *arrays):
                if not keys or keys[-1] != key:
                    if len(keys) >= TOGETHER:
                        yield folded()
                        for column in held:
                            column.clear()
                    keys.append(key)
                    states.append(np.zeros(l * width))
                    bases.append(np.zeros(k * width))
                    sums.append(np.zeros((2, width, width)))
                    counts.append([0, 0])
                    parts.append(1)
                if n is None:
                    parts[-1] = part
                    continue
                # Rows with a state come from the last batch; the others are training rows.
                turn = 0 if state.is_valid else 1
                if state.is_valid:
                    states[-1], bases[-1] = _numbers(state), _numbers(basis)
                if n:
                    sums[-1][turn] += _numbers(values).reshape(width, width)
                    counts[-1][turn] += n
        if keys:
            yield folded()
    return run


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def _judge(width: int, k: int, threshold: float):
    """Score the rows that follow each model; sum the outer products of the normal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None

        def done() -> pa.RecordBatch:
            key, part, state, basis, n, total = model
            return _record(key=[key], part=[part], state=[state], basis=[basis.ravel()], n=[n], values=[total.ravel()])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, parts, ids = (batch.column(name).to_pylist() for name in ("key", "part", "id"))
            groups = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1] or parts[i] != parts[i - 1] or ids[i - 1] is None), len(keys)]
            scores: list = []
            for a, b in zip(groups, groups[1:]):
                if ids[a] is None:
                    if model is not None:
                        yield done()
                    model = [keys[a], parts[a], _numbers(batch.column("state")[a]), _numbers(batch.column("basis")[a]).reshape(k, width),
                             0, np.zeros((width, width))]
                    scores += [None]
                elif model is None or (model[0], model[1]) != (keys[a], parts[a]):
                    scores += [None] * (b - a)
                else:
                    rows = unit_rows(batch.column("values").slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
                    own = residual_scores(rows, model[3])
                    normal = rows[own < threshold]
                    model[4] += len(normal)
                    model[5] += normal.T @ normal
                    scores += own.tolist()
            at = [i for i, id_ in enumerate(ids) if id_ is not None]
            yield _record(key=[keys[i] for i in at], part=[parts[i] for i in at], id=[ids[i] for i in at], score=[scores[i] for i in at])
        if model is not None:
            yield done()
    return run


def replay_by_key(rows: DataFrame, path: str, *, key: str, id_col: str, width: int, k: int, l: int, threshold: float,
                  batch_col: str = "batch_id", rows_per_part: int = ROWS_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Replay each key's rows through a detector of its own.

    ``rows`` needs ``role`` (train or monitor), ``features`` of ``width`` finite values, a
    batch, a key that isn't null and an id that is unique. In each batch a key's training rows
    update its model, its monitored rows are scored and those below ``threshold`` are learned.
    Work tables are written under ``path``, one step for each batch.

    Returns the monitored rows (``id_col``, ``key``, ``batch_col``, ``score``; a null score
    where the key had no model yet), and the final models: ``key``, ``state`` and ``basis``.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(batch_col).cast("long").alias("batch"), F.col(key).alias("key"), F.col(id_col).alias("id"), "role", "features")
    monitored = base.where("role = 'monitor'").drop("role")
    # Keys with more rows in a batch than one task should take: at most one for every `rows_per_part` rows.
    hot = monitored.groupBy("batch", "key").count().where(F.col("count") > rows_per_part).select(
        "batch", "key", F.ceil(F.col("count") / rows_per_part).cast("int").alias("parts"))
    hot.write.parquet(f"{path}/hot")
    hot = spark.read.parquet(f"{path}/hot")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    (monitored.join(hot, ["batch", "key"], "left").select("batch", "key", part.alias("part"), "id", F.col("features").alias("values"))
     .hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{path}/monitored"))
    (base.where("role = 'train'").select("batch", "key", "features").mapInArrow(_sum_training(width), "batch long, key string, n long, values array<double>")
     .hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{path}/trained"))
    monitored = spark.read.schema("key string, part int, id long, values array<double>, batch long").parquet(f"{path}/monitored")
    trained = spark.read.schema("key string, n long, values array<double>, batch long").parquet(f"{path}/trained")
    spread = {r.batch for r in hot.select("batch").distinct().collect()}
    batches = sorted(r.batch for r in monitored.select("batch").union(trained.select("batch")).distinct().collect())

    def shaped(part_rows: DataFrame) -> DataFrame:
        return part_rows.select(*(F.col(name) if name in part_rows.columns else F.lit(None).cast(kind).alias(name)
                                  for name, kind in (field.split() for field in _ROWS.split(", "))))

    def models(last: DataFrame, batch: int | None) -> DataFrame:
        """Models before the monitored rows of a batch, or the final ones."""
        of_batch = F.col("batch").eqNullSafe(F.lit(batch))
        both = shaped(last.where("id is null")).unionByName(shaped(trained.where(of_batch)))
        if batch in spread:
            both = both.unionByName(shaped(hot.where(of_batch).select("key", F.col("parts").alias("part"))))
        return both.repartition("key").sortWithinPartitions("key").mapInArrow(_advance(width, k, l), _ROWS)

    last = spark.createDataFrame([], _ROWS)
    for batch in batches:
        met = models(last, batch).unionByName(shaped(monitored.where(F.col("batch") == batch)))
        judged = met.repartition("key", "part").sortWithinPartitions("key", "part", F.col("id").asc_nulls_first()).mapInArrow(
            _judge(width, k, threshold), _ROWS)
        judged.write.parquet(f"{path}/judged/batch={batch}")
        last = spark.read.schema(_ROWS).parquet(f"{path}/judged/batch={batch}")
    final = models(last, None).select("key", "state", "basis")
    if not batches:
        return spark.createDataFrame([], f"{id_col} long, {key} string, {batch_col} long, score double"), final
    found = spark.read.schema(f"{_ROWS}, batch long").parquet(f"{path}/judged").where("id is not null")
    return found.select(F.col("id").alias(id_col), F.col("key").alias(key), F.col("batch").alias(batch_col), "score"), final
