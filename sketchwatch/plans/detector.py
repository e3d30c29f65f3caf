"""The detector step: train, score, flag, emit and learn for a set of batches.

One call of :meth:`Detector.process` handles one micro-batch of valid rows,
which may hold several data batches (a replayed table is one micro-batch with
all of them). Data batches are taken in ascending order; within a batch the
training rows are folded in first, then the monitor rows are scored with the
model as it stands and their normal rows are folded in.

The model is one global sequence, so batches are solved one after another. Their
monitor rows are scored inside the tasks, and only the ``m x m`` Gram matrix of
each batch's normal rows comes back. One pass serves several batches (see
:class:`SharedPass`): the model seldom turns far enough between them to change
which rows are normal, and in percentage mode only rows near a batch's cut are
ranked again.
Outputs of all batches of the micro-batch are then written in one job, scored
with the basis each batch saw, and the model versions are committed last:

1. de-duplicate and cache the rows (a large micro-batch over many batches is
   instead staged as a table partitioned by batch, so each pass reads only its
   batch);
2. one pass for the Gram matrices of every batch's training rows;
3. passes for the Gram matrices of the batches' normal monitor rows;
4. one pass writing scored results (and sinks), partitioned by batch, and the
   batch log with per-batch counts and timings;
5. commit the model versions.

A micro-batch that is run again after a failure reloads the newest committed
model older than its first batch and overwrites its own outputs, so replays
give the same tables as an uninterrupted run.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field, replace
from typing import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cuts import CutSum, cut_sums
from ..operators.gram import GramSum, keyed_products
from ..operators.iterative import FULL_BLOCK_MAX_WIDTH, range_finder_fold, subspace_eigenpairs
from ..operators.score import normal_count, percentage_split, rank_within, residual_score, threshold_split
from ..operators.update import SubspaceModel, fold_gram, fold_spectrum, turn, UPDATES
from ..sources.models import load_in_force, read_versions, write_versions
from .workspace import exists, small_table

TRAIN = "train"
MONITOR = "monitor"
UNTRAINED = "untrained"


@dataclass(frozen=True)
class DetectorConfig:
    """What the detector computes.

    Exactly one of ``threshold`` (outlier when score >= threshold) and
    ``fraction`` (outliers are the top share of each batch) is set.
    """
    width: int
    update: str = "deterministic"
    threshold: float | None = 0.7
    fraction: float | None = None
    k: int | None = None
    l: int | None = None
    seed: int = 0
    probes: int | None = None
    batch_col: str = "batch_id"
    role_col: str = "role"
    features: str = "features"
    id_cols: tuple[str, ...] = ("point_id",)
    run_name: str = "detector"
    max_window_group_rows: int | None = None

    def __post_init__(self):
        if self.update not in UPDATES:
            raise ValueError(f"update must be one of {UPDATES}")
        if (self.threshold is None) == (self.fraction is None):
            raise ValueError("give exactly one of threshold and fraction")
        if self.threshold is not None and not self.threshold >= 0:
            raise ValueError(f"threshold must be >= 0, got {self.threshold}")
        if self.fraction is not None and not 0 <= self.fraction <= 1:
            raise ValueError(f"fraction must lie in [0, 1], got {self.fraction}")

    def empty_model(self) -> SubspaceModel:
        return SubspaceModel.empty(self.update, self.width, self.k, self.l,
                                   seed=self.seed, probes=self.probes)


@dataclass(frozen=True)
class DetectorTables:
    """Locations of a run's tables, all under one root folder."""
    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    def staged(self, epoch: int) -> str:
        return f"{self.root}/staged/epoch={epoch}"


Sink = Callable[[DataFrame, dict, int], None]

# One row per data batch: its rows by role, the update count after it, for
# monitored batches the sequence number, outliers and seconds spent, and the leading
# eigenvalues and squared mass of the state that it left.
BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_monitor", T.LongType()),
    T.StructField("n_updates", T.LongType()),
    T.StructField("detect_seq", T.LongType()),
    T.StructField("n_outliers", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
    T.StructField("sketch_trace", T.DoubleType()),
])

# Micro-batches with more rows than this, over several batches, are staged as
# a table partitioned by batch instead of being cached.
STAGE_MIN_ROWS = 5_000_000

# Cells of all Gram matrices that one pass may bring back.
SHARED_PASS_CELLS = 16_000_000

# Rounding error allowed for when scores against two bases are compared.
SCORE_ERROR = 1e-9

# Rows per task when writing outputs.
ROWS_PER_WRITE_TASK = 1_000_000

# Cached rows that one task of a pass reads at least. Removing duplicates leaves as many
# partitions as the session shuffles into, most of them nearly empty, and every pass
# would start Python in each.
ROWS_PER_PASS_TASK = 50_000


def _spread(df: DataFrame, n_rows: int, n_batches: int, keys: list[str]) -> DataFrame:
    """Partition for writing: small outputs by batch, with one file for each;
    otherwise contiguous ranges of (batch, id), so each batch lands in few files
    and a hot batch is split over many tasks."""
    parts = math.ceil(n_rows / ROWS_PER_WRITE_TASK)
    busy = min(n_batches, df.sparkSession.sparkContext.defaultParallelism)
    if parts > 1:
        return df.repartitionByRange(max(parts, busy), *keys)
    if n_batches == 1:
        return df.coalesce(1)
    return df.repartition(busy, keys[0])


def _overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


@dataclass
class SharedPass:
    """Gram sums of the normal rows of several batches, all scored against ``basis``.

    Against another basis no score differs by more than the turn between the two. So a
    batch's sums also hold for a later model, unless a row's score lies that close to
    the threshold. They are then the same sums that a pass of its own would give.
    In percentage mode the rows close to a batch's cut are ranked under the later model.
    """
    basis: np.ndarray
    sums: dict[int, GramSum | CutSum]
    seconds: float
    served: list[int] = field(default_factory=list)

    def holds(self, batch: int, basis: np.ndarray) -> bool:
        if batch not in self.sums:
            return False
        return basis is self.basis or turn(self.basis, basis) + SCORE_ERROR < self.sums[batch].gap

    def normal(self, batch: int, basis: np.ndarray) -> GramSum:
        found = self.sums[batch]
        return found.under(basis) if isinstance(found, CutSum) else found


@dataclass
class Detector:
    """Stateful driver of the detector over successive micro-batches.

    ``initial_model`` is used when the model table holds no version older than
    the first batch of a micro-batch (a fresh run, or a run resumed from another
    run's saved version). ``sinks`` receive each micro-batch's scored monitor
    rows after the results table is written. ``after_outputs`` is called between
    the outputs and the model commit.
    """
    spark: SparkSession
    config: DetectorConfig
    tables: DetectorTables
    initial_model: SubspaceModel | None = None
    sinks: tuple = ()
    after_outputs: Callable[[int, list], None] | None = None
    model: SubspaceModel | None = field(default=None, init=False)
    _parts: int | None = field(default=None, init=False, repr=False)

    # -- model state -------------------------------------------------------------
    def _model_before(self, first_batch: int, epoch: int) -> SubspaceModel:
        """The newest model of all earlier micro-batches.

        Late rows of a processed batch continue from it like any others; only a
        replay of the same micro-batch starts again from the model before it.
        """
        if self.model is not None:
            return self.model
        done = None
        if exists(self.spark, self.tables.batches):
            done = (self.spark.read.parquet(self.tables.batches).where(F.col("epoch") < epoch)
                    .agg(F.max("batch_id"), F.max("n_updates"), F.coalesce(F.max("detect_seq"), F.lit(0))).first())
        if exists(self.spark, self.tables.models):
            versions = read_versions(self.spark, self.tables.models)
            if done is not None and done[0] is not None:
                first_batch = max(first_batch, int(done[0]) + 1)
                versions = versions.where((F.col("n_updates") <= done[1]) & (F.col("detect_seq") <= done[2]))
            stored = load_in_force(versions, self.config.run_name, before_batch=first_batch,
                                   seed=self.config.seed, probes=self.config.probes)
            if stored is not None:
                return stored
        if self.initial_model is not None and (self.initial_model.batch_id is None
                                               or self.initial_model.batch_id < first_batch):
            return self.initial_model
        return self.config.empty_model()

    # -- one micro-batch ------------------------------------------------------------
    def process(self, rows: DataFrame, epoch: int, partitions: int | None = None) -> None:
        """Handle one micro-batch. ``partitions`` tells how many suit its rows, if the caller knows."""
        cfg = self.config
        bcol = cfg.batch_col
        # Copies of an id share its batch, so de-duplicating on (batch, id) keeps
        # the hash partitioning usable by the per-batch scans.
        keys = [bcol, *cfg.id_cols]
        rows = rows.withColumn(bcol, F.col(bcol).cast("bigint"))
        if partitions:
            rows = rows.repartition(partitions, *keys)
        deduped = rows.dropDuplicates(keys).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(deduped, epoch)
        finally:
            deduped.unpersist()

    def _process(self, deduped: DataFrame, epoch: int) -> None:
        cfg, spark = self.config, self.spark
        bcol, rcol = cfg.batch_col, cfg.role_col
        counts: dict[int, dict[str, int]] = {}
        for r in deduped.groupBy(bcol, rcol).count().collect():
            counts.setdefault(int(r[bcol]), {})[r[rcol]] = int(r["count"])
        if not counts:
            return
        total_rows = sum(sum(c.values()) for c in counts.values())
        if len(counts) > 1 and total_rows > STAGE_MIN_ROWS:
            # Many large batches: write them partitioned by batch so each batch's
            # pass reads only its own files, and cut the lineage there.
            path = self.tables.staged(epoch)
            (_spread(deduped, total_rows, len(counts), [bcol, *cfg.id_cols])
             .write.mode("overwrite").partitionBy(bcol).parquet(path))
            staged = spark.read.parquet(path).withColumn(bcol, F.col(bcol).cast("bigint"))
        else:
            staged = deduped.coalesce(math.ceil(total_rows / ROWS_PER_PASS_TASK))
        batches = sorted(counts)
        # Filters by batch keep (or prune) these partitions, so this count bounds
        # every per-batch pass below and is planned only once.
        self._parts = staged.rdd.getNumPartitions()
        model = self._model_before(batches[0], epoch)
        train = staged.where(F.col(rcol) == TRAIN)
        monitor = staged.where(F.col(rcol) == MONITOR)
        train_grams = {}
        if not self._uses_passes() and any(c.get(TRAIN) for c in counts.values()):
            train_grams = keyed_products(train, features=cfg.features, width=cfg.width,
                                         key=bcol, normalize=True, max_partitions=self._parts)

        versions, bases, seqs, untrained, log = [], {}, {}, [], {}
        passes: list[SharedPass] = []
        for at, b in enumerate(batches):
            t0 = time.perf_counter()
            n_train = counts[b].get(TRAIN, 0)
            n_mon = counts[b].get(MONITOR, 0)
            if n_train:
                model = self._fold(model, train.where(F.col(bcol) == b), train_grams.get(b))
            seq, n_out = None, None
            if n_mon:
                if not model.trained:
                    untrained.append(b)
                else:
                    model = model.with_counters(detect_seq=model.detect_seq + 1)
                    bases[b] = model.basis
                    seqs[b] = seq = model.detect_seq
                    shared = not self._uses_passes()
                    if shared and not (passes and passes[-1].holds(b, model.basis)):
                        ahead = {x: counts[x][MONITOR] for x in batches[at:] if counts[x].get(MONITOR)}
                        passes.append(self._shared_pass(monitor, model.basis, ahead, passes))
                        t0 += passes[-1].seconds
                    if shared and b in passes[-1].sums:
                        passes[-1].served.append(b)
                        normal = passes[-1].normal(b, model.basis)
                        n_out = n_mon - normal.n
                        if normal.n:
                            model = self._fold_sum(model, normal)
                    else:
                        model, n_out = self._learn_from_monitor(model, monitor.where(F.col(bcol) == b),
                                                                b, n_mon)
            if model.trained:
                model = model.with_counters(batch_id=b if model.batch_id is None else max(b, model.batch_id))
                versions.append(model)
            log[b] = [b, n_train, n_mon, model.n_updates, seq, n_out,
                      time.perf_counter() - t0 if seq is not None else None,
                      [float(x) for x in model.eigenvalues[:model.l]],
                      None if model.state is None else float(np.square(model.state).sum())]

        for one in (p for p in passes if p.served):
            rows = sum(counts[b][MONITOR] for b in one.served)
            for b in one.served:
                log[b][6] += one.seconds * counts[b][MONITOR] / rows

        t_out = time.perf_counter()
        if bases:
            seq_counts = {log[b][4]: (log[b][2] - log[b][5], log[b][5]) for b in bases}
            self._write_results(monitor.where(F.col(bcol).isin(list(bases))), bases, seqs,
                                seq_counts, sum(log[b][2] for b in bases), epoch)
        if untrained:
            _overwrite_partitions(
                monitor.where(F.col(bcol).isin(untrained)).withColumn("reason", F.lit(UNTRAINED))
                .withColumn("epoch", F.lit(epoch)),
                self.tables.quarantine, bcol, "epoch")
        out_seconds = time.perf_counter() - t_out
        scored_rows = sum(log[b][2] for b in bases) or 1
        for b in bases:
            log[b][6] += out_seconds * log[b][2] / scored_rows
        _overwrite_partitions(small_table(spark, list(log.values()), BATCH_LOG_SCHEMA)
                              .withColumn("epoch", F.lit(epoch)).coalesce(1),
                              self.tables.batches, "epoch")
        if self.after_outputs is not None:
            self.after_outputs(epoch, batches)
        latest = {version.batch_id: version for version in versions}
        write_versions(spark, list(latest.values()), cfg.run_name, self.tables.models, epoch)
        self.model = model

    # -- updates ---------------------------------------------------------------------
    def _uses_passes(self) -> bool:
        """Updates that read each batch's rows on their own, as their passes depend on the model.

        A distributed update of narrow vectors multiplies the rows with a block that spans
        the whole space, whatever the model, so batches can share that pass.
        """
        cfg = self.config
        if cfg.update == "distributed":
            return cfg.width > FULL_BLOCK_MAX_WIDTH
        return cfg.update == "randomized" and cfg.probes is not None and cfg.probes < cfg.width

    def _fold(self, model: SubspaceModel, rows: DataFrame, gram) -> SubspaceModel:
        cfg = self.config
        if self._uses_passes():
            if cfg.update == "distributed":
                return self._fold_distributed(model, rows)
            return range_finder_fold(rows, model, features=cfg.features)
        if gram is None or gram.n == 0:
            return model
        return self._fold_sum(model, gram)

    def _fold_sum(self, model: SubspaceModel, gram: GramSum) -> SubspaceModel:
        if self.config.update == "distributed":
            return self._fold_distributed(model, gram)
        return fold_gram(model, gram.matrix)

    def _fold_distributed(self, model: SubspaceModel, rows: DataFrame | GramSum) -> SubspaceModel:
        cfg = self.config
        start = None if model.basis is None else model.basis.T
        vals, vecs, _ = subspace_eigenpairs(rows, width=cfg.width, wanted=model.l,
                                            features=cfg.features, normalize=True, sketch=model.state,
                                            start=start, seed=cfg.seed + model.n_updates,
                                            max_partitions=self._parts)
        if vals.size == 0 or vals[0] <= 0 and model.trained:
            return model
        return fold_spectrum(model, vals, vecs)

    def _shared_pass(self, monitor: DataFrame, basis: np.ndarray, ahead: dict[int, int],
                     earlier: list[SharedPass]) -> SharedPass:
        """Sum the normal rows of the next batches, twice as many as the last pass served.

        So all passes together read no more than about twice the rows. ``ahead`` has the
        rows of each batch still to come.
        """
        cfg = self.config
        t0 = time.perf_counter()
        reach = 2 * len(earlier[-1].served) if earlier else 1
        chosen = list(ahead)[:max(1, min(reach, SHARED_PASS_CELLS // cfg.width ** 2))]
        rows = monitor.where(F.col(cfg.batch_col).isin(chosen))
        if cfg.threshold is None:
            sums = cut_sums(rows, basis, {b: normal_count(ahead[b], cfg.fraction) for b in chosen}, key=cfg.batch_col,
                            ids=cfg.id_cols, features=cfg.features, width=cfg.width, max_partitions=self._parts)
        else:
            sums = keyed_products(rows, features=cfg.features, width=cfg.width, key=cfg.batch_col, normalize=True,
                                  basis_by_key=dict.fromkeys(chosen, basis), max_score=cfg.threshold,
                                  max_partitions=self._parts)
        return SharedPass(basis, sums, time.perf_counter() - t0)

    def _learn_from_monitor(self, model: SubspaceModel, rows: DataFrame, b: int, n: int):
        cfg = self.config
        if cfg.threshold is not None:
            normal = residual_score(rows, model.basis, features=cfg.features,
                                    width=cfg.width).where(F.col("score") < cfg.threshold)
            normal = normal.drop("score")
            n_normal = None
        else:
            n_normal = normal_count(n, cfg.fraction)
            scored = residual_score(rows, model.basis, features=cfg.features, width=cfg.width)
            # The batch size is known, so the cut is a literal rank and ranking,
            # filtering and summing run as one job.
            ranked = rank_within(scored, [cfg.batch_col], ["score", *cfg.id_cols],
                                 max_group_rows=cfg.max_window_group_rows,
                                 group_sizes={(b,): n})
            normal = ranked.where(F.col("score_rank") < F.lit(n_normal)).drop("score", "score_rank")
            if not self._uses_passes():
                n_out = n - n_normal
                if n_normal:
                    # Without the bound, counting the partitions would rank the batch once more.
                    gram = keyed_products(normal, features=cfg.features, width=cfg.width, normalize=True,
                                          max_partitions=self._parts).get(0)
                    if gram is not None and gram.n:
                        model = self._fold_sum(model, gram)
                return model, n_out
        # updates that read the normal rows directly
        if n_normal is None:
            n_normal = normal.count()
        if n_normal:
            model = self._fold(model, normal, None)
        return model, n - n_normal

    # -- outputs ---------------------------------------------------------------------
    def _write_results(self, monitor: DataFrame, bases: dict, seqs: dict, seq_counts: dict,
                       n_rows: int, epoch: int) -> None:
        cfg, spark = self.config, self.spark
        scored = residual_score(monitor, bases, features=cfg.features, width=cfg.width,
                                key=cfg.batch_col)
        seq_df = small_table(spark, [(int(b), int(s)) for b, s in seqs.items()],
                             T.StructType().add(cfg.batch_col, T.LongType()).add("detect_seq", T.LongType()))
        scored = scored.join(F.broadcast(seq_df), on=cfg.batch_col, how="inner")
        if cfg.threshold is not None:
            scored = threshold_split(scored, cfg.threshold)
        else:
            sizes = {(b,): c[0] + c[1] for b, c in
                     ((b, seq_counts[seqs[b]]) for b in bases)}
            scored = percentage_split(scored, cfg.fraction, keys=[cfg.batch_col],
                                      tie_break=list(cfg.id_cols),
                                      max_group_rows=cfg.max_window_group_rows,
                                      group_sizes=sizes)
        scored = _spread(scored.drop(cfg.role_col), n_rows, len(bases), [cfg.batch_col, *cfg.id_cols])
        # One partition for each batch and micro-batch: late rows add to a batch's results,
        # and a replayed micro-batch replaces only its own.
        _overwrite_partitions(scored.withColumn("epoch", F.lit(epoch)), self.tables.results,
                              cfg.batch_col, "epoch")
        if self.sinks:
            written = (spark.read.parquet(self.tables.results)
                       .withColumn(cfg.batch_col, F.col(cfg.batch_col).cast("bigint"))
                       .where(F.col(cfg.batch_col).isin(list(bases)) & (F.col("epoch") == epoch))
                       .drop("epoch"))
            for sink in self.sinks:
                sink(written, seq_counts, epoch)


def read_results(spark: SparkSession, tables: DetectorTables, batch_col: str = "batch_id") -> DataFrame:
    return (spark.read.parquet(tables.results).drop("epoch")
            .withColumn(batch_col, F.col(batch_col).cast("bigint")))


def training_log(spark: SparkSession, tables: DetectorTables) -> DataFrame:
    """Per batch that folded training rows: its row count, update count, the
    leading eigenvalues of the decomposed matrix and the squared mass of the new sketch.

    Late training rows of a batch are an update of their own and have their own row.
    """
    return (spark.read.parquet(tables.batches).where(F.col("n_train") > 0)
            .select(F.col("batch_id").cast("bigint").alias("batch_id"), F.col("n_train").alias("n_rows"),
                    "n_updates", "eigenvalues", "sketch_trace"))


def read_metrics(spark: SparkSession, tables: DetectorTables) -> DataFrame:
    """Per monitored batch: sequence number, rows, outliers, seconds spent, and the
    running mean of seconds over this and earlier batches.

    One row per monitored batch, so the ordered window runs over a small table.
    """
    from pyspark.sql import Window
    log = (spark.read.parquet(tables.batches).withColumn("batch_id", F.col("batch_id").cast("bigint"))
           .where(F.col("detect_seq").isNotNull()))
    w = Window.orderBy("detect_seq").rowsBetween(Window.unboundedPreceding, 0)
    return log.select("detect_seq", "batch_id", F.col("n_monitor").alias("n_rows"), "n_outliers",
                      "duration_s", F.avg("duration_s").over(w).alias("avg_duration_s"))
