"""Jobs over the typed telemetry feed (``metric_points``) and stored model versions.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame. Jobs that keep state
(replays) write their results, model versions, metrics and reject tables under
a fresh folder in the session's shared checkpoint folder and return the
results read back from there.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import hour_bucket, l2_normalize, normalized_role
from ..operators.cleaning import clean_rows
from ..operators.fleet import replay_by_key
from ..operators.gram import keyed_products, gram_long
from ..operators.iterative import subspace_eigenpairs
from ..operators.labels import auc, best_f1_threshold, flag_rates, labelled_scores, precision_recall_at
from ..operators.reports import (alert_streaks, approx_quantiles, daily_host_summary, duplicate_ids,
                                 late_arrivals, outlier_rates, score_buckets, threshold_counts,
                                 top_scores, trailing_means)
from ..operators.score import (approx_percentage_split, percentage_split, rank_within, residual_score,
                               threshold_split, top_residual_features)
from ..operators.update import SubspaceModel, default_sizes, fold_gram, fold_spectrum, top_eigenpairs, UPDATES
from ..sources.models import require_in_force, versions_in_force, load_in_force, write_versions
from ..sources.points import TELEMETRY_WIDTH, invalid_reason, table, valid_points, valid_feature_rows
from .detector import UNTRAINED, Detector, DetectorConfig, DetectorTables, read_metrics, read_results
from .workspace import checkpoint_reliably, run_dir

WIDTH = TELEMETRY_WIDTH

# Start of the capture span; batches and capture intervals count 6-hour steps from it.
SPAN_START_MICROS = 1_748_822_400_000_000  # 2025-06-02 00:00:00 UTC
BATCH_SECONDS = 6 * 3600

# Default run whose stored model is in force for scoring jobs.
FLEET_RUN = "fleet-main"

# Training batches that build the frozen model (the first day of six-hour batches).
FROZEN_TRAIN_BATCHES = (0, 1, 2, 3)

REPLAY_THRESHOLD = 0.7
SAVED_MODEL_THRESHOLD = 0.5
PERCENTAGE = 0.05
ROC_FRACTIONS = (0.01, 0.05, 0.1, 0.2, 0.333)


def points(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "metric_points")


def _square(matrix: np.ndarray, name: str, spark: SparkSession, extra: dict | None = None) -> DataFrame:
    m = matrix.shape[0]
    cols = {name: matrix}
    if extra:
        cols.update(extra)
    names = list(cols)
    rows = [(i, j, *[float(cols[n][i, j]) for n in names]) for i in range(m) for j in range(m)]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
                          + [T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame(rows, schema)


# -- vectors ---------------------------------------------------------------------------

def normalized_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading once, scaled to unit length."""
    pts = valid_feature_rows(points(spark, folder))
    return pts.select("point_id", l2_normalize("features").alias("features"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training readings once per point_id."""
    return valid_feature_rows(points(spark, folder), role="train")


def cleaned_training(spark: SparkSession, folder: str, threshold: float = REPLAY_THRESHOLD) -> DataFrame:
    """Training readings with their score under a model refitted until none of its rows is an outlier.

    The final model is written as a version that scoring jobs can load.
    """
    rows = checkpoint_reliably(training_rows(spark, folder).select("point_id", "batch_id", "features"))
    found, model = clean_rows(rows, SubspaceModel.empty("exact", WIDTH), threshold)
    write_versions(spark, [model.with_counters(batch_id=0)], "clean-training", f"{run_dir(spark, 'clean-training')}/models")
    return found.select("point_id", "batch_id", "score", "dropped_round")


def training_gram(spark: SparkSession, folder: str) -> DataFrame:
    """Gram matrix of the unit training vectors, one row per (i, j)."""
    return gram_long(training_rows(spark, folder), width=WIDTH)


def training_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per training batch: row counts, width range, most common width and model sizes."""
    rows = (points(spark, folder).where(normalized_role("role") == "train")
            .dropDuplicates(["point_id"]))
    widths = rows.where(F.col("features").isNotNull()).groupBy(
        "batch_id", F.size("features").alias("w")).count()
    mode = (widths.groupBy("batch_id")
            .agg(F.min_by("w", F.struct(-F.col("count"), F.col("w"))).alias("m")))
    base = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("features").isNull().cast("long")).alias("n_null"),
        F.min(F.size("features")).alias("min_width"),
        F.max(F.size("features")).alias("max_width"))
    base = base.withColumn("min_width", F.when(F.col("n_rows") > F.col("n_null"), F.col("min_width")))
    base = base.withColumn("max_width", F.when(F.col("n_rows") > F.col("n_null"), F.col("max_width")))
    out = base.join(mode, "batch_id", "left")
    l = F.floor(F.sqrt(F.col("m").cast("double"))).cast("int")
    return out.select(
        "batch_id", "n_rows", "n_null", F.col("min_width").cast("int").alias("min_width"),
        F.col("max_width").cast("int").alias("max_width"), F.col("m").cast("int").alias("m"),
        F.least(F.floor(F.col("m") / 5).cast("int"), l).alias("k"), l.alias("l"))


# -- models built from the training batches ----------------------------------------------

def fold_training_batches(spark: SparkSession, rows: DataFrame, model: SubspaceModel,
                          batch_col: str = "batch_id", on_fold=None) -> SubspaceModel:
    """Fold each training batch into ``model`` in ascending batch order.

    One distributed pass computes every batch's Gram matrix; the folds then run
    on ``m x m`` matrices. ``distributed`` models take one iterative pass per step.
    """
    if model.update == "distributed":
        batches = sorted(int(r[0]) for r in rows.select(batch_col).distinct().collect())
        for b in batches:
            model = _fold_rows_distributed(model, rows.where(F.col(batch_col) == b))
            model = model.with_counters(batch_id=b)
            if on_fold:
                on_fold(b, None, model)
        return model
    grams = keyed_products(rows, width=model.m, key=batch_col, normalize=True)
    for b in sorted(grams):
        model = fold_gram(model, grams[b].matrix).with_counters(batch_id=b)
        if on_fold:
            on_fold(b, grams[b], model)
    return model


def _fold_rows_distributed(model: SubspaceModel, rows: DataFrame) -> SubspaceModel:
    start = None if model.basis is None else model.basis.T
    vals, vecs, _ = subspace_eigenpairs(rows, width=model.m, wanted=model.l, normalize=True, sketch=model.state,
                                        start=start, seed=model.seed + model.n_updates)
    return fold_spectrum(model, vals, vecs)


def trained_model(spark: SparkSession, folder: str, update: str, **kw) -> SubspaceModel:
    model = SubspaceModel.empty(update, WIDTH, **kw)
    return fold_training_batches(spark, training_rows(spark, folder), model)


def exact_projector(spark: SparkSession, folder: str) -> DataFrame:
    """Projector onto the top-3 subspace of all unit training vectors."""
    model = trained_model(spark, folder, "exact")
    return _square(model.projector(), "projector", spark)


def sketch_projector(spark: SparkSession, folder: str, update: str = "deterministic", **kw) -> DataFrame:
    """Final projector and sketch ``S'S`` after folding every training batch."""
    model = trained_model(spark, folder, update, **kw)
    return _square(model.projector(), "projector", spark, {"sketch_gram": model.sketch_gram()})


def randomized_projector(spark: SparkSession, folder: str) -> DataFrame:
    return sketch_projector(spark, folder, "randomized")


def distributed_projector(spark: SparkSession, folder: str) -> DataFrame:
    return sketch_projector(spark, folder, "distributed")


def sketch_error_bound(spark: SparkSession, folder: str) -> DataFrame:
    """After each training batch: spectrum of ``A'A - S'S`` against ``trace(A'A) / l``."""
    out = []
    total = np.zeros((WIDTH, WIDTH))

    def check(b, gram, model):
        nonlocal total
        total = total + gram.matrix
        vals = np.linalg.eigvalsh(total - model.sketch_gram())
        bound = float(np.trace(total) / model.l)
        lo, hi = float(vals.min()), float(vals.max())
        out.append((int(b), lo, hi, bound, bool(lo >= -1e-9 and hi <= bound + 1e-9)))

    fold_training_batches(spark, training_rows(spark, folder),
                          SubspaceModel.empty("deterministic", WIDTH), on_fold=check)
    return spark.createDataFrame(out, "batch_id bigint, min_eig double, max_eig double, "
                                      "bound double, within boolean")


def leading_spectrum(spark: SparkSession, folder: str, wanted: int = 4) -> DataFrame:
    """Leading eigenvalues of the training Gram matrix by distributed subspace iteration."""
    rows = training_rows(spark, folder)
    # A block narrower than the width, as for vectors too wide for a direct solve.
    vals, _, _ = subspace_eigenpairs(rows, width=WIDTH, wanted=wanted, normalize=True,
                                     block=2 * wanted)
    trace = rows.select(F.sum((F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x) > 0)
                              .cast("double"))).first()[0] or 0.0
    return spark.createDataFrame(
        [(r + 1, float(v), float(v / trace) if trace else None) for r, v in enumerate(vals)],
        "rank int, eigenvalue double, share double")


# -- scoring with a stored model ----------------------------------------------------------------

def saved_model(spark: SparkSession, folder: str, run_name: str = FLEET_RUN) -> SubspaceModel:
    return require_in_force(table(spark, folder, "saved_models"), run_name)


def _saved_scored(spark: SparkSession, folder: str, run_name: str = FLEET_RUN) -> DataFrame:
    model = saved_model(spark, folder, run_name)
    pts = valid_feature_rows(points(spark, folder)).select("point_id", "features")
    return residual_score(pts, model.basis, width=WIDTH)


def scores_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading scored against the model in force of the fleet run."""
    return _saved_scored(spark, folder).select("point_id", "score")


def split_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-model scores flagged at the threshold (a score equal to it is an outlier)."""
    return threshold_split(_saved_scored(spark, folder), SAVED_MODEL_THRESHOLD).select(
        "point_id", "score", "is_outlier")


def percentage_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-model scores of monitor rows; the top share of each batch flagged by exact rank."""
    model = saved_model(spark, folder)
    pts = valid_feature_rows(points(spark, folder), role="monitor").select("point_id", "batch_id", "features")
    # Counted before scoring, so that no row is scored twice.
    sizes = {(r["batch_id"],): r["count"] for r in pts.groupBy("batch_id").count().collect()}
    scored = residual_score(pts, model.basis, width=WIDTH)
    return percentage_split(scored, PERCENTAGE, keys=["batch_id"], tie_break=["point_id"], group_sizes=sizes).select(
        "point_id", "batch_id", "score", "score_rank", "is_outlier")


def accepted_rows(spark: SparkSession, folder: str, batch_id: int = 40,
                  threshold: float = SAVED_MODEL_THRESHOLD) -> DataFrame:
    """Normal monitor rows of one batch, unit-scaled, as fed back into the model."""
    model = saved_model(spark, folder)
    pts = valid_feature_rows(points(spark, folder).where(F.col("batch_id") == batch_id),
                             role="monitor").select("point_id", "features")
    scored = residual_score(pts, model.basis, width=WIDTH)
    return scored.where(F.col("score") < threshold).select(
        "point_id", l2_normalize("features").alias("features"))


def rescore_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Monitored readings scored with the version in force of every run of matching width."""
    models = versions_in_force(table(spark, folder, "saved_models")).where(F.col("m") == WIDTH)
    runs = {r["run_name"]: np.asarray(r["basis"], dtype=np.float64).reshape(-1, WIDTH)
            for r in models.select("run_name", "basis").collect()}
    pts = valid_feature_rows(points(spark, folder), role="monitor").select("point_id", "features")
    if not runs:
        return spark.createDataFrame([], "run_name string, point_id bigint, score double")
    names = sorted(runs)
    # One copy of each reading per run, made inside the scan's tasks: the run
    # count is bounded by the model table, so no join or shuffle is needed.
    keyed = pts.withColumn("run_key", F.explode(F.array(*[F.lit(i) for i in range(len(names))])))
    scored = residual_score(keyed, {i: runs[n] for i, n in enumerate(names)}, width=WIDTH, key="run_key")
    run_name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("run_key").cast("int") + 1)
    return scored.select(run_name.alias("run_name"), "point_id", "score")


# -- frozen model --------------------------------------------------------------------------

def frozen_model(spark: SparkSession, folder: str) -> SubspaceModel:
    rows = valid_feature_rows(points(spark, folder).where(F.col("batch_id").isin(*FROZEN_TRAIN_BATCHES)), role="train")
    return fold_training_batches(spark, rows, SubspaceModel.empty("deterministic", WIDTH))


def frozen_scores(spark: SparkSession, folder: str, threshold: float = REPLAY_THRESHOLD,
                  keep_residuals: bool = False,
                  columns=("point_id", "batch_id", "host", "captured_at")) -> DataFrame:
    """Every valid monitored reading scored by the model of the first day, no feedback.

    Only ``columns`` pass through the scoring step, so the scan reads no more."""
    model = frozen_model(spark, folder)
    pts = valid_points(points(spark, folder), role="monitor").select(*columns, "features")
    scored = residual_score(pts, model.basis, width=WIDTH, keep_residuals=keep_residuals)
    return threshold_split(scored, threshold)


def frozen_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return frozen_scores(spark, folder, columns=("point_id", "batch_id")).select("point_id", "batch_id", "score", "is_outlier")


# -- replay ------------------------------------------------------------------------------

def replay_detector(spark: SparkSession, folder: str, *, update: str = "deterministic",
                    threshold: float | None = REPLAY_THRESHOLD, fraction: float | None = None,
                    run_name: str = "replay", root: str | None = None,
                    initial_model: SubspaceModel | None = None,
                    after_batch: int | None = None) -> tuple[DataFrame, DetectorTables]:
    """Replay the feed batch by batch exactly as the stream would.

    Invalid readings go to the run's reject table with their reason; valid ones
    are trained on, scored and fed back. ``after_batch`` skips batches up to and
    including it (a resumed run).
    """
    pts = points(spark, folder)
    tables = DetectorTables(root or run_dir(spark, run_name))
    if after_batch is not None:
        pts = pts.where(F.col("batch_id") > after_batch)
    # As many tasks as read the feed, not as many as the session shuffles into.
    once = (pts.repartition(pts.rdd.getNumPartitions(), "point_id").dropDuplicates(["point_id"])
            .withColumn("reason", invalid_reason()))
    (once.where(F.col("reason").isNotNull()).select("point_id", "batch_id", "reason")
     .write.mode("overwrite").parquet(tables.rejects))
    valid = (once.where(F.col("reason").isNull()).drop("reason")
             .withColumn("role", normalized_role("role")))
    cfg = DetectorConfig(width=WIDTH, update=update, threshold=None if fraction is not None else threshold,
                         fraction=fraction, run_name=run_name)
    det = Detector(spark, cfg, tables, initial_model=initial_model)
    det.process(valid.select("point_id", "batch_id", "role", "host", "captured_at", "features"), epoch=0)
    return read_results(spark, tables), tables


def replay(spark: SparkSession, folder: str) -> DataFrame:
    res, _ = replay_detector(spark, folder)
    return res.select("point_id", "batch_id", "detect_seq", "score", "is_outlier")


def replay_exact(spark: SparkSession, folder: str) -> DataFrame:
    res, _ = replay_detector(spark, folder, update="exact", run_name="replay-exact")
    return res.select("point_id", "batch_id", "score", "is_outlier")


def replay_distributed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay whose every update, feedback included, is decomposed across the cluster."""
    res, _ = replay_detector(spark, folder, update="distributed", run_name="replay-distributed")
    return res.select("point_id", "batch_id", "detect_seq", "score", "is_outlier")


def replay_randomized(spark: SparkSession, folder: str) -> DataFrame:
    """Replay whose every update, feedback included, goes through seeded random probes."""
    res, _ = replay_detector(spark, folder, update="randomized", run_name="replay-randomized")
    return res.select("point_id", "batch_id", "detect_seq", "score", "is_outlier")


def replay_percentage(spark: SparkSession, folder: str) -> DataFrame:
    res, _ = replay_detector(spark, folder, threshold=None, fraction=PERCENTAGE,
                             run_name="replay-percentage")
    return res.select("point_id", "batch_id", "score", "score_rank", "is_outlier")


def roc_by_fraction(spark: SparkSession, folder: str, fractions=ROC_FRACTIONS) -> DataFrame:
    """How well percentage mode finds labelled incidents at each outlier fraction.

    Each fraction is a full replay of its own, as a run learns only from what it calls normal.
    """
    rows = []
    for fraction in fractions:
        found, _ = replay_detector(spark, folder, threshold=None, fraction=fraction, run_name=f"roc-{fraction}")
        rows.append((float(fraction), *flag_rates(found, labels(spark, folder)).first()))
    return spark.createDataFrame(rows, "fraction double, n_pos bigint, n_neg bigint, tpr double, fpr double")


def resume_replay(spark: SparkSession, folder: str, run_name: str = FLEET_RUN) -> DataFrame:
    """Load the run's version in force and continue with the batches after it."""
    start = saved_model(spark, folder, run_name)
    res, _ = replay_detector(spark, folder, run_name=run_name, initial_model=start,
                             after_batch=start.batch_id)
    return res.select("point_id", "batch_id", "detect_seq", "score", "is_outlier")


def replay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    _, tables = replay_detector(spark, folder, run_name="replay-metrics")
    return read_metrics(spark, tables)


def replay_per_host(spark: SparkSession, folder: str, threshold: float = REPLAY_THRESHOLD) -> DataFrame:
    """Judge each machine's readings against its own normal behaviour, not the fleet's.

    Readings of machines without a model yet go to a quarantine table; the final models,
    one for each machine, are written beside the results.
    """
    path = run_dir(spark, "host-models")
    rows = valid_points(points(spark, folder)).where("host is not null").select("point_id", "batch_id", "role", "host", "features")
    k, l = default_sizes(WIDTH)
    found, models = replay_by_key(rows, f"{path}/work", key="host", id_col="point_id", width=WIDTH, k=k, l=l, threshold=threshold)
    found.where("score is null").select("point_id", "host", "batch_id", F.lit(UNTRAINED).alias("reason")).write.parquet(f"{path}/quarantine")
    models.select(F.col("key").alias("host"), "state", "basis").write.parquet(f"{path}/models")
    return threshold_split(found.where("score is not null"), threshold)


# -- reports on the frozen model -------------------------------------------------------------

SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]
QUANTILES = (0.5, 0.9, 0.99)
LABEL_FRACTIONS = (0.01, 0.02, 0.05, 0.1, 0.2)
TRAIN_FLAG_SHARE = 0.01


def top_outliers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return top_scores(frozen_scores(spark, folder), n).select(
        "rank", "point_id", "batch_id", "host", "score")


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return score_buckets(frozen_scores(spark, folder))


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(frozen_scores(spark, folder), QUANTILES)


def approx_percentage(spark: SparkSession, folder: str, fraction: float = PERCENTAGE) -> DataFrame:
    scored = frozen_scores(spark, folder).drop("is_outlier")
    return approx_percentage_split(scored, fraction, keys=["batch_id"]).select(
        "point_id", "batch_id", "score", "is_outlier")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_counts(frozen_scores(spark, folder), SWEEP_THRESHOLDS)


def residual_top_features(spark: SparkSession, folder: str) -> DataFrame:
    scored = frozen_scores(spark, folder, keep_residuals=True, columns=("point_id",)).where(F.col("is_outlier"))
    return top_residual_features(scored.select("point_id", "residual")).select(
        "point_id", "rank", "feature_idx", "residual")


def score_drift_trend(spark: SparkSession, folder: str, window: int = 4) -> DataFrame:
    per = frozen_scores(spark, folder).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"))
    return trailing_means(per, "mean_score", window)


def host_score_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_host_summary(frozen_scores(spark, folder), REPLAY_THRESHOLD)


def threshold_for_rate(spark: SparkSession, folder: str, share: float = TRAIN_FLAG_SHARE) -> DataFrame:
    """Threshold that flags ``share`` of the trusted training readings of the first
    day, and the share of monitored readings it flags."""
    model = frozen_model(spark, folder)
    train = valid_points(points(spark, folder).where(F.col("batch_id").isin(*FROZEN_TRAIN_BATCHES)), role="train")
    tscores = residual_score(train, model.basis, width=WIDTH)
    n = tscores.count()
    rank = math.ceil(n * (1.0 - share))
    ranked = rank_within(tscores.withColumn("_all", F.lit(0)), ["_all"], ["score", "point_id"],
                         rank_col="_rank")
    thr = ranked.where(F.col("_rank") == rank - 1).select("score").first()[0]
    train_share = tscores.where(F.col("score") >= thr).count() / n
    mon = frozen_scores(spark, folder)
    m = mon.agg(F.count(F.lit(1)), F.sum((F.col("score") >= thr).cast("long"))).first()
    return spark.createDataFrame([(n, float(thr), train_share, (m[1] or 0) / m[0] if m[0] else None)],
                                 "n_train bigint, threshold double, train_share double, monitor_share double")


# -- labels ----------------------------------------------------------------------------

def labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "point_labels")


def labelled_frozen(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_scores(frozen_scores(spark, folder), labels(spark, folder))


def auc_of_labels(spark: SparkSession, folder: str) -> DataFrame:
    return auc(labelled_frozen(spark, folder))


def precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return precision_recall_at(labelled_frozen(spark, folder), LABEL_FRACTIONS)


def calibrated_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return best_f1_threshold(labelled_frozen(spark, folder))


# -- reports on the replay ------------------------------------------------------------------

def replay_rates_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return outlier_rates(replay(spark, folder), "batch_id").select(
        "batch_id", "n_rows", "n_outliers", "outlier_rate", "mean_score")


def _replay_with_rows(spark: SparkSession, folder: str) -> DataFrame:
    res, _ = replay_detector(spark, folder)
    return res


def replay_rates_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return outlier_rates(_replay_with_rows(spark, folder), "host").select(
        "host", "n_rows", "n_outliers", "outlier_rate", "max_score")


def host_alert_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return alert_streaks(_replay_with_rows(spark, folder)).select(
        "host", "first_point_id", "last_point_id", "start_at", "end_at", "n_points", "max_score")


def compare_update_modes(spark: SparkSession, folder: str) -> DataFrame:
    sketch = replay(spark, folder).select("point_id", F.col("score").alias("score_sketch"),
                                          F.col("is_outlier").alias("v_sketch"))
    exact = replay_exact(spark, folder).select("point_id", F.col("score").alias("score_exact"),
                                               F.col("is_outlier").alias("v_exact"))
    both = sketch.join(exact, "point_id", "inner")
    return both.select("point_id", "score_sketch", "score_exact",
                       (F.col("score_sketch") - F.col("score_exact")).alias("diff"),
                       (F.col("v_sketch") == F.col("v_exact")).alias("same_verdict"))


def upsert_replayed_results(spark: SparkSession, folder: str, deliveries: int = 2) -> DataFrame:
    """Merge the outputs of a replay into a results table keyed by point_id, delivered
    ``deliveries`` times; each merge writes the table's next version. A later delivery
    replaces an earlier one, so the table holds each reading once however often it arrives."""
    res, tables = replay_detector(spark, folder, run_name="replay-upsert")
    cols = ["point_id", "batch_id", "score", "is_outlier"]
    current = None
    for delivery in range(deliveries):
        path = f"{tables.root}/merged/version={delivery}"
        merge_by_key(current, res.select(*cols, F.lit(delivery).alias("_seq")), "point_id", "_seq").write.parquet(path)
        current = spark.read.parquet(path)
    return current.drop("_seq")


def merge_by_key(current: DataFrame | None, delivery: DataFrame, key: str, seq: str) -> DataFrame:
    """Upsert: keep, per key, the row of the latest delivery sequence number."""
    if current is None:
        both = delivery
    else:
        both = current.unionByName(delivery)
    w = Window.partitionBy(key).orderBy(F.col(seq).desc())
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


# -- quality of the typed feed ------------------------------------------------------------

def _set_aside(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a table of their own and return it."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings that cannot be scored to a reject table, each with the reason."""
    once = points(spark, folder).dropDuplicates(["point_id"])
    return _set_aside(once.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
                      .select("point_id", "batch_id", "reason"), "rejected-points")


def duplicate_points(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_ids(points(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    once = points(spark, folder).dropDuplicates(["point_id"])
    return late_arrivals(once, SPAN_START_MICROS, BATCH_SECONDS)


def untrained_monitor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write monitored readings of batches before the first with valid training rows to a quarantine table."""
    valid = valid_points(points(spark, folder))
    first = valid.where(F.col("role") == "train").agg(F.min("batch_id")).first()[0]
    mon = valid.where(F.col("role") == "monitor")
    if first is not None:
        mon = mon.where(F.col("batch_id") < first)
    return _set_aside(mon.select("point_id", "batch_id", F.lit("untrained").alias("reason")), "untrained-points")


# -- timing ---------------------------------------------------------------------------

def latency_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per monitored batch and rows per second for each update mode, in
    threshold and in percentage mode, measured on full replays of the feed."""
    import time
    runs = [(u, m) for u in UPDATES for m in ("threshold", "percentage")]
    out = []
    for update, method in runs:
        t0 = time.perf_counter()
        kw = dict(threshold=REPLAY_THRESHOLD) if method == "threshold" else dict(threshold=None, fraction=PERCENTAGE)
        _, tables = replay_detector(spark, folder, update=update, run_name=f"bench-{update}-{method}", **kw)
        wall = time.perf_counter() - t0
        m = read_metrics(spark, tables).agg(F.count(F.lit(1)), F.sum("n_rows"), F.sum("duration_s")).first()
        n_batches, n_rows, busy = int(m[0]), int(m[1] or 0), float(m[2] or 0.0)
        out.append((update, method, n_batches, n_rows, wall, busy / n_batches if n_batches else None,
                    n_rows / busy if busy else None))
    return spark.createDataFrame(out, "update string, method string, n_batches bigint, n_rows bigint, "
                                      "wall_seconds double, seconds_per_batch double, rows_per_second double")


# -- reference SQL (DuckDB) over views named after the tables ------------------------------------

_ROLE_SQL = r"lower(regexp_replace(role, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))"
_VALID_FEATURES_SQL = ("features IS NOT NULL AND len(features) = 16 AND "
                       "list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND NOT isnan(x) "
                       "AND NOT isinf(x)))")
_ONCE_SQL = "(SELECT DISTINCT ON (point_id) * FROM metric_points)"
_UNIT_SQL = ("list_transform(features, lambda x: CASE WHEN sqrt(list_sum(list_transform(features, lambda v: v * v))) = 0 "
             "THEN x ELSE x / sqrt(list_sum(list_transform(features, lambda v: v * v))) END)")
_IN_FORCE_SQL = """
force AS (
  SELECT * FROM saved_models
  WHERE run_name = 'fleet-main' AND committed AND basis IS NOT NULL
  ORDER BY batch_id DESC, written_at DESC LIMIT 1
)"""
_SCORE_SQL = ("sqrt(list_sum(list_transform(range(1, 17), lambda i: pow(y[i] - list_sum(list_transform(b, "
              "lambda r: list_dot_product(r, y) * r[i])), 2))))")

NORMALIZED_POINTS_SQL = f"""
SELECT point_id, {_UNIT_SQL} AS features FROM {_ONCE_SQL} WHERE {_VALID_FEATURES_SQL}
"""

TRAINING_GRAM_SQL = f"""
WITH y AS (
  SELECT point_id, {_UNIT_SQL} AS u FROM {_ONCE_SQL}
  WHERE {_VALID_FEATURES_SQL} AND {_ROLE_SQL} = 'train'
)
SELECT CAST(i - 1 AS INTEGER) AS i, CAST(j - 1 AS INTEGER) AS j, sum(u[i] * u[j]) AS value
FROM y, range(1, 17) t1(i), range(1, 17) t2(j) GROUP BY i, j
"""

TRAINING_SHAPE_SQL = f"""
WITH t AS (SELECT * FROM {_ONCE_SQL} WHERE {_ROLE_SQL} = 'train'),
w AS (SELECT batch_id, len(features) AS w, count(*) AS c FROM t WHERE features IS NOT NULL GROUP BY ALL),
m AS (SELECT batch_id, arg_min(w, (-c, w)) AS m FROM w GROUP BY batch_id),
b AS (
  SELECT batch_id, count(*) AS n_rows, sum(CASE WHEN features IS NULL THEN 1 ELSE 0 END) AS n_null,
         CAST(min(len(features)) AS INTEGER) AS min_width, CAST(max(len(features)) AS INTEGER) AS max_width
  FROM t GROUP BY batch_id
)
SELECT b.*, CAST(m.m AS INTEGER) AS m,
       CAST(least(floor(m.m / 5), floor(sqrt(m.m))) AS INTEGER) AS k,
       CAST(floor(sqrt(m.m)) AS INTEGER) AS l
FROM b LEFT JOIN m USING (batch_id)
"""

INVALID_POINTS_SQL = f"""
SELECT point_id, batch_id,
  CASE WHEN features IS NULL THEN 'null_features'
       WHEN len(features) <> 16 THEN 'wrong_width'
       WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
       WHEN list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
       WHEN role IS NULL OR {_ROLE_SQL} NOT IN ('train', 'monitor') THEN 'bad_role' END AS reason
FROM {_ONCE_SQL}
WHERE reason IS NOT NULL
"""

DUPLICATE_POINTS_SQL = """
SELECT point_id, count(*) AS n_copies, any_value(batch_id) AS batch_id, max(host) AS host
FROM metric_points GROUP BY point_id HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH p AS (
  SELECT batch_id, batch_id - CAST(floor((epoch_us(captured_at) - {SPAN_START_MICROS}) / 21600000000.0) AS BIGINT) AS lag
  FROM {_ONCE_SQL}
)
SELECT batch_id, count(*) AS n_rows, sum(CASE WHEN lag > 0 THEN 1 ELSE 0 END) AS n_late,
       CAST(greatest(max(lag), 0) AS BIGINT) AS max_lag
FROM p GROUP BY batch_id
"""

UNTRAINED_SQL = f"""
WITH v AS (SELECT *, {_ROLE_SQL} AS r FROM {_ONCE_SQL} WHERE {_VALID_FEATURES_SQL} AND {_ROLE_SQL} IN ('train', 'monitor')),
b0 AS (SELECT min(batch_id) AS b0 FROM v WHERE r = 'train')
SELECT point_id, batch_id, 'untrained' AS reason FROM v, b0
WHERE r = 'monitor' AND (b0.b0 IS NULL OR batch_id < b0.b0)
"""

SAVED_MODEL_SCORES_SQL = f"""
WITH {_IN_FORCE_SQL.strip()},
p AS (SELECT point_id, batch_id, features, {_ROLE_SQL} AS r, {_UNIT_SQL} AS y FROM {_ONCE_SQL} WHERE {_VALID_FEATURES_SQL}),
s AS (SELECT p.*, {_SCORE_SQL} AS score FROM p, (SELECT basis AS b FROM force))
SELECT point_id, score FROM s
"""

SAVED_MODEL_SPLIT_SQL = f"""
WITH {_IN_FORCE_SQL.strip()},
p AS (SELECT point_id, {_UNIT_SQL} AS y FROM {_ONCE_SQL} WHERE {_VALID_FEATURES_SQL}),
s AS (SELECT point_id, {_SCORE_SQL} AS score FROM p, (SELECT basis AS b FROM force))
SELECT point_id, score, score >= 0.5 AS is_outlier FROM s
"""

SAVED_MODEL_PERCENTAGE_SQL = f"""
WITH {_IN_FORCE_SQL.strip()},
p AS (SELECT point_id, batch_id, {_UNIT_SQL} AS y FROM {_ONCE_SQL}
      WHERE {_VALID_FEATURES_SQL} AND {_ROLE_SQL} = 'monitor'),
s AS (SELECT point_id, batch_id, {_SCORE_SQL} AS score FROM p, (SELECT basis AS b FROM force)),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY score, point_id) - 1 AS score_rank,
             count(*) OVER (PARTITION BY batch_id) AS n FROM s)
SELECT point_id, batch_id, score, score_rank,
       score_rank >= floor(CAST(n AS DOUBLE) * (1.0 - CAST(0.05 AS DOUBLE))) AS is_outlier
FROM r
"""

ACCEPTED_ROWS_SQL = f"""
WITH {_IN_FORCE_SQL.strip()},
p AS (SELECT point_id, {_UNIT_SQL} AS y FROM {_ONCE_SQL}
      WHERE batch_id = 40 AND {_VALID_FEATURES_SQL} AND {_ROLE_SQL} = 'monitor'),
s AS (SELECT point_id, y, {_SCORE_SQL} AS score FROM p, (SELECT basis AS b FROM force))
SELECT point_id, y AS features FROM s WHERE score < 0.5
"""

RESCORE_SQL = f"""
WITH usable AS (
  SELECT * FROM saved_models
  WHERE committed AND basis IS NOT NULL AND len(basis) = k
    AND list_bool_and(list_transform(basis, lambda r: len(r) = m))
    AND len(state) = CASE WHEN "update" = 'exact' THEN m ELSE l END
    AND list_bool_and(list_transform(state, lambda r: len(r) = m))
),
force AS (SELECT DISTINCT ON (run_name) * FROM usable ORDER BY run_name, batch_id DESC, written_at DESC),
p AS (SELECT point_id, {_UNIT_SQL} AS y FROM {_ONCE_SQL} WHERE {_VALID_FEATURES_SQL} AND {_ROLE_SQL} = 'monitor')
SELECT run_name, point_id, {_SCORE_SQL} AS score
FROM p, (SELECT run_name, basis AS b FROM force WHERE m = 16)
"""
