"""Reports over scored readings: rates, distributions, streaks, drift and lateness.

All are aggregations with map-side partial merging, or rank-based computations
that spread a large group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .score import rank_within


def outlier_rates(scored: DataFrame, by: str) -> DataFrame:
    """Rows, outliers, outlier share and mean and max score per value of ``by``
    (null forms its own group)."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("is_outlier").cast("long")).alias("n_outliers"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score")).withColumn(
        "outlier_rate", F.col("n_outliers") / F.col("n_rows"))


def top_scores(scored: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest scores (ties by ascending point_id) with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-n merged on one task, which
    holds only ``n`` rows per partition."""
    top = scored.orderBy(F.col("score").desc(), F.col("point_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("point_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def score_buckets(scored: DataFrame, n_buckets: int = 20, by: str = "batch_id") -> DataFrame:
    """Counts of scores per equal-width bucket of [0, 1]; a score of 1 falls in the last."""
    bucket = F.least(F.floor(F.col("score") * n_buckets), F.lit(n_buckets - 1)).cast("int")
    return scored.groupBy(by, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_quantiles(scored: DataFrame, qs, by: str = "batch_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per group from mergeable sketches (no sort)."""
    agg = scored.groupBy(by).agg(
        F.percentile_approx("score", list(qs), accuracy).alias("_v"))
    return agg.select(by, F.posexplode("_v").alias("_i", "score_q")).select(
        by, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        "score_q")


def threshold_counts(scored: DataFrame, thresholds) -> DataFrame:
    """How many scores each candidate threshold would flag, in one pass."""
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum((F.col("score") >= F.lit(t)).cast("long")).alias(f"c{i}")
              for i, t in enumerate(thresholds)]
    row = scored.agg(*exprs).first()
    n = row["n"]
    rows = [(float(t), int(row[f"c{i}"] or 0), (row[f"c{i}"] or 0) / n if n else None)
            for i, t in enumerate(thresholds)]
    return scored.sparkSession.createDataFrame(rows, "threshold double, n_outliers bigint, share double")


def alert_streaks(verdicts: DataFrame, min_length: int = 3, max_group_rows: int | None = None) -> DataFrame:
    """Maximal runs of consecutive outliers per host in (captured_at, point_id) order.

    A run is identified by the number of normal readings before it: the
    reading's rank among all its host's readings minus its rank among the
    host's outliers. Both ranks are computed so that a busy host is spread over
    many tasks.
    """
    rows = verdicts.where(F.col("host").isNotNull())
    order = ["captured_at", "point_id"]
    all_ranked = rank_within(rows, ["host"], order, rank_col="_r_all", max_group_rows=max_group_rows)
    outliers = all_ranked.where(F.col("is_outlier"))
    out_ranked = rank_within(outliers, ["host"], order, rank_col="_r_out", max_group_rows=max_group_rows)
    runs = out_ranked.withColumn("_run", F.col("_r_all") - F.col("_r_out"))
    first = F.min_by("point_id", F.struct(*order))
    last = F.max_by("point_id", F.struct(*order))
    streaks = runs.groupBy("host", "_run").agg(
        first.alias("first_point_id"), last.alias("last_point_id"),
        F.min("captured_at").alias("start_at"), F.max("captured_at").alias("end_at"),
        F.count(F.lit(1)).alias("n_points"), F.max("score").alias("max_score"))
    return streaks.where(F.col("n_points") >= min_length).drop("_run")


def trailing_means(per_batch: DataFrame, value: str, window: int, by: str = "batch_id") -> DataFrame:
    """Mean of ``value`` over this and up to ``window - 1`` earlier rows in ``by``
    order. Runs over one row per batch, a small table."""
    w = Window.orderBy(by).rowsBetween(-(window - 1), 0)
    return per_batch.withColumn("trailing_mean", F.avg(value).over(w))


def late_arrivals(points: DataFrame, start_micros: int, seconds: int) -> DataFrame:
    """Per batch: rows, rows captured in an earlier interval, and the largest lag."""
    interval = F.floor((F.unix_micros("captured_at") - F.lit(start_micros))
                       / F.lit(seconds * 1_000_000)).cast("bigint")
    lag = F.col("batch_id") - interval
    return points.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((lag > 0).cast("long")).alias("n_late"),
        F.greatest(F.max(lag), F.lit(0)).cast("bigint").alias("max_lag"))


def duplicate_ids(points: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Ids that occur in two or more rows, with the batch and host of those rows."""
    return points.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_copies"), F.first("batch_id").alias("batch_id"),
        F.first("host", ignorenulls=True).alias("host")).where(F.col("n_copies") >= 2)


def daily_host_summary(scored: DataFrame, threshold: float) -> DataFrame:
    """Per host and UTC day: rows, mean and max score, outliers at ``threshold``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    return scored.groupBy("host", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.sum((F.col("score") >= threshold).cast("long")).alias("n_outliers"))
