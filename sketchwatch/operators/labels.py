"""Incident labels: the verdict in force per reading, conflicts, and how well
scores separate labelled incidents from labelled normal readings.

Rank-based measures use :func:`sketchwatch.operators.score.rank_within`, so a
large labelled set is ranked across many tasks rather than in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .score import normal_count, rank_within, running_totals


def current_labels(labels: DataFrame) -> DataFrame:
    """Per reading, the non-null label with the latest ``labeled_at`` (ties: true
    first, then ``labeled_by`` ascending), with the number of non-null labels."""
    known = labels.where(F.col("is_anomaly").isNotNull())
    w = Window.partitionBy("point_id").orderBy(
        F.col("labeled_at").desc(), F.col("is_anomaly").desc(), F.col("labeled_by").asc())
    return (known.withColumn("_r", F.row_number().over(w))
            .withColumn("n_labels", F.count(F.lit(1)).over(Window.partitionBy("point_id")))
            .where(F.col("_r") == 1)
            .select("point_id", "is_anomaly", "labeled_by", "labeled_at", "n_labels"))


def merge_labels(current: DataFrame | None, new_labels: DataFrame) -> DataFrame:
    """Upsert a batch of labels into a current-label table by ``point_id``.

    The current table carries one row per reading with ``n_labels``; the merge
    keeps the label in force under the same ordering and adds the counts.
    """
    fresh = current_labels(new_labels)
    if current is None:
        return fresh
    both = current.unionByName(fresh)
    w = Window.partitionBy("point_id").orderBy(
        F.col("labeled_at").desc(), F.col("is_anomaly").desc(), F.col("labeled_by").asc())
    return (both.withColumn("_r", F.row_number().over(w))
            .withColumn("_n", F.sum("n_labels").over(Window.partitionBy("point_id")))
            .where(F.col("_r") == 1)
            .select("point_id", "is_anomaly", "labeled_by", "labeled_at", F.col("_n").alias("n_labels")))


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Readings with at least one true and one false non-null label."""
    known = labels.where(F.col("is_anomaly").isNotNull())
    agg = known.groupBy("point_id").agg(
        F.sum(F.col("is_anomaly").cast("long")).alias("n_true"),
        F.sum((~F.col("is_anomaly")).cast("long")).alias("n_false"),
        F.min("labeled_at").alias("first_at"), F.max("labeled_at").alias("last_at"))
    return agg.where((F.col("n_true") > 0) & (F.col("n_false") > 0))


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scored readings joined with their label in force (unscored labels dropped)."""
    cur = current_labels(labels).select("point_id", "is_anomaly")
    return scores.select("point_id", "score").join(cur, "point_id", "inner")


def flag_rates(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: labelled incidents and normal readings among the verdicts (``n_pos``, ``n_neg``) and the share
    of each that is flagged (``tpr``, ``fpr``; null if there are none). Readings without a label in force don't count."""
    cur = current_labels(labels).select("point_id", "is_anomaly")
    true, false = F.col("is_anomaly"), ~F.col("is_anomaly")
    counts = verdicts.select("point_id", "is_outlier").join(cur, "point_id").agg(
        F.count_if(true).alias("n_pos"), F.count_if(false).alias("n_neg"),
        F.count_if(true & F.col("is_outlier")).alias("hits"), F.count_if(false & F.col("is_outlier")).alias("alarms"))
    return counts.select("n_pos", "n_neg", F.try_divide("hits", "n_pos").alias("tpr"), F.try_divide("alarms", "n_neg").alias("fpr"))


def auc(labelled: DataFrame) -> DataFrame:
    """Share of (incident, normal) pairs where the incident scores higher, ties half.

    Computed from ranks (Mann-Whitney): the average rank of each tied score
    group times its incidents, so no pairs are formed.
    """
    ranked = rank_within(labelled.withColumn("_all", F.lit(0)), ["_all"], ["score", "point_id"],
                         rank_col="_rank")
    ties = ranked.groupBy("score").agg(
        F.avg(F.col("_rank") + 1).alias("avg_rank"),
        F.sum(F.col("is_anomaly").cast("long")).alias("pos"),
        F.count(F.lit(1)).alias("cnt"))
    tot = ties.agg(F.sum("pos").alias("n_pos"), (F.sum("cnt") - F.sum("pos")).alias("n_neg"),
                   F.sum(F.col("avg_rank") * F.col("pos")).alias("rank_sum"))
    n_pos, n_neg = F.coalesce(F.col("n_pos"), F.lit(0)), F.coalesce(F.col("n_neg"), F.lit(0))
    value = ((F.col("rank_sum") - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))
    return tot.select(n_pos.cast("bigint").alias("n_pos"), n_neg.cast("bigint").alias("n_neg"),
                      F.when((n_pos > 0) & (n_neg > 0), value).alias("auc"))


def precision_recall_at(labelled: DataFrame, fractions) -> DataFrame:
    """Percentage-mode precision and recall at each outlier fraction, all readings
    ranked together by ascending score (ties by point_id)."""
    ranked = rank_within(labelled.withColumn("_all", F.lit(0)), ["_all"], ["score", "point_id"],
                         rank_col="_rank")
    total = labelled.count()
    exprs = [F.sum(F.col("is_anomaly").cast("long")).alias("n_true")]
    for idx, f in enumerate(fractions):
        flagged = F.col("_rank") >= F.lit(normal_count(total, f))
        exprs.append(F.sum(flagged.cast("long")).alias(f"f{idx}"))
        exprs.append(F.sum((flagged & F.col("is_anomaly")).cast("long")).alias(f"t{idx}"))
    row = ranked.agg(*exprs).first()
    out = []
    for idx, f in enumerate(fractions):
        flagged, true_flagged = row[f"f{idx}"] or 0, row[f"t{idx}"] or 0
        n_true = row["n_true"] or 0
        out.append((float(f), int(flagged),
                    true_flagged / flagged if flagged else None,
                    true_flagged / n_true if n_true else None))
    return labelled.sparkSession.createDataFrame(
        out, "fraction double, n_flagged bigint, precision double, recall double")


def best_f1_threshold(labelled: DataFrame) -> DataFrame:
    """The distinct score that, as a threshold (outlier when score >= t), gives the
    highest F1 against the labels; ties to the smaller threshold.

    Flagged counts at each candidate are running sums over the distinct scores
    in descending order, computed across range partitions.
    """
    per = labelled.groupBy("score").agg(
        F.sum(F.col("is_anomaly").cast("long")).alias("p"),
        F.sum((~F.col("is_anomaly")).cast("long")).alias("q"))
    total_pos = per.agg(F.sum("p")).first()[0] or 0
    if total_pos == 0:
        return labelled.sparkSession.createDataFrame(
            [], "threshold double, f1 double, precision double, recall double")
    run = running_totals(per.withColumn("_neg", -F.col("score")), ["_neg"], ["p", "q"])
    prec = F.col("p_run") / (F.col("p_run") + F.col("q_run"))
    rec = F.col("p_run") / F.lit(total_pos)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    return (run.select(F.col("score").alias("threshold"), f1.alias("f1"),
                       prec.alias("precision"), rec.alias("recall"))
            .orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1))


# Reference SQL (DuckDB) over a view named point_labels.
CURRENT_LABELS_SQL = """
WITH known AS (SELECT * FROM point_labels WHERE is_anomaly IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY labeled_at DESC, is_anomaly DESC, labeled_by ASC) AS r,
         count(*) OVER (PARTITION BY point_id) AS n_labels
  FROM known
)
SELECT point_id, is_anomaly, labeled_by, labeled_at, n_labels FROM ranked WHERE r = 1
"""

LABEL_CONFLICTS_SQL = """
SELECT point_id, sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS n_true,
       sum(CASE WHEN is_anomaly THEN 0 ELSE 1 END) AS n_false,
       min(labeled_at) AS first_at, max(labeled_at) AS last_at
FROM point_labels WHERE is_anomaly IS NOT NULL GROUP BY point_id
HAVING n_true > 0 AND n_false > 0
"""
