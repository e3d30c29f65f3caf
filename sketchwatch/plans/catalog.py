"""Jobs over landing lines, stored matrices, model versions and launcher requests.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. Only the current-label table is kept from one delivery to the next.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labels import label_conflicts, merge_labels
from ..sources import lines as L
from ..sources import matrices as M
from ..sources.launch import validate_args
from ..sources.models import audit_versions, counted_versions, versions_in_force
from ..sources.points import table
from .workspace import numbered_outputs, run_dir


def vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "vector_lines")


def parse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return L.parsed_lines(vector_lines(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.reject_counts(vector_lines(spark, folder))


def rejects_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return L.rejects_by_host(vector_lines(spark, folder))


def dedupe_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.collapse_deliveries(vector_lines(spark, folder))


def lines_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.batch_profile(vector_lines(spark, folder))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_hosts_per_batch(vector_lines(spark, folder))


def matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "matrix_rows")


def transpose_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.transpose(matrix_rows(spark, folder))


def matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    return M.entries(matrix_rows(spark, folder))


def sparse_to_dense(spark: SparkSession, folder: str) -> DataFrame:
    return M.dense_rows(matrix_rows(spark, folder))


def matrix_gram(spark: SparkSession, folder: str) -> DataFrame:
    return M.column_gram(matrix_rows(spark, folder))


def saved_models(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "saved_models")


def latest_committed_model(spark: SparkSession, folder: str) -> DataFrame:
    return versions_in_force(saved_models(spark, folder)).select(
        "run_name", "model_id", "batch_id", "update", "m", "k", "n_updates", "detect_seq")


def model_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit_versions(saved_models(spark, folder))


def subspace_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the projectors of consecutive counted versions of each run,
    ||P - P_prev||_F / sqrt(2k), computed per row from the two bases."""
    from pyspark.sql import Window
    v = counted_versions(saved_models(spark, folder))
    w = Window.partitionBy("run_name").orderBy("batch_id")
    v = (v.withColumn("prev_batch_id", F.lag("batch_id").over(w))
         .withColumn("prev_basis", F.lag("basis").over(w))
         .where(F.col("prev_batch_id").isNotNull()))
    m_idx = F.sequence(F.lit(0), F.col("m") - 1)

    def projector(basis):
        return F.transform(m_idx, lambda i: F.transform(m_idx, lambda j: F.aggregate(
            basis, F.lit(0.0), lambda acc, r: acc + r[i] * r[j])))

    v = v.withColumn("_p", projector(F.col("basis"))).withColumn("_q", projector(F.col("prev_basis")))
    sq = F.aggregate(F.zip_with("_p", "_q", lambda a, b: F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, t: s + t)),
        F.lit(0.0), lambda s, t: s + t)
    return v.select("run_name", "batch_id", "prev_batch_id",
                    (F.sqrt(sq) / F.sqrt(2.0 * F.col("k"))).alias("drift"))


def launch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return validate_args(table(spark, folder, "launch_requests"))


def update_label_table(labels: DataFrame, path: str, delivery: int) -> DataFrame:
    """Merge a delivery of labels into the current-label table at ``path`` and return the table.

    Each delivery writes the version of its number from the newest one before it. So
    a delivery that is merged again after a failure counts no label twice.
    """
    spark = labels.sparkSession
    earlier = [v for v in numbered_outputs(spark, path, "version") if v < delivery]
    current = spark.read.parquet(f"{path}/version={earlier[-1]}") if earlier else None
    merge_labels(current, labels).write.mode("overwrite").parquet(f"{path}/version={delivery}")
    return spark.read.parquet(f"{path}/version={delivery}")


def current_point_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label in force of each reading, after merging the labels week by week as they were given."""
    labels = table(spark, folder, "point_labels")
    week = F.coalesce(F.floor(F.unix_seconds("labeled_at") / (7 * 86400)), F.lit(0))
    path = run_dir(spark, "current-labels")
    current = merge_labels(None, labels.limit(0))
    for (number,) in labels.select(week).distinct().sort(week).collect():
        current = update_label_table(labels.where(week == number), path, number)
    return current


def point_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return label_conflicts(table(spark, folder, "point_labels"))
