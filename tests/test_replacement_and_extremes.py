"""Outputs written again, runs stopped before their last step, and extreme values."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchwatch.functions.vectors import l2_normalize
from sketchwatch.plans.detector import DetectorTables, read_results
from sketchwatch.sources.lines import parse_lines
from sketchwatch.sources.matrices import column_gram, transpose
from sketchwatch.streaming import landing


def _scored(spark, outliers):
    rows = [(i, 1, [float(i)], 0.5, i in outliers) for i in (1, 2)]
    return spark.createDataFrame(rows, "point_id int, detect_seq int, features array<double>, score double, is_outlier boolean")


def test_the_held_hour_is_finished_by_a_restart_without_new_files(spark, scratch):
    rng = np.random.default_rng(3)
    for hour in range(3):
        for folder in ("train", "monitor"):
            path = f"{scratch}/in/{folder}/host/{hour}.txt"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8") as file:
                file.write("\n".join(" ".join(f"{x:.3f}" for x in rng.random(16)) for _ in range(4)))
            at = 1_748_822_400 + 3600 * hour + 60
            os.utime(path, (at, at))
    tables = DetectorTables(f"{scratch}/run")
    start = lambda: landing.start(spark, f"{scratch}/in", tables, landing.detector_config(run_name="t"), checkpoint=f"{scratch}/ck")
    start().query.awaitTermination()  # stopped before the last hour is flushed
    assert read_results(spark, tables, "batch_no").count() == 8
    for _ in range(2):  # the second restart has nothing left to do
        start().awaitTermination()
        found = read_results(spark, tables, "batch_no").groupBy("batch_no").count().collect()
        assert {r.batch_no: r["count"] for r in found} == {0: 4, 1: 4, 2: 4}


@pytest.mark.parametrize("size", [1e200, 1e-170, 1.0])
def test_vectors_of_any_size_have_unit_length(spark, size):
    unit = spark.createDataFrame([([0.0, 3 * size, 4 * size],)], "v array<double>").select(l2_normalize("v")).first()[0]
    assert unit == pytest.approx([0.0, 0.6, 0.8])


def test_zero_and_empty_vectors_are_left_alone(spark):
    rows = spark.createDataFrame([(1, [0.0, 0.0]), (2, []), (3, None)], "i int, v array<double>").select("i", l2_normalize("v").alias("u"))
    assert {r.i: r.u for r in rows.collect()} == {1: [0.0, 0.0], 2: [], 3: None}


def test_a_line_terminator_within_a_line_is_no_number(spark):
    lines = spark.createDataFrame([("1 2\u0085",), ("1 2\r",)], "value string")
    assert [r.reason for r in parse_lines(lines, width=2).collect()] == ["not_a_number", None]


def test_matrices_without_columns_give_no_rows(spark):
    rows = spark.createDataFrame([("none", 0, []), ("one", 0, [0.0, 2.0]), ("one", 1, [0.0, 0.0])],
                                 "matrix_name string, row_idx bigint, dense array<double>").withColumn(
        "sparse", F.lit(None).cast("struct<size:int,indices:array<int>,values:array<double>>"))
    assert {(r.matrix_name, r.col_idx): r["values"] for r in transpose(rows).collect()} == {("one", 0): [0.0, 0.0], ("one", 1): [2.0, 0.0]}
    assert column_gram(rows).where("matrix_name = 'none'").count() == 0
