from pyspark.sql import functions as F

from sketchwatch.functions.kernels import unit_rows
from sketchwatch.plans.detector import Detector, DetectorConfig, DetectorTables, read_results
from sketchwatch.sources.models import read_versions

import numpy as np


def _rows(spark, rows):
    return spark.createDataFrame([(i, b, role, [float(x) for x in v]) for i, b, role, v in rows],
                                 "point_id bigint, batch_id bigint, role string, features array<double>")


def test_late_rows_add_results_and_never_rewind_the_model(spark, scratch):
    config = DetectorConfig(run_name="late", id_cols=("point_id",), width=4, k=1, threshold=0.5)
    tables = DetectorTables(scratch)
    first = _rows(spark, [(1, 0, "train", [1, 0, 0, 0]), (2, 1, "monitor", [1, 0, 0, 0]), (3, 1, "monitor", [0, 1, 0, 0]),
                          (4, 2, "monitor", [1, 0, 0, 0])])
    late = _rows(spark, [(5, 1, "monitor", [1, 0, 0, 0])])
    running = Detector(spark, config, tables)
    running.process(first, 0)
    updates = running.model.n_updates
    running.process(late, 1)
    assert running.model.n_updates > updates
    # A restarted detector replays the last micro-batch from the model before it.
    restarted = Detector(spark, config, tables)
    restarted.process(late, 1)
    assert restarted.model.n_updates == running.model.n_updates
    assert sorted(r.point_id for r in read_results(spark, tables).collect()) == [2, 3, 4, 5]
    assert read_versions(spark, tables.models).agg(F.max("batch_id")).first()[0] == 2


def test_very_large_and_small_vectors_become_unit_vectors():
    assert np.allclose(unit_rows(np.array([[0, 1e200], [1e-170, 0], [0, 0]])), [[0, 1], [1, 0], [0, 0]])
