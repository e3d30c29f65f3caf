"""Hand-checkable scores, verdicts, feedback and the sketch shrink."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchwatch.operators.gram import keyed_products
from sketchwatch.operators.score import normal_count, residual_score
from sketchwatch.operators.update import SubspaceModel, default_sizes, fold_gram, shrink, top_eigenpairs
from sketchwatch.plans.detector import Detector, DetectorConfig, DetectorTables, read_results


def e(i, scale=1.0, m=5):
    v = [0.0] * m
    v[i] = scale
    return v


TRAIN = [e(0, 2), e(0, 5), e(0, -1), e(0, 1), e(1, 3), e(1, 1), e(1, -2), e(2, 4)]
BATCH1 = [(101, [7, 0, 0, 0, 0]), (102, [12, 5, 0, 0, 0]), (103, [4, 3, 0, 0, 0]),
          (104, [3, 4, 0, 0, 0]), (105, [0, 0, 0, 0, 2]), (106, [0, 0, 0, 0, 0])]
BATCH2 = [(201, [3, 4, 0, 0, 0]), (202, [1, 0, 0, 0, 0]), (203, [0, 1, 0, 0, 0])]


def test_default_sizes():
    assert [default_sizes(m) for m in (5, 10, 16, 20, 64)] == [(1, 2), (2, 3), (3, 4), (4, 4), (8, 8)]


def test_normal_count_double_arithmetic():
    cases = {(10, 0.1): 9, (10, 0.8): 1, (10, 0.9): 0, (90, 0.3): 62, (1, 0.1): 0}
    assert {k: normal_count(*k) for k in cases} == cases


def feed(spark):
    rows = [(i, 0, "train", [float(x) for x in v]) for i, v in enumerate(TRAIN)]
    rows += [(i, 1, "monitor", [float(x) for x in v]) for i, v in BATCH1]
    rows += [(i, 2, "monitor", [float(x) for x in v]) for i, v in BATCH2]
    return spark.createDataFrame(rows, "point_id bigint, batch_id bigint, role string, features array<double>")


def test_training_gram_and_sketch(spark):
    df = feed(spark).where("role = 'train'")
    g = keyed_products(df, width=5).get(0)
    assert g.n == 8
    assert np.allclose(g.matrix, np.diag([4, 3, 1, 0, 0]))
    model = fold_gram(SubspaceModel.empty("deterministic", 5), g.matrix)
    assert np.allclose(np.abs(model.basis), [[1, 0, 0, 0, 0]])
    assert np.allclose(model.sketch_gram(), np.diag([1, 0, 0, 0, 0]))


def test_partition_bound_picks_either_summing_path(spark):
    """A known partition bound gives the same sums as counting the partitions,
    whether the partials are added on the Spark driver or by a keyed aggregation."""
    df = feed(spark).repartition(3)
    counted = keyed_products(df, width=5, key="batch_id")
    for bound in (3, 1000):
        given = keyed_products(df, width=5, key="batch_id", max_partitions=bound)
        assert sorted(given) == sorted(counted)
        for k in counted:
            assert given[k].n == counted[k].n
            assert np.allclose(given[k].matrix, counted[k].matrix)


@pytest.mark.parametrize("update", ["deterministic", "exact", "randomized", "distributed"])
def test_scores_verdicts_and_feedback(spark, scratch, update):
    cfg = DetectorConfig(width=5, threshold=0.7, update=update)
    Detector(spark, cfg, DetectorTables(scratch)).process(feed(spark), epoch=0)
    got = {r["point_id"]: (r["score"], r["is_outlier"]) for r in read_results(spark, DetectorTables(scratch)).collect()}
    expected = {101: (0, False), 102: (0.384615, False), 103: (0.6, False), 104: (0.8, True),
                105: (1, True), 106: (0, False), 201: (0.622698, False), 202: (0.252351, False),
                203: (0.967636, True)}
    for pid, (score, flag) in expected.items():
        assert got[pid][0] == pytest.approx(score, abs=1e-6), pid
        assert got[pid][1] == flag, pid


def test_threshold_zero_flags_all_and_freezes(spark, scratch):
    cfg = DetectorConfig(width=5, threshold=0.0)
    Detector(spark, cfg, DetectorTables(scratch)).process(feed(spark), epoch=0)
    res = read_results(spark, DetectorTables(scratch))
    assert res.where(~F.col("is_outlier")).count() == 0
    s201 = res.where("point_id = 201").first()["score"]
    assert s201 == pytest.approx(0.8, abs=1e-9)


@pytest.mark.parametrize("fraction,outliers", [(0.333, {104, 105}), (0.75, {102, 103, 104, 105, 106}),
                                                (0.0, set()), (1.0, {101, 102, 103, 104, 105, 106})])
def test_percentage_on_first_batch(spark, scratch, fraction, outliers):
    cfg = DetectorConfig(width=5, threshold=None, fraction=fraction)
    df = feed(spark).where("batch_id < 2")
    Detector(spark, cfg, DetectorTables(scratch)).process(df, epoch=0)
    res = read_results(spark, DetectorTables(scratch)).collect()
    assert {r["point_id"] for r in res if r["is_outlier"]} == outliers


def test_exact_keeps_what_sketch_forgets(spark, scratch):
    extra = [(900, 1, "train", e(3)), (901, 1, "train", e(3))]
    base = feed(spark).where("batch_id = 0")
    more = spark.createDataFrame(extra, base.schema)
    probe = spark.createDataFrame([(1, e(0)), (4, e(3))], "point_id bigint, features array<double>")
    for update, s_e1, s_e4 in [("exact", 0.0, 1.0), ("deterministic", 1.0, 0.0), ("randomized", 1.0, 0.0)]:
        model = SubspaceModel.empty(update, 5)
        for part in (base, more):
            model = fold_gram(model, keyed_products(part, width=5).get(0).matrix)
        scores = {r["point_id"]: r["score"] for r in residual_score(probe, model.basis, width=5).collect()}
        assert scores[1] == pytest.approx(s_e1, abs=1e-9), update
        assert scores[4] == pytest.approx(s_e4, abs=1e-9), update


def test_scores_ignore_scale_and_sign(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.standard_normal((6, 2)))[0].T
    x = rng.standard_normal((20, 6))
    rows = [(i, [float(v) for v in x[i]]) for i in range(20)]
    rows += [(100 + i, [float(-3.5 * v) for v in x[i]]) for i in range(20)]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>")
    s = {r["point_id"]: r["score"] for r in residual_score(df, basis, width=6).collect()}
    for i in range(20):
        assert 0 <= s[i] <= 1 + 1e-12
        assert s[i] == pytest.approx(s[100 + i], abs=1e-12)


def test_frequent_directions_bound():
    rng = np.random.default_rng(7)
    model = SubspaceModel.empty("deterministic", 16)
    total = np.zeros((16, 16))
    for _ in range(6):
        a = rng.standard_normal((40, 16)) @ np.diag(np.linspace(3, 0.1, 16))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        g = a.T @ a
        total += g
        model = fold_gram(model, g)
        ev = np.linalg.eigvalsh(total - model.sketch_gram())
        assert ev.min() >= -1e-9
        assert ev.max() <= np.trace(total) / model.l + 1e-9


def test_shrink_zeroes_last_direction():
    vals, vecs = top_eigenpairs(np.diag([5.0, 3.0, 2.0, 1.0]))
    s = shrink(vals, vecs, 3)
    assert np.allclose(np.linalg.norm(s, axis=1), np.sqrt([3.0, 1.0, 0.0]))


def test_untrained_monitor_rows_are_quarantined(spark, scratch):
    df = feed(spark).withColumn("batch_id", F.when(F.col("role") == "train", 2).otherwise(F.col("batch_id")))
    tables = DetectorTables(scratch)
    Detector(spark, DetectorConfig(width=5), tables).process(df, epoch=0)
    q = spark.read.parquet(tables.quarantine)
    assert q.count() == len(BATCH1)
    assert {r["reason"] for r in q.collect()} == {"untrained"}


def test_few_probe_randomized_equals_deterministic_when_probes_cover_the_rank(spark, scratch):
    rng = np.random.default_rng(9)
    basis = rng.standard_normal((3, 16))
    rows = []
    for b in range(4):
        for i in range(25):
            role = "train" if b == 0 or i < 5 else "monitor"
            x = rng.standard_normal(3) @ basis
            if role == "monitor" and i % 6 == 0:
                x = rng.standard_normal(16)
            rows.append((b * 100 + i, b, role, [float(v) for v in x]))
    df = spark.createDataFrame(rows, "point_id bigint, batch_id bigint, role string, features array<double>")
    out = {}
    for name, kw in (("det", dict(update="deterministic")), ("few", dict(update="randomized", probes=12))):
        tables = DetectorTables(f"{scratch}/{name}")
        Detector(spark, DetectorConfig(width=16, threshold=0.5, **kw), tables).process(df, epoch=0)
        out[name] = {r["point_id"]: (r["score"], r["is_outlier"]) for r in read_results(spark, tables).collect()}
    assert out["det"].keys() == out["few"].keys()
    for k, (score, flag) in out["det"].items():
        assert out["few"][k][0] == pytest.approx(score, abs=1e-9)
        assert out["few"][k][1] == flag
