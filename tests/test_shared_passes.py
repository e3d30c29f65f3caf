"""One pass over several batches gives what a pass for each would; the run's logs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchwatch.functions.kernels import residual_scores, unit_rows
from sketchwatch.operators import cuts
from sketchwatch.operators.score import normal_count
from sketchwatch.operators.update import SubspaceModel, fold_gram, turn
from sketchwatch.plans.detector import Detector, DetectorConfig, DetectorTables, read_metrics, read_results, training_log

CONFIG = DetectorConfig(width=6, k=2, l=3, threshold=0.5, run_name="shared")


def _feed(batches: int, spread: float, seed: int):
    """Rows near a plane that turns slowly; ``spread`` puts more or fewer scores near the threshold."""
    rng = np.random.default_rng(seed)
    rows = []
    for b in range(batches):
        plane = np.array([[np.cos(b / 99), 0, np.sin(b / 99), 0, 0, 0], [0, 1, 0, 0, 0, 0]])
        for i in range(25):
            x = rng.normal(size=2) @ plane + rng.normal(size=6) * (0.01 if i % 5 else spread)
            rows.append((b * 100 + i, b, "train" if b in (0, 7) else "monitor", [float(v) for v in x]))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "point_id bigint, batch_id bigint, role string, features array<double>")


def _one_by_one(rows, fraction=None):
    model, verdicts = SubspaceModel.empty("deterministic", 6, 2, 3), {}
    for b in sorted({r[1] for r in rows}):
        own = [r for r in rows if r[1] == b]
        y = unit_rows(np.array([r[3] for r in own]))
        if own[0][2] == "monitor":
            scores = residual_scores(y, model.basis)
            verdicts.update({r[0]: s for r, s in zip(own, scores)})
            # Ids ascend within a batch, so a stable sort breaks ties by them.
            y = y[scores < 0.5] if fraction is None else y[np.argsort(scores, kind="stable")[:normal_count(len(y), fraction)]]
        if len(y):
            model = fold_gram(model, y.T @ y)
    return verdicts


@pytest.mark.parametrize("fraction", [None, 0.2])
def test_distributed_updates_share_passes(spark, scratch, fraction, monkeypatch):
    rows = _feed(16, 0.0, seed=3)
    passes = []
    shared = Detector._shared_pass
    monkeypatch.setattr(Detector, "_shared_pass", lambda *args: passes.append(shared(*args)) or passes[-1])
    tables = DetectorTables(scratch)
    config = replace(CONFIG, update="distributed", threshold=None if fraction else 0.5, fraction=fraction)
    Detector(spark, config, tables).process(_frame(spark, rows), 0)
    found = {r.point_id: r.score for r in read_results(spark, tables).collect()}
    assert found == pytest.approx(_one_by_one(rows, fraction), abs=1e-9)
    assert 0 < len(passes) < 7 and sum(len(one.served) for one in passes) == 14


@pytest.mark.parametrize("spread", [0.0, 0.2, 2.0])
def test_same_verdicts_as_one_pass_per_batch(spark, scratch, spread, monkeypatch):
    rows = _feed(16, spread, seed=3)
    passes = []
    shared = Detector._shared_pass
    monkeypatch.setattr(Detector, "_shared_pass", lambda *args: passes.append(shared(*args)) or passes[-1])
    tables = DetectorTables(scratch)
    Detector(spark, CONFIG, tables).process(_frame(spark, rows), 0)
    expected = _one_by_one(rows)
    found = {r.point_id: (r.score, r.is_outlier) for r in read_results(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for point, score in expected.items():
        assert found[point][0] == pytest.approx(score, abs=1e-9) and found[point][1] == (score >= 0.5)
    assert sorted(b for one in passes for b in one.served) == [b for b in range(16) if b not in (0, 7)]
    if spread == 0.0:
        assert len(passes) < 7


@pytest.mark.parametrize("fraction, near_rows", [(0.2, 50_000), (0.2, 200), (0.2, 0), (0.0, 50_000), (1.0, 50_000)])
def test_same_shares_as_one_ranking_per_batch(spark, scratch, fraction, near_rows, monkeypatch):
    rows = _feed(16, 0.2, seed=4)
    passes = []
    shared = Detector._shared_pass
    monkeypatch.setattr(Detector, "_shared_pass", lambda *args: passes.append(shared(*args)) or passes[-1])
    monkeypatch.setattr(cuts, "NEAR_ROWS", near_rows)
    monkeypatch.setattr(cuts, "NEAR_LEAST", 12)
    tables = DetectorTables(scratch)
    Detector(spark, replace(CONFIG, threshold=None, fraction=fraction), tables).process(_frame(spark, rows), 0)
    expected = _one_by_one(rows, fraction)
    found = read_results(spark, tables).collect()
    assert {r.point_id for r in found} == expected.keys()
    for r in found:
        assert r.score == pytest.approx(expected[r.point_id], abs=1e-9)
        assert r.is_outlier == (r.score_rank >= normal_count(25, fraction))
    if near_rows:
        assert len(passes) < 12 and all(of.near.num_rows <= 12 for one in passes for of in one.sums.values())


def test_turn_bounds_every_change_of_score():
    rng = np.random.default_rng(5)
    rows = unit_rows(rng.normal(size=(2000, 6)))
    for size in (0.0, 1e-6, 0.1, 3.0):
        a = np.linalg.qr(rng.normal(size=(6, 2)))[0]
        b = np.linalg.qr(a + size * rng.normal(size=(6, 2)))[0]
        change = np.abs(residual_scores(rows, a.T) - residual_scores(rows, b.T)).max()
        assert change <= turn(a.T, b.T) + 1e-12
    assert turn(a.T, a.T[:1]) == 1.0 and turn(a.T[:0], a.T[:0]) == 0.0


def test_late_training_rows_have_their_own_log_entry(spark, scratch):
    tables = DetectorTables(scratch)
    running = Detector(spark, CONFIG, tables)
    rows = [(i, i // 10, "train", [1.0, float(i), 0.0, 0.0, 0.0, 1.0]) for i in range(30)]
    running.process(_frame(spark, rows), 0)
    running.process(_frame(spark, [(99, 1, "train", [0.0, 0.0, 1.0, 0.0, 0.0, 0.0])]), 1)
    log = sorted(training_log(spark, tables).collect(), key=lambda r: r.n_updates)
    assert [(r.batch_id, r.n_rows, r.n_updates) for r in log] == [(0, 10, 1), (1, 10, 2), (2, 10, 3), (1, 1, 4)]
    assert list(log[-1].eigenvalues) == pytest.approx(list(running.model.eigenvalues[:3]))
    assert log[-1].sketch_trace == pytest.approx((running.model.state ** 2).sum())


def test_metrics_of_monitored_batches(spark, scratch):
    tables = DetectorTables(scratch)
    Detector(spark, CONFIG, tables).process(_frame(spark, _feed(9, 2.0, seed=8)), 0)
    metrics = read_metrics(spark, tables).orderBy("detect_seq").collect()
    counted = {r.batch_id: (r.n, r.out) for r in read_results(spark, tables).groupBy("batch_id").agg(
        F.count("*").alias("n"), F.sum(F.col("is_outlier").cast("int")).alias("out")).collect()}
    assert [(m.detect_seq, m.batch_id) for m in metrics] == list(enumerate([1, 2, 3, 4, 5, 6, 8], 1))
    assert {m.batch_id: (m.n_rows, m.n_outliers) for m in metrics} == counted
    spent = [m.duration_s for m in metrics]
    assert min(spent) >= 0
    assert [m.avg_duration_s for m in metrics] == pytest.approx([np.mean(spent[:i + 1]) for i in range(len(spent))])
