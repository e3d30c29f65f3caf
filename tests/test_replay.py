"""Table replays against an independent NumPy replay (SVD form) on the given tables."""

import numpy as np
import pandas as pd
import pytest

import numpy_oracle as no
from sketchwatch.operators.score import percentage_split, rank_within
from sketchwatch.plans import telemetry as T


@pytest.fixture(scope="module")
def valid_points(sf01):
    df = pd.read_parquet(f"{sf01}/metric_points.parquet").drop_duplicates("point_id")
    df["role"] = df["role"].map(no.norm_role)
    ok = df["features"].map(lambda v: no.is_valid(v, 16)) & df["role"].isin(["train", "monitor"])
    df = df[ok].copy()
    df["features"] = df["features"].map(lambda v: np.asarray(v, dtype=float))
    return df


def _compare(expected, got, cols):
    e = pd.DataFrame(expected).set_index("point_id")
    g = got.toPandas().set_index("point_id")
    assert len(e) == len(g)
    j = e.join(g, rsuffix="_g", how="inner")
    assert len(j) == len(e)
    assert (j["score"] - j["score_g"]).abs().max() < 1e-9
    for c in cols:
        assert (j[c] == j[f"{c}_g"]).all(), c


def test_replay_deterministic(spark, sf01, valid_points):
    exp, _ = no.replay(valid_points, m=16, k=3, l=4, threshold=0.7)
    _compare(exp, T.replay(spark, sf01), ["is_outlier", "detect_seq", "batch_id"])


def test_replay_exact(spark, sf01, valid_points):
    exp, _ = no.replay(valid_points, m=16, k=3, l=4, threshold=0.7, exact=True)
    _compare(exp, T.replay_exact(spark, sf01), ["is_outlier", "batch_id"])


def test_replay_percentage(spark, sf01, valid_points):
    exp, _ = no.replay(valid_points, m=16, k=3, l=4, fraction=0.05)
    _compare(exp, T.replay_percentage(spark, sf01), ["is_outlier", "score_rank", "batch_id"])


def test_frozen_model(spark, sf01, valid_points):
    model = no.SketchOracle(16, 3, 4)
    tr = valid_points[(valid_points.role == "train") & valid_points.batch_id.isin([0, 1, 2, 3])]
    for b in sorted(tr.batch_id.unique()):
        model.fold(no.unit(np.stack(tr[tr.batch_id == b].features.values)))
    mon = valid_points[valid_points.role == "monitor"]
    s = model.score(np.stack(mon.features.values))
    exp = [{"point_id": p, "score": float(v), "is_outlier": bool(v >= 0.7)} for p, v in zip(mon.point_id, s)]
    _compare(exp, T.frozen_verdicts(spark, sf01), ["is_outlier"])


def test_final_sketch_modes_agree(spark, sf01, valid_points):
    model = no.SketchOracle(16, 3, 4)
    tr = valid_points[valid_points.role == "train"]
    for b in sorted(tr.batch_id.unique()):
        model.fold(no.unit(np.stack(tr[tr.batch_id == b].features.values)))
    for update in ("deterministic", "randomized"):
        got = T.sketch_projector(spark, sf01, update).toPandas()
        p = np.zeros((16, 16)); s = np.zeros((16, 16))
        for r in got.itertuples():
            p[r.i, r.j] = r.projector; s[r.i, r.j] = r.sketch_gram
        assert np.allclose(p, model.projector(), atol=1e-9), update
        assert np.allclose(s, model.sketch_gram(), atol=1e-9), update


def test_distributed_rank_equals_window(spark):
    rng = np.random.default_rng(11)
    rows = [(int(i), int(i % 3), float(round(rng.random(), 2))) for i in range(600)]
    df = spark.createDataFrame(rows, "point_id bigint, batch_id bigint, score double")
    a = {r["point_id"]: r["score_rank"] for r in rank_within(df, ["batch_id"], ["score", "point_id"]).collect()}
    b = {r["point_id"]: r["score_rank"] for r in
         rank_within(df, ["batch_id"], ["score", "point_id"], max_group_rows=0).collect()}
    assert a == b
    split = percentage_split(df, 0.1, keys=["batch_id"], tie_break=["point_id"], max_group_rows=0)
    flagged = {r["batch_id"]: r["count"] for r in split.where("is_outlier").groupBy("batch_id").count().collect()}
    assert flagged == {0: 20, 1: 20, 2: 20}
    lowest_outlier = split.where("is_outlier").groupBy("batch_id").min("score_rank").collect()
    assert {r[1] for r in lowest_outlier} == {180}


def test_resume_from_saved_model(spark, sf01, valid_points):
    from sketchwatch.sources.models import require_in_force
    from sketchwatch.sources.points import table
    saved = require_in_force(table(spark, sf01, "saved_models"), "fleet-main")
    model = no.SketchOracle(16, saved.k, saved.l)
    model.rows = saved.state.copy()
    model.basis = saved.basis.copy()
    later = valid_points[valid_points.batch_id > saved.batch_id]
    exp, _ = no.replay(later, m=16, k=3, l=4, threshold=0.7, model=model)
    for r in exp:
        r["detect_seq"] += saved.detect_seq
    _compare(exp, T.resume_replay(spark, sf01), ["is_outlier", "detect_seq", "batch_id"])
