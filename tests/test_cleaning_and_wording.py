"""Cleaned training rows and unusual documents against plain NumPy versions."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

import numpy_oracle as no
from sketchwatch.operators.cleaning import clean_rows
from sketchwatch.operators.update import SubspaceModel
from sketchwatch.plans.wording import detect_unusual_wording


def _refit(x, threshold):
    """Drop rows and fit the rest from scratch until nothing changes."""
    unit, dropped, turn = no.unit(x), np.zeros(len(x), dtype=int), 0
    while True:
        turn += 1
        model = no.SketchOracle(x.shape[1], 3, 4, exact=True)
        model.fold(unit[dropped == 0])
        scores = model.score(x)
        new = (dropped == 0) & (scores >= threshold)
        if not new.any():
            return scores, dropped
        dropped[new] = turn


def test_rows_are_dropped_until_the_model_fits_all_that_are_left(spark):
    # Uneven rows: each round turns the subspace and uncovers others.
    x = np.vstack([np.random.default_rng(12).random((150, 16)) ** 6, np.zeros((1, 16))])
    scores, dropped = _refit(x, 0.7)
    assert dropped.max() > 5 and (dropped == 0).sum() > 20
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, features array<double>").repartition(3)
    found, model = clean_rows(rows, SubspaceModel.empty("exact", 16), 0.7)
    got = {r.point_id: r for r in found.collect()}
    assert [got[i].dropped_round or 0 for i in range(len(x))] == dropped.tolist()
    assert np.allclose([got[i].score for i in range(len(x))], scores, atol=1e-8)
    assert clean_rows(rows.limit(0), SubspaceModel.empty("exact", 16), 0.7)[0].count() == 0


def test_wording_equals_a_replay_of_dense_counts(spark, scratch):
    rng = random.Random(3)
    usual, odd = [f"w{i}" for i in range(60)], [f"v{i}" for i in range(60)]
    texts = [" ".join(rng.choice((odd if i % 17 == 3 else usual)[:rng.randrange(5, 60)]) for _ in range(rng.randrange(80))) for i in range(200)]
    texts += [None, "", " \t\r\n", texts[1] + " " + texts[1]]
    held = Counter(w for i, t in enumerate(texts) if t and i % 5 == 0 for w in set(re.findall(r"[^ \t\r\n]+", t)))
    words = sorted(held, key=lambda w: (-held[w], w.encode()))[:40]
    rows = [{"point_id": i, "batch_id": i % 5, "role": "monitor" if i % 5 else "train",
             "features": np.array([re.findall(r"[^ \t\r\n]+", t).count(w) for w in words], dtype=float)} for i, t in enumerate(texts) if t is not None]
    expected, _ = no.replay(pd.DataFrame(rows), m=40, k=32, l=32, threshold=0.7)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, features string")
    got = {r.doc_id: r for r in detect_unusual_wording(docs, f"{scratch}/run", size=40).collect()}
    assert set(got) == {r["point_id"] for r in expected}
    for r in expected:
        assert abs(got[r["point_id"]].score - r["score"]) < 1e-7 and got[r["point_id"]].is_outlier == r["is_outlier"]
