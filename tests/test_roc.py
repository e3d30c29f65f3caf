"""Detection and false alarm rates of percentage mode against NumPy replays."""

import numpy as np
import pandas as pd

import numpy_oracle as no
from sketchwatch.operators.labels import flag_rates
from sketchwatch.plans.telemetry import roc_by_fraction


def test_rates_equal_a_replay_for_each_fraction(spark, scratch):
    rng = np.random.default_rng(4)
    plane, rows, marks = rng.random((2, 16)), [], []
    at = pd.Timestamp("2025-06-03", tz="UTC").to_pydatetime()
    for i in range(240):
        odd = i % 9 == 0
        x = rng.random(16) * (rng.random(16) < 0.3) if odd else rng.random(2) @ plane + rng.random(16) * 0.05
        rows.append((i, i // 80, "train" if i < 30 else "monitor", "h", at, x.tolist()))
        if i % 4 == 0:
            marks.append((i, odd, "review-board", at))
    spark.createDataFrame(rows, "point_id long, batch_id long, role string, host string, captured_at timestamp, features array<double>").write.parquet(
        f"{scratch}/metric_points.parquet")
    labels = spark.createDataFrame(marks, "point_id long, is_anomaly boolean, labeled_by string, labeled_at timestamp")
    labels.write.parquet(f"{scratch}/point_labels.parquet")
    feed = pd.DataFrame([(r[0], r[1], r[2], np.array(r[5])) for r in rows], columns=["point_id", "batch_id", "role", "features"])
    found = {r.fraction: r for r in roc_by_fraction(spark, scratch, (0.05, 0.333)).collect()}
    truth = {i: odd for i, odd, *_ in marks}
    for fraction, r in found.items():
        scored, _ = no.replay(feed, m=16, k=3, l=4, fraction=fraction)
        flagged = {kind: [s["is_outlier"] for s in scored if truth.get(s["point_id"]) is kind] for kind in (True, False)}
        assert (r.n_pos, r.n_neg) == (len(flagged[True]), len(flagged[False]))
        assert (r.tpr, r.fpr) == (np.mean(flagged[True]), np.mean(flagged[False]))
    none = spark.createDataFrame([], "point_id long, is_outlier boolean")
    assert tuple(flag_rates(none, labels).first()) == (0, 0, None, None)
