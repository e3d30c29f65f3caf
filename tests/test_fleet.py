"""One detector per machine against a separate NumPy replay of each machine's rows."""

import numpy as np
import pandas as pd

import numpy_oracle as no
from sketchwatch.operators.fleet import replay_by_key


def _feed(rng, hosts, batches):
    rows = []
    for host in range(hosts):
        plane = rng.random((2, 16))
        # The first host has a third of all rows, the last one starts to train late.
        for batch in range(batches):
            for role, n in (("train", rng.integers(0, 3)), ("monitor", rng.integers(0, 6) + (40 if host == 0 else 0))):
                if role == "train" and host == hosts - 1 and batch < 3:
                    continue
                for _ in range(n):
                    x = rng.random(2) @ plane if rng.random() < 0.85 else rng.random(16) * (rng.random(16) < 0.2)
                    rows.append((len(rows), f"h{host}", batch, role, x.tolist()))
    return pd.DataFrame(rows, columns=["point_id", "host", "batch_id", "role", "features"])


def test_each_host_is_replayed_by_itself(spark, scratch):
    feed = _feed(np.random.default_rng(6), hosts=7, batches=5)
    schema = "point_id long, host string, batch_id long, role string, features array<double>"
    feed["features"] = feed["features"].map(np.asarray)
    expected, final = {}, {}
    for host, rows in feed.groupby("host"):
        scored, model = no.replay(rows, m=16, k=3, l=4, threshold=0.7)
        expected.update({r["point_id"]: r["score"] for r in scored})
        final[host] = model
    some = feed[feed["host"] != "h1"]
    for name, part, limit in (("all", feed, 100_000), ("split", feed, 7), ("fewer", some, 100_000)):
        rows = spark.createDataFrame([(*r[:4], r[4].tolist()) for r in part.itertuples(index=False)], schema).repartition(3)
        found, models = replay_by_key(rows, f"{scratch}/{name}", key="host", id_col="point_id", width=16, k=3, l=4, threshold=0.7, rows_per_part=limit)
        got = {r.point_id: r.score for r in found.collect()}
        own = set(part.loc[part["role"] == "monitor", "point_id"])
        assert set(got) == own
        assert {i for i, s in got.items() if s is not None} == set(expected) & own
        assert max(abs(s - expected[i]) for i, s in got.items() if s is not None) < 1e-9
        for r in models.collect():
            basis = np.array(r.basis).reshape(3, 16)
            assert np.allclose(basis.T @ basis, final[r.key].projector(), atol=1e-8)


def test_no_rows(spark, scratch):
    rows = spark.createDataFrame([], "point_id long, host string, batch_id long, role string, features array<double>")
    found, models = replay_by_key(rows, f"{scratch}/none", key="host", id_col="point_id", width=16, k=3, l=4, threshold=0.7)
    assert found.count() == 0 and models.count() == 0
