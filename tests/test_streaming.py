"""Streams equal table replays, survive a stop between outputs and model commit,
and write their outputs once per batch."""

import os

import numpy as np
import pytest

from sketchwatch.plans.detector import DetectorConfig, DetectorTables, read_results
from sketchwatch.streaming import points as P

HOUR = 3600
START = 1_748_822_400  # 2025-06-02 00:00:00 UTC


def fake_lines(rng, n, low_rank):
    """Made-up telemetry lines for the test: low-rank rows, some off-subspace rows."""
    basis = np.abs(rng.standard_normal((3, 16)))
    out = []
    for i in range(n):
        if low_rank or i % 7:
            x = np.abs(rng.standard_normal(3)) @ basis + 0.01 * rng.random(16)
        else:
            x = np.abs(rng.standard_normal(16)) * 5
        out.append(" ".join(f"{v:.5g}" for v in x))
    return out


def write_landing(root, rng):
    files = []
    for hour in range(4):
        for j, folder in enumerate(["train", "monitor", "monitor"]):
            host = f"cell-{j}"
            path = f"{root}/{folder}/{host}/f-{hour}-{j}.txt"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            lines = fake_lines(rng, 12, folder == "train")
            if folder == "monitor" and j == 1:
                lines += ["", "1 2 x", "nan " * 16]
            with open(path, "w") as fh:
                fh.write("\n".join(lines))
            t = START + hour * HOUR + 60 * j
            os.utime(path, (t, t))
            files.append((path, folder, t))
    return files


def points_feed(spark, root, rng):
    rows = []
    pid = 0
    for b in range(6):
        for role in ("train", "monitor"):
            for i in range(15):
                low = role == "train" or i % 5
                x = (np.abs(rng.standard_normal(2)) @ np.abs(rng.standard_normal((2, 16)))
                     if low else np.abs(rng.standard_normal(16)))
                rows.append((pid, b, role, [float(v) for v in x]))
                pid += 1
    rows.append((pid, 3, "monitor", None))
    rows.append((pid + 1, 3, " Monitor", [1.0] * 16))
    df = spark.createDataFrame(rows, "point_id bigint, batch_id bigint, role string, features array<double>")
    df.repartition("batch_id").write.partitionBy("batch_id").parquet(root)
    import glob
    for d in glob.glob(f"{root}/batch_id=*"):
        b = int(d.rsplit("=", 1)[1])
        for fpath in glob.glob(f"{d}/*.parquet"):
            os.utime(fpath, (1_000_000 + 60 * b, 1_000_000 + 60 * b))
    return df


class Stop(Exception):
    pass


def test_restart_between_outputs_and_commit(spark, scratch):
    rng = np.random.default_rng(4)
    feed = f"{scratch}/feed"
    df = points_feed(spark, feed, rng)
    schema = spark.read.parquet(feed).schema
    cfg = DetectorConfig(width=16, threshold=0.7, run_name="t")
    once = DetectorTables(f"{scratch}/once")
    q = P.start(P.parquet_stream(spark, feed, schema), once, cfg, checkpoint=f"{scratch}/ck1")
    q.awaitTermination()

    def stop(epoch, batches):
        if epoch == 3:
            raise Stop("stopped on purpose for the test")

    twice = DetectorTables(f"{scratch}/twice")
    q = P.start(P.parquet_stream(spark, feed, schema), twice, cfg, checkpoint=f"{scratch}/ck2",
                after_outputs=stop)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = P.start(P.parquet_stream(spark, feed, schema), twice, cfg, checkpoint=f"{scratch}/ck2")
    q.awaitTermination()
    a = {r.point_id: (r.score, r.is_outlier, r.detect_seq) for r in read_results(spark, once).collect()}
    b = {r.point_id: (r.score, r.is_outlier, r.detect_seq) for r in read_results(spark, twice).collect()}
    assert len(a) == 6 * 15 + 1 and a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-12) and a[k][1:] == b[k][1:]
    rejected = spark.read.parquet(once.rejects).select("point_id").collect()
    assert [r.point_id for r in rejected] == [6 * 2 * 15]
