"""Reports over scored readings, checked against brute force on rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sketchwatch.operators.reports import (alert_streaks, approx_quantiles, daily_host_summary,
                                           late_arrivals, outlier_rates, score_buckets,
                                           threshold_counts, top_scores, trailing_means)
from sketchwatch.operators.score import approx_percentage_split, running_totals

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def scored(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        s = float(rng.random()) if i % 50 else 1.0
        rows.append((i, i % 4, None if i % 37 == 0 else f"h{i % 3}", T0 + dt.timedelta(minutes=7 * i),
                     s, s >= 0.7))
    return spark.createDataFrame(rows, "point_id bigint, batch_id bigint, host string, captured_at timestamp, "
                                       "score double, is_outlier boolean"), rows


def test_buckets_rates_and_sweep(spark):
    df, rows = scored(spark)
    b = {(r.batch_id, r.bucket): r.n_rows for r in score_buckets(df).collect()}
    ref = {}
    for r in rows:
        k = (r[1], min(math.floor(r[4] * 20), 19))
        ref[k] = ref.get(k, 0) + 1
    assert b == ref
    rates = {r.host: (r.n_rows, r.n_outliers) for r in outlier_rates(df, "host").collect()}
    assert None in rates and sum(v[0] for v in rates.values()) == len(rows)
    sweep = threshold_counts(df, [0.1, 0.5, 0.9]).collect()
    assert [r.n_outliers for r in sweep] == [sum(1 for r in rows if r[4] >= t) for t in (0.1, 0.5, 0.9)]


def test_top_scores_ties_by_id(spark):
    df, rows = scored(spark)
    top = top_scores(df, 10).orderBy("rank").collect()
    ref = sorted(rows, key=lambda r: (-r[4], r[0]))[:10]
    assert [r.point_id for r in top] == [r[0] for r in ref]
    assert [r.rank for r in top] == list(range(1, 11))


def test_quantiles_and_approx_split_bounds(spark):
    df, rows = scored(spark, n=2000)
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[1], []).append(r[4])
    for r in approx_quantiles(df, (0.5, 0.9, 0.99)).collect():
        vals = sorted(by_batch[r.batch_id])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.score_q]
        assert any(abs(k - math.ceil(r.q * n)) <= 0.01 * n for k in ranks)
    split = approx_percentage_split(df.drop("is_outlier"), 0.05, keys=["batch_id"]).collect()
    for b, vals in by_batch.items():
        n = len(vals)
        flagged = [r for r in split if r.batch_id == b and r.is_outlier]
        normal = [r for r in split if r.batch_id == b and not r.is_outlier]
        assert abs(len(flagged) - (n - math.floor(n * 0.95))) <= 0.01 * n + 1
        assert min(r.score for r in flagged) >= max(r.score for r in normal)


def test_streaks(spark):
    flags = [1, 1, 1, 0, 1, 1, 0, 1, 1, 1, 1, 0, 0, 1, 1, 1]
    rows = [(i, "a", T0 + dt.timedelta(minutes=i), 0.5 + 0.01 * i, bool(f)) for i, f in enumerate(flags)]
    rows += [(100, None, T0, 0.9, True)]
    df = spark.createDataFrame(rows, "point_id bigint, host string, captured_at timestamp, score double, is_outlier boolean")
    got = sorted((r.first_point_id, r.last_point_id, r.n_points) for r in alert_streaks(df).collect())
    assert got == [(0, 2, 3), (7, 10, 4), (13, 15, 3)]
    spread = sorted((r.first_point_id, r.last_point_id, r.n_points)
                    for r in alert_streaks(df, max_group_rows=0).collect())
    assert spread == got


def test_trailing_means_late_and_daily(spark):
    per = spark.createDataFrame([(b, float(b)) for b in range(6)], "batch_id bigint, mean_score double")
    tm = {r.batch_id: r.trailing_mean for r in trailing_means(per, "mean_score", 4).collect()}
    assert tm[0] == 0 and tm[3] == pytest.approx(1.5) and tm[5] == pytest.approx(3.5)
    start = int(T0.timestamp() * 1_000_000)
    pts = spark.createDataFrame(
        [(1, 0, T0), (2, 2, T0 + dt.timedelta(hours=1)), (3, 2, T0 + dt.timedelta(hours=13))],
        "point_id bigint, batch_id bigint, captured_at timestamp")
    late = {r.batch_id: (r.n_rows, r.n_late, r.max_lag) for r in late_arrivals(pts, start, 6 * 3600).collect()}
    assert late == {0: (1, 0, 0), 2: (2, 1, 2)}
    df, rows = scored(spark)
    daily = daily_host_summary(df, 0.7).collect()
    assert sum(r.n_rows for r in daily) == len(rows)


def test_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(50)], "k bigint, v bigint")
    got = {r.k: r.v_run for r in running_totals(df, ["k"], ["v"]).collect()}
    acc = 0
    for i in range(50):
        acc += i % 3
        assert got[i] == acc
