"""Launcher argument checks and incident-label operators."""

import datetime as dt
import itertools

import pytest

from sketchwatch.operators.labels import auc, best_f1_threshold, current_labels, label_conflicts
from sketchwatch.plans.catalog import update_label_table
from sketchwatch.sources.launch import validate_args

GOOD = ["/in/train", "/in/mon", "/out/n/", "/out/o/", "5", "0.5", "T", "D", "hdfs://nn:9000", "S"]


def with_arg(i, v):
    a = list(GOOD)
    a[i - 1] = v
    return a


def test_launch_checks(spark):
    cases = {
        1: (GOOD, None), 2: (GOOD[:9], "arg_count"), 3: (GOOD + ["x"], "arg_count"),
        4: (None, "arg_count"), 5: (with_arg(3, None), "arg_count"), 6: (with_arg(5, "0"), "batch_seconds"),
        7: (with_arg(5, "1.5"), "batch_seconds"), 8: (with_arg(5, "-2"), "batch_seconds"),
        9: (with_arg(6, " 0.7 "), None), 10: (with_arg(6, ""), "threshold"), 11: (with_arg(6, "-1"), "threshold"),
        12: (with_arg(6, "abc"), "threshold"), 13: (with_arg(7, "P") and ["/a", "/b", "/c", "/d", "1", "1.5", "P", "D", "u", "S"], "threshold"),
        14: (with_arg(7, "t"), "method"), 15: (with_arg(8, "Distr"), "update"), 16: (with_arg(10, "print"), "sink"),
        17: (with_arg(8, "Dist"), None),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "request_id bigint, args array<string>")
    got = {r["request_id"]: r for r in validate_args(df).collect()}
    for k, (_, reason) in cases.items():
        assert got[k]["reason"] == reason, k
        assert got[k]["is_valid"] == (reason is None)
    assert got[1]["update"] == "deterministic" and got[1]["sink"] == "save" and got[1]["method"] == "threshold"
    assert got[9]["threshold"] == 0.7 and got[17]["update"] == "distributed"
    assert got[2]["batch_seconds"] is None


T0 = dt.datetime(2025, 6, 5, tzinfo=dt.timezone.utc)


def test_current_labels_and_conflicts(spark):
    rows = [(1, True, "oncall", T0), (1, False, "review-board", T0 + dt.timedelta(hours=2)),
            (2, False, "oncall", T0), (2, True, "auto-ticket", T0), (3, None, "oncall", T0 + dt.timedelta(days=1)),
            (3, True, "oncall", T0), (4, None, "oncall", T0)]
    df = spark.createDataFrame(rows, "point_id bigint, is_anomaly boolean, labeled_by string, labeled_at timestamp")
    cur = {r["point_id"]: (r["is_anomaly"], r["labeled_by"], r["n_labels"]) for r in current_labels(df).collect()}
    assert cur == {1: (False, "review-board", 2), 2: (True, "auto-ticket", 2), 3: (True, "oncall", 1)}
    conf = {r["point_id"]: (r["n_true"], r["n_false"]) for r in label_conflicts(df).collect()}
    assert conf == {1: (1, 1), 2: (1, 1)}


def brute_auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_and_best_f1_against_brute_force(spark):
    scores = [0.1, 0.4, 0.4, 0.35, 0.8, 0.9, 0.9, 0.2, 0.65, 0.4]
    labels = [False, True, False, False, True, True, False, False, True, True]
    df = spark.createDataFrame([(i, s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                               "point_id bigint, score double, is_anomaly boolean")
    r = auc(df).first()
    assert (r["n_pos"], r["n_neg"]) == (5, 5)
    assert r["auc"] == pytest.approx(brute_auc(list(zip(scores, labels))))
    best = best_f1_threshold(df).first()
    cands = []
    for t in sorted(set(scores)):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and not y)
        p, rc = tp / (tp + fp), tp / 5
        cands.append((-(2 * p * rc / (p + rc) if p + rc else 0), t))
    f1, t = min(cands)
    assert best["threshold"] == t and best["f1"] == pytest.approx(-f1)


def test_label_table_equals_all_labels_at_once(spark, scratch):
    day = [dt.datetime(2025, 6, d, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    deliveries = [[(1, True, "ann", day[0]), (2, False, "bo", day[0]), (3, None, "bo", day[1])],
                  [(1, False, "bo", day[2]), (3, True, "ann", day[2]), (1, True, None, day[2])],
                  [(2, False, "ann", day[0]), (4, True, "bo", day[6]), (4, True, "bo", day[6])]]
    schema = "point_id bigint, is_anomaly boolean, labeled_by string, labeled_at timestamp"
    for number, rows in enumerate(deliveries):
        merged = update_label_table(spark.createDataFrame(rows, schema), scratch, number)
    again = update_label_table(spark.createDataFrame(deliveries[-1], schema), scratch, 2)
    expected = current_labels(spark.createDataFrame(sum(deliveries, []), schema))
    assert sorted(again.collect()) == sorted(expected.collect())
    assert merged.columns == expected.columns and again.count() == 4
