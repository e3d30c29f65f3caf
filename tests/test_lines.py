"""Line parsing: token rules, reject reasons and their order."""

import math

from pyspark.sql import functions as F

from sketchwatch.sources.lines import parse_lines
from numpy_oracle import parse_line

LINES = [
    "1 2 3 4 5",
    "  -1.5 2e-3 0 0 1.0E2  ",
    "1\t2  3 4 5\r",
    "",
    "   \t ",
    "1 2 x 4 5",
    "1,2,3,4,5",
    "1 2 NaN 4 5",
    "1 2 -inf 4 5",
    "1 2 1e400 4 5",
    "1 2 3",
    "1 2 3 4 5 6",
    "−1 2 3 4 5",
    "0x1F 2 3 4 5",
    "1.2.3 2 3 4 5",
    ".5 5. +3 -0 1E+2",
    "nan 2 3",
]


def test_parse_matches_rules(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "id int, value string")
    got = {r["id"]: (r["features"], r["reason"]) for r in parse_lines(df, width=5).collect()}
    for i, v in enumerate(LINES):
        feats, reason = parse_line(v, 5)
        if reason == "blank":
            assert i not in got
            continue
        g_feats, g_reason = got[i]
        assert g_reason == reason, (v, g_reason, reason)
        if reason is None:
            assert [float(x) for x in g_feats] == list(feats)


def test_golden_lines(spark):
    df = spark.createDataFrame([(v,) for v in LINES[:3]], "value string")
    rows = [r["features"] for r in parse_lines(df, width=5).collect()]
    assert rows[0] == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert rows[1] == [-1.5, 0.002, 0.0, 0.0, 100.0]
    assert rows[2] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_not_finite_checked_before_not_a_number(spark):
    df = spark.createDataFrame([("x NaN 1",)], "value string")
    assert parse_lines(df, width=3).first()["reason"] == "not_finite"


def test_keep_blank(spark):
    df = spark.createDataFrame([("",), (" 1 ",)], "value string")
    reasons = sorted((r["reason"] or "") for r in parse_lines(df, width=1, keep_blank=True).collect())
    assert reasons == ["", "blank"]


def test_overflow_is_not_finite():
    assert parse_line("1e309", 1)[1] == "not_finite"
    assert math.isfinite(float("1e308"))
