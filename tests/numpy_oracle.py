"""Independent NumPy implementations used as test oracles.

They follow the textbook formulas directly (singular value decompositions of
stacked rows rather than Gram matrices) on data loaded with pandas, so they
share no code with the Spark engine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def unit(x: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(x, axis=1)
    return x / np.where(n == 0, 1.0, n)[:, None]


def is_valid(features, width: int) -> bool:
    if features is None:
        return False
    arr = list(features)
    if len(arr) != width or any(v is None for v in arr):
        return False
    return bool(np.all(np.isfinite(np.asarray(arr, dtype=float))))


def norm_role(role):
    if role is None:
        return None
    return role.strip(" \t\r\n").lower()


def right_singular(rows: np.ndarray, l: int):
    """Top-l right singular vectors (columns) and squared singular values, zero-padded."""
    m = rows.shape[1]
    _, s, vt = np.linalg.svd(rows, full_matrices=False)
    lam = np.zeros(l)
    vec = np.zeros((m, l))
    r = min(l, s.size)
    lam[:r] = s[:r] ** 2
    vec[:, :r] = vt[:r].T
    return lam, vec


class SketchOracle:
    """Frequent Directions (or exact) subspace model, in SVD form."""

    def __init__(self, m: int, k: int, l: int, exact: bool = False):
        self.m, self.k, self.l, self.exact = m, k, l, exact
        self.rows = np.zeros((0, m))   # sketch rows, or every accepted row for exact
        self.basis = None

    def fold(self, unit_rows: np.ndarray):
        if unit_rows.shape[0] == 0:
            return
        stacked = np.vstack([self.rows, unit_rows])
        lam, vec = right_singular(stacked, max(self.l, self.k))
        keep = [i for i in range(self.k) if lam[0] > 0 and lam[i] > 1e-12 * lam[0]]
        self.basis = vec[:, keep].T
        if self.exact:
            self.rows = stacked
        else:
            lam_l = lam[self.l - 1]
            self.rows = (vec[:, : self.l] * np.sqrt(np.maximum(lam[: self.l] - lam_l, 0))).T

    def score(self, x: np.ndarray) -> np.ndarray:
        y = unit(x)
        r = y - (y @ self.basis.T) @ self.basis
        return np.linalg.norm(r, axis=1)

    def projector(self):
        return self.basis.T @ self.basis

    def sketch_gram(self):
        return self.rows.T @ self.rows


def replay(df: pd.DataFrame, *, m: int, k: int, l: int, threshold=None, fraction=None,
           exact=False, id_col="point_id", model: SketchOracle | None = None):
    """Sequential replay: per batch, train rows first, then score monitor rows with the
    model as it stands and fold their normal rows. Returns one dict per scored row."""
    model = model or SketchOracle(m, k, l, exact)
    out = []
    seq = 0
    for b in sorted(df["batch_id"].unique()):
        part = df[df["batch_id"] == b]
        tr = part[part["role"] == "train"]
        if len(tr):
            model.fold(unit(np.stack(tr["features"].values)))
        mon = part[part["role"] == "monitor"].sort_values(id_col)
        if len(mon) and model.basis is not None:
            seq += 1
            x = np.stack(mon["features"].values)
            s = model.score(x)
            if threshold is not None:
                out_mask = s >= threshold
                ranks = [None] * len(s)
            else:
                order = np.lexsort((mon[id_col].values, s))
                ranks = np.empty(len(s), dtype=int)
                ranks[order] = np.arange(len(s))
                keep = math.floor(len(s) * (1.0 - fraction))
                out_mask = ranks >= keep
            for i, pid in enumerate(mon[id_col].values):
                out.append({id_col: pid, "batch_id": int(b), "detect_seq": seq,
                            "score": float(s[i]), "is_outlier": bool(out_mask[i]),
                            "score_rank": None if ranks[i] is None else int(ranks[i])})
            model.fold(unit(x[~out_mask]))
    return out, model


NUMBER = __import__("re").compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
NONFINITE = __import__("re").compile(r"[+-]?(nan|inf|infinity)", __import__("re").I)


def parse_line(value: str, width: int):
    """(features, reason) for a stored line; (None, 'blank') for blank lines."""
    text = value.strip(" \t\r\n")
    if text == "":
        return None, "blank"
    toks = __import__("re").split(r"[ \t\r\n]+", text)
    if any(NONFINITE.fullmatch(t) or (NUMBER.fullmatch(t) and not math.isfinite(float(t)))
           for t in toks):
        return None, "not_finite"
    if any(not NUMBER.fullmatch(t) for t in toks):
        return None, "not_a_number"
    if len(toks) != width:
        return None, "wrong_width"
    return np.array([float(t) for t in toks]), None


def first_deliveries(lines: pd.DataFrame) -> pd.DataFrame:
    first = lines.groupby("file_path")["landed_at"].transform("min")
    return lines[lines["landed_at"] == first].drop_duplicates(["file_path", "line_no"])


SPAN_START = pd.Timestamp("2025-06-02 00:00:00", tz="UTC")


def landing_points(lines: pd.DataFrame, width: int = 16) -> pd.DataFrame:
    """Valid first-delivered lines with hourly batch numbers, as a replay table."""
    first = first_deliveries(lines).copy()
    parsed = first["value"].map(lambda v: parse_line(v, width))
    first["features"] = parsed.map(lambda p: p[0])
    first["reason"] = parsed.map(lambda p: p[1])
    ok = first[first["reason"].isna()].copy()
    ok["batch_id"] = ((ok["landed_at"] - SPAN_START) // pd.Timedelta(hours=1)).astype(int)
    ok["role"] = ok["folder"]
    ok["key"] = list(zip(ok["file_path"], ok["line_no"]))
    return ok
