"""Transpose, dense form, coordinates and column Gram matrices of stored matrices."""

import numpy as np
import pytest

from sketchwatch.sources import matrices as M

SCHEMA = ("matrix_name string, row_idx bigint, dense array<double>, "
          "sparse struct<size:int, indices:array<int>, values:array<double>>")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def dense_input(name, mat):
    return [(name, i, [float(x) for x in r], None) for i, r in enumerate(mat)]


def as_dict(df, key, val):
    return {tuple(r[k] for k in key): r[val] for r in df.collect()}


def test_transpose_tall_wide_sparse(spark):
    data = (dense_input("tall", [[1, 2], [3, 4], [5, 6]]) + dense_input("wide", [[1, 2, 3], [4, 5, 6]])
            + [("sp", 0, None, (2, [1], [2.0])), ("sp", 1, None, (2, [0], [3.0]))])
    t = as_dict(M.transpose(rows(spark, data)), ["matrix_name", "col_idx"], "values")
    assert t[("tall", 0)] == [1, 3, 5] and t[("tall", 1)] == [2, 4, 6]
    assert [t[("wide", c)] for c in range(3)] == [[1, 4], [2, 5], [3, 6]]
    assert t[("sp", 0)] == [0, 3] and t[("sp", 1)] == [2, 0]


def test_invalid_matrices_give_nothing(spark):
    data = (dense_input("good", [[1, 0], [0, 1]])
            + [("ragged", 0, [1.0, 2.0], None), ("ragged", 1, [1.0, 2.0, 3.0], None),
               ("both", 0, [1.0], (1, [0], [1.0])), ("neither", 0, None, None),
               ("nullel", 0, [1.0, None], None), ("gap", 0, [1.0], None), ("gap", 2, [1.0], None),
               ("unsorted", 0, None, (3, [2, 1], [1.0, 1.0])), ("outside", 0, None, (2, [2], [1.0]))])
    names = {r["matrix_name"] for r in M.valid_matrices(rows(spark, data)).collect()}
    assert names == {"good"}


def test_entries_dense_and_gram_against_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-2, 3, size=(30, 6)).astype(float)
    a[4] = 0.0
    data = []
    for i, r in enumerate(a):
        if i % 3 == 0:
            nz = np.nonzero(r)[0]
            data.append(("m", i, None, (6, [int(x) for x in nz], [float(r[x]) for x in nz])))
        else:
            data.append(("m", i, [float(x) for x in r], None))
    df = rows(spark, data)
    dense = as_dict(M.dense_rows(df), ["row_idx"], "values")
    assert np.array_equal(np.array([dense[(i,)] for i in range(30)]), a)
    ent = as_dict(M.entries(df), ["row_idx", "col_idx"], "value")
    assert ent == {(i, j): a[i, j] for i in range(30) for j in range(6) if a[i, j] != 0}
    g = as_dict(M.column_gram(df), ["i", "j"], "value")
    ref = a.T @ a
    assert g == {(i, j): pytest.approx(ref[i, j]) for i in range(6) for j in range(i, 6)}


def test_transpose_twice_is_identity(spark):
    a = [[1.0, 0.0, 2.0], [0.0, 0.0, 0.0], [4.0, 5.0, 6.0], [7.0, 0.0, 9.0]]
    t = M.transpose(rows(spark, dense_input("x", a)))
    back = t.selectExpr("matrix_name", "col_idx as row_idx", "values as dense",
                        "cast(null as struct<size:int, indices:array<int>, values:array<double>>) as sparse")
    tt = as_dict(M.transpose(back), ["col_idx"], "values")
    assert [tt[(i,)] for i in range(4)] == a
