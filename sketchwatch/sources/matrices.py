"""Distributed matrices stored one row per matrix row, dense or sparse.

A stored row has ``matrix_name``, ``row_idx`` and either ``dense`` (an array) or
``sparse`` (``size``, ascending ``indices``, ``values``). A matrix is valid when
every row has exactly one of the two, no null element, one common width, sparse
indices strictly ascending inside the width, and row indices exactly ``0..n-1``.
Invalid matrices are left out of every result.

Work is keyed by row or by (matrix, column), never by matrix alone, so a tall
matrix is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import run_dir


def _row_width() -> Column:
    return F.coalesce(F.size("dense"), F.col("sparse.size"))


def _row_ok() -> Column:
    one_form = F.col("dense").isNotNull() != F.col("sparse").isNotNull()
    dense_ok = F.col("dense").isNull() | F.forall("dense", lambda x: x.isNotNull())
    idx = F.col("sparse.indices")
    vals = F.col("sparse.values")
    sparse_ok = F.col("sparse").isNull() | (
        F.col("sparse.size").isNotNull() & idx.isNotNull() & vals.isNotNull()
        & (F.size(idx) == F.size(vals))
        & F.forall(vals, lambda x: x.isNotNull())
        & F.forall(F.sequence(F.lit(0), F.greatest(F.size(idx) - 1, F.lit(0))),
                   lambda i: F.when(F.size(idx) == 0, F.lit(True)).otherwise(
                       idx[i].isNotNull() & (idx[i] >= 0) & (idx[i] < F.col("sparse.size"))
                       & ((i == 0) | (idx[i] > idx[i - 1])))))
    return F.coalesce(one_form & dense_ok & sparse_ok, F.lit(False))


def valid_matrices(rows: DataFrame) -> DataFrame:
    """One row per valid matrix: matrix_name, n (rows) and w (width)."""
    once = rows.dropDuplicates(["matrix_name", "row_idx"])
    per = once.groupBy("matrix_name").agg(
        F.bool_and(_row_ok()).alias("rows_ok"),
        F.min(_row_width()).alias("w_min"), F.max(_row_width()).alias("w_max"),
        F.count(F.lit(1)).alias("n"), F.min("row_idx").alias("r_min"),
        F.max("row_idx").alias("r_max"),
        F.sum(_row_width().isNull().cast("int")).alias("w_null"))
    ok = (F.col("rows_ok") & (F.col("w_null") == 0) & (F.col("w_min") == F.col("w_max"))
          & (F.col("r_min") == 0) & (F.col("r_max") == F.col("n") - 1))
    return per.where(ok).select("matrix_name", "n", F.col("w_min").cast("int").alias("w"))


def valid_rows(rows: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Stored rows of valid matrices, with the matrix's n and w."""
    once = rows.dropDuplicates(["matrix_name", "row_idx"])
    return once.join(valid if valid is not None else valid_table(rows), "matrix_name")


def valid_table(rows: DataFrame) -> DataFrame:
    """The valid-matrix table, written once, so that Spark knows its size and joins it
    accordingly: by broadcast while it is small, by a shuffle otherwise."""
    path = run_dir(rows.sparkSession, "matrices")
    valid_matrices(rows).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _zero_filled(entries: Column, length: Column) -> Column:
    """Dense array of ``length`` from (at, value) structs in ascending order of ``at``.

    Each entry brings the zeros of the gap before it, so time grows with the length.
    """
    before = F.concat(F.array(F.lit(-1).cast("bigint")), F.transform(entries, lambda e: e["at"].cast("bigint")))
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    filled = F.flatten(F.zip_with(entries, F.slice(before, 1, F.size(entries)), lambda e, last: F.concat(
        zeros(e["at"] - last - 1), F.array(e["value"]))))
    return F.concat(filled, zeros(length - 1 - F.element_at(before, -1)))


def dense_values(w: Column | str = "w") -> Column:
    """The row as a dense array of the matrix width: sparse values at their indices."""
    width = F.col(w) if isinstance(w, str) else w
    stored = F.zip_with("sparse.indices", "sparse.values", lambda i, v: F.struct(i.alias("at"), v.alias("value")))
    return F.when(F.col("dense").isNotNull(), F.col("dense")).otherwise(_zero_filled(stored, width))


def dense_rows(rows: DataFrame) -> DataFrame:
    """Every row of every valid matrix in dense form."""
    return valid_rows(rows, valid_table(rows)).select("matrix_name", "row_idx", dense_values().alias("values"))


def entries(rows: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Coordinate form: one row per non-zero entry of every valid matrix."""
    return (_row_entries(rows, valid)
            .select("matrix_name", "row_idx", F.explode("nz").alias("e"))
            .select("matrix_name", "row_idx", F.col("e.col_idx").alias("col_idx"),
                    F.col("e.value").alias("value")))


def _row_entries(rows: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Each stored row of a valid matrix with its non-zero entries as an array of
    (col_idx, value), ascending by column."""
    v = valid_rows(rows, valid)
    dense = F.transform(F.col("dense"), lambda x, i: F.struct(i.cast("bigint").alias("col_idx"),
                                                              x.alias("value")))
    sparse = F.transform(F.arrays_zip(F.col("sparse.indices").alias("i"), F.col("sparse.values").alias("v")),
                         lambda e: F.struct(e["i"].cast("bigint").alias("col_idx"), e["v"].alias("value")))
    all_entries = F.when(F.col("dense").isNotNull(), dense).otherwise(sparse)
    return v.select("matrix_name", "row_idx", "n", "w",
                    F.filter(all_entries, lambda e: e["value"] != 0).alias("nz"))


def transpose(rows: DataFrame) -> DataFrame:
    """Column ``c`` of each valid matrix as a dense array over its rows.

    Non-zero entries are grouped by (matrix, column); columns without any
    non-zero entry come from the matrix width and are all zeros.
    """
    valid = valid_table(rows)
    cols = entries(rows, valid).groupBy("matrix_name", "col_idx").agg(
        F.array_sort(F.collect_list(F.struct(F.col("row_idx").alias("at"), "value"))).alias("column"))
    grid = valid.where("w > 0").select("matrix_name", "n",
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("w").cast("bigint") - 1))
                        .alias("col_idx"))
    full = grid.join(cols, ["matrix_name", "col_idx"], "left")
    none = F.array().cast("array<struct<at:bigint,value:double>>")
    return full.select("matrix_name", "col_idx",
                       _zero_filled(F.coalesce("column", none), F.col("n")).alias("values"))


def column_gram(rows: DataFrame) -> DataFrame:
    """A'A of every valid matrix for column pairs i <= j, zeros included.

    Each stored row emits the products of its own non-zero pairs, which are
    summed per (matrix, i, j) with map-side partial aggregation, so a tall
    matrix is summed across all tasks and no join is needed.
    """
    valid = valid_table(rows)
    per_row = _row_entries(rows, valid)
    pairs = F.flatten(F.transform("nz", lambda a: F.transform(
        F.filter("nz", lambda b: b["col_idx"] >= a["col_idx"]),
        lambda b: F.struct(a["col_idx"].alias("i"), b["col_idx"].alias("j"),
                           (a["value"] * b["value"]).alias("p")))))
    sums = (per_row.select("matrix_name", F.explode(pairs).alias("q"))
            .groupBy("matrix_name", F.col("q.i").alias("i"), F.col("q.j").alias("j"))
            .agg(F.sum("q.p").alias("value")))
    grid = (valid.where("w > 0").select("matrix_name", "w", F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("i"))
            .select("matrix_name", F.col("i").cast("bigint").alias("i"),
                    F.explode(F.sequence(F.col("i").cast("bigint"), F.col("w").cast("bigint") - 1))
                    .alias("j")))
    return (grid.join(sums, ["matrix_name", "i", "j"], "left")
            .select("matrix_name", "i", "j", F.coalesce("value", F.lit(0.0)).alias("value")))


# Reference SQL (DuckDB) for the matrix jobs, over a view named matrix_rows.
_VALID_MATRICES_SQL = """
valid AS (
  SELECT matrix_name, count(*) AS n, min(coalesce(len(dense), sparse.size)) AS w
  FROM (SELECT DISTINCT ON (matrix_name, row_idx) * FROM matrix_rows)
  GROUP BY matrix_name
  HAVING bool_and(
           coalesce((dense IS NULL) <> (sparse IS NULL), false)
           AND (dense IS NULL OR NOT list_bool_or(list_transform(dense, lambda x: x IS NULL)) OR len(dense) = 0)
           AND (sparse IS NULL OR (
                sparse.size IS NOT NULL AND sparse.indices IS NOT NULL AND sparse."values" IS NOT NULL
                AND len(sparse.indices) = len(sparse."values")
                AND (len(sparse."values") = 0 OR NOT list_bool_or(list_transform(sparse."values", lambda x: x IS NULL)))
                AND (len(sparse.indices) = 0 OR list_bool_and(list_transform(range(1, len(sparse.indices) + 1),
                      lambda i: sparse.indices[i] IS NOT NULL AND sparse.indices[i] >= 0
                                AND sparse.indices[i] < sparse.size
                                AND (i = 1 OR sparse.indices[i] > sparse.indices[i - 1])))))))
     AND count(coalesce(len(dense), sparse.size)) = count(*)
     AND min(coalesce(len(dense), sparse.size)) = max(coalesce(len(dense), sparse.size))
     AND min(row_idx) = 0 AND max(row_idx) = count(*) - 1
)"""

_DENSE_CTES = """
rows AS (SELECT DISTINCT ON (matrix_name, row_idx) r.*, v.n, v.w
         FROM matrix_rows r JOIN valid v USING (matrix_name)),
d AS (
  SELECT matrix_name, row_idx, n, w,
         CASE WHEN dense IS NOT NULL THEN dense
              ELSE list_transform(range(0, w), lambda i: coalesce(
                   sparse."values"[list_position(sparse.indices, CAST(i AS INTEGER))], 0.0)) END AS vals
  FROM rows
),
cells AS (
  SELECT matrix_name, row_idx, n, w, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS col_idx,
         unnest(vals) AS value
  FROM d
)"""

ENTRIES_SQL = f"""
WITH {_VALID_MATRICES_SQL}, {_DENSE_CTES}
SELECT matrix_name, row_idx, col_idx, value FROM cells WHERE value <> 0
"""

DENSE_ROWS_SQL = f"""
WITH {_VALID_MATRICES_SQL}, {_DENSE_CTES}
SELECT matrix_name, row_idx, vals AS "values" FROM d
"""

TRANSPOSE_SQL = f"""
WITH {_VALID_MATRICES_SQL}, {_DENSE_CTES}
SELECT matrix_name, col_idx, list(value ORDER BY row_idx) AS "values"
FROM cells GROUP BY matrix_name, col_idx
"""

COLUMN_GRAM_SQL = f"""
WITH {_VALID_MATRICES_SQL}, {_DENSE_CTES}
SELECT a.matrix_name, a.col_idx AS i, b.col_idx AS j, sum(a.value * b.value) AS value
FROM cells a JOIN cells b
  ON a.matrix_name = b.matrix_name AND a.row_idx = b.row_idx AND a.col_idx <= b.col_idx
GROUP BY ALL
"""
