"""Checks of submitted launcher argument lists, turned into detector settings.

Positional arguments: training dir, monitor dir, normal-output dir, outlier-output
dir, batch seconds, threshold, method (T or P), update (G, D, R or Dist),
filesystem URI, sink (P print or S save). Checks run in that order of concern
and the first failing one names the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Launcher codes and the settings they select.
METHODS = {"T": "threshold", "P": "percentage"}
UPDATE_CODES = {"G": "exact", "D": "deterministic", "R": "randomized", "Dist": "distributed"}
SINKS = {"P": "print", "S": "save"}

N_ARGS = 10
WHOLE_NUMBER = "^[0-9]+\\z"
DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def _code_map(codes: dict):
    return F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])


def validate_args(requests: DataFrame) -> DataFrame:
    """One row per request: is_valid, reason, and the settings of valid requests."""
    a = F.col("args")

    def arg(i: int):
        """One-based positional argument."""
        return F.try_element_at(a, F.lit(i))

    secs_txt = arg(5)
    thr_txt = F.trim(arg(6))
    thr = F.when(thr_txt.rlike(DECIMAL), thr_txt.try_cast("double"))
    secs = F.when(secs_txt.rlike(WHOLE_NUMBER), secs_txt.try_cast("bigint"))
    count_ok = a.isNotNull() & (F.size(a) == N_ARGS) & F.forall(a, lambda x: x.isNotNull())
    secs_ok = secs.isNotNull() & (secs >= 1)
    thr_ok = thr.isNotNull() & (thr >= 0) & ((arg(7) != "P") | (thr <= 1))
    reason = (F.when(~F.coalesce(count_ok, F.lit(False)), F.lit("arg_count"))
              .when(~F.coalesce(secs_ok, F.lit(False)), F.lit("batch_seconds"))
              .when(~F.coalesce(thr_ok, F.lit(False)), F.lit("threshold"))
              .when(~arg(7).isin(*METHODS), F.lit("method"))
              .when(~arg(8).isin(*UPDATE_CODES), F.lit("update"))
              .when(~arg(10).isin(*SINKS), F.lit("sink")))
    out = requests.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
    valid = F.col("is_valid")
    return out.select(
        "request_id", "is_valid", "reason",
        F.when(valid, secs).alias("batch_seconds"),
        F.when(valid, thr).alias("threshold"),
        F.when(valid, _code_map(METHODS)[arg(7)]).alias("method"),
        F.when(valid, _code_map(UPDATE_CODES)[arg(8)]).alias("update"),
        F.when(valid, _code_map(SINKS)[arg(10)]).alias("sink"))


# Reference SQL (DuckDB) over a view named launch_requests.
VALIDATE_ARGS_SQL = r"""
WITH a AS (
  SELECT request_id, args,
         args IS NOT NULL AND len(args) = 10 AND list_bool_and(list_transform(args, lambda x: x IS NOT NULL)) AS count_ok
  FROM launch_requests
), c AS (
  SELECT *,
    CASE WHEN count_ok AND regexp_full_match(args[5], '[0-9]+') THEN TRY_CAST(args[5] AS BIGINT) END AS secs,
    CASE WHEN count_ok AND regexp_full_match(trim(args[6]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(args[6]) AS DOUBLE) END AS thr
  FROM a
), r AS (
  SELECT *,
    CASE WHEN NOT coalesce(count_ok, false) THEN 'arg_count'
         WHEN secs IS NULL OR secs < 1 THEN 'batch_seconds'
         WHEN thr IS NULL OR thr < 0 OR (args[7] = 'P' AND thr > 1) THEN 'threshold'
         WHEN args[7] NOT IN ('T', 'P') THEN 'method'
         WHEN args[8] NOT IN ('G', 'D', 'R', 'Dist') THEN 'update'
         WHEN args[10] NOT IN ('P', 'S') THEN 'sink' END AS reason
  FROM c
)
SELECT request_id, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN secs END AS batch_seconds,
       CASE WHEN reason IS NULL THEN thr END AS threshold,
       CASE WHEN reason IS NULL THEN CASE args[7] WHEN 'T' THEN 'threshold' ELSE 'percentage' END END AS method,
       CASE WHEN reason IS NULL THEN CASE args[8] WHEN 'G' THEN 'exact' WHEN 'D' THEN 'deterministic'
            WHEN 'R' THEN 'randomized' ELSE 'distributed' END END AS "update",
       CASE WHEN reason IS NULL THEN CASE args[10] WHEN 'P' THEN 'print' ELSE 'save' END END AS sink
FROM r
"""
