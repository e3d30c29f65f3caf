"""Text lines of numeric vectors: parsing, validity and repeated deliveries.

A line is split on runs of ASCII white space after trimming; blank lines are
skipped. It is valid when it has exactly ``width`` tokens, each a finite decimal
number. Invalid lines carry the first failing reason: ``not_finite``, then
``not_a_number``, then ``wrong_width``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import hour_bucket, is_blank, line_tokens, tokens_reason, tokens_to_vector

LINE_WIDTH = 16

# Start of the landing span; hourly batches are counted from it.
LANDING_START_MICROS = 1_748_822_400_000_000  # 2025-06-02 00:00:00 UTC
LANDING_BATCH_SECONDS = 3600

BLANK = "blank"
VALID = "valid"


def parse_lines(lines: DataFrame, value: str = "value", width: int | None = LINE_WIDTH,
                keep_blank: bool = False) -> DataFrame:
    """Add ``features`` (array<double>, null when invalid) and ``reason``.

    Blank lines are dropped unless ``keep_blank``, in which case their reason
    is ``'blank'``. ``width=None`` accepts any number of tokens.
    """
    toks = lines.withColumn("_tokens", line_tokens(value))
    blank = is_blank(value)
    reason = tokens_reason("_tokens", width)
    if keep_blank:
        reason = F.when(blank, F.lit(BLANK)).otherwise(reason)
    else:
        toks = toks.where(~blank)
    out = toks.withColumn("reason", reason)
    out = out.withColumn("features",
                         F.when(F.col("reason").isNull(), tokens_to_vector("_tokens")))
    return out.drop("_tokens")


def line_class(value: str = "value", width: int = LINE_WIDTH):
    """'blank', a reject reason, or 'valid' for every stored line."""
    toks = line_tokens(value)
    return (F.when(is_blank(value), F.lit(BLANK))
            .otherwise(F.coalesce(tokens_reason(toks, width), F.lit(VALID))))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each file once, as first delivered: its lines at its earliest ``landed_at``,
    exact copies collapsed. Groups are single files, so no task holds more than
    the files hashed to it."""
    w = Window.partitionBy("file_path")
    first = (lines.withColumn("_first", F.min("landed_at").over(w))
             .where(F.col("landed_at") == F.col("_first")).drop("_first"))
    return first.dropDuplicates(["file_path", "line_no"])


def landing_batch(landed_at: str = "landed_at", start_micros: int = LANDING_START_MICROS,
                  seconds: int = LANDING_BATCH_SECONDS):
    """Batch number of a landing time: whole intervals since the span start."""
    return hour_bucket(landed_at, start_micros, seconds)


def parsed_lines(lines: DataFrame, width: int = LINE_WIDTH) -> DataFrame:
    """Every stored line, copies included, with its features or reject reason."""
    return parse_lines(lines, width=width).select(
        "file_path", "line_no", "landed_at", "features", "reason")


def reject_counts(lines: DataFrame, width: int = LINE_WIDTH) -> DataFrame:
    """Rows and files per folder and line class (blank, reject reason, valid)."""
    return (lines.withColumn("reason", line_class("value", width))
            .groupBy("folder", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file_path").alias("n_files")))


def rejects_by_host(lines: DataFrame, width: int = LINE_WIDTH) -> DataFrame:
    """Invalid lines and the files holding them per host and reason, first deliveries only.

    ``share`` is their part of all lines of the host that aren't blank; lines without
    a host form one group.
    """
    classed = first_deliveries(lines).withColumn("reason", line_class("value", width)).where(F.col("reason") != BLANK)
    counts = classed.groupBy("host", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_path").alias("n_files"))
    total = F.sum("n_lines").over(Window.partitionBy("host"))
    return counts.withColumn("share", F.col("n_lines") / total).where(F.col("reason") != VALID)


def collapse_deliveries(lines: DataFrame) -> DataFrame:
    """One row per stored line with its first landing and delivery counts."""
    return lines.groupBy("file_path", "line_no").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.countDistinct("landed_at").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_rows"),
        F.first("folder").alias("folder"),
        F.first("host", ignorenulls=True).alias("host"),
        F.first("value").alias("value"))


def batch_profile(lines: DataFrame, width: int = LINE_WIDTH) -> DataFrame:
    """Per hourly batch of first deliveries: files, valid lines by folder, rejected lines."""
    first = first_deliveries(lines).withColumn("batch_no", landing_batch())
    parsed = parse_lines(first, width=width, keep_blank=True)
    valid = F.col("reason").isNull()
    rejected = F.col("reason").isNotNull() & (F.col("reason") != BLANK)
    return parsed.groupBy("batch_no").agg(
        F.countDistinct("file_path").alias("n_files"),
        F.sum((valid & (F.col("folder") == "train")).cast("long")).alias("n_train"),
        F.sum((valid & (F.col("folder") == "monitor")).cast("long")).alias("n_monitor"),
        F.sum(rejected.cast("long")).alias("n_rejected"))


def approx_hosts_per_batch(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null hosts per hourly batch (HyperLogLog++)."""
    first = first_deliveries(lines).withColumn("batch_no", landing_batch())
    return first.groupBy("batch_no").agg(
        F.approx_count_distinct("host", rsd).cast("bigint").alias("n_hosts"))


# Reference SQL (DuckDB) for the line jobs, over a view named vector_lines.
_TOKENS_SQL = r"""regexp_split_to_array(regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+')"""
_NUMBER_SQL = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_REASON_SQL = rf"""CASE
  WHEN list_bool_or(list_transform(toks, lambda t: regexp_full_match(t, '(?i)[+-]?(nan|inf|infinity)')
       OR (regexp_full_match(t, {_NUMBER_SQL})
           AND (TRY_CAST(t AS DOUBLE) IS NULL OR isinf(TRY_CAST(t AS DOUBLE)))))) THEN 'not_finite'
  WHEN list_bool_or(list_transform(toks, lambda t: NOT regexp_full_match(t, {_NUMBER_SQL}))) THEN 'not_a_number'
  WHEN len(toks) <> 16 THEN 'wrong_width'
END"""

PARSED_LINES_SQL = rf"""
WITH t AS (
  SELECT file_path, line_no, landed_at, {_TOKENS_SQL} AS toks
  FROM vector_lines
  WHERE regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
), r AS (SELECT *, {_REASON_SQL} AS reason FROM t)
SELECT file_path, line_no, landed_at,
       CASE WHEN reason IS NULL THEN list_transform(toks, lambda x: CAST(x AS DOUBLE)) END AS features,
       reason
FROM r
"""

REJECT_COUNTS_SQL = rf"""
WITH t AS (
  SELECT folder, file_path, value, {_TOKENS_SQL} AS toks FROM vector_lines
), r AS (
  SELECT folder, file_path,
         CASE WHEN regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '' THEN 'blank'
              ELSE coalesce({_REASON_SQL}, 'valid') END AS reason
  FROM t
)
SELECT folder, reason, count(*) AS n_rows, count(DISTINCT file_path) AS n_files
FROM r GROUP BY folder, reason
"""

REJECTS_BY_HOST_SQL = rf"""
WITH first AS (
  SELECT DISTINCT ON (file_path, line_no) *
  FROM (SELECT *, min(landed_at) OVER (PARTITION BY file_path) AS first_at FROM vector_lines)
  WHERE landed_at = first_at
), t AS (
  SELECT host, file_path, {_TOKENS_SQL} AS toks FROM first
  WHERE regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
), r AS (SELECT host, file_path, {_REASON_SQL} AS reason FROM t),
n AS (SELECT host, count(*) AS total FROM r GROUP BY host)
SELECT r.host, reason, count(*) AS n_lines, count(DISTINCT file_path) AS n_files, count(*) / any_value(total) AS share
FROM r JOIN n ON r.host IS NOT DISTINCT FROM n.host WHERE reason IS NOT NULL GROUP BY r.host, reason
"""

COLLAPSED_DELIVERIES_SQL = """
SELECT file_path, line_no, min(landed_at) AS first_landed_at,
       count(DISTINCT landed_at) AS n_deliveries, count(*) AS n_rows,
       any_value(folder) AS folder, max(host) AS host, any_value(value) AS value
FROM vector_lines GROUP BY file_path, line_no
"""

BATCH_PROFILE_SQL = rf"""
WITH first AS (
  SELECT DISTINCT ON (file_path, line_no) *
  FROM (SELECT *, min(landed_at) OVER (PARTITION BY file_path) AS first_at FROM vector_lines)
  WHERE landed_at = first_at
), t AS (
  SELECT *, {_TOKENS_SQL} AS toks,
         CAST(floor((epoch_us(landed_at) - {LANDING_START_MICROS}) / 3600000000.0) AS BIGINT) AS batch_no,
         regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '' AS blank
  FROM first
), r AS (SELECT *, CASE WHEN blank THEN 'blank' ELSE {_REASON_SQL} END AS reason FROM t)
SELECT batch_no, count(DISTINCT file_path) AS n_files,
       sum(CASE WHEN reason IS NULL AND folder = 'train' THEN 1 ELSE 0 END) AS n_train,
       sum(CASE WHEN reason IS NULL AND folder = 'monitor' THEN 1 ELSE 0 END) AS n_monitor,
       sum(CASE WHEN reason IS NOT NULL AND reason <> 'blank' THEN 1 ELSE 0 END) AS n_rejected
FROM r GROUP BY batch_no
"""
