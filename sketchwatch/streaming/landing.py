"""The detector on watched landing folders, as a Structured Streaming query.

Training and monitor files land under one root, ``<root>/<folder>/[<host>/]<file>``
with folder ``train`` or ``monitor``. One file stream reads both folders with a
declared one-column text schema; the file source's checkpointed log reads each
path once, so a file landing again adds nothing. Each file is read whole and
split into numbered lines; invalid lines go to the reject table.

Data batches are hours of the file's modification time (its landing time),
or the micro-batch itself in processing-time mode. Each micro-batch runs the
detector step of :mod:`sketchwatch.plans.detector`, which writes results,
sinks, model versions and metrics idempotently, so a restart from the
checkpoint and the last committed model gives the same tables.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.detector import ROWS_PER_PASS_TASK, Detector, DetectorConfig, DetectorTables
from ..plans.workspace import numbered_outputs
from ..sources.lines import LINE_WIDTH, landing_batch, parse_lines

TEXT_SCHEMA = "value string"

# How many tasks list the files of a micro-batch. Spark's own value starts one for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SPARK_LISTING_TASKS = "10000"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each core list many of the small landing files, unless the session says otherwise."""
    if spark.conf.get(LISTING_TASKS, SPARK_LISTING_TASKS) == SPARK_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def landing_files(spark: SparkSession, root: str, *, path_prefix: str = "",
                  folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of whole files under ``root``: file_path (relative to ``root``, after
    ``path_prefix``), folder, host, landed_at (modification time) and text.

    Without ``folder`` the layout under ``root`` is ``<folder>/[<host>/]<file>``;
    with it, ``root`` is that one folder and holds ``[<host>/]<file>``.
    """
    list_in_few_tasks(spark)
    reader = (spark.readStream.schema(TEXT_SCHEMA).format("text")
              .option("wholetext", "true").option("recursiveFileLookup", "true")
              # Files count however much older than the newest one they are.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(root)
    root_path = re.sub(r"^file:(//)?", "", root).rstrip("/")
    uri = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    rel = F.regexp_extract(uri, "^.*?" + re.escape(root_path) + "(/.*)$", 1)
    parts = F.split(F.substring(rel, 2, 1 << 20), "/")
    if folder is None:
        folder_col = parts[0]
        host_col = F.when(F.size(parts) >= 3, parts[1])
    else:
        folder_col = F.lit(folder)
        host_col = F.when(F.size(parts) >= 2, parts[0])
    return raw.select(
        F.concat(F.lit(path_prefix), rel).alias("file_path"),
        folder_col.alias("folder"),
        host_col.alias("host"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files (1-based), split on line feeds."""
    return files.select("file_path", "folder", "host", "landed_at",
                        F.posexplode(F.split("text", "\n")).alias("pos", "value")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "folder", "host",
        "landed_at", "value")


@dataclass
class LandingDetector:
    """foreachBatch body: parse, reject, then run the detector step on valid lines.

    In hourly mode a micro-batch can end in the middle of a landing hour, so the
    newest hour seen is held back in a pending table and processed once a later
    hour has landed, or when :meth:`flush` is called after the stream drains.
    Every hour is therefore trained and scored as one whole batch, whatever the
    micro-batch boundaries. Micro-batch ``e`` works under the internal number
    ``2e`` and a flush after it under ``2e + 1``, so replays and restarts find
    the pending rows they need.
    """
    detector: Detector
    width: int = LINE_WIDTH
    hourly: bool = True

    @property
    def pending(self) -> str:
        return f"{self.detector.tables.root}/pending"

    def __call__(self, files: DataFrame, epoch: int) -> None:
        lines = file_lines(files)
        parsed = parse_lines(lines, width=self.width)
        batch = landing_batch() if self.hourly else F.lit(epoch).cast("bigint")
        # Landing files are small and many, so they are opened once; only rejects keep their text.
        parsed = (parsed.withColumn("batch_no", batch)
                  .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist())
        try:
            self._handle(parsed, epoch)
        finally:
            parsed.unpersist()

    def _handle(self, parsed: DataFrame, epoch: int) -> None:
        spark, step = parsed.sparkSession, 2 * epoch
        # Reading takes a task for every few files. Rejects are few, so they are written by far
        # fewer tasks: creating a file can take longer than reading many.
        n_lines, cores = parsed.count(), spark.sparkContext.defaultParallelism
        (parsed.where(F.col("reason").isNotNull()).coalesce(cores)
         .select("file_path", "line_no", "folder", "host", "landed_at", "batch_no", "value", "reason")
         .write.mode("overwrite").parquet(f"{self.detector.tables.rejects}/epoch={epoch}"))
        valid = (parsed.where(F.col("reason").isNull())
                 .select("file_path", "line_no", "folder", "host", "landed_at", "batch_no",
                         F.col("folder").alias("role"), "features"))
        if not self.hourly:
            self.detector.process(valid, step)
            return
        held = self._held_before(spark, step, valid.schema)
        rows = valid.unionByName(held) if held is not None else valid
        newest = rows.agg(F.max("batch_no")).first()[0]
        if newest is None:
            self._hold(rows.limit(0), step)
            return
        self._hold(rows.where(F.col("batch_no") == newest), step)
        self.detector.process(rows.where(F.col("batch_no") < newest), step,
                              partitions=max(cores, math.ceil(n_lines / ROWS_PER_PASS_TASK)))

    def flush(self) -> None:
        """Process the held-back hour once the stream has stopped (all files landed).

        The pending table tells which hour is held, so a run stopped before this step
        makes up for it when it is started again, with or without new files.
        """
        steps = numbered_outputs(self.detector.spark, self.pending, "step")
        if not self.hourly or not steps or steps[-1] % 2:
            return
        step = steps[-1] + 1
        held = self.detector.spark.read.parquet(f"{self.pending}/step={steps[-1]}")
        self.detector.process(held, step)
        self._hold(held.limit(0), step)

    def _hold(self, rows: DataFrame, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.pending}/step={step}")

    def _held_before(self, spark: SparkSession, step: int, schema) -> DataFrame | None:
        steps = [s for s in numbered_outputs(spark, self.pending, "step") if s < step]
        return spark.read.schema(schema).parquet(f"{self.pending}/step={steps[-1]}") if steps else None


@dataclass
class LandingQuery:
    """A running landing detector; :meth:`awaitTermination` also flushes the held hour."""
    query: StreamingQuery
    body: LandingDetector

    def awaitTermination(self, timeout: float | None = None):
        done = self.query.awaitTermination(timeout) if timeout is not None else self.query.awaitTermination()
        if timeout is None or done:
            self.body.flush()
        return done

    def stop(self) -> None:
        self.query.stop()

    def finish(self) -> None:
        """Process all that has landed, then stop a live query and take in the held hour."""
        self.query.processAllAvailable()
        self.query.stop()
        self.body.flush()


def detector_config(**kw) -> DetectorConfig:
    """Detector settings for landing lines: keyed by (file_path, line_no), hourly batches."""
    base = dict(width=LINE_WIDTH, batch_col="batch_no", id_cols=("file_path", "line_no"))
    base.update(kw)
    return DetectorConfig(**base)


def start(spark: SparkSession, root: str, tables: DetectorTables, config: DetectorConfig, *,
          checkpoint: str, path_prefix: str = "", sinks: tuple = (), trigger: dict | None = None,
          hourly: bool = True, max_files_per_trigger: int | None = None, folder: str | None = None,
          after_outputs: Callable | None = None, initial_model=None) -> LandingQuery:
    """Start the detector over the landing folders under ``root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 second"}`` live, ``{"availableNow": True}`` to drain
    what has landed). With ``hourly`` the data batch is the landing hour; without
    it, each micro-batch is one data batch, as a processing-time deployment runs.
    The returned handle's ``awaitTermination`` processes the held-back last hour
    once a drained stream stops.
    """
    det = Detector(spark, config, tables, initial_model=initial_model, sinks=sinks,
                   after_outputs=after_outputs)
    body = LandingDetector(det, width=config.width, hourly=hourly)
    files = landing_files(spark, root, path_prefix=path_prefix, folder=folder,
                          max_files_per_trigger=max_files_per_trigger)
    query = (files.writeStream.foreachBatch(body)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    return LandingQuery(query, body)


def ingest(spark: SparkSession, root: str, out: str, rejects: str, *, checkpoint: str,
           path_prefix: str = "", width: int = LINE_WIDTH, trigger: dict | None = None) -> StreamingQuery:
    """Stream landing files into a points table (valid lines) and a reject table."""

    def body(files: DataFrame, epoch: int) -> None:
        parsed = parse_lines(file_lines(files), width=width).persist()
        try:
            (parsed.where(F.col("reason").isNull())
             .select("file_path", "line_no", "folder", "host", "landed_at", "features")
             .write.mode("overwrite").parquet(f"{out}/epoch={epoch}"))
            (parsed.where(F.col("reason").isNotNull())
             .select("file_path", "line_no", "folder", "host", "landed_at", "value", "reason")
             .write.mode("overwrite").parquet(f"{rejects}/epoch={epoch}"))
        finally:
            parsed.unpersist()

    files = landing_files(spark, root, path_prefix=path_prefix)
    return (files.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
