"""The detector over a stream of typed readings (id, batch, role, features).

One streaming query carries training and monitor rows together; each
micro-batch validates its rows (invalid ones go to the reject table with their
reason), then runs the detector step, which folds training rows first, scores
and flags monitor rows, writes outputs, and commits the model last. Monitor rows
that arrive before any training are set aside in the quarantine table and the
stream keeps running.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.vectors import normalized_role
from ..plans.detector import Detector, DetectorConfig, DetectorTables
from ..sources.points import invalid_reason


@dataclass
class PointsDetector:
    """foreachBatch body for typed readings."""
    detector: Detector
    roles: tuple[str, ...] = ("train", "monitor")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        cfg = self.detector.config
        checked = batch.withColumn("reason", invalid_reason(cfg.features, cfg.role_col, cfg.width))
        (checked.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{self.detector.tables.rejects}/epoch={epoch}"))
        valid = (checked.where(F.col("reason").isNull()).drop("reason")
                 .withColumn(cfg.role_col, normalized_role(cfg.role_col))
                 .where(F.col(cfg.role_col).isin(*self.roles)))
        self.detector.process(valid, epoch, partitions=batch.rdd.getNumPartitions())


def start(stream: DataFrame, tables: DetectorTables, config: DetectorConfig, *, checkpoint: str,
          roles: tuple[str, ...] = ("train", "monitor"), trigger: dict | None = None,
          after_outputs: Callable | None = None, initial_model=None) -> StreamingQuery:
    """Start the detector over a streaming DataFrame of typed readings."""
    det = Detector(stream.sparkSession, config, tables, initial_model=initial_model,
                   after_outputs=after_outputs)
    return (stream.writeStream.foreachBatch(PointsDetector(det, roles))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Typed readings landing as parquet files, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
