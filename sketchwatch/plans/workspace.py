"""Where a job keeps its tables: the shared folder named by ``spark.checkpoint.dir``.

Detector runs write results, model versions, metrics and reject tables under a
folder of their own inside the shared checkpoint folder, so every executor and
a restarted driver can read them. Lineage is cut with reliable checkpoints in
the same place, never with executor-local storage.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, one is created only for a local master (as in
    tests); a cluster must configure ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        # setCheckpointDir appends a generated folder name; its parent is the shared folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="sketchwatch-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/sketchwatch/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The result survives the loss of any executor, unlike a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows made on the Spark driver, without starting Python on the executors to read them."""
    fields = to_arrow_schema(schema)
    columns = zip(*rows) if rows else ([] for _ in fields)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields), schema)


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI (other schemes are returned unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop filesystem of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def numbered_outputs(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers ``N`` of the outputs ``<path>/<name>=N``, those without rows included."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))


def mark_empty_output(spark: SparkSession, path: str) -> None:
    """Create an output folder holding only a ``_SUCCESS`` marker: an output that
    exists and has no rows. A metadata call on the filesystem, not a Spark job."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    fs.mkdirs(folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"), True).close()
