"""Small batches start few tasks, and nothing is computed only to be counted."""

import datetime as dt
import glob

import pytest

from sketchwatch.operators import cuts
from sketchwatch.plans import detector
from sketchwatch.plans.detector import Detector, DetectorConfig, DetectorTables, read_results
from sketchwatch.streaming import landing
from sketchwatch.streaming.landing import LISTING_TASKS, SPARK_LISTING_TASKS, LandingDetector, detector_config, landing_files
from sketchwatch.streaming.points import PointsDetector

SCHEMA = "point_id bigint, batch_id bigint, role string, features array<double>"


def _feed(spark):
    return spark.createDataFrame([(i, i // 10, "train" if i < 10 else "monitor", [1.0, i % 7 / 9, i % 3 / 5, 0.0, 0.1, 0.0])
                                  for i in range(40)], SCHEMA)


def _detector(spark, scratch, **kw):
    return Detector(spark, DetectorConfig(width=6, k=2, l=3, **kw), DetectorTables(scratch))


def test_a_pass_over_few_rows_is_one_task(spark, scratch):
    found = _detector(spark, scratch)
    found.process(_feed(spark), 0)
    assert found._parts == 1
    assert read_results(spark, found.tables).count() == 30


def test_a_micro_batch_is_dealt_out_as_its_source(spark, scratch, monkeypatch):
    cached = []
    process = Detector._process
    monkeypatch.setattr(Detector, "_process", lambda self, rows, epoch: (cached.append(rows.rdd.getNumPartitions()), process(self, rows, epoch)))
    found = _detector(spark, scratch)
    PointsDetector(found)(_feed(spark).coalesce(2), 0)
    assert cached == [2] and read_results(spark, found.tables).count() == 30


@pytest.mark.parametrize("update, widest_shared, sums_wanted", [("deterministic", 64, 3), ("distributed", 64, 3), ("distributed", 5, 4)])
def test_ranked_batches_are_not_counted_by_partition(spark, scratch, monkeypatch, update, widest_shared, sums_wanted):
    monkeypatch.setattr(detector, "FULL_BLOCK_MAX_WIDTH", widest_shared)
    bounds = []
    for module in (detector, cuts, detector.subspace_eigenpairs.__globals__):
        names = module if isinstance(module, dict) else vars(module)
        sums = names["keyed_products"]
        monkeypatch.setitem(names, "keyed_products", lambda *a, sums=sums, **kw: bounds.append(kw.get("max_partitions")) or sums(*a, **kw))
    found = _detector(spark, scratch, update=update, threshold=None, fraction=0.2)
    found.process(_feed(spark), 0)
    assert len(bounds) == sums_wanted and None not in bounds
    assert read_results(spark, found.tables).where("is_outlier").count() == 6


def test_landing_files_are_opened_once(spark, scratch):
    opened = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            opened.add(batch.num_rows)
            yield batch

    files = [(f"/landing/{folder}/h/{hour}.txt", folder, "h", dt.datetime(2025, 6, 2, hour), "1 2 3 4 5 6\n1 2 2 4 5 x\n2 2 3 1 5 6")
             for hour in range(3) for folder in ("train", "monitor")]
    schema = "file_path string, folder string, host string, landed_at timestamp, text string"
    found = LandingDetector(Detector(spark, detector_config(width=6, k=2, l=3), DetectorTables(scratch)), width=6)
    found(spark.createDataFrame(files, schema).mapInArrow(read, schema), 0)
    found.flush()
    assert opened.value == len(files)
    assert read_results(spark, found.detector.tables, "batch_no").count() == 6
    rejects = spark.read.parquet(found.detector.tables.rejects)
    assert {r.value for r in rejects.collect()} == {"1 2 2 4 5 x"} and rejects.count() == 6


def test_many_landing_files_are_listed_by_few_tasks(spark, scratch):
    before = spark.conf.get(LISTING_TASKS, SPARK_LISTING_TASKS)
    try:
        spark.conf.set(LISTING_TASKS, SPARK_LISTING_TASKS)
        landing_files(spark, scratch)
        assert int(spark.conf.get(LISTING_TASKS)) == 2 * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_TASKS, "77")
        landing_files(spark, scratch)
        assert spark.conf.get(LISTING_TASKS) == "77"
    finally:
        spark.conf.set(LISTING_TASKS, before)


def test_large_outputs_are_written_by_all_cores(spark, monkeypatch):
    monkeypatch.setattr(detector, "ROWS_PER_WRITE_TASK", 30)
    cores = spark.sparkContext.defaultParallelism
    spread = detector._spread(_feed(spark), 40, 4, ["batch_id", "point_id"])
    assert spread.rdd.getNumPartitions() == min(4, cores) and spread.count() == 40
    assert detector._spread(_feed(spark), 300, 4, ["batch_id", "point_id"]).rdd.getNumPartitions() == 10


def test_many_landing_files_leave_few_files_of_rejects(spark, scratch, monkeypatch):
    """Each file, read by a task of its own, has a valid and an invalid line, both made up."""
    cached = []
    process = Detector._process
    monkeypatch.setattr(Detector, "_process", lambda self, rows, epoch: (cached.append(rows.rdd.getNumPartitions()), process(self, rows, epoch)))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(landing, "ROWS_PER_PASS_TASK", 13, raising=False)
    files = spark.range(0, 40, 1, 40).selectExpr(
        "concat('/landing/train/host/', id, '.txt') file_path", "'train' folder", "'host' host",
        "timestamp_seconds(1748822400 + 3600 * (id div 20)) landed_at", f"concat(id, '{' 1' * 15}', '\n', id, ' x') text")
    body = LandingDetector(Detector(spark, detector_config(), DetectorTables(scratch)))
    body(files, 0)
    rejects = f"{body.detector.tables.rejects}/epoch=0"
    assert spark.read.parquet(rejects).count() == 40
    assert 0 < len(glob.glob(f"{rejects}/part-*.parquet")) <= cores
    assert cached == [max(cores, 7)]
