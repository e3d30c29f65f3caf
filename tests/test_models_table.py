"""Model versions: the version in force, audit statuses, and round trips."""

import datetime as dt

import numpy as np

from sketchwatch.operators.update import SubspaceModel, fold_gram
from sketchwatch.sources.models import (MODEL_SCHEMA, audit_versions, load_in_force, read_versions,
                                        versions_in_force, write_versions)

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def version(mid, run, batch, minutes, committed=True, basis_ok=True, m=4, k=1, l=2):
    basis = [[1.0, 0.0, 0.0, 0.0]] if basis_ok else None
    state = [[1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0]]
    return (mid, run, "deterministic", batch, batch + 1, batch, m, k, l, [1.0, 0.0], basis, state,
            committed, T0 + dt.timedelta(minutes=minutes))


def test_in_force_and_audit(spark):
    rows = [version(1, "a", 0, 0), version(2, "a", 1, 5), version(3, "a", 1, 9),
            version(4, "a", 2, 10, committed=False), version(5, "a", 3, 11, basis_ok=False),
            version(6, "b", 0, 0, basis_ok=False)]
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    force = {r["run_name"]: r["model_id"] for r in versions_in_force(df).collect()}
    assert force == {"a": 3}
    status = {r["model_id"]: r["status"] for r in audit_versions(df).collect()}
    assert status == {1: "superseded", 2: "replaced", 3: "in_force", 4: "uncommitted", 5: "corrupt",
                      6: "corrupt"}
    assert load_in_force(df, "b") is None
    assert load_in_force(df, "a", before_batch=1).batch_id == 0


def test_write_and_reload(spark, scratch):
    m = fold_gram(SubspaceModel.empty("deterministic", 5), np.diag([4.0, 3.0, 1.0, 0, 0]))
    m = m.with_counters(batch_id=7, detect_seq=2)
    path = f"{scratch}/models"
    write_versions(spark, [m], "run", path)
    write_versions(spark, [m], "run", path)
    df = read_versions(spark, path)
    assert df.count() == 1
    back = load_in_force(df, "run")
    assert back.batch_id == 7 and back.detect_seq == 2 and back.n_updates == 1
    assert np.allclose(back.projector(), m.projector())
    assert np.allclose(back.sketch_gram(), m.sketch_gram())
