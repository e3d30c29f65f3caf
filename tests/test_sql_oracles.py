"""Each job whose result SQL can state is compared with its DuckDB reference query,
on the regular tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from sketchwatch.operators import labels as LB
from sketchwatch.plans import catalog as C
from sketchwatch.plans import telemetry as T
from sketchwatch.sources import launch, lines, matrices, models
from sql_compare import compare_query

CASES = {
    "parse": (C.parse_vectors, lines.PARSED_LINES_SQL),
    "reject_counts": (C.reject_reason_counts, lines.REJECT_COUNTS_SQL),
    "rejects_by_host": (C.rejects_by_host, lines.REJECTS_BY_HOST_SQL),
    "dedupe": (C.dedupe_vector_lines, lines.COLLAPSED_DELIVERIES_SQL),
    "batch_profile": (C.lines_batch_profile, lines.BATCH_PROFILE_SQL),
    "entries": (C.matrix_entries, matrices.ENTRIES_SQL),
    "dense": (C.sparse_to_dense, matrices.DENSE_ROWS_SQL),
    "transpose": (C.transpose_matrix, matrices.TRANSPOSE_SQL),
    "column_gram": (C.matrix_gram, matrices.COLUMN_GRAM_SQL),
    "normalize": (T.normalized_points, T.NORMALIZED_POINTS_SQL),
    "training_gram": (T.training_gram, T.TRAINING_GRAM_SQL),
    "training_shape": (T.training_shape, T.TRAINING_SHAPE_SQL),
    "invalid_points": (T.validate_feed, T.INVALID_POINTS_SQL),
    "duplicates": (T.duplicate_points, T.DUPLICATE_POINTS_SQL),
    "late": (T.late_arrival_report, T.LATE_ARRIVALS_SQL),
    "untrained": (T.untrained_monitor_rows, T.UNTRAINED_SQL),
    "saved_scores": (T.scores_with_saved_model, T.SAVED_MODEL_SCORES_SQL),
    "saved_split": (T.split_with_saved_model, T.SAVED_MODEL_SPLIT_SQL),
    "saved_percentage": (T.percentage_with_saved_model, T.SAVED_MODEL_PERCENTAGE_SQL),
    "accepted": (T.accepted_rows, T.ACCEPTED_ROWS_SQL),
    "rescore": (T.rescore_all_runs, T.RESCORE_SQL),
    "in_force": (C.latest_committed_model, models.IN_FORCE_SQL),
    "audit": (C.model_version_audit, models.AUDIT_SQL),
    "current_labels": (C.current_point_labels, LB.CURRENT_LABELS_SQL),
    "conflicts": (C.point_label_conflicts, LB.LABEL_CONFLICTS_SQL),
    "launch": (C.launch_requests, launch.VALIDATE_ARGS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_reference_sql(spark, data_root, tables, case):
    query, sql = CASES[case]
    ok, msg = compare_query(spark, os.path.join(data_root, tables), query, sql)
    assert ok, msg
