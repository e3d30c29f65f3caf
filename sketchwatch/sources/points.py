"""Typed readings: validation, de-duplication and roles.

A reading is valid when its feature array is non-null with exactly ``width``
non-null finite values and its role, trimmed and lower-cased, is ``train`` or
``monitor``. Invalid readings are quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import is_finite_vector, normalized_role

TELEMETRY_WIDTH = 16
ROLES = ("train", "monitor")


def table(spark, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invalid_reason(features="features", role="role", width: int = TELEMETRY_WIDTH) -> Column:
    """First reason a reading cannot be scored, or null when it is valid."""
    f = F.col(features) if isinstance(features, str) else features
    r = normalized_role(role)
    return (F.when(f.isNull(), F.lit("null_features"))
            .when(F.size(f) != width, F.lit("wrong_width"))
            .when(F.exists(f, lambda x: x.isNull()), F.lit("null_element"))
            .when(F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))),
                  F.lit("not_finite"))
            .when(r.isNull() | ~r.isin(*ROLES), F.lit("bad_role")))


def valid_features(features="features", width: int = TELEMETRY_WIDTH) -> Column:
    return is_finite_vector(features, width)


def valid_points(points: DataFrame, width: int = TELEMETRY_WIDTH, id_col: str = "point_id",
                 role: str | None = None) -> DataFrame:
    """Valid readings once per id, with ``role`` normalized to 'train' / 'monitor'.

    ``role`` restricts to one role. Copies of an id are exact, so any one is kept.
    """
    out = (points.where(valid_features("features", width))
           .withColumn("role", normalized_role("role"))
           .where(F.col("role").isin(*ROLES)))
    if role is not None:
        out = out.where(F.col("role") == role)
    return out.dropDuplicates([id_col])


def valid_feature_rows(points: DataFrame, width: int = TELEMETRY_WIDTH, id_col: str = "point_id",
                       role: str | None = None) -> DataFrame:
    """Readings with valid features once per id, optionally of one role; the role
    itself is not required to be valid unless ``role`` is given."""
    out = points.where(valid_features("features", width))
    if role is not None:
        out = out.where(normalized_role("role") == role)
    return out.dropDuplicates([id_col])
