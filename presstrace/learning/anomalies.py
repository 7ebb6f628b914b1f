"""Multivariate anomaly detection on binned force and speed, per design and robot."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import is_finite, sum_columns
from presstrace.operators.joins import attach
from presstrace.schema import FORCE_FIELDS, RUN_KEYS, TRACK_KEYS
from presstrace.workspace import checkpoint

_GROUP_KEY = ("design_code", "robot_id")
# Below this determinant, the correlation matrix is too close to singular to invert reliably.
_MIN_DETERMINANT = 1e-6


def score_anomalies(
    features: DataFrame,
    designs: DataFrame,
    feature_cols: Sequence[str] = (*FORCE_FIELDS, "v"),
    threshold: float = 25.0,
    min_rows: int = 30,
) -> DataFrame:
    """Score bins with finite features by squared Mahalanobis distance from their group; flag those over ``threshold``.

    The score and flag are null for groups with fewer than ``min_rows`` bins or a non-invertible covariance matrix.
    """
    finite_rows = features.filter(is_finite(*feature_cols)).select(
        *TRACK_KEYS, "time", *feature_cols
    )
    samples = checkpoint(attach(finite_rows, designs, RUN_KEYS))
    scored = attach(
        samples, _fit_gaussians(samples, feature_cols, min_rows), _GROUP_KEY, "left"
    )
    # Whiten the deviations from the mean by forward substitution with the Cholesky factor.
    for i, name in enumerate(feature_cols):
        conditional_mean = sum_columns(
            [
                F.col(f"mean_{i}"),
                *(F.col(f"l_{i}_{j}") * F.col(f"unit_{j}") for j in range(i)),
            ]
        )
        scored = scored.withColumn(
            f"unit_{i}", (F.col(name) - conditional_mean) / F.col(f"l_{i}_{i}")
        )
    score = sum_columns(F.pow(f"unit_{i}", 2) for i in range(len(feature_cols)))
    return scored.select(
        *TRACK_KEYS,
        "time",
        "design_code",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def _fit_gaussians(
    samples: DataFrame, feature_cols: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the means ``mean_I`` and the covariance's Cholesky factor ``l_I_J`` for each group with a valid fit."""
    indices = range(len(feature_cols))
    lower_triangle = [(i, j) for i in indices for j in range(i + 1)]
    group_stats = samples.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("rows"),
        sum_columns(
            (F.min(name) == F.max(name)).cast("int") for name in feature_cols
        ).alias("constants"),
        *(F.avg(feature_cols[i]).alias(f"mean_{i}") for i in indices),
        *(
            F.covar_pop(feature_cols[i], feature_cols[j]).alias(f"cov_{i}_{j}")
            for i, j in lower_triangle
        ),
    )
    for i, j in lower_triangle:
        residual_cov = sum_columns(
            [
                F.col(f"cov_{i}_{j}"),
                *(-F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)),
            ]
        )
        group_stats = group_stats.withColumn(
            f"l_{i}_{j}",
            (
                F.sqrt(residual_cov)
                if i == j
                else F.try_divide(residual_cov, f"l_{j}_{j}")
            ),
        )
    determinant = math.prod(
        F.try_divide(F.pow(f"l_{i}_{i}", 2), f"cov_{i}_{i}") for i in indices
    )
    is_invertible = (F.col("constants") == 0) & (
        F.nanvl(determinant, F.lit(0.0)) >= _MIN_DETERMINANT
    )
    is_valid = (F.col("rows") >= min_rows) & is_invertible
    return group_stats.filter(is_valid).select(
        *_GROUP_KEY,
        *(f"mean_{i}" for i in indices),
        *(f"l_{i}_{j}" for i, j in lower_triangle),
    )
