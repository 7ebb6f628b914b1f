"""Regression imputation of robot 2's missing pressing force from robot 1's force."""

import logging
from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.instants import to_micros, micros_between
from presstrace.functions.numeric import is_finite, sum_columns
from presstrace.learning.holdout import TEST, TRAIN, split
from presstrace.operators import ordered
from presstrace.operators.reshape import pivot_robots
from presstrace.schema import RUN_KEYS
from presstrace.sinks import parquet
from presstrace.workspace import checkpoint

log = logging.getLogger(__name__)

# Robot 2 lags robot 1 by a few bins, so the model uses robot 1's force at these lags, in bins.
_LAGS = range(4)
_INPUT_COLUMNS = [f"input_{lag}" for lag in _LAGS]
_MAX_NEIGHBOUR_OFFSET = timedelta(milliseconds=100)


def impute_and_report(bins: DataFrame, output_dir: str) -> DataFrame:
    """Return :func:`impute_opposing_force` and write :func:`compute_test_error` to ``quality`` in a new ``output_dir``."""
    imputed = impute_opposing_force(bins)
    metrics = parquet.write_and_read_back(
        compute_test_error(imputed), f"{output_dir}/quality"
    ).first()
    log.info(
        "stored the error of the estimated force in %s; on the test rows: %s",
        output_dir,
        metrics.asDict(),
    )
    return imputed


def impute_opposing_force(bins: DataFrame, num_refits: int = 2) -> DataFrame:
    """Return the ``split``, measured ``fz_2`` and ``predicted_fz_2`` for each run and bin with a finite ``fz_1``.

    The split is ``missing`` where ``fz_2`` is not finite. The model is linear in robot 1's lagged force and is fitted
    to the ``train`` rows only. It is refitted ``num_refits`` times, excluding rows with large residuals, since a few
    outliers would otherwise bias the fit. Without training rows it predicts zero.
    """
    rows = checkpoint(
        _with_lagged_inputs(bins).withColumn(
            "split", split(is_finite("fz_2"), "missing")
        )
    )
    training = rows.filter(F.col("split") == TRAIN).withColumn("label", F.col("fz_2"))
    prediction = F.lit(0.0)
    if not training.isEmpty():
        prediction, rmse = _fit_ridge_regression(training)
        for _ in range(num_refits):
            training = training.filter(
                F.abs(F.col("label") - prediction) <= 3 * rmse + 1e-3
            )
            prediction, rmse = _fit_ridge_regression(training)
    return rows.select(
        *RUN_KEYS, "time", "split", "fz_2", prediction.alias("predicted_fz_2")
    )


def compute_test_error(imputed: DataFrame) -> DataFrame:
    """Return one row of ``test`` metrics: row count, mean absolute error, and mean absolute force for comparison."""
    return imputed.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("predicted_fz_2") - F.col("fz_2"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs("fz_2")).alias("mean_absolute_force"),
    )


def _with_lagged_inputs(bins: DataFrame) -> DataFrame:
    """Build lag features from ``fz_1``, applying a three-point median filter to remove isolated spikes."""
    sliced = ordered.assign_overlapping_slices(
        bins, _MAX_NEIGHBOUR_OFFSET, _MAX_NEIGHBOUR_OFFSET
    ).repartition(*RUN_KEYS, ordered.SLICE_COL)
    wide = pivot_robots(
        sliced,
        ["fz"],
        [1, 2],
        [*RUN_KEYS, ordered.SLICE_COL, ordered.HOME_SLICE_COL, "time"],
    ).filter(is_finite("fz_1"))
    window = ordered.slice_window(RUN_KEYS)

    def get_lagged_force(lag: int) -> Column:
        is_near = F.abs(
            micros_between(F.lag("time", lag).over(window), "time")
        ) <= to_micros(_MAX_NEIGHBOUR_OFFSET)
        return F.when(is_near, F.lag("fz_1", lag).over(window)).otherwise(F.col("fz_1"))

    lagged = wide.withColumn(
        "recent", F.array(*(get_lagged_force(lag) for lag in range(-1, len(_LAGS) + 1)))
    )
    inputs = (
        F.sort_array(F.slice("recent", lag + 1, 3))[1].alias(name)
        for lag, name in zip(_LAGS, _INPUT_COLUMNS)
    )
    return lagged.filter(ordered.HOME_SLICE_COL).select(
        *RUN_KEYS, "time", "fz_2", *inputs
    )


def _fit_ridge_regression(training: DataFrame) -> tuple[Column, float]:
    """Fit a linear model and return its prediction expression and RMSE. A small L2 penalty keeps it solvable.

    Each column is scaled by its maximum absolute value, so that sums of squares cannot overflow.
    """
    columns = [*_INPUT_COLUMNS, "label"]
    scales = {
        name: max_abs or 1.0
        for name, max_abs in zip(
            columns, training.agg(*(F.max(F.abs(c)) for c in columns)).first()
        )
    }
    scaled = training.select(
        *((F.col(name) / scale).alias(name) for name, scale in scales.items())
    )
    assembled = VectorAssembler(
        inputCols=_INPUT_COLUMNS, outputCol="features"
    ).transform(scaled)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(assembled)
    terms = (
        float(weight) * (F.col(name) / scales[name])
        for weight, name in zip(model.coefficients, _INPUT_COLUMNS)
    )
    label_scale = scales["label"]
    return (
        label_scale * sum_columns([F.lit(model.intercept), *terms]),
        label_scale * model.summary.rootMeanSquaredError,
    )
