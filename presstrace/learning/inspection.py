"""Prediction of workpiece inspection failures from each run's readings."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import finite_or_null, norm
from presstrace.learning.holdout import TEST, TRAIN, split
from presstrace.operators import ordered
from presstrace.operators.reshape import pivot_robots
from presstrace.schema import FIELDS, FORCE_FIELDS, POSITION_FIELDS, RUN_KEYS
from presstrace.sinks import parquet
from presstrace.workspace import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("chatter", "tool_gap", "force_level", "duration")

# Offset in N added to the denominator of the relative force change, so noise near zero does not count as chatter.
_FORCE_FLOOR = 20.0


def train_and_save_model(
    bins: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Fit the model and save it as ``model`` in a new ``model_dir``, alongside the :func:`compute_test_metrics` output.

    Returns every run with its ``split``, its ``failed`` label and its ``fail_probability``.
    """
    runs = build_labelled_runs(bins, labels)
    model = fit_failure_model(runs)
    model.save(f"{model_dir}/model")
    scored = score_runs(model, runs)
    metrics = parquet.write_and_read_back(
        compute_test_metrics(scored), f"{model_dir}/quality"
    ).first()
    log.info(
        "stored the failure model in %s; on the test runs: %s",
        model_dir,
        metrics.asDict(),
    )
    return scored.select(*RUN_KEYS, "split", "failed", "fail_probability")


def predict_failures(bins: DataFrame, model_dir: str) -> DataFrame:
    """Predict each run's ``fail_probability`` with the model :func:`train_and_save_model` saved in ``model_dir``."""
    return score_runs(
        PipelineModel.load(f"{model_dir}/model"), extract_run_features(bins)
    ).select(*RUN_KEYS, "fail_probability")


def extract_run_features(
    bins: DataFrame, robots: tuple[int, int] = (1, 2)
) -> DataFrame:
    """Compute :data:`FEATURES` per run, null where sensor data is missing. Log scaling and clipping dampen outliers.

    ``chatter`` is the relative change of the pressing force from bin to bin, and ``tool_gap`` the distance between the
    two tools.
    """
    wide = pivot_robots(
        ordered.repartition_by_time_slice(bins, RUN_KEYS),
        FIELDS,
        robots,
        [*RUN_KEYS, ordered.SLICE_COL, "time"],
    )
    gap = finite_or_null(
        norm(
            *(
                F.col(f"{axis}_{robots[0]}") - F.col(f"{axis}_{robots[1]}")
                for axis in POSITION_FIELDS
            )
        )
    )
    force = F.coalesce(
        *(
            finite_or_null(norm(*(f"{axis}_{robot}" for axis in FORCE_FIELDS)))
            for robot in robots
        )
    )
    sample = F.struct(
        "time",
        *(f"fz_{robot}" for robot in robots),
        gap.alias("gap"),
        force.alias("force"),
    )
    force_changes = []
    for robot in robots:
        current_fz = F.col(f"bin.fz_{robot}")
        previous_fz = F.col(f"bin_before.fz_{robot}")
        force_changes.append(
            F.log(
                F.tanh(
                    F.abs(
                        finite_or_null(
                            (current_fz - previous_fz)
                            / (F.abs(current_fz) + _FORCE_FLOOR)
                        )
                    )
                )
                + 0.01
            )
        )
    return (
        ordered.with_neighbours(wide.withColumn("bin", sample), RUN_KEYS, ["bin"])
        .groupBy(*RUN_KEYS)
        .agg(
            F.avg(F.coalesce(*force_changes)).alias("chatter"),
            F.avg(F.log1p("bin.gap")).alias("tool_gap"),
            F.avg(F.log1p("bin.force")).alias("force_level"),
            F.log(F.count("*")).alias("duration"),
        )
    )


def build_labelled_runs(bins: DataFrame, labels: DataFrame) -> DataFrame:
    """Return :func:`extract_run_features` with ``failed`` and a ``split`` of ``train``, ``test`` or ``unlabelled``."""
    runs = extract_run_features(bins).join(labels, list(RUN_KEYS), "left")
    return checkpoint(
        runs.withColumn("split", split(F.isnotnull("failed"), "unlabelled"))
    )


def fit_failure_model(runs: DataFrame, reg_param: float = 0.02) -> PipelineModel:
    """Fit a logistic regression to the ``train`` runs, imputing missing features with the training mean.

    If either class has no training examples, return a constant model that predicts the Laplace-smoothed failure
    rate for every run.
    """
    training = runs.filter(F.col("split") == TRAIN).withColumn(
        "label", F.col("failed").cast("double")
    )
    run_count, failure_count, *means = training.agg(
        F.count("*"), F.count_if("failed"), *map(F.avg, FEATURES)
    ).first()
    if failure_count in (0, run_count):
        failure_rate = (failure_count + 1) / (run_count + 2)
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, {1 - failure_rate}D AS passing, {failure_rate}D AS failing FROM __THIS__"
        )
        return PipelineModel(
            [
                constant_predictor,
                VectorAssembler(
                    inputCols=["passing", "failing"], outputCol="probability"
                ),
            ]
        )
    imputation_sql = ", ".join(
        f"coalesce({name}, {mean or 0.0}D) AS known_{name}"
        for name, mean in zip(FEATURES, means)
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"known_{name}" for name in FEATURES], outputCol="features"
        ),
    ]
    classifier = LogisticRegression(regParam=reg_param).fit(
        PipelineModel(preprocessing_stages).transform(training)
    )
    return PipelineModel([*preprocessing_stages, classifier])


def score_runs(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add ``fail_probability`` to the output of :func:`extract_run_features`, using a newly fitted or loaded model."""
    return model.transform(runs).select(
        *runs.columns, vector_to_array("probability")[1].alias("fail_probability")
    )


def compute_test_metrics(scored: DataFrame) -> DataFrame:
    """Return one row of ``test`` metrics: run count, failure count, Brier score and exact ROC AUC."""
    failed = F.col("failed")
    counts_by_score = (
        scored.filter(F.col("split") == TEST)
        .groupBy(F.col("fail_probability").alias("level"))
        .agg(
            F.count_if(failed).alias("bad"),
            F.count_if(~failed).alias("good"),
            F.sum(F.pow(F.col("fail_probability") - failed.cast("double"), 2)).alias(
                "error"
            ),
        )
    )
    sliced = ordered.assign_range_slices(counts_by_score, [], ["level"])
    cumulative = ordered.with_running_sums(
        sliced, [], {"good_so_far": F.col("good")}, ["level"]
    )
    ranked = cumulative.withColumn(
        "outranked", F.col("good_so_far") - F.col("good") / 2
    )
    failure_count, pass_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("bad", "good")
    )
    return ranked.agg(
        (failure_count + pass_count).alias("test_runs"),
        failure_count.alias("failed_runs"),
        F.try_divide(F.sum("error"), failure_count + pass_count).alias("brier_score"),
        F.try_divide(
            F.sum(F.col("bad") * F.col("outranked")),
            failure_count.cast("double") * pass_count,
        ).alias("area_under_roc"),
    )
