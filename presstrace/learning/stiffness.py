"""Linear regression of pressing force on depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import is_finite
from presstrace.operators.joins import attach
from presstrace.schema import RUN_KEYS


def fit_force_depth_lines(
    bins: DataFrame, sheets: DataFrame, robot_id: int = 1
) -> DataFrame:
    """Fit ``fz = intercept + slope * depth`` by least squares per material and thickness, where depth is ``-z``.

    Uses only the given robot's bins below the surface and omits groups with fewer than two distinct depths.
    ``r2`` is the coefficient of determination, and is null if the force is constant.
    """
    pressing_bins = bins.filter(
        (F.col("robot_id") == robot_id) & is_finite("z", "fz") & (F.col("z") < 0)
    )
    samples = attach(
        pressing_bins.select(*RUN_KEYS, "time", "fz", (-F.col("z")).alias("depth")),
        sheets,
        RUN_KEYS,
    )
    covariance = F.covar_pop("depth", "fz")
    slope = F.try_divide(covariance, F.var_pop("depth"))
    return (
        samples.groupBy("material", "thickness_mm")
        .agg(
            (F.min("depth") < F.max("depth")).alias("has_line"),
            F.count("*").alias("bins"),
            slope.alias("slope"),
            (F.avg("fz") - slope * F.avg("depth")).alias("intercept"),
            F.when(
                F.min("fz") < F.max("fz"),
                F.try_divide(slope * covariance, F.var_pop("fz")),
            ).alias("r2"),
        )
        .filter("has_line")
        .drop("has_line")
    )
