"""Velocity, acceleration and magnitudes of binned readings. Time is measured in milliseconds."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.functions.calculus import Stencil, central_difference, span_curvature
from presstrace.functions.instants import micros_between
from presstrace.functions.numeric import any_not_null, norm
from presstrace.functions.text import named
from presstrace.operators.ordered import (
    SLICE_COL,
    repartition_by_time_slice,
    with_neighbours,
)
from presstrace.operators.reshape import pivot_robots, unpivot_robots
from presstrace.schema import FORCE_FIELDS, POSITION_FIELDS, RUN_KEYS, TRACK_KEYS

DerivativeFormula = Callable[[Stencil, Stencil], Column]

VELOCITY = ("vx", "vy", "vz")
ACCELERATION = ("ax", "ay", "az")
_MAGNITUDES = {"f": FORCE_FIELDS, "v": VELOCITY, "a": ACCELERATION}


def feature_names(fields: Sequence[str] = DEFAULT_CONFIG.fields) -> list[str]:
    """Return the field names, followed by the derivatives and magnitudes that can be computed from them."""
    names = [
        *fields,
        *(
            prefix + axis
            for prefix in "va"
            for axis in POSITION_FIELDS
            if axis in fields
        ),
    ]
    return names + [
        name
        for name, components in _MAGNITUDES.items()
        if set(components) <= set(names)
    ]


def wide_feature_names(config: Config = DEFAULT_CONFIG) -> list[str]:
    """Return the value column names of the wide feature dataset, ordered by robot and then by feature."""
    return [
        f"{name}_{robot}"
        for robot in config.robots
        for name in feature_names(config.fields)
    ]


def motion_features(
    bins: DataFrame,
    fields: Sequence[str] = DEFAULT_CONFIG.fields,
    keys: Sequence[str] = TRACK_KEYS,
    acceleration: DerivativeFormula = span_curvature,
    with_previous: bool = False,
) -> DataFrame:
    """Compute the :func:`feature_names` columns for each bin from its adjacent non-empty bins, regardless of gaps.

    Derivatives are null for the first and last bin of a track, and where a neighbouring bin lacks the position.
    ``with_previous`` also adds ``previous``, a struct with the time and values of the previous bin.
    """
    with_samples = repartition_by_time_slice(bins, keys).withColumn(
        "_bin", F.struct("time", *map(named, fields))
    )
    sample_col_by_axis = {axis: "_bin" for axis in POSITION_FIELDS if axis in fields}
    features = _build_feature_columns(fields, sample_col_by_axis, acceleration)
    if with_previous:
        features.append(F.col("_bin_before").alias("previous"))
    return with_neighbours(with_samples, keys, ["_bin"]).select(
        *keys, "time", *features
    )


def compute_gap_tolerant_features(
    bins: DataFrame, keys: Sequence[str] = TRACK_KEYS
) -> DataFrame:
    """Compute :func:`motion_features` for the positions, using the nearest non-null neighbours on each axis."""
    sample_col_by_axis = {axis: f"_{axis}" for axis in POSITION_FIELDS}
    with_samples = repartition_by_time_slice(bins, keys).withColumns(
        {name: _position_sample([axis]) for axis, name in sample_col_by_axis.items()}
    )
    features = _build_feature_columns(
        POSITION_FIELDS, sample_col_by_axis, span_curvature
    )
    return with_neighbours(
        with_samples, keys, list(sample_col_by_axis.values())
    ).select(*keys, "time", *features)


def wide_features(
    bins: DataFrame, config: Config = DEFAULT_CONFIG, keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Build the wide feature dataset: one row per run and bin, with :func:`motion_features` suffixed by robot ID.

    Robots are pivoted before derivatives are computed. The pivot, the window and the write then share one shuffle
    by run and slice, which moves six values per robot instead of fifteen.
    """
    sliced = repartition_by_time_slice(bins, keys, config.file_span)
    wide_df = pivot_robots(
        sliced, config.fields, config.robots, [*keys, SLICE_COL, "time"]
    )
    samples, features = {}, []
    for robot in config.robots:
        samples[f"_bin_{robot}"] = _position_sample(config.fields, f"_{robot}")
        sample_col_by_axis = {
            axis: f"_bin_{robot}" for axis in POSITION_FIELDS if axis in config.fields
        }
        features += _build_feature_columns(
            config.fields, sample_col_by_axis, span_curvature, f"_{robot}"
        )
    return with_neighbours(wide_df.withColumns(samples), keys, list(samples)).select(
        *keys, "time", *features
    )


def unpivot_robot_features(
    wide_df: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot the feature dataset to one row per run, robot and bin, dropping rows with no measurements."""
    names = feature_names(config.fields)
    return unpivot_robots(wide_df, names, config.robots).select(
        *TRACK_KEYS, "time", *map(named, names)
    )


def _position_sample(fields: Sequence[str], suffix: str = "") -> Column:
    """Return a struct of the bin's time and the positions in ``fields``, or null if all fields are null."""
    values = {field: named(field + suffix) for field in fields}
    position_cols = (
        value.alias(name) for name, value in values.items() if name in POSITION_FIELDS
    )
    return F.when(any_not_null(values.values()), F.struct("time", *position_cols))


def _build_feature_columns(
    fields: Sequence[str],
    sample_col_by_axis: Mapping[str, str],
    acceleration: DerivativeFormula,
    suffix: str = "",
) -> list[Column]:
    """Build one robot's feature columns; ``sample_col_by_axis`` maps each axis to its sample column name."""
    values = {field: named(field + suffix) for field in fields}
    time_offsets = {
        sample_col: _neighbour_time_offsets(sample_col, own_row_only=bool(suffix))
        for sample_col in set(sample_col_by_axis.values())
    }
    for axis, sample_col in sample_col_by_axis.items():
        position = Stencil(
            named(f"{sample_col}_before")[axis],
            values[axis],
            named(f"{sample_col}_after")[axis],
        )
        values[f"v{axis}"] = central_difference(position, time_offsets[sample_col])
        values[f"a{axis}"] = acceleration(position, time_offsets[sample_col])
    names = feature_names(fields)
    for name in _MAGNITUDES.keys() & names[len(fields) :]:
        values[name] = norm(*(values[component] for component in _MAGNITUDES[name]))
    return [values[name].alias(name + suffix) for name in names]


def _neighbour_time_offsets(sample_col: str, own_row_only: bool) -> Stencil:
    """Return millisecond offsets to the row's neighbours. In a pivoted row, an absent robot's forward offset is null."""
    before, after = (
        micros_between("time", named(f"{sample_col}_{side}")["time"]) / 1000
        for side in ("before", "after")
    )
    return Stencil(
        before,
        F.lit(0.0),
        F.when(named(sample_col).isNotNull(), after) if own_row_only else after,
    )
