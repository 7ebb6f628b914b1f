"""Test reports that have no exact SQL equivalent against brute-force implementations or error bounds."""

import itertools
import math
import random

import numpy as np
import pytest

from presstrace.analytics.baselines import compute_sigma_clipped_baselines
from presstrace.analytics.force import add_smoothed_force
from presstrace.analytics.usage import join_sessions
from presstrace.operators import cadence
from presstrace.operators.regions import label_regions
from presstrace.operators.simplify import simplify_paths
from presstrace.plans import features, pressing, profiles, sensors, statements, tables
from tests import textbook
from tests.awkward import HOUR, LARGE_RUN_ID, MINUTE, MS, SECOND
from tests.compare import to_pandas, to_sorted_tuples, assert_same_rows, run_sql


@pytest.mark.parametrize("section_points", [None, 40])
def test_simplified_paths_stay_within_tolerance_with_few_points(
    spark, awkward_dir, section_points
):
    if section_points:
        simplified_df = simplify_paths(
            tables.load_bins(spark, awkward_dir), section_points=section_points
        )
    else:
        simplified_df = features.trajectory_simplify(spark, awkward_dir)
    simplified_rows = to_sorted_tuples(simplified_df)
    sql = f"SELECT run_uuid, robot_id, time, x, y, z FROM {statements.BINS} WHERE isfinite(x + y + z)"
    original_rows = to_sorted_tuples(run_sql(sql, awkward_dir))
    assert len(set(simplified_rows) & set(original_rows)) == len(simplified_rows)
    reference_count = 0
    for _, rows in itertools.groupby(original_rows, key=lambda row: row[:2]):
        rows = list(rows)
        points, retained_indices = np.array([row[3:] for row in rows]), [
            i for i, row in enumerate(rows) if row in simplified_rows
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(rows) - 1)
        for start, stop in itertools.pairwise(retained_indices):
            assert all(
                textbook.distance_to_segment(p, points[start], points[stop]) <= 0.5
                for p in points[start:stop]
            )
        reference_count += len(textbook.douglas_peucker(points, 0.5))
    assert len(simplified_rows) <= (
        1.05 * reference_count if section_points else reference_count
    )


@pytest.mark.parametrize(
    "x, y, corners",
    [
        ("id / 100", "id / 300", []),
        ("5D", "5D", []),
        ("least(id, 90000) / 100", "greatest(id, 90000) / 100", [90_000]),
    ],
    ids=["straight", "resting", "one_corner"],
)
def test_long_path_simplifies_to_endpoints_and_corners(spark, x, y, corners):
    key_columns = "1 run_uuid, 1 robot_id, timestamp_millis(10 * id) time"
    path_df = spark.sql(f"SELECT {key_columns}, {x} x, {y} y, 0D z FROM range(100000)")
    assert [
        time // (10 * MS)
        for (time,) in to_sorted_tuples(simplify_paths(path_df).select("time"))
    ] == [0, *corners, 99_999]


def test_hotspot_regions_match_connected_components(spark, awkward_dir):
    cells = to_pandas(run_sql(pressing.WORKSPACE_FORCE_MAP_SQL, awkward_dir)).query(
        "mean_f >= 500"
    )
    expected = []
    for robot_id, hot_cells in cells.groupby("robot_id"):
        peaks = dict(zip(zip(hot_cells.cell_x, hot_cells.cell_y), hot_cells.max_f))
        labels = textbook.label_connected_components(peaks)
        for cell, region in labels.items():
            region_peaks = [
                peaks[other_cell]
                for other_cell, label in labels.items()
                if label == region
            ]
            expected.append(
                (robot_id, *cell, *region, len(region_peaks), max(region_peaks))
            )
    assert to_sorted_tuples(
        pressing.force_hotspot_regions(spark, awkward_dir)
    ) == sorted(expected)


def test_regions_merge_across_tile_boundaries(frame):
    rng = random.Random(1)
    random_cells = {
        (rng.randrange(-14, 14), rng.randrange(-14, 14)) for _ in range(330)
    }
    cells = sorted(random_cells | {(20 + step, -step) for step in range(40)})
    cells_df = frame(
        [(1, *cell) for cell in cells] + [(2, *cells[-1])],
        "robot_id bigint, cell_x bigint, cell_y bigint",
    )
    expected = [
        (1, *cell, *region)
        for cell, region in textbook.label_connected_components(cells).items()
    ] + [(2, *cells[-1], *cells[-1])]
    assert (
        to_sorted_tuples(label_regions(cells_df, ["robot_id"], tile_size=6)) == expected
    )


def test_dtw_distance_to_first_run_of_each_design(spark, awkward_dir):
    sql = f"SELECT * FROM {statements.FORCES} JOIN {statements.DESIGNS} USING (run_uuid) WHERE robot_id = 1"
    sorted_bins = to_pandas(run_sql(sql, awkward_dir)).sort_values(["time", "run_uuid"])
    expected = []
    for design, bins in sorted_bins.groupby("design_code"):
        forces = bins.groupby("run_uuid").f
        curves = {
            run: f.groupby(50 * np.arange(len(f)) // len(f)).mean().tolist()
            for run, f in forces
        }
        first_run = bins.run_uuid.iloc[0]
        for run, curve in curves.items():
            expected.append(
                (
                    run,
                    design,
                    first_run,
                    pytest.approx(textbook.dtw_distance(curve, curves[first_run])),
                )
            )
    assert to_sorted_tuples(
        pressing.run_warping_distance(spark, awkward_dir)
    ) == sorted(expected)


def test_slowest_cadence_is_independent_of_run_slicing(spark, awkward_dir):
    raw_df = tables.table(spark, awkward_dir)
    large_runs = cadence.find_large_runs(raw_df, most_rows=1000)
    assert (
        LARGE_RUN_ID in large_runs
        and 8 not in large_runs
        and cadence.find_large_runs(raw_df, most_rows=1, most_runs=3) is None
    )
    for sliced_runs in (None, [], large_runs):
        cadence_df = cadence.compute_slowest_cadence(
            tables.readings(spark, awkward_dir), sliced_runs=sliced_runs
        )
        assert_same_rows(
            cadence_df, run_sql(profiles.RECOMMEND_BIN_WIDTH_SQL, awkward_dir)
        )


def test_sigma_clipping_of_chunked_channels_matches_reference_sql(spark, awkward_dir):
    baselines_df = compute_sigma_clipped_baselines(
        tables.readings(spark, awkward_dir), pack_size=100
    )
    assert_same_rows(
        baselines_df, run_sql(sensors.SIGMA_CLIPPED_BASELINE_SQL, awkward_dir)
    )


def test_sigma_clipping_keeps_boundary_values_for_any_channel_length(spark):
    # With 10% of the values at one level and 90% at another, the 10% lie exactly three standard deviations from the mean.
    readings_df = spark.sql(
        """SELECT size AS run_uuid, 1 robot_id, 'fz' field, if(id % 10 = 0, 812.301D, 812.3D) value
        FROM range(300000) LATERAL VIEW explode(array(10, 100000, 100010, 300000)) AS size WHERE id < size"""
    )
    baselines_df = compute_sigma_clipped_baselines(readings_df).select(
        "readings", "kept", "rounds", "clipped_mean", "clipped_stddev"
    )
    expected_stats = pytest.approx(812.3001, abs=1e-9), pytest.approx(0.0003)
    assert to_sorted_tuples(baselines_df) == [
        (size, size, 0, *expected_stats) for size in (10, 100_000, 100_010, 300_000)
    ]


def test_sigma_clipping_stops_at_max_iterations_and_preserves_constant_channel(frame):
    channels = {
        "fx": [0.0, 1.0] * 20 + [1e2, 1e4, 1e6, 1e8],
        "fy": [0.0, 1.0] * 20 + [1e2, 1e4],
        "fz": [0.1] * 7,
    }
    rows = [
        (1, 1, field, value) for field, values in channels.items() for value in values
    ]
    readings_df = frame(
        rows, "run_uuid bigint, robot_id bigint, field string, value double"
    )
    unconverged, converged, constant = (
        row[4:]
        for row in to_sorted_tuples(
            compute_sigma_clipped_baselines(readings_df, most_passes=3)
        )
    )
    assert (
        unconverged[:2] == (41, 3)
        and converged == pytest.approx((40, 2, 0.5, 0.5))
        and constant == (7, 0, 0.1, 0.0)
    )


def test_smoothing_propagates_force_spike_across_blocks_and_slices(frame):
    times = range(280_000, 320_000, 70)
    forces = [1e150 if i == 100 else 5.0 + i % 3 for i in range(len(times))]
    decay = math.exp(-70 / 50)
    expected = list(
        itertools.accumulate(
            forces, lambda acc, force: decay * acc + (1 - decay) * force
        )
    )
    rows = [(1, 1, time * MS, force) for time, force in zip(times, forces)] + [
        (2, 1, time * MS, 0.1) for time in times
    ]
    bins_df = frame(rows, "run_uuid bigint, robot_id bigint, time timestamp, f double")
    smoothed = [row[-1] for row in to_sorted_tuples(add_smoothed_force(bins_df))]
    assert smoothed[: len(times)] == pytest.approx(expected, rel=1e-9)
    assert set(smoothed[len(times) :]) == {0.1}


def test_sessions_merge_across_hours_and_include_nested_spans(frame):
    long_span = (HOUR - 1, 3 * HOUR - 1)
    nested_span = (HOUR + MINUTE, HOUR + MINUTE)
    adjacent_span = (3 * HOUR + SECOND - 1,) * 2
    isolated_spans = [(0, 0), (MINUTE, MINUTE + 5), (3 * HOUR + 2 * SECOND,) * 2]
    rows = [
        (1, 1, *span, 1)
        for span in (long_span, nested_span, adjacent_span, *isolated_spans)
    ]
    schema = "run_uuid bigint, robot_id bigint, start_time timestamp, stop_time timestamp, readings bigint"
    sessions_df = join_sessions(frame(rows, schema)).select(
        "start_time", "stop_time", "readings"
    )
    assert to_sorted_tuples(sessions_df) == sorted(
        [(long_span[0], adjacent_span[1], 3), *((*span, 1) for span in isolated_spans)]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = data_root / "sf0.1"
    sql = f"SELECT robot_id, field, value FROM {statements.MEASUREMENTS} WHERE isfinite(value)"
    groups = to_pandas(run_sql(sql, data_dir)).groupby(["robot_id", "field"]).value
    estimates = to_sorted_tuples(profiles.value_quantiles_approx(spark, str(data_dir)))
    assert len(estimates) == groups.ngroups
    for robot_id, field, count, *quantiles in estimates:
        values = np.sort(groups.get_group((robot_id, field)))
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            rank = math.ceil(probability * count)
            tolerance = math.ceil(count / 1000)
            assert estimate in values[max(rank - 1 - tolerance, 0) : rank + tolerance]


def test_size_estimates_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact_counts_sql = f"""
        SELECT time::DATE AS day, count(*) AS readings, count(DISTINCT run_uuid) AS runs,
            count(DISTINCT (run_uuid, epoch_us(time) // 10000)) AS bins
        FROM {statements.MEASUREMENTS} GROUP BY ALL"""
    expected = [
        (
            day,
            num_readings,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        )
        for day, num_readings, *counts in to_sorted_tuples(
            run_sql(exact_counts_sql, data_dir)
        )
    ]
    assert (
        to_sorted_tuples(profiles.derived_size_estimate(spark, str(data_dir)))
        == expected
    )
