"""Tests that each query with a reference DuckDB statement returns the same rows as that statement."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from presstrace.plans.catalog import QUERIES, STATEMENTS
from presstrace.session import temporary_settings
from tests.awkward import write_table
from tests.compare import assert_same_rows, run_sql
from tests.conftest import LARGE_TABLE_CONF

# Together, these queries cover every table in the plant dataset.
PLANT_DATA_QUERIES = [
    "etl_derived_dataset",
    "etl_delivery_log",
    "etl_legacy_export",
    "ingest_json_messages",
    "ingest_csv_exports",
    "downsample_generic_events",
    "calibrated_readings",
    "statistics_join_assignments",
]

# On large inputs, these queries switch join strategy or split their rows into multiple ranges.
SIZE_DEPENDENT_QUERIES = [
    "calibrated_readings",
    "design_force_envelope",
    "downsample_auto_width",
    "etl_replace_runs",
    "force_overload_episodes",
    "gateway_latency",
    "late_data_impact",
    "robot_run_switches",
    "sql_over_statistics",
    "statistics_upsert",
    "tool_odometer",
]

CASES = [
    *(("awkward", name) for name in STATEMENTS),
    *(("plant", name) for name in PLANT_DATA_QUERIES),
    *(("as_if_large", name) for name in SIZE_DEPENDENT_QUERIES),
]


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    """Map each test dataset to its directory. The plant sample is included only if TEST_DATA_DIR is set."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        write_table(empty_dir, path.stem, pq.read_schema(path), [])
    generated_dirs = {
        "awkward": awkward_dir,
        "as_if_large": awkward_dir,
        "empty": empty_dir,
    }
    return generated_dirs | (
        {"plant": Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because each uses only one core on tables this small."""

    def run_query(tables: str, name: str):
        session = spark.newSession()
        with temporary_settings(
            session, LARGE_TABLE_CONF if tables == "as_if_large" else {}
        ):
            return QUERIES[name](session, str(folders[tables])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(6)
    runnable_cases = [case for case in selected_cases if case["tables"] in folders]
    yield {
        (case["tables"], case["name"]): thread_pool.submit(run_query, **case)
        for case in runnable_cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_reference_sql(request, runs, folders, tables, name):
    if tables == "plant":
        request.getfixturevalue("data_root")
    expected = run_sql(STATEMENTS[name], folders[tables])
    assert expected.num_rows > 0
    assert_same_rows(runs[tables, name].result(), expected)


@pytest.mark.parametrize("tables, name", [("empty", name) for name in QUERIES])
def test_query_handles_empty_input(runs, folders, tables, name):
    result = runs[tables, name].result()
    if name in STATEMENTS:
        assert_same_rows(result, run_sql(STATEMENTS[name], folders[tables]))
    else:
        assert result.num_rows == (24 if name == "schema_check" else 0)
