"""Tests that operations on stored outputs avoid redundant file scans."""

import pytest

from presstrace.config import Config
from presstrace.jobs import maintenance
from presstrace.jobs.batch import run_batch
from presstrace.sinks import parquet
from presstrace.sinks.outputs import Outputs
from presstrace.streaming.features import StreamingFeaturesJob
from tests.awkward import make_track_readings


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(
        spark, Config(robots=(1,), fields=("x", "y", "z")).stored_in(str(tmp_path))
    )


def track_rows_read(dataset, method_name="read"):
    """Patch a read method of the dataset and return an accumulator that counts the rows read through it."""
    rows_read = dataset.spark.sparkContext.accumulator(0)
    original_read = getattr(dataset, method_name)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        return df.mapInArrow(count_rows, df.schema)

    setattr(dataset, method_name, read_and_count)
    return rows_read


def test_deduplication_reads_features_once(spark, frame, outputs, tmp_path):
    run_batch(
        frame(make_track_readings(1) + make_track_readings(2)),
        outputs.config,
        only=["derived"],
    )
    rows_read = track_rows_read(outputs.derived)
    deduplicated_df = maintenance.deduplicate_derived(
        outputs, Outputs(spark, outputs.config.stored_in(f"{tmp_path}/clean"))
    )
    assert rows_read.value == deduplicated_df.count() == 6


def test_micro_batch_reads_bins_once_for_segments_and_once_for_features(
    spark, frame, outputs, tmp_path
):
    job = StreamingFeaturesJob(spark, str(tmp_path), outputs.config)
    rows_read = track_rows_read(job._bins, "matching")
    job.absorb(frame(make_track_readings(1)), "first")
    assert rows_read.value == 2 * job.read().count() == 6


def test_schema_merge_reads_one_file_per_write(spark, frame, tmp_path):
    for column, grouped in (("x", True), ("y", False)):
        df = frame([(1, 1.0), (2, 2.0)], f"run_uuid bigint, {column} double")
        parquet.append(df, f"{tmp_path}/a b", ["run_uuid"], grouped)
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path in tmp_path.glob("a b/run_uuid=2/*.parquet"):
        path.write_text("unreadable")
    merged_df = parquet.read(
        spark, f"{tmp_path}/a b", df.select("y").schema, merge_schema=True
    )
    assert merged_df.columns == ["y", "x", "run_uuid"]


def test_repair_reads_statistics_once(frame, outputs):
    run_batch(frame(make_track_readings(1) + make_track_readings(2)), outputs.config)
    run_batch(
        frame(make_track_readings(1, 4)), outputs.config, replace=True, only=["derived"]
    )
    rows_read = track_rows_read(outputs.statistics)
    maintenance.repair_statistics(outputs)
    assert rows_read.value == 2
