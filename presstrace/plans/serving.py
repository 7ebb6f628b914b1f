"""Queries over the stored outputs: SQL views, date partitions and time ranges."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from presstrace.analytics.usage import rank_by_distance
from presstrace.config import DEFAULT_CONFIG
from presstrace.jobs.batch import run_batch
from presstrace.operators.kinematics import feature_names
from presstrace.plans import statements as sql
from presstrace.plans.tables import create_empty_outputs, table
from presstrace.sinks.outputs import Outputs


def sql_over_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return robot 1's first three feature rows in the largest run, pruning the outer scan to that run's files."""
    return _stored(spark, data_dir, "derived").query(f"""
        SELECT run_uuid, time, {", ".join(f"{name}_1" for name in feature_names())}
        FROM derived
        WHERE run_uuid = (SELECT run_uuid FROM derived GROUP BY run_uuid ORDER BY count(*) DESC, run_uuid LIMIT 1)
            AND coalesce(x_1, y_1, z_1, fx_1, fy_1, fz_1) IS NOT NULL
        ORDER BY time LIMIT 3
        """)


SQL_OVER_DERIVED_SQL = f"""
WITH features AS {sql.features_from(sql.BINS)}
SELECT run_uuid, time, {sql.expand_template("@ AS @_1", sql.FEATURES)} FROM features
WHERE robot_id = 1
    AND run_uuid = (SELECT run_uuid FROM features GROUP BY 1 ORDER BY count(DISTINCT time) DESC, run_uuid LIMIT 1)
ORDER BY time LIMIT 3
"""


def sql_over_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all stored statistics with SQL and rank them by distance for each robot."""
    statistics = _stored(spark, data_dir, "statistics").query(
        "SELECT * EXCEPT (total_runtime) FROM statistics"
    )
    return rank_by_distance(statistics)


SQL_OVER_STATISTICS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY robot_id ORDER BY total_distance DESC NULLS LAST, run_uuid) AS distance_rank
FROM {sql.STATISTICS}
"""


def derived_per_robot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feature dataset through the SQL view that has a separate row for each robot."""
    return _stored(spark, data_dir, "derived").query("SELECT * FROM derived_per_robot")


DERIVED_PER_ROBOT_VIEW_SQL = f"SELECT * FROM {sql.features_from(sql.BINS)}"


def derived_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features partitioned by run and UTC date, and return each partition's row count and time range."""
    return _stored(spark, data_dir, "derived", by_date=True).query("""
        SELECT run_uuid, bin_date, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
        FROM derived GROUP BY run_uuid, bin_date
        """)


DERIVED_BY_DATE_SQL = f"""
SELECT run_uuid, time::DATE AS bin_date, count(DISTINCT time) AS row_count,
    min(time) AS first_time, max(time) AS last_time
FROM {sql.BINS} GROUP BY ALL
"""


def derived_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows for all runs in the last 168 hours of the dataset."""
    return _stored(spark, data_dir, "derived", by_date=True).latest_derived(
        timedelta(hours=168)
    )


DERIVED_TIME_RANGE_SQL = (
    f"SELECT * FROM {sql.DERIVED} QUALIFY time > max(time) OVER () - INTERVAL 168 HOUR"
)


def _stored(
    spark: SparkSession, data_dir: str, output: str, by_date: bool = False
) -> Outputs:
    outputs = create_empty_outputs(spark, replace(DEFAULT_CONFIG, by_date=by_date))
    run_batch(table(spark, data_dir), outputs.config, only=[output])
    return outputs
