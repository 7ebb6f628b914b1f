from datetime import timedelta

import pytest
from pyspark.sql.types import StructType

from presstrace.config import DEFAULT_CONFIG, Config
from presstrace.plans.intake import schema_check
from presstrace.schema import SchemaError, check_columns, require_schema
from tests.compare import to_sorted_tuples


@pytest.fixture
def pairs(frame):
    return frame([(10, 20), (30, None)], "speed int, load int")


def test_require_schema_ignores_extra_columns_and_column_order(pairs):
    assert (
        require_schema(pairs, StructType.fromDDL("load int"), check_nullable=True)
        is pairs
    )


def test_schema_error_lists_all_invalid_columns(pairs):
    with pytest.raises(
        SchemaError,
        match="missing columns: depth, Speed; columns of the wrong type: load",
    ):
        require_schema(pairs, StructType.fromDDL("depth int, Speed int, load bigint"))


def test_nullability_check_is_opt_in(pairs):
    non_nullable_schema = StructType.fromDDL("load int not null")
    require_schema(pairs, non_nullable_schema)
    with pytest.raises(SchemaError, match="must not be nullable: load"):
        require_schema(pairs, non_nullable_schema, check_nullable=True)


def test_type_mismatch_takes_precedence_over_nullability(pairs):
    assert check_columns(pairs.schema, StructType.fromDDL("load string not null")) == {
        "load": "wrong_type"
    }


def test_schema_check_reports_column_status_for_each_stage(spark, awkward_dir):
    statuses = {
        (source, column): status
        for source, column, status in to_sorted_tuples(schema_check(spark, awkward_dir))
    }
    assert len(statuses) == 24
    assert (statuses["raw", "time"], statuses["raw", "sensor_type"]) == (
        "wrong_type",
        "missing",
    )
    assert (statuses["legacy", "run_uuid"], statuses["legacy", "time"]) == (
        "wrong_type",
        "nullable",
    )
    assert (statuses["typed", "time"], statuses["typed", "sensor_type"]) == (
        "nullable",
        "ok",
    )
    assert {
        status for (source, _), status in statuses.items() if source == "clean"
    } == {"ok"}


def test_config_loads_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'robots = [4]\nbin_width_ms = 0.5\nsource_format = "json"\n[renames]\nts = "time"\n'
    )
    expected = Config(
        robots=(4,),
        bin_width=timedelta(microseconds=500),
        source_format="json",
        renames={"ts": "time"},
    )
    assert Config.from_toml(str(path)) == expected


def test_config_rejects_unknown_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("robot = [4]\nbin_width = 10\n")
    with pytest.raises(ValueError, match="bin_width, robot"):
        Config.from_toml(str(path))


@pytest.mark.parametrize(
    "settings",
    [
        {"robots": ()},
        {"fields": ("x", "x")},
        {"bin_width": timedelta(0)},
        {"distance": "l3"},
    ],
)
def test_config_rejects_invalid_values(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Config(**settings)


def test_unset_required_path_error_includes_config_key():
    with pytest.raises(ValueError, match="derived_path is not set"):
        DEFAULT_CONFIG.required("derived_path")
