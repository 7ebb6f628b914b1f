"""Job configuration."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Self

from presstrace.schema import FIELDS, TRACK_KEYS


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class Layout:
    """Column names for the series keys, timestamp, metric name and value of a long-format table."""

    keys: tuple[str, ...] = TRACK_KEYS
    time: str = "time"
    metric: str = "field"
    value: str = "value"


@dataclass(frozen=True)
class Config:
    """Source, filtering, binning and output settings.

    Attributes:
        robots: Robot IDs to keep. Readings from other robots are dropped.
        fields: Measurements to pivot into columns.
        bin_width: Width of the time bins, at least one microsecond.
        renames: Mapping from source column names to canonical names. Missing columns are ignored.
        distance: Travel distance metric: ``l1`` (Manhattan) or ``l2`` (Euclidean).
        source_schema: DDL string for formats without an embedded schema.
        quarantine_path: If set, the batch job writes dropped rows to this path.
        by_date: Partition the feature dataset by UTC date within each run.
        file_span: Duration of the time slices used to process and write a large run in parallel tasks.
    """

    robots: tuple[int, ...] = (1, 2)
    fields: tuple[str, ...] = FIELDS
    bin_width: timedelta = timedelta(milliseconds=10)
    renames: Mapping[str, str] = field(
        default_factory=lambda: {"sensorType": "sensor_type"}
    )
    distance: str = "l1"

    source_path: str | None = None
    source_format: str = "parquet"
    source_schema: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)

    derived_path: str | None = None
    statistics_path: str | None = None
    quarantine_path: str | None = None
    by_date: bool = False
    file_span: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        for name in ("robots", "fields"):
            values = getattr(self, name)
            if not values or len(set(values)) < len(values):
                raise SettingsError(
                    f"{name} must list at least one value, and each only once: {values!r}"
                )
        for name in ("bin_width", "file_span"):
            if getattr(self, name) <= timedelta(0):
                raise SettingsError(f"{name} must be at least one microsecond")
        if self.distance not in ("l1", "l2"):
            raise SettingsError(f"distance must be 'l1' or 'l2', not {self.distance!r}")

    def required(self, setting: str) -> str:
        """Return a required path setting, raising :class:`SettingsError` if it is not set."""
        if (path := getattr(self, setting)) is None:
            raise SettingsError(f"{setting} is not set")
        return path

    def stored_in(self, output_dir: str) -> Self:
        """Return a copy of this config with both output paths under ``output_dir``."""
        return replace(
            self,
            derived_path=f"{output_dir}/derived",
            statistics_path=f"{output_dir}/statistics",
        )

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Read settings from a TOML file whose keys are the attribute names; durations are given as ``NAME_ms``."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        duration_fields = {f"{name}_ms": name for name in ("bin_width", "file_span")}
        known_keys = (
            cls.__dataclass_fields__.keys() - duration_fields.values()
            | duration_fields.keys()
        )
        if unknown_keys := sorted(settings.keys() - known_keys):
            raise SettingsError(
                f"unknown settings in {path}: {', '.join(unknown_keys)}"
            )
        for key in duration_fields.keys() & settings.keys():
            settings[duration_fields[key]] = timedelta(milliseconds=settings.pop(key))
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in settings.items()
            }
        )


DEFAULT_CONFIG = Config()
READINGS_LAYOUT = Layout()
