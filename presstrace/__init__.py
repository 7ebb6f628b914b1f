"""Spark jobs that turn multi-rate robot sensor readings into features, run statistics and reports."""

from presstrace.config import Config, Layout
from presstrace.jobs.batch import run_batch
from presstrace.operators.downsample import downsample
from presstrace.operators.kinematics import motion_features, wide_features
from presstrace.operators.quality import accepted_readings
from presstrace.operators.travel import run_statistics
from presstrace.session import start_session
from presstrace.sinks.outputs import Outputs

__all__ = [
    "Config",
    "Layout",
    "Outputs",
    "accepted_readings",
    "downsample",
    "motion_features",
    "run_batch",
    "run_statistics",
    "start_session",
    "wide_features",
]
