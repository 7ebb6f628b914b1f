"""Fault injection helpers that simulate job crashes and executor loss."""

import itertools
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def interrupted(owner: object, name: str, at_call: int = 1):
    """Patch a function so that call number ``at_call`` raises :class:`SimulatedCrash` instead of running."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_once):
        yield


class ShuffleTracker:
    """Tracks the shuffles that a session runs after this object is created."""

    def __init__(self, spark: SparkSession):
        self._context = spark._jsc.sc()
        self._first = self._context.newShuffleId()

    def lose_half(self) -> int:
        """Unregister every other map output to simulate losing one of two executors, and return the number lost.

        Spark then reruns those map tasks, and their new output must be consistent with the remaining outputs.
        """
        spark_env, num_lost = self._context.env(), 0
        tracker = spark_env.mapOutputTracker()
        shuffle_server_id = spark_env.blockManager().shuffleServerId()
        for shuffle_id in range(self._first, self._context.newShuffleId()):
            num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
            for map_index in range(0, num_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
            num_lost += num_outputs - tracker.getNumAvailableOutputs(shuffle_id)
        return num_lost
