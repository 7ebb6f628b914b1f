"""Shuffle per-word values without per-row overhead.

Each task packs all its values for a receiver into a single row, a *packet*, with one binary column per field. This only
amortises the row overhead when a task has far more values than there are receivers. With very many receivers, the
shuffle therefore runs in two stages, each with a fan-out of about the square root of the receiver count.
"""

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData

from presstrace.llm.arrays import argsort_by_receiver, unpack
from presstrace.llm.frames import repartition_by_group

MOST_DIRECT_RECEIVERS = 1 << 14


class PackedShuffle:
    """Shuffles records with the given ``fields`` to ``num_receivers`` receivers, numbered from 0."""

    def __init__(self, num_receivers: int, **fields: DTypeLike):
        self._receivers = num_receivers
        self._fields = fields
        self._district = (
            math.isqrt(num_receivers) if num_receivers > MOST_DIRECT_RECEIVERS else 1
        )
        self.schema = _build_packet_schema(
            [*fields, "receiver"] if self._district > 1 else fields
        )

    def pack(
        self,
        sender: np.ndarray | int,
        receiver_ids: np.ndarray,
        *columns: np.ndarray | int,
    ) -> pa.Table:
        """Build packets from one array or scalar per field. ``sender`` is only used to balance load across relays."""
        receiver_ids = receiver_ids.astype(np.int32)
        typed_columns = {
            name: np.broadcast_to(column, len(receiver_ids)).astype(dtype, copy=False)
            for (name, dtype), column in zip(self._fields.items(), columns, strict=True)
        }
        if self._district == 1:
            return _build_packets(receiver_ids, typed_columns)
        # Each group of receivers has one relay per receiver, so a relay handles as much data as a single receiver.
        relay_ids = (
            receiver_ids - receiver_ids % self._district + sender % self._district
        )
        return _build_packets(relay_ids, typed_columns | {"receiver": receiver_ids})

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle the packets and group them by receiver id, which is stored in the ``node`` column."""

        def forward_packets(received: pa.Table) -> pa.Table:
            return _build_packets(
                unpack(received["receiver"], np.int32)[0],
                dict(zip(self._fields, self.unpack(received))),
            )

        if self._district > 1:
            packets = (
                repartition_by_group(packets, "node", self._receivers)
                .groupBy("node")
                .applyInArrow(forward_packets, _build_packet_schema(self._fields))
            )
        return repartition_by_group(packets, "node", self._receivers).groupBy("node")

    def unpack(self, packets: pa.Table) -> list[np.ndarray]:
        """Unpack all packets into one array per field."""
        return [unpack(packets[name], dtype)[0] for name, dtype in self._fields.items()]


def _build_packet_schema(fields: Iterable[str]) -> str:
    return ", ".join(["node int", *(f"{name} binary" for name in fields)])


def _build_packets(node_ids: np.ndarray, columns: Mapping[str, np.ndarray]) -> pa.Table:
    order, offsets = argsort_by_receiver(node_ids)
    packed_columns = {"node": pa.array(node_ids[order[offsets[:-1]]], pa.int32())}
    for name, column in columns.items():
        buffers = [
            None,
            pa.py_buffer(offsets * column.itemsize),
            pa.py_buffer(column[order]),
        ]
        packed_columns[name] = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).cast(pa.binary())
    return pa.table(packed_columns)
