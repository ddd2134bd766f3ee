"""Shuffle large numbers of small records to their partitions, packed into one payload per sender and receiver.

Packing only helps while a sender has many records for each receiver. When the partition count exceeds the *fan-out*,
records are therefore routed over multiple hops. In a hop of *span* s, each range of s partitions is served by s nodes,
and the senders are distributed across them. Every node thus holds about one partition's worth of records and exchanges
data with a bounded number of other nodes.

Resolved records, which need no further comparison, go to a negative node id and pass through unchanged.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from rosterflow.llm.vectors import members_by_group

_COUNT_BYTES = 4
_PAYLOAD_SCHEMA = "node bigint, piece binary"


class Hop(NamedTuple):
    """One routing step for a sender. A span of 1 delivers records to their final partitions."""

    span: int
    node: int | None = None

    def send(
        self,
        parts: np.ndarray,
        serialize: Callable[[np.ndarray], bytes],
        resolved: np.ndarray,
    ) -> pa.Table:
        """Return one row of serialized records per receiver, plus one for the ``resolved`` records, if any."""
        resolved_payload = pack(resolved)
        content_hash = xxhash.xxh64_intdigest(resolved_payload + parts.tobytes()) >> 1
        sender = content_hash if self.node is None else self.node
        receivers = parts - parts % self.span + sender % self.span
        payloads = {node: serialize(rows) for node, rows in members_by_group(receivers)}
        if len(resolved):
            payloads[-1 - content_hash] = resolved_payload
        return pa.table({"node": list(payloads), "piece": list(payloads.values())})


def exchange(
    rows: DataFrame,
    parts: int,
    fan_out: int,
    start: Callable[[Iterator[pa.RecordBatch], Hop], Iterator[pa.Table]],
    relay: Callable[[list[bytes], Hop], pa.Table],
    finish: Callable[[list[bytes], bool], pa.Table],
    schema: str,
) -> DataFrame:
    """Run a multi-hop shuffle and apply ``finish`` to each partition's payloads and to the resolved payloads.

    ``start`` emits the payloads for the first hop, and ``relay`` forwards them at each later hop.
    """
    num_hops = next(n for n in range(1, 64) if fan_out**n >= parts)
    first_span, *relay_spans = (
        ceil(parts ** (1 / num_hops)) ** level for level in reversed(range(num_hops))
    )

    def send_first_hop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in start(batches, Hop(first_span)):
            yield from table.to_batches()

    def make_receiver(span: int | None) -> Callable[[pa.Table], pa.Table]:
        def receive(received: pa.Table) -> pa.Table:
            node = received["node"][0].as_py()
            payloads = sorted(received["piece"].to_pylist())
            if span is None:
                return finish(payloads, node < 0)
            return received if node < 0 else relay(payloads, Hop(span, node))

        return receive

    # Sort for determinism: a retried task sends every record to the same node.
    sent = rows.sortWithinPartitions("key").mapInArrow(send_first_hop, _PAYLOAD_SCHEMA)
    for span in relay_spans:
        sent = sent.groupBy("node").applyInArrow(make_receiver(span), _PAYLOAD_SCHEMA)
    return sent.groupBy("node").applyInArrow(make_receiver(None), schema)


def pack(records: np.ndarray, extra: bytes = b"") -> bytes:
    """Compress the records and ``extra`` bytes. Records are split into byte planes, which helps numbers compress."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(
        len(records).to_bytes(_COUNT_BYTES) + planes.tobytes() + extra, 1
    )


def unpack(payload: bytes, dtype: np.dtype) -> tuple[np.ndarray, bytes]:
    """Deserialize a payload from :func:`pack` into its records and extra bytes."""
    data = zstandard.decompress(payload)
    count = int.from_bytes(data[:_COUNT_BYTES])
    planes = np.frombuffer(
        data, np.uint8, count * dtype.itemsize, _COUNT_BYTES
    ).reshape(dtype.itemsize, count)
    return np.frombuffer(planes.T.tobytes(), dtype), data[_COUNT_BYTES + planes.size :]
