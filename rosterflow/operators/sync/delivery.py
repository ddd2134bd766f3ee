"""Deliver sync actions to an external directory service."""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    md5,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.statuses import is_success
from rosterflow.operators.changes import union_all
from rosterflow.operators.skew import SLICES_PER_PARTITION, SkewPartitioner
from rosterflow.operators.sync.payloads import (
    PROFILE_URL,
    directory_entries,
    render_entries,
)
from rosterflow.sources.connectors import Connector, Request
from rosterflow.sources.schemas import BIGINT, INT, STRING, TIMESTAMP, struct_of
from rosterflow.storage.scratch import materialize, read_parts

# Directory object types, and the HTTP method for each operation.
OBJECTS = ("contact", "group")
METHODS = {"get": "GET", "create": "POST", "update": "PUT", "delete": "DELETE"}

RESPONSE_SCHEMA = struct_of(
    queue_id=BIGINT,
    contact_id=BIGINT,
    method=STRING,
    status=INT,
    body=STRING,
    received_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Endpoint:
    """A directory API endpoint. The scope is a domain (shared directory) or an email address (personal directory)."""

    base_url: str
    scope: str
    requester: str
    namespaces: Namespaces = DEFAULT_NAMESPACES

    def __post_init__(self) -> None:
        require_scope(self.scope)

    def url(self, object_name: str, operation: str) -> Column:
        """Build the request URL for an operation. Updates and deletes target the row's ``remote_id``."""
        if object_name not in OBJECTS:
            raise ValueError(f"unknown object {object_name!r}; choose from {OBJECTS}")
        if operation not in METHODS:
            raise ValueError(
                f"unknown operation {operation!r}; choose from {tuple(METHODS)}"
            )
        owner = "default" if "@" in self.scope else self.scope
        feed_url = f"{self.base_url.rstrip('/')}/{object_name}s/{owner}/{'base' if operation == 'delete' else 'full'}"
        entry_path = (
            [lit("/"), col("remote_id")] if operation in ("update", "delete") else []
        )
        return concat(
            lit(feed_url),
            *entry_path,
            lit("?" + urlencode({"xoauth_requestor_id": self.requester})),
        )


def require_scope(scope: str) -> None:
    """Raise ``ValueError`` if the scope, which identifies the target directory, is missing or blank."""
    if not scope or not scope.strip():
        raise ValueError("the scope must name a domain or an address")


def request_key(scope: str) -> Column:
    """Return a 32-character idempotency key for a queue row, stable across retries."""
    return md5(concat_ws("/", lit(scope), "contact_id", "queue_id"))


def build_requests(
    actions: DataFrame, endpoint: Endpoint, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Build the request key, method, URL and body for every action except no-ops."""
    entries = directory_entries(
        actions.where(col("action") != "noop"),
        profile_url,
        "queue_id",
        "contact_id",
        "action",
    )
    action = col("action")
    return render_entries(entries, endpoint.namespaces).select(
        request_key(endpoint.scope).alias("request_key"),
        "queue_id",
        "contact_id",
        coalesce(
            *(when(action == name, method) for name, method in METHODS.items())
        ).alias("method"),
        coalesce(
            *(when(action == name, endpoint.url("contact", name)) for name in METHODS)
        ).alias("url"),
        when(action != "delete", col("xml")).alias("body"),
    )


def deliver(
    requests: DataFrame, connector: Connector, connections: int | None = None
) -> DataFrame:
    """Send requests through the connector, in queue order per contact, and return the materialized responses.

    Contacts are processed in parallel. A contact with very many requests is split across sequential waves,
    which preserves ordering and bounds how much a task sorts and how much a retried task resends.
    Delivery is at-least-once; the receiver can deduplicate on the request key.

    ``connections`` caps the number of concurrent connections, for services that throttle clients.
    """
    response_paths = [
        materialize(_send_wave(wave, connector, connections), "answers").path
        for wave in _split_into_waves(requests)
    ]
    return read_parts(requests.sparkSession, RESPONSE_SCHEMA, *response_paths)


def _split_into_waves(requests: DataFrame) -> Iterator[DataFrame]:
    partitioner = SkewPartitioner(requests, ["contact_id"], ["queue_id"])
    if not partitioner.is_needed:
        yield requests.withColumn("wave", lit(0))
        return

    def with_wave(df: DataFrame) -> DataFrame:
        wave_no = floor(zeroifnull("slice_no") / SLICES_PER_PARTITION)
        return partitioner.with_slice(df, "slice_no").withColumn("wave", wave_no)

    yield with_wave(requests).where(col("wave") == 0)
    deferred = with_wave(requests.where(partitioner.in_cut_group())).where(
        col("wave") > 0
    )
    materialized = materialize(
        deferred.repartition("wave"), "requests", last=F.max("wave")
    )
    for wave in range(1, (materialized.metrics["last"] or 0) + 1):
        yield materialized.rows.where(col("wave") == wave)


def _send_wave(
    requests: DataFrame, connector: Connector, connections: int | None
) -> DataFrame:
    response_type = pa.struct(to_arrow_schema(RESPONSE_SCHEMA))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            send = None
            for batch in filter(len, batches):
                send = send or stack.enter_context(connector())
                batch_requests = map(
                    Request, *(column.to_pylist() for column in batch.columns)
                )
                responses = [
                    (r.queue_id, r.contact_id, r.method, *send(r), datetime.now(UTC))
                    for r in batch_requests
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(responses, response_type)
                )

    by_contact = (
        requests.repartition(connections, "contact_id")
        if connections
        else requests.repartition("contact_id")
    )
    return (
        by_contact.sortWithinPartitions("queue_id")
        .select(*Request._fields)
        .mapInArrow(send_partition, RESPONSE_SCHEMA)
    )


def row_outcomes(actions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each queue row's response with an ``ok`` flag. No-ops succeed without sending a request."""
    noops = actions.where(col("action") == "noop").select(
        "queue_id", "contact_id", lit(True).alias("ok")
    )
    return union_all(responses.withColumn("ok", is_success()), noops)
