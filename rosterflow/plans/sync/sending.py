"""Standalone jobs for each delivery step between the queue and the directory."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.xml_write import strip_invalid_xml_chars
from rosterflow.operators.changes import apply_changes
from rosterflow.operators.ordering import first_per_key
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.operators.sync.answers import parse_returned_entries
from rosterflow.operators.sync.delivery import (
    Endpoint,
    deliver,
    build_requests,
    row_outcomes,
)
from rosterflow.operators.sync.directory import directory_changes, table_outcomes
from rosterflow.operators.sync.id_map import usable_mappings
from rosterflow.operators.sync.lifecycle import track_lifecycle
from rosterflow.operators.sync.payloads import (
    PROFILE_URL,
    directory_entries,
    flatten_entries,
    render_entries,
)
from rosterflow.operators.sync.queue import classify_actions, latest_per_contact
from rosterflow.plans.defaults import DIRECTORY_URL, REQUESTER, SCOPE
from rosterflow.plans.sync.config import RemoteDirectory, SyncConfig
from rosterflow.plans.sync.run import drain_queue, open_sync_state, seed_id_map
from rosterflow.sources.connectors import Connector, RecordingConnector
from rosterflow.sources.tables import repartition_if_small, read_table, table_path
from rosterflow.storage.scratch import materialize, scratch_folder
from rosterflow.storage.state import JobState, publish


def _queued_entries(spark: SparkSession, data_dir: str, profile_url: str) -> DataFrame:
    non_deleted = read_table(spark, data_dir, "sync_queue").filter(~col("is_deleted"))
    return directory_entries(non_deleted, profile_url, "queue_id")


def directory_payloads(
    spark: SparkSession, data_dir: str, profile_url: str = PROFILE_URL
) -> DataFrame:
    """Return the flattened directory payload for each non-deleted queue row."""
    payloads = flatten_entries(_queued_entries(spark, data_dir, profile_url))
    return payloads.select("queue_id", *payloads.drop("queue_id", "remote_id").columns)


def render_contact_xml(
    spark: SparkSession,
    data_dir: str,
    profile_url: str = PROFILE_URL,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Render each non-deleted queue row as an Atom entry, with columns summarizing the document's contents."""
    optional_tags = {
        "name": "name",
        "organization": "organization",
        "email": "email",
        "phone": "phoneNumber",
    }
    present_tags = [
        when(col(column).isNotNull(), tag) for column, tag in optional_tags.items()
    ]
    entries = repartition_if_small(
        _queued_entries(spark, data_dir, profile_url), "queue_id"
    )
    return render_entries(entries, namespaces).select(
        "queue_id",
        "xml",
        col("remote_id").isNotNull().alias("has_etag"),
        concat_ws(",", lit("category"), lit("website"), *present_tags).alias(
            "children"
        ),
        strip_invalid_xml_chars("organization.name").alias("org_name"),
        strip_invalid_xml_chars("email.address").alias("address"),
        strip_invalid_xml_chars("phone.text").alias("phone_text"),
    )


def deliver_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: str = SCOPE,
    requester: str = REQUESTER,
    directory_url: str = DIRECTORY_URL,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Deliver the queue to a folder of request files and return the recorded requests.

    ``send_no`` numbers each contact's requests in arrival order. Writes the files under ``requests``
    and one row per queue row to the ``outcomes`` table.
    """
    endpoint = Endpoint(directory_url, scope, requester, namespaces)
    output_dir = output_dir or scratch_folder(spark, "delivery")
    recorder = RecordingConnector(spark, f"{output_dir}/requests/{uuid4().hex}")
    actions = classify_actions(read_table(spark, data_dir, "sync_queue"))
    responses = deliver(build_requests(actions, endpoint), recorder)
    publish(spark, output_dir, outcomes=row_outcomes(actions, responses))

    arrival_order = ["wave", "connection", "receipt_no"]
    first_receipts = first_per_key(
        recorder.receipts(spark).drop("body", "request_key"),
        ["queue_id"],
        arrival_order,
    )
    numbered = with_running(
        materialize(first_receipts, "receipts").rows,
        ["contact_id"],
        arrival_order,
        send_no=running_row_number(),
    )
    return numbered.select("queue_id", "contact_id", "method", "url", "send_no")


def deliver_to_live_directory(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    endpoint: Endpoint,
    connector: Connector,
    now: datetime,
    max_processed: int | None = None,
) -> DataFrame:
    """Send the queue to a remote directory until every row is delivered or dead-lettered, and return all responses.

    Only each contact's latest row in a batch is sent, and accepted changes are recorded in the id map. Rejected rows
    are retried in the next batch. An outage raises ``DirectoryUnavailable`` and leaves the affected rows queued.
    After an outage or interruption, the job resumes from its stored responses.
    """
    state = open_sync_state(
        spark, state_dir, adopt={"queue": table_path(data_dir, "sync_queue")}
    )
    seed_id_map(state, read_table(spark, data_dir, "id_map"))
    drain_queue(
        state,
        SyncConfig(
            endpoint.scope,
            None,
            max_processed,
            target=RemoteDirectory(endpoint, connector),
        ),
        now,
    )
    return state.history("answers")


def delivery_receipts(
    state: JobState, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return the entry from the response and the contact's current remote id for each successful remote delivery."""
    sent = (
        state.history("outcomes")
        .filter("ok")
        .select("queue_id", "contact_id", "action")
    )
    mappings = usable_mappings(state.read("id_map")).selectExpr(
        "contact_id", "remote_id AS mapped_id"
    )
    with_responses = sent.join(
        parse_returned_entries(state.history("answers"), namespaces), "queue_id", "left"
    )
    return with_responses.join(mappings, "contact_id", "left").select(
        "contact_id",
        "action",
        "atom_namespace",
        "answer_id",
        "family_name",
        "org_name",
        "email",
        "mapped_id",
    )


def directory_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: str = SCOPE,
    profile_url: str = PROFILE_URL,
) -> DataFrame:
    """Merge each contact's latest queue row into the directory and return every entry with its change type.

    Writes the tables ``directory`` and ``unknown_ids`` (updates and deletes with no matching entry). In the result,
    created entries are keyed by contact id and all others by remote id.
    """
    directory = read_table(spark, data_dir, "directory_entries")
    actions = classify_actions(
        latest_per_contact(read_table(spark, data_dir, "sync_queue"))
    )
    outcomes = materialize(table_outcomes(actions, scope, directory), "outcomes").rows
    merged = apply_changes(
        directory, directory_changes(outcomes, profile_url), ["remote_id"]
    )
    published = publish(
        spark, output_dir, directory=merged, unknown_ids=outcomes.filter(~col("ok"))
    ).read("directory")

    created_for = when(col("action") == "create", col("contact_id").cast("string"))
    upserted = outcomes.filter(
        col("ok") & col("action").isin("create", "update")
    ).select(
        col("entry_id").alias("remote_id"),
        created_for.alias("created_for"),
        when(col("action") == "create", "created")
        .otherwise("replaced")
        .alias("change"),
    )
    report = (
        flatten_entries(published)
        .join(upserted.distinct(), "remote_id", "left")
        .fillna("kept", "change")
    )
    value_columns = (
        "profile_url",
        "given_name",
        "family_name",
        "org_name",
        "org_title",
        "email",
        "phone_text",
    )
    return report.select(
        coalesce("created_for", "remote_id").alias("entry_key"),
        "change",
        *value_columns,
    )


def contact_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action each queue row would produce if rows were sent one at a time, starting from the id map."""
    mappings = usable_mappings(read_table(spark, data_dir, "id_map"))
    return track_lifecycle(read_table(spark, data_dir, "sync_queue"), mappings)
