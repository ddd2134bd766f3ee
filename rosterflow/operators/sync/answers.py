"""Process stored directory responses: apply them to sync state, classify retries and extract errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    expr,
    forall,
    inline_outer,
    lit,
    max_by,
    regexp_extract,
    transform,
    when,
)

from rosterflow.functions import xml_read as xml
from rosterflow.functions.arrays import find_last_by_field
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.statuses import is_rejected, is_success, status_class
from rosterflow.functions.text import (
    substring_after_last,
    null_if_empty,
    null_if_placeholder,
)
from rosterflow.operators.changes import union_all
from rosterflow.operators.feeds.atom import parse_entries
from rosterflow.operators.ordering import Descending, first_per_key
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.queue import acknowledge, propagate_remote_ids

MAX_ATTEMPTS = 3

_IS_UNREADABLE_CREATE = "method = 'POST' AND new_id IS NULL"


def extract_remote_ids(
    responses: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Add ``new_id``: for creates, the last path segment of the returned entry id, or null if unparseable."""
    with_create_body = responses.withColumn(
        "_created", when(col("method") == "POST", col("body"))
    )
    new_id = null_if_empty(substring_after_last("entry_id", "/")).alias("new_id")
    return parse_entries(with_create_body, "_created", ["entry_id"], namespaces).select(
        *responses.columns, new_id
    )


def parse_returned_entries(
    responses: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Parse the stored entry that the directory returned for each ``queue_id``, without trimming values."""
    data_tag = namespaces.data.tag
    entry_spec = xml.record(
        root=xml.TAG,
        id=xml.last(namespaces.atom.tag("id")),
        family_name=xml.first(data_tag("name"), xml.first(data_tag("familyName"))),
        org_name=xml.first(data_tag("organization"), xml.first(data_tag("orgName"))),
        email=xml.first(data_tag("email"), xml.attribute("address")),
    )
    successful_writes = responses.filter(
        is_success() & col("method").isin("POST", "PUT")
    )
    parsed = successful_writes.withColumn(
        "entry", xml.parse_xml("body", entry_spec)
    ).select("queue_id", "entry.value.*")
    derived_cols = {
        "atom_namespace": regexp_extract("root", r"\A\{(.*)\}", 1),
        "answer_id": substring_after_last("id", "/"),
    }
    return parsed.withColumns(derived_cols).drop("root", "id")


def successful_sends(
    responses: DataFrame, queue: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return successful responses for rows still in the queue, with ``new_id``, ``contact_id`` and ``remote_id``."""
    successful = extract_remote_ids(
        responses.filter(is_success() & col("queue_id").isNotNull()), namespaces
    )
    deduplicated = successful.select(
        "response_id", "received_at", "method", "queue_id", "new_id"
    ).distinct()
    return deduplicated.join(
        queue.select("queue_id", "contact_id", "remote_id"), "queue_id"
    )


def unreadable_creates(sends: DataFrame) -> DataFrame:
    """Return successful creates with no parseable id. Their entries exist but cannot be added to the id map."""
    return sends.filter(_IS_UNREADABLE_CREATE)


def apply_responses_to_id_map(id_map: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the id map as if the responses had been applied sequentially in ``response_id`` order.

    No replay is needed. Inserts never overwrite, so each contact keeps the earliest mapping, existing or new,
    that follows its last delete. If that remote id is updated afterwards, the latest update sets ``synced_at``.
    """
    method = col("method")
    created = sends.filter((method == "POST") & col("new_id").isNotNull()).selectExpr(
        "contact_id",
        "new_id AS remote_id",
        "received_at AS synced_at",
        "response_id AS created_by",
        "true AS is_new",
    )
    candidates = union_all(id_map.withColumn("is_new", lit(False)), created)
    deletes = (
        sends.filter(method == "DELETE")
        .groupBy("contact_id")
        .agg(F.max("response_id").alias("deleted_by"))
    )
    active = lookup(candidates, deletes, ["contact_id"]).filter(
        "deleted_by IS NULL OR created_by > deleted_by"
    )
    mappings = first_per_key(active, ["contact_id"], ["is_new", "created_by"])

    updates = sends.filter(method == "PUT").groupBy("remote_id")
    latest_updates = updates.agg(
        F.max("response_id").alias("updated_by"),
        max_by("received_at", "response_id").alias("updated_at"),
    )
    is_updated = expr(
        "updated_by IS NOT NULL AND (NOT is_new OR updated_by > created_by)"
    )
    synced_at = (
        when(is_updated, col("updated_at"))
        .otherwise(col("synced_at"))
        .alias("synced_at")
    )
    return lookup(mappings, latest_updates, ["remote_id"], like=candidates).select(
        "contact_id", "remote_id", synced_at
    )


def apply_responses_to_queue(queue: DataFrame, sends: DataFrame) -> DataFrame:
    """Remove delivered rows and propagate each contact's latest assigned or cleared id to its remaining rows."""
    delivered = sends.filter(f"NOT ({_IS_UNREADABLE_CREATE})")
    id_changes = delivered.filter(col("method").isin("POST", "DELETE"))
    latest_id_changes = first_per_key(
        id_changes, ["contact_id"], [Descending("response_id")]
    )
    return acknowledge(propagate_remote_ids(queue, latest_id_changes), delivered)


def classify_retry_state(
    queue: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Add ``state`` ("done", "noop", "untried", "dead" or "retry") and attempt statistics to each queue row.

    Each row is classified by its own attempts only, so a repeatedly failing row does not block the others.
    """
    attempts = (
        responses.filter(col("queue_id").isNotNull())
        .select("queue_id", "response_id", "status")
        .distinct()
    )
    attempt_stats = attempts.groupBy("queue_id").agg(
        count("*").alias("attempts"),
        count_if(is_rejected()).alias("refusals"),
        F.max("response_id").alias("last_response_id"),
        max_by("status", "response_id").alias("last_status"),
        bool_or(is_success()).alias("is_done"),
    )
    state = (
        when(col("is_done"), "done")
        .when(col("is_deleted") & null_if_placeholder("remote_id").isNull(), "noop")
        .when(col("attempts") == 0, "untried")
        .when(col("attempts") >= max_attempts, "dead")
        .otherwise("retry")
    )
    queue_with_stats = queue.join(attempt_stats, "queue_id", "left").fillna(
        0, ["attempts", "refusals"]
    )
    return queue_with_stats.withColumn("state", state).drop("is_done")


def dead_letters(classified: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows that :func:`classify_retry_state` marked "dead", each with its last response."""
    failures = responses.filter(col("queue_id").isNotNull() & ~is_success()).selectExpr(
        "response_id AS last_response_id",
        "received_at AS last_received_at",
        "body AS last_body",
    )
    return (
        classified.filter(col("state") == "dead")
        .join(failures.distinct(), "last_response_id")
        .drop("state")
    )


def extract_error_codes(responses: DataFrame) -> DataFrame:
    """Return one row per failed response and error code, or one row with a null code if the body has none.

    A body is used only if all of its errors have a code. Errors are deduplicated by code, keeping the last.
    """
    error_spec = xml.record(
        error_code=xml.attribute("errorCode"),
        reason=xml.attribute("reason"),
        invalid_input=xml.attribute("invalidInput"),
    )
    failures = responses.filter(~is_success()).withColumn(
        "status_class", status_class()
    )
    body = when(col("status_class") == "error", col("body"))
    errors = xml.parse_xml(body, xml.every("*", error_spec), root="errors")[
        "value"
    ].alias("errors")
    parsed = failures.select("response_id", "status_class", errors).distinct()

    codes = col("errors.error_code")
    all_have_codes = forall(codes, lambda code: code != "")
    last_per_code = transform(
        array_distinct(codes),
        lambda code: find_last_by_field("errors", "error_code", code),
    )
    return parsed.select(
        "response_id", "status_class", inline_outer(when(all_have_codes, last_per_code))
    )
