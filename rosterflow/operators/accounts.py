"""Derive user accounts, nicknames and mailing lists by applying commands in ``command_id`` order.

Names and addresses are lowercased before comparison.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    inline,
    lit,
    lower,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterflow.operators.changes import union_all
from rosterflow.operators.graphs import distances_to_labels
from rosterflow.operators.running import OrderedGroups, preceding_max, with_running
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

ACCOUNT_FIELDS = ("given_name", "family_name", "quota_mb")
ACCOUNT_ACTIONS = ("create", "update", "suspend", "restore", "delete")
LINK_TYPES = ("nickname", "list", "recipient")


class LinkLookup(NamedTuple):
    """A lookup from the ``key`` column to the ``item`` column of one link type.

    Each column is either "target" or "member". Without a key, the lookup returns all items.
    """

    link_type: str
    key: str | None
    item: str


def validate_user_commands(
    commands: DataFrame, previous_states: DataFrame | None = None
) -> DataFrame:
    """Deduplicate user commands and add a rejection ``reason``, which is null for applied commands.

    An account exists after any create and is absent after any delete, even if that command was rejected.
    ``previous_states`` is a result of :func:`compute_account_states` to apply later commands on top of. Each of its
    users is represented by a single synthetic create or delete that reproduces that user's state.
    """
    users = commands.filter(col("object_type") == "user")
    deduped = users.select(
        "command_id", lower("target").alias("user_name"), "action", *ACCOUNT_FIELDS
    ).distinct()
    command_log = deduped.selectExpr(
        "*", "action = 'suspend' AS suspended", "CAST(NULL AS bigint) AS refused_before"
    )
    if previous_states is not None:
        snapshot = previous_states.withColumnsRenamed(
            {"last_command_id": "command_id", "refused": "refused_before"}
        )
        command_log = union_all(
            command_log,
            snapshot.withColumn("action", expr("if(exists, 'create', 'delete')")).drop(
                "exists"
            ),
        )
    action = col("action")
    existence = when(
        action.isin("create", "delete"),
        struct("command_id", (action == "create").alias("exists")),
    )
    with_prior_state = with_running(
        command_log, ["user_name"], ["command_id"], before=preceding_max(existence)
    )
    exists = col("before.exists").eqNullSafe(True)
    reason = (
        when(col("refused_before").isNotNull(), None)
        .when(col("user_name").isNull(), "no_target")
        .when(~action.isin(*ACCOUNT_ACTIONS), "unknown_action")
        .when((action == "create") & exists, "exists")
        .when((action != "create") & ~exists, "missing")
    )
    return with_prior_state.withColumn("reason", reason).drop("before")


def compute_account_states(validated_commands: DataFrame) -> DataFrame:
    """Compute each user's final state and ``exists`` flag from the output of :func:`validate_user_commands`.

    Each field comes from the last applied command that set it. A create overwrites every field, even with nulls,
    so a recreated account inherits nothing from a deleted account with the same name.
    """
    action = col("action")
    applied_id = when(col("reason").isNull(), col("command_id"))

    def get_latest_value(field: str) -> Column:
        is_set = (action == "create") | ((action == "update") & col(field).isNotNull())
        return max_by(field, when(is_set, applied_id)).alias(field)

    return validated_commands.groupBy("user_name").agg(
        *map(get_latest_value, ACCOUNT_FIELDS),
        max_by("suspended", when(action != "update", applied_id)).alias("suspended"),
        F.max(applied_id).alias("last_command_id"),
        (zeroifnull(F.sum("refused_before")) + count("reason")).alias("refused"),
        max_by(action != "delete", applied_id).alias("exists"),
    )


def get_existing_accounts(validated_commands: DataFrame) -> DataFrame:
    """Return the accounts that exist after applying the commands."""
    return (
        compute_account_states(validated_commands).filter(col("exists")).drop("exists")
    )


def filter_link_commands(
    commands: DataFrame, link_types: Sequence[str] = LINK_TYPES
) -> DataFrame:
    """Return well-formed creates and deletes for the given link types. A list is a link with an empty member."""
    member = (
        when(col("object_type") == "list", "")
        .otherwise(lower("member"))
        .alias("member")
    )
    edits = commands.filter(
        col("object_type").isin(*link_types) & col("action").isin("create", "delete")
    )
    valid_edits = edits.filter(
        "target IS NOT NULL AND (member IS NOT NULL OR object_type = 'list')"
    )
    return valid_edits.select(
        "object_type", lower("target").alias("target"), member, "command_id", "action"
    )


def apply_link_edits(
    commands: DataFrame,
    link_types: Sequence[str] = LINK_TYPES,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return ``(object_type, target, member, command_id)`` for the links that exist after applying the commands.

    Deleting a list permanently removes its recipients. ``links`` is a previous result to apply the commands on top of.
    """
    edits = filter_link_commands(commands, link_types)
    if links is not None:
        edits = union_all(edits, links.withColumn("action", lit("create")))
    latest_edits = edits.groupBy("object_type", "target", "member").agg(
        F.max("command_id").alias("command_id"),
        max_by(col("action") == "create", "command_id").alias("exists"),
    )
    list_deletes = (
        filter_link_commands(commands, ["list"])
        .filter(col("action") == "delete")
        .groupBy("target")
    )
    latest_deletes = list_deletes.agg(
        lit("recipient").alias("object_type"), F.max("command_id").alias("emptied_by")
    )
    created_links = lookup(
        latest_edits.filter(col("exists")),
        latest_deletes,
        ["object_type", "target"],
        like=edits,
    )
    return created_links.filter("emptied_by IS NULL OR command_id > emptied_by").drop(
        "exists", "emptied_by"
    )


def link_items(links: DataFrame, lookups: Mapping[str, LinkLookup]) -> DataFrame:
    """Return ``(lookup, lookup_key, item)`` for each named lookup and matching link."""
    lookup_structs = [
        when(
            col("object_type") == link_type,
            struct(
                lit(name).alias("lookup"),
                (col(key) if key else lit("")).alias("lookup_key"),
                col(item).alias("item"),
            ),
        )
        for name, (link_type, key, item) in lookups.items()
    ]
    return links.select(inline(array(*lookup_structs))).filter(
        col("lookup").isNotNull()
    )


def resolve_links(links: DataFrame, lookups: Mapping[str, LinkLookup]) -> DataFrame:
    """Return the count and sorted, comma-separated list of linked names for each named lookup and key."""
    items = link_items(materialize(links, "links").rows, lookups)
    aggregated = OrderedGroups(items, ["lookup", "lookup_key"], ["item"]).joined(
        items, "item", ","
    )
    return aggregated.withColumnsRenamed({"items": "link_count", "joined": "linked"})


def expand_mailing_lists(links: DataFrame) -> DataFrame:
    """Return ``(list_address, recipient, depth)`` for each list's recipients, expanding nested lists transitively.

    Recipients on exactly the same lists form an audience with identical reachability. The graph is traversed in
    reverse from each audience rather than each recipient, and never stores more distances than the result has rows.
    """
    links = materialize(links, "links").rows
    lists = links.filter(col("object_type") == "list").select("target")
    recipients = links.filter(col("object_type") == "recipient").select(
        "target", "member"
    )
    list_flags = lists.select(col("target").alias("member"), lit(True).alias("is_list"))
    valid_recipients = lookup(recipients, lists, ["target"], "left_semi")
    members = materialize(
        lookup(valid_recipients, list_flags, ["member"], like=recipients), "members"
    ).rows

    leaf_members = members.filter(col("is_list").isNull())
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), "target")).alias(half)
            for half in ("high", "low")
        )
    )
    audiences = materialize(
        leaf_members.groupBy("member").agg(digest.alias("label")), "audiences"
    ).rows
    seed_nodes = (
        lookup(leaf_members, audiences, ["member"])
        .select(col("target").alias("node"), "label")
        .distinct()
    )
    edges = members.filter("is_list").selectExpr("target AS source", "member AS target")
    distances = materialize(
        distances_to_labels(edges, materialize(seed_nodes, "holders").rows), "reach"
    ).rows
    expanded = distances.join(audiences, "label")
    return expanded.selectExpr(
        "node AS list_address", "member AS recipient", "steps + 1 AS depth"
    )
