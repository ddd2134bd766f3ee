"""Bulk edits of entries with optimistic locking.

An update carries the etag its client last read and is rejected if the entry has changed since. Null, wildcard and
weak etags skip this check, and deletes ignore the etag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    max_by,
    md5,
    struct,
    when,
)

from rosterflow.operators.changes import union_all
from rosterflow.operators.running import OrderedGroups, preceding_max, running_max
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

# Default for a new entry's required kind and owner columns, which commands do not provide.
UNKNOWN = "unknown"


def _join_stored_entries(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Deduplicate entry commands and join each to the stored state of its target."""
    edits = commands.filter(col("object_type") == "entry").select(
        "command_id", "issued_at", "action", "target", "etag", "title"
    )
    stored = entries.selectExpr(
        "entry_id AS target",
        "etag AS old_etag",
        "title AS old_title",
        "true AS is_stored",
    )
    return lookup(edits.distinct(), stored, ["target"], like=edits).fillna(
        False, "is_stored"
    )


def _command_outcome(exists: Column, current_etag: Column) -> Column:
    action, etag = col("action"), col("etag")
    passes_etag_check = (
        etag.isNull() | (etag == "*") | etag.startswith("W/") | (etag == current_etag)
    )
    return (
        when(
            col("target").isNull() | ~action.isin("create", "update", "delete"),
            "invalid",
        )
        .when(action == "create", when(exists, "exists").otherwise("applied"))
        .when(~exists, "missing")
        .when(passes_etag_check | (action == "delete"), "applied")
        .otherwise("conflict")
    )


def dry_run(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Evaluate each command independently against the stored entries without applying it."""
    outcomes = _join_stored_entries(entries, commands).withColumn(
        "outcome", _command_outcome(col("is_stored"), col("old_etag"))
    )
    would_apply = col("outcome") == "applied"
    return outcomes.select(
        "command_id",
        "target",
        when(would_apply, "would_apply").otherwise(col("outcome")).alias("outcome"),
        "old_title",
        when(would_apply & (col("action") != "delete"), col("title")).alias(
            "new_title"
        ),
    )


def evaluate_conditional_writes(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Compute each command's ``outcome`` and ``title_after`` when commands are applied in ``command_id`` order.

    Two invariants avoid a row-by-row replay. First, an entry exists after any create and is absent after any delete,
    even if that command was rejected. Second, it keeps its stored etag until the first command that would succeed in
    isolation; after that, its etag matches no command's etag.
    """
    edits = materialize(_join_stored_entries(entries, commands), "entry-edits").rows
    histories = OrderedGroups(edits, ["target"], ["command_id"])
    action = col("action")

    existence = when(
        action.isin("create", "delete"),
        struct("command_id", (action == "create").alias("exists")),
    )
    would_apply = _command_outcome(col("is_stored"), col("old_etag")) == "applied"
    with_prior_state = histories.with_running(
        edits, before=preceding_max(existence), was_written=preceding_max(would_apply)
    )
    current_etag = when(~col("was_written").eqNullSafe(True), col("old_etag"))
    outcomes = with_prior_state.withColumn(
        "outcome",
        _command_outcome(coalesce("before.exists", "is_stored"), current_etag),
    )

    title = when(action != "delete", col("title")).alias("title")
    with_latest_write = histories.with_running(
        outcomes,
        last=running_max(
            when(col("outcome") == "applied", struct("command_id", title))
        ),
    )
    title_after = when(col("last").isNull(), col("old_title")).otherwise(
        col("last.title")
    )
    return with_latest_write.select(
        "command_id",
        "issued_at",
        "action",
        "target",
        "etag",
        "title",
        "outcome",
        title_after.alias("title_after"),
    )


def apply_entry_edits(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge the applied commands from :func:`evaluate_conditional_writes` into the entry table.

    Edited entries get a new etag and the timestamp of their last applied command. A recreated entry inherits nothing
    from a deleted entry with the same id.
    """
    latest_edits = (
        outcomes.filter(col("outcome") == "applied")
        .groupBy(col("target").alias("entry_id"))
        .agg(
            max_by(
                struct("command_id", "issued_at", "action", "title"), "command_id"
            ).alias("edit"),
            bool_or(col("action") == "create").alias("is_new"),
        )
    )
    not_deleted = ~col("edit.action").eqNullSafe("delete")
    existing = entries.join(latest_edits, "entry_id", "left").filter(
        not_deleted & ~col("is_new").eqNullSafe(True)
    )
    created = latest_edits.filter(not_deleted & col("is_new")).withColumns(
        {"kind": lit(UNKNOWN), "owner": lit(UNKNOWN)}
    )
    updates = {
        "title": col("edit.title"),
        "updated": col("edit.issued_at"),
        "etag": concat(
            lit('"'), md5(concat_ws("/", "entry_id", "edit.command_id")), lit('"')
        ),
    }
    columns = {
        name: when(col("edit").isNull(), col(name)).otherwise(value)
        for name, value in updates.items()
    }
    return union_all(existing, created).withColumns(columns).select(entries.columns)
