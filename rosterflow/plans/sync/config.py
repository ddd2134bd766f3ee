"""Sync configuration and target directory implementations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from rosterflow.functions.statuses import is_success, is_unavailable
from rosterflow.functions.text import null_if_placeholder
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.sync.answers import MAX_ATTEMPTS, extract_remote_ids
from rosterflow.operators.sync.delivery import (
    Endpoint,
    deliver,
    require_scope,
    build_requests,
)
from rosterflow.operators.sync.directory import table_outcomes
from rosterflow.operators.sync.payloads import PROFILE_URL
from rosterflow.sources.connectors import Connector
from rosterflow.storage.scratch import run_concurrently
from rosterflow.storage.state import JobState

DEFAULT_MAX_PROCESSED = 50


class Target(Protocol):
    """A target directory that receives sync actions."""

    def send(
        self, actions_df: DataFrame, state: JobState, config: "SyncConfig"
    ) -> DataFrame:
        """Send the actions, one per contact.

        Returns the actions with ``entry_id``, ``ok``, ``status``, ``error`` and ``unavailable`` columns added.
        """


@dataclass(frozen=True)
class TableDirectory:
    """A directory backed by the sync's own table, so runs execute entirely in Spark.

    With ``upsert``, updating an unknown ID inserts the entry and deleting one succeeds; otherwise both fail.
    """

    upsert: bool = False

    def send(
        self, actions_df: DataFrame, state: JobState, config: "SyncConfig"
    ) -> DataFrame:
        """Validate the actions against the table. They are applied when the run commits."""
        outcomes_df = table_outcomes(
            actions_df, config.scope, None if self.upsert else state.read("directory")
        )
        return outcomes_df.withColumns(
            {"status": lit(None).cast("int"), "unavailable": lit(False)}
        )


@dataclass(frozen=True)
class RemoteDirectory:
    """A directory service accessed through a connector. The sync's table mirrors the changes the service accepted."""

    endpoint: Endpoint
    connect: Connector
    connections: int | None = None

    def send(
        self, actions_df: DataFrame, state: JobState, config: "SyncConfig"
    ) -> DataFrame:
        """Call the service and commit its responses immediately, so a later failure does not cause resends."""
        run_no = state.values["run_no"] + 1
        is_restart = state.values.get("answered_run") == run_no
        unsent_df = (
            actions_df.join(state.read("run_answers"), "queue_id", "left_anti")
            if is_restart
            else actions_df
        )
        responses_df = deliver(
            build_requests(unsent_df, self.endpoint, config.profile_url),
            self.connect,
            self.connections,
        )
        commit = state.begin()
        run_concurrently(
            state.spark,
            partial(
                commit.log,
                "answers",
                responses_df.withColumn("run_no", lit(run_no).cast("bigint")),
            ),
            partial(
                commit.append if is_restart else commit.replace,
                "run_answers",
                responses_df,
            ),
        )
        commit.finish(answered_run=run_no)

        parsed_df = extract_remote_ids(
            state.read("run_answers"), self.endpoint.namespaces
        )
        entry_id = coalesce("remote_id", null_if_placeholder("new_id"))
        ok = (col("action") == "noop") | (is_success() & entry_id.isNotNull())
        error = when(~ok, concat_ws(" ", col("status").cast("string"), "body"))
        joined_df = actions_df.join(
            parsed_df.select("queue_id", "status", "body", "new_id"), "queue_id", "left"
        )
        outcome_cols = {
            "entry_id": entry_id,
            "ok": ok,
            "error": error,
            "unavailable": ~ok & is_unavailable(),
        }
        return joined_df.withColumns(outcome_cols).select(
            *actions_df.columns, "status", *outcome_cols
        )


@dataclass(frozen=True)
class SyncConfig:
    """Configuration for a directory sync.

    :param scope: the domain or email address whose directory is synced.
    :param group_ids: the groups to sync; None syncs all people.
    :param max_processed: maximum queue rows per run; None processes all rows and disables backpressure.
    :param max_attempts: number of rejections after which a row is dead-lettered. Outages do not count.
    :param max_deletes: maximum deletes before a queue refill is rejected, so an empty group cannot wipe the directory.
    :param lookback: how far before the watermark to reread the change log for late-arriving rows.
    :param profile_url: the URL prefix of a contact's profile page, to which the contact ID is appended.
    :param target: the directory to send actions to.
    """

    scope: str
    group_ids: Sequence[int] | None = None
    max_processed: int | None = DEFAULT_MAX_PROCESSED
    max_attempts: int = MAX_ATTEMPTS
    max_deletes: int | None = None
    lookback: timedelta = timedelta(0)
    profile_url: str = PROFILE_URL
    target: Target = TableDirectory()

    def __post_init__(self) -> None:
        require_scope(self.scope)
        require_positive(max_attempts=self.max_attempts)
        if self.max_processed is not None and self.max_processed < 0:
            raise ValueError("max_processed must not be negative")
        if self.lookback < timedelta(0):
            raise ValueError("lookback must not be negative")
        if self.group_ids is not None and not (
            self.group_ids and all(type(id_) is int for id_ in self.group_ids)
        ):
            raise ValueError(
                "group_ids must be a non-empty list of integers, or None to sync all people"
            )
