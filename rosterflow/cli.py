"""Command-line interface: ``python -m rosterflow COMMAND`` or ``spark-submit rosterflow/__main__.py COMMAND``."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from inspect import signature
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from rosterflow.functions.namespaces import Namespaces
from rosterflow.jobs import available_jobs
from rosterflow.operators.feeds.items import Attribute
from rosterflow.operators.sync.answers import MAX_ATTEMPTS
from rosterflow.operators.sync.extract import INITIAL_WATERMARK
from rosterflow.operators.sync.payloads import PROFILE_URL
from rosterflow.plans.sync.config import DEFAULT_MAX_PROCESSED, SyncConfig
from rosterflow.plans.sync.run import drain_queue, open_sync_state, requeue, sync_once
from rosterflow.session import session_builder
from rosterflow.sources.schemas import CHANGE_LOG
from rosterflow.sources.tables import Database, Location, scan_sources
from rosterflow.storage.state import JobState
from rosterflow.streaming.sync import follow_change_log


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _run_sync(options: Namespace) -> None:
    config = _build_sync_config(options)
    state = open_sync_state(
        _get_spark_session(), options.state, options.since, dict(options.adopt)
    )
    sources = scan_sources(
        state.spark, _resolve_source_location(options), id_map=state.read("id_map")
    )
    sync_once(sources, state, config, options.now or datetime.now(UTC), options.repair)
    _show_runs(state, 1)


def _run_drain(options: Namespace) -> None:
    config = _build_sync_config(options)
    state = open_sync_state(
        _get_spark_session(), options.state, options.since, dict(options.adopt)
    )
    previous_run_no = state.values["run_no"]
    drain_queue(state, config, options.now or datetime.now(UTC))
    _show_runs(state, state.values["run_no"] - previous_run_no)


def _run_requeue(options: Namespace) -> None:
    requeue(
        JobState(_get_spark_session(), options.state), options.max_refusals
    ).groupBy("state").count().show()


def _run_follow(options: Namespace) -> None:
    config = _build_sync_config(options)
    state = open_sync_state(
        _get_spark_session(), options.state, options.since, dict(options.adopt)
    )
    log_df = (
        state.spark.readStream.schema(CHANGE_LOG)
        .option("maxFilesPerTrigger", options.max_files)
        .parquet(options.log)
    )
    writer = follow_change_log(
        log_df, _resolve_source_location(options), state.folder, config, options.since
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _show_status(options: Namespace) -> None:
    state = JobState(_get_spark_session(), options.state)
    print(json.dumps(state.values, indent=2))
    if state.version:
        _show_runs(state, options.runs)


def _list_jobs(_: Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:32} {job.__doc__.splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    job = available_jobs()[options.name]
    job_params = dict(list(signature(job).parameters.items())[2:])
    if unknown_params := dict(options.set).keys() - job_params.keys():
        raise SystemExit(
            f"{options.name} has no parameter {min(unknown_params)}; choose from {', '.join(job_params)}"
        )
    job_kwargs = {
        name: _parse_job_parameter(job_params[name].annotation, text)
        for name, text in options.set
    }
    report_df = job(_get_spark_session(), options.data, **job_kwargs)
    if options.report:
        report_df.write.parquet(options.report)
    else:
        report_df.show(truncate=60)


def _show_runs(state: JobState, num_runs: int) -> None:
    runs_df = state.history("runs").filter(
        col("run_no") > state.values["run_no"] - num_runs
    )
    runs_df.orderBy("run_no").show(num_runs, truncate=False)


def _build_sync_config(options: Namespace) -> SyncConfig:
    return SyncConfig(
        scope=options.scope,
        group_ids=options.groups,
        max_processed=options.max_processed,
        max_deletes=options.max_deletes,
        lookback=timedelta(minutes=options.lookback_minutes),
        profile_url=options.profile_url,
    )


def _resolve_source_location(options: Namespace) -> Location:
    if not options.source.startswith("jdbc:"):
        return options.source
    return Database(
        options.source,
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {},
    )


def _parse_job_parameter(annotation: Any, text: str) -> Any:
    """Parse a job parameter by its annotated type. Durations are seconds; lists, mappings and namespaces are JSON."""
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if str in allowed_types:
        return text
    if NoneType in allowed_types and text == "null":
        return None
    if datetime in allowed_types:
        return _parse_timestamp(text)
    value = json.loads(text)
    if timedelta in allowed_types:
        return timedelta(seconds=value)
    if Namespaces in allowed_types:
        return Namespaces(**value)
    return (
        [Attribute(*fields) for fields in value]
        if Sequence[Attribute] in allowed_types
        else value
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    state_args = ArgumentParser(add_help=False)
    state_args.add_argument(
        "--state", required=True, help="folder in which the sync keeps its tables"
    )

    sync_args = ArgumentParser(add_help=False, parents=[state_args])
    add_arg = sync_args.add_argument
    add_arg("--scope", required=True, help="domain or address whose directory is kept")
    add_arg(
        "--groups", type=int, nargs="+", help="sync only the members of these groups"
    )
    add_arg(
        "--max-processed",
        type=_parse_limit,
        default=DEFAULT_MAX_PROCESSED,
        help="queue rows per run, or 'all'",
    )
    add_arg("--max-deletes", type=int, help="refuse a refill with more deletes")
    add_arg(
        "--lookback-minutes",
        type=int,
        default=0,
        help="read the log again this far behind the mark",
    )
    add_arg(
        "--profile-url",
        default=PROFILE_URL,
        help="address of a contact's page, up to its id",
    )
    add_arg(
        "--since",
        type=_parse_timestamp,
        default=INITIAL_WATERMARK,
        help="the mark that a new state starts from",
    )
    add_arg(
        "--adopt",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="TABLE=PATH",
        help="tables for a new state",
    )

    source_args = ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source", required=True, help="folder of the source tables, or a JDBC address"
    )
    source_args.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file with the user, password and other options",
    )

    time_args = ArgumentParser(add_help=False)
    time_args.add_argument(
        "--now",
        type=_parse_timestamp,
        help="the run's time; give the same again to repeat a run safely",
    )

    parser = ArgumentParser(prog="rosterflow")
    add_command = parser.add_subparsers(required=True).add_parser
    add_command(
        "drain", parents=[sync_args, time_args], help="send until the queue is empty"
    ).set_defaults(command=_run_drain)
    add_command("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    sync_parser = add_command(
        "sync", parents=[source_args, sync_args, time_args], help="make one sync run"
    )
    sync_parser.add_argument(
        "--repair",
        action="store_true",
        help="compare all contacts instead of following the log",
    )
    sync_parser.set_defaults(command=_run_sync)

    follow_parser = add_command(
        "follow",
        parents=[source_args, sync_args],
        help="sync from a growing folder of change-log files",
    )
    follow_parser.add_argument(
        "--log",
        required=True,
        help="folder into which Parquet files of log rows arrive",
    )
    follow_parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )
    follow_parser.add_argument(
        "--max-files", type=int, default=1_000, help="log files per run"
    )
    follow_parser.set_defaults(command=_run_follow)

    requeue_parser = add_command(
        "requeue", parents=[state_args], help="put dead letters back into the queue"
    )
    requeue_parser.add_argument(
        "--max-refusals",
        type=int,
        default=MAX_ATTEMPTS,
        help="hold rows that were refused this often",
    )
    requeue_parser.set_defaults(command=_run_requeue)

    status_parser = add_command(
        "status",
        parents=[state_args],
        help="show the mark, the queue depth and the latest runs",
    )
    status_parser.add_argument("--runs", type=int, default=10)
    status_parser.set_defaults(command=_show_status)

    job_parser = add_command("job", help="run a ready-made job")
    job_parser.add_argument("name", choices=available_jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--report",
        help="new folder for the whole report; without it the first rows are shown",
    )
    job_parser.add_argument(
        "--set", type=_parse_key_value, nargs="+", default=[], metavar="PARAMETER=VALUE"
    )
    job_parser.set_defaults(command=_run_job)
    return parser
