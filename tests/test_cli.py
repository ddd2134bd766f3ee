"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from rosterflow.cli import main
from rosterflow.jobs import available_jobs
from rosterflow.storage.state import JobState
from tests.support.people import logged, members, person, queued
from tests.support.rows import entry
from tests.support.tables import collect_sorted_tuples


@pytest.fixture
def three_people(make_tables):
    return make_tables(
        contacts=map(person, (1, 2, 3)),
        change_log=map(logged, (1, 2, 3)),
        group_members=members(2),
    )


def test_sync_then_drain_then_status(spark, three_people, tmp_path, capsys):
    common_args = ["--state", str(tmp_path), "--scope", "example.org"]
    main(
        [
            "sync",
            "--source",
            three_people,
            *common_args,
            "--max-processed",
            "2",
            "--now",
            "2024-02-01",
        ]
    )
    assert "2 contact(s) created." in capsys.readouterr().out
    main(["drain", *common_args, "--max-processed", "all"])
    assert "1 contact(s) created." in capsys.readouterr().out
    main(["requeue", "--state", str(tmp_path)])
    main(["status", "--state", str(tmp_path)])
    assert '"processed_total": 3' in capsys.readouterr().out


def test_follow_filters_by_group(spark, three_people, tmp_path):
    log_path = f"{three_people}/change_log.parquet"
    main(
        [
            "follow",
            "--source",
            three_people,
            "--log",
            log_path,
            "--state",
            str(tmp_path),
            "--scope",
            "example.org",
            "--groups",
            "1",
        ]
    )
    assert collect_sorted_tuples(
        JobState(spark, tmp_path).read("id_map"), "contact_id"
    ) == [(2,)]


def test_job_accepts_parameters_and_writes_report(spark, three_people, tmp_path):
    report_path = str(tmp_path / "report")
    main(
        [
            "job",
            "sync_blind_spots",
            "--data",
            three_people,
            "--report",
            report_path,
            "--set",
            "mark=2024-03-01",
        ]
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(report_path), "reason")
        == [("never_sent",)] * 3
    )


def test_set_option_parses_durations_namespaces_and_attributes(
    spark, make_tables, tmp_path
):
    def run_job(job, *settings):
        main(
            [
                "job",
                job,
                "--data",
                data_dir,
                "--report",
                str(tmp_path / job),
                "--set",
                *settings,
            ]
        )
        return spark.read.parquet(str(tmp_path / job))

    log_rows = [logged(1, 2), logged(2, 0.5)]
    items = [entry("i", "item")]
    data_dir = make_tables(
        change_log=log_rows, sync_queue=[queued(1, 1)], feed_entries=items
    )
    assert collect_sorted_tuples(
        run_job("late_log_rows", "lookback=7200"), "caught"
    ) == [(True,)]
    assert (
        'xmlns="urn:other"'
        in run_job("render_contact_xml", 'namespaces={"atom": "urn:other"}').first().xml
    )
    assert collect_sorted_tuples(
        run_job("item_attribute_edit", 'add=[["size", "int", "9"]]', "remove=[]"),
        "attr_name",
    ) == [("size",)]
    with pytest.raises(SystemExit, match="no parameter look; choose from lookback"):
        run_job("late_log_rows", "look=1")


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        available_jobs()
    )


def test_readme_documents_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in available_jobs() if f"| `{name}` |" not in readme] == []
