"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from rosterflow.jobs import available_jobs
from rosterflow.operators.sync.extract import changed_since, incremental_extract
from rosterflow.plans.defaults import WATERMARK
from rosterflow.sources.tables import repartition_if_small, read_table, scan_sources

JOBS = available_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, folders, plan_of):
    return lambda name: plan_of(JOBS[name](spark, folders["sample"]))


def extract_plan_values(plan, label):
    return re.findall(rf"^{label}: (.*)", plan, re.MULTILINE)


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_watermark_filter_is_pushed_down_to_change_log_scan(spark, folders, plan_of):
    [pushed] = extract_plan_values(
        plan_of(
            changed_since(read_table(spark, folders["sample"], "change_log"), WATERMARK)
        ),
        "PushedFilters",
    )
    assert (
        "EqualTo(entity_table,contact)" in pushed
        and "GreaterThan(modified_at" in pushed
    )


def test_small_change_set_filters_all_four_sources_before_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(
        incremental_extract(scan_sources(spark, folders["sample"]), WATERMARK).changes
    )
    assert len(re.findall("BroadcastHashJoin LeftSemi", plan)) == 4
    assert all(
        "LessThanOrEqual(contact_id" in pushed
        for pushed in extract_plan_values(plan, "PushedFilters")
    )


def test_group_filter_applies_before_email_and_phone_selection(spark, folders, plan_of):
    plan = plan_of(
        incremental_extract(
            scan_sources(spark, folders["sample"]), WATERMARK, [1]
        ).changes
    )
    assert len(re.findall("BroadcastHashJoin LeftSemi", plan)) == 2


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("entries_in_time_range", "LessThan(published", "content"),
        ("entry_title_filter", "StringContains(title,Budget)", "summary"),
        ("feed_query_page", "GreaterThanOrEqual(updated", "content"),
        ("media_near_point", "In(kind, [photo,video])", "title"),
        ("event_attendees", "EqualTo(kind,event)", "reminders"),
        ("video_rating_summary", "EqualTo(activity.type,video_rated)", "user_name"),
        ("tag_weights", "EqualTo(kind,photo)", "content"),
        ("feed_page_totals", "EqualTo(status,200)", "received_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(job_plan, job, pushed, unread):
    plan = job_plan(job)
    assert all(
        pushed in filters for filters in extract_plan_values(plan, "PushedFilters")
    )
    assert extract_plan_values(plan, "ReadSchema") and not any(
        unread in schema for schema in extract_plan_values(plan, "ReadSchema")
    )


@pytest.mark.parametrize(
    "job",
    [
        "render_contact_xml",
        "entry_text_search",
        "url_rewrite_params",
        "contact_lifecycle",
    ],
)
def test_text_and_ordering_jobs_avoid_python_udfs(job_plan, job):
    assert not [
        name
        for name in extract_operators(job_plan(job))
        if re.search("Python|Arrow|Pandas", name)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "feed_page_totals",
        "feed_unknown_parts",
        "feed_refresh_changed",
        "response_errors",
    ],
)
def test_xml_is_parsed_once(job_plan, job):
    assert extract_operators(job_plan(job)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", ["video_charts", "friend_activity", "record_grouped_page", "sheet_records"]
)
def test_top_k_applies_partial_limit_before_shuffle(job_plan, job):
    plan = job_plan(job)
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == extract_operators(plan).count("Window")
        > 0
    )


@pytest.mark.parametrize(
    "job", ["sync_status", "group_sync_impact", "sheet_cell_range", "late_log_rows"]
)
def test_totals_and_grids_avoid_cross_joins(job_plan, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(job_plan(job))
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 1_000, numPartitions=parallelism).write.parquet(
        str(tmp_path / "many")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))

    assert repartition_if_small(multi_file_df, "id") is multi_file_df
    assert (
        repartition_if_small(
            spark.read.parquet(multi_file_df.inputFiles()[0]), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
