"""Tests for related videos, using brute-force pairwise scoring as a reference."""

from collections import defaultdict
from math import log1p
from pathlib import Path

import pytest

from rosterflow.operators.feeds import related as relating
from rosterflow.plans.catalog import media
from tests.support.rows import entry
from tests.support.tables import run_sql, collect_sorted_tuples


def test_scores_are_exact_and_top_k_recall_is_high(spark, data_dir):
    all_pairs = run_sql(
        data_dir, Path(media.__file__).with_name("video_pair_scores.sql").read_text()
    )
    scores = defaultdict(dict)
    for video, candidate, *score in (row.values() for row in all_pairs.to_pylist()):
        scores[video][candidate] = score
    top_scores = {
        video: sorted(score for score, _ in candidates.values())[-10:]
        for video, candidates in scores.items()
    }

    actual = collect_sorted_tuples(media.related_videos(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (video, i + 1)
        for video in sorted(top_scores)
        for i in range(len(top_scores[video]))
    ]
    assert all(
        score == pytest.approx(scores[video][candidate])
        for video, _, candidate, *score in actual
    )
    assert sum(
        score >= top_scores[video][0] - 1e-9 for video, _, _, score, _ in actual
    ) >= 0.95 * len(actual)


@pytest.mark.parametrize("holders", [25, 26, 5_000])
def test_videos_with_identical_tags_rank_first_regardless_of_tag_frequency(
    spark, make_tables, holders
):
    same_tag_videos = [
        entry(name, "video", keywords="a, b, c, d, e", video={"views": 0})
        for name in ("twin 1", "twin 2")
    ]
    popular_videos = [
        entry(f"{tag}{i}", "video", keywords=tag, video={"views": 9})
        for tag in "abcde"
        for i in range(holders - 2)
    ]
    related_df = media.related_videos(
        spark,
        make_tables(feed_entries=same_tag_videos + popular_videos),
        size=3,
        orders=1,
    )

    score = pytest.approx(5 * log1p((len(popular_videos) + 2) / holders), abs=1e-5)
    assert collect_sorted_tuples(
        related_df.filter("place_no = 1 AND video_id LIKE 'twin%'")
    ) == [
        ("twin 1", 1, "twin 2", score, 5),
        ("twin 2", 1, "twin 1", score, 5),
    ]


def test_task_count_scales_with_candidates_without_changing_results(spark, monkeypatch):
    video_tags = {
        f"video {i}": {f"tag {tag}" for tag in range(1, 30) if i % tag == 0}
        for i in range(12)
    }
    views = {video: i % 3 or None for i, video in enumerate(video_tags)}
    rows = [
        (video, tag, views[video]) for video, tags in video_tags.items() for tag in tags
    ]
    monkeypatch.setattr(relating, "ROWS_PER_TASK", 8, raising=False)
    monkeypatch.setattr(relating, "SIGNALS_PER_LIST", 2, raising=False)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    signals_df = spark.createDataFrame(
        rows, "video_id string, signal string, views bigint"
    ).coalesce(1)
    actual = collect_sorted_tuples(
        relating.related_by_signals(signals_df, size=len(video_tags), orders=1)
    )

    weights = {
        tag: round(
            log1p(len(video_tags) / sum(tag in tags for tags in video_tags.values()))
            * 1e6
        )
        for _, tag, _ in rows
    }
    expected = []
    for video in sorted(video_tags):
        shared_tags = {
            candidate: video_tags[video] & video_tags[candidate]
            for candidate in video_tags
            if candidate != video
        }
        ranked = sorted(
            (-sum(map(weights.get, tags)), -(views[candidate] or 0), candidate)
            for candidate, tags in shared_tags.items()
        )
        for rank, (score, _, candidate) in enumerate(ranked, 1):
            expected.append(
                (video, rank, candidate, -score / 1e6, len(shared_tags[candidate]))
            )
    assert actual == expected
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) >= len(actual) / 8
