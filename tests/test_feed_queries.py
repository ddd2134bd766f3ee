"""Tests for non-default options of the feed, sheet and account operators, and for the jobs' output tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from rosterflow.functions.cells import CellRange, a1_address
from rosterflow.operators import graphs
from rosterflow.operators.accounts import (
    compute_account_states,
    apply_link_edits,
    validate_user_commands,
    get_existing_accounts,
)
from rosterflow.operators.feeds import filters, paging
from rosterflow.operators.feeds.items import Attribute, edit_attributes, item_attributes
from rosterflow.operators.feeds.search import rank_by_relevance, search_text
from rosterflow.operators.ordering import Descending
from rosterflow.plans.accounts import provisioning
from rosterflow.plans.catalog import edits, entries, items, media, records
from rosterflow.plans.defaults import WATERMARK, NOW
from rosterflow.plans.quality import values
from rosterflow.plans.sheets import worksheets
from rosterflow.sources.schemas import FEED_ENTRIES
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize
from rosterflow.storage.state import JobState
from tests.support.rows import (
    make_commands,
    entry,
    link,
    make_sheet_changes,
    make_structs,
)
from tests.support.tables import collect_sorted_tuples


def ids(df):
    return [entry_id for (entry_id,) in collect_sorted_tuples(df, "entry_id")]


@pytest.mark.parametrize(
    ("job", "parameters"),
    [
        (entries.entries_in_time_range, {"view": "slim"}),
        (entries.entry_facet_filter, {"safe_level": "Strict"}),
        (entries.entry_facet_filter, {"viewability": "strict"}),
        (entries.entry_text_search, {"word": "--"}),
        (entries.entry_relevance_ranking, {"terms": []}),
        (entries.feed_query_page, {"start_index": 0}),
        (entries.feed_pagination, {"page_size": 0}),
        (media.video_charts, {"periods": ["yesterday"]}),
        *(
            (records.record_grouped_page, {name: 0})
            for name in ("first_group", "max_groups", "first_row", "max_rows")
        ),
        *(
            (worksheets.sheet_cell_range, {"a1_range": text})
            for text in ("", "B", "A0", "C3:B2", "A1:B2:C3")
        ),
    ],
)
def test_invalid_parameters_raise_value_error(spark, folders, job, parameters):
    with pytest.raises(ValueError):
        job(spark, folders["empty"], **parameters)


def test_full_view_includes_all_columns(spark, folders):
    assert (
        entries.entries_in_time_range(spark, folders["empty"], view="full").schema
        == FEED_ENTRIES
    )


@pytest.mark.parametrize(
    ("period", "expected"),
    [("today", "c"), ("this_week", "bc"), ("future", "d"), ("all_time", "abcde")],
)
def test_period_start_is_inclusive_and_end_is_exclusive(table, period, expected):
    timestamps = {
        "a": NOW - timedelta(7, 1),
        "b": NOW - timedelta(7),
        "c": NOW - timedelta(1),
        "d": NOW,
        "e": None,
    }
    df = table(
        "feed_entries",
        [
            {"entry_id": entry_id, "published": ts}
            for entry_id, ts in timestamps.items()
        ],
    )
    assert ids(filters.filter_period(df, period, NOW)) == list(expected)


def test_facet_upper_bound_and_exact_title_filters(table):
    levels = ["none", "partial", "full", "other", None]
    df = table(
        "feed_entries",
        [
            {
                "entry_id": str(level),
                "kind": "volume",
                "viewability": level,
                "title": level,
            }
            for level in levels
        ],
    )

    actual = ids(
        filters.filter_facets(
            df, volume=filters.has_facets(at_most={"viewability": "partial"})
        )
    )
    assert actual == ["none", "partial"]
    assert ids(filters.filter_title(df, "l")) == ["full", "partial"]
    assert ids(filters.filter_title(df, "l", exact=True)) == []


@pytest.mark.parametrize(
    ("start", "places", "previous", "following"),
    [(1, 3, None, 4), (16, 3, 13, 19), (19, 2, 16, None)],
)
def test_offset_pagination_matches_global_sort_order(
    table, tiny_slices, start, places, previous, following
):
    df = table(
        "feed_entries",
        [{"entry_id": f"e{i}", "title": [None, "a", "b"][i % 3]} for i in range(20)],
    )
    order = [Descending("title")]
    ordered_ids = [row.entry_id for row in paging.order_entries(df, order).collect()]
    page_df = paging.page_by_offset(df, order, paging.Page(start, 3))

    assert ordered_ids[0] == "e11" and ordered_ids[-1] == "e9"
    assert collect_sorted_tuples(
        page_df,
        "result_no",
        "entry_id",
        "total_results",
        "previous_start",
        "next_start",
    ) == [
        (i, ordered_ids[i - 1], 20, previous, following)
        for i in range(start, start + places)
    ]


def test_keyset_pagination_resumes_after_previous_page(spark):
    names_df = spark.createDataFrame(zip("edcba"), "name string")
    assert collect_sorted_tuples(paging.page_by_key(names_df, "name", "b", 2)) == [
        ("b", 1, "d"),
        ("c", 2, "d"),
    ]
    assert collect_sorted_tuples(paging.page_by_key(names_df, "name", "d", 2)) == [
        ("d", 1, None),
        ("e", 2, None),
    ]


@pytest.mark.parametrize("per", [[], ["feed"]])
def test_large_keyset_page_uses_partitioned_row_numbering(spark, capsys, per):
    names_df = spark.range(60_000).selectExpr(
        "format_string('%05d', id) AS name", "0 AS feed"
    )
    page_df = paging.page_by_key(names_df, "name", "00100", 5_000, per)
    page_df.explain()

    assert "_slice" in capsys.readouterr().out
    assert collect_sorted_tuples(page_df) == [
        (f"{i + 99:05d}", 0, i, "05100") for i in range(1, 5_001)
    ]


def test_handles_100k_elements_in_single_entry_or_row(spark, make_tables):
    numbers = range(100_000)
    red = ("color", "text", "red")
    url = "http://example/?" + "&".join(f"k{i % 50_000}={i}" for i in numbers)
    data_dir = make_tables(
        feed_entries=[
            entry(
                "i",
                "item",
                attributes=make_structs(
                    "name type value", *((f"n{i % 2}",) for i in numbers), red
                ),
            ),
            entry(
                "p",
                "photo",
                keywords=",".join(map(str, numbers)),
                links=make_structs("rel href", ("alternate", url)),
            ),
        ],
        sheet_rows=make_sheet_changes(
            ("fetch", 2, make_structs("col_no", *((1 + i % 50_000,) for i in numbers)))
        ),
    )
    assert collect_sorted_tuples(
        items.item_attribute_edit(spark, data_dir).agg(F.max("pos"), F.max("value_no"))
    ) == [(100_001, 50_000)]
    assert collect_sorted_tuples(
        media.tag_weights(spark, data_dir).agg(F.sum("photos"))
    ) == [(100_000,)]
    assert worksheets.sheet_cells_by_address(spark, data_dir).count() == 50_000
    assert "?k0=50000&k1=50001&" in str(
        collect_sorted_tuples(values.url_rewrite_params(spark, data_dir))
    )


def test_cyclic_list_expansion_has_bounded_intermediate_results(
    spark, make_tables, monkeypatch
):
    def materialize_spy(*args, **metrics):
        materialized = materialize(*args, **metrics)
        row_counts.append(materialized.size)
        return materialized

    row_counts, cycle = [], range(1_500)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    rows = [("list", "create", f"l{i}") for i in cycle] + [
        link("recipient", "l0", "ann")
    ]
    rows += [link("recipient", f"l{i}", f"l{cycle[i - 1]}") for i in cycle]
    expanded_df = provisioning.nested_list_expansion(
        spark, make_tables(edit_commands=make_commands(*rows))
    )

    assert collect_sorted_tuples(expanded_df) == sorted(
        (f"l{i}", "ann", i + 1) for i in cycle
    )
    assert len(row_counts) <= 24 and max(row_counts) <= 2 * len(cycle)


def test_search_matches_unicode_words_and_does_not_truncate_long_text(table):
    texts = {
        "a": "CAFÉ, café!",
        "b": "cafés cafe",
        "c": "filler " * 50_000 + "Café",
        "d": "САД café",
    }
    df = table(
        "feed_entries",
        [{"entry_id": entry_id, "content": text} for entry_id, text in texts.items()],
    )
    assert collect_sorted_tuples(
        search_text(df, ["Café"], exclude=["сад"]), "entry_id", "hits"
    ) == [("a", [2]), ("c", [1])]


def test_relevance_prefers_more_terms_rarer_terms_titles_and_short_texts(table):
    texts = {
        "both": ("rose fern", "x"),
        "rare": ("fern x", "x"),
        "in title": ("rose x", "x"),
        "in content": ("x x", "rose"),
        "long": ("x x", "rose" + " x" * 50),
        "no match": ("roses", "ferns"),
    }
    df = table(
        "feed_entries",
        [
            {"entry_id": entry_id, "title": title, "content": text}
            for entry_id, (title, text) in texts.items()
        ],
    )
    assert (
        collect_sorted_tuples(
            rank_by_relevance(df, ["rose", "fern"]), "result_no", "entry_id"
        )
        == list(enumerate(texts, 1))[:-1]
    )


def test_related_videos_stay_within_topic_despite_common_tag(spark, make_tables):
    videos = [
        {
            "entry_id": f"{topic}-{i}",
            "kind": "video",
            "keywords": f"everywhere, topic{topic}" if i % 2 else "everywhere",
            "video": {"views": topic},
        }
        for topic in range(9)
        for i in range(6)
    ]
    favorites = [
        {
            "entry_id": f"f{i}",
            "kind": "activity",
            "owner": video["entry_id"][0],
            "activity": {"type": "video_favorited", "video_id": video["entry_id"]},
        }
        for i, video in enumerate(videos)
        if i % 6 < 5
    ]
    related_pairs = collect_sorted_tuples(
        media.related_videos(
            spark, make_tables(feed_entries=videos + favorites), size=2
        ),
        "video_id",
        "related_id",
    )

    assert len(related_pairs) == 2 * len(videos)
    assert all(
        video_id != related_id and video_id[0] == related_id[0]
        for video_id, related_id in related_pairs
    )


def test_attributes_are_removed_one_match_at_a_time(table):
    red = Attribute("color", "text", "red")
    large = Attribute("size", "text", "large")
    df = table(
        "feed_entries",
        [
            {
                "entry_id": "i",
                "attributes": [
                    red._asdict(),
                    None,
                    large._asdict(),
                    red._asdict(),
                    red._asdict(),
                ],
            }
        ],
    )
    edited_df = edit_attributes(
        df, add=[Attribute("color", "text", "blue")], remove=[red, red]
    )

    assert collect_sorted_tuples(
        item_attributes(edited_df, "color"), "pos", "attr_value", "value_no"
    ) == [(2, "red", 1), (3, "blue", 2)]


def test_conditional_writes_are_applied_to_entries_table(spark, make_tables, tmp_path):
    existing_entries = [
        {
            "entry_id": entry_id,
            "kind": "photo",
            "owner": "ana",
            "title": "old",
            "etag": "v1",
            "updated": WATERMARK,
        }
        for entry_id in "abcd"
    ]
    commands = make_commands(
        ("entry", "update", "a", {"etag": "v1", "title": "first"}),
        ("entry", "update", "a", {"etag": "v1", "title": "lost update"}),
        ("entry", "delete", "b"),
        ("entry", "delete", "c"),
        ("entry", "create", "c", {"title": "reborn"}),
        ("entry", "create", "e", {"title": "new"}),
        ("entry", "update", "b"),
    )
    edits.entry_conditional_write(
        spark,
        make_tables(feed_entries=existing_entries, edit_commands=commands),
        str(tmp_path),
    )

    state = JobState(spark, tmp_path)
    assert state.read("entries").schema == FEED_ENTRIES
    assert collect_sorted_tuples(
        state.read("entries"),
        "entry_id",
        "title",
        "owner",
        "updated",
        col("etag") == "v1",
    ) == [
        ("a", "first", "ana", NOW, False),
        ("c", "reborn", "unknown", NOW, False),
        ("d", "old", "ana", WATERMARK, True),
        ("e", "new", "unknown", NOW, False),
    ]
    assert collect_sorted_tuples(state.read("refused"), "command_id", "outcome") == [
        (2, "conflict"),
        (7, "missing"),
    ]


def test_rejected_account_commands_are_written_with_reason(
    spark, make_tables, tmp_path
):
    commands = make_commands(
        *(
            ("user", *row)
            for row in [
                ("create", "Ana"),
                ("create", "ANA"),
                ("rename", "ana"),
                ("suspend", "bo"),
                ("create", None),
            ]
        )
    )
    accounts_df = provisioning.provision_accounts(
        spark, make_tables(edit_commands=commands), str(tmp_path)
    )

    assert collect_sorted_tuples(
        accounts_df, "user_name", "last_command_id", "refused"
    ) == [("ana", 1, 2)]
    rejected = collect_sorted_tuples(
        JobState(spark, tmp_path).read("refused"), "command_id", "reason"
    )
    assert rejected == [
        (2, "exists"),
        (3, "unknown_action"),
        (4, "missing"),
        (5, "no_target"),
    ]


def test_incremental_user_commands_match_full_recompute(spark, folders):
    commands_df = read_table(spark, folders["sample"], "edit_commands")
    is_first_batch = col("command_id") < commands_df.agg(avg("command_id")).first()[0]
    prior_states_df = compute_account_states(
        validate_user_commands(commands_df.filter(is_first_batch))
    )
    incremental_df = get_existing_accounts(
        validate_user_commands(commands_df.filter(~is_first_batch), prior_states_df)
    )

    assert collect_sorted_tuples(incremental_df) == collect_sorted_tuples(
        get_existing_accounts(validate_user_commands(commands_df))
    )


def test_links_are_written_by_type_and_updated_incrementally(
    spark, make_tables, table, tmp_path
):
    commands = make_commands(
        ("nickname", "create", "ana", {"member": "Annie"}),
        ("list", "create", "team"),
        ("recipient", "create", "team", {"member": "ana"}),
        ("list", "delete", "TEAM"),
    )
    links_df = provisioning.account_link_edits(
        spark, make_tables(edit_commands=commands[:3]), str(tmp_path)
    )

    state = JobState(spark, tmp_path)
    tables = [
        collect_sorted_tuples(state.read(name), "target", "member")
        for name in ("nicknames", "lists", "recipients")
    ]
    assert tables == [[("ana", "annie")], [("team", "")], [("team", "ana")]]
    actual = collect_sorted_tuples(
        apply_link_edits(table("edit_commands", commands[3:]), links=links_df)
    )
    assert actual == [("nickname", "ana", "annie", 1)]


def test_a1_notation_round_trips(spark):
    columns = {
        1: "A",
        26: "Z",
        27: "AA",
        52: "AZ",
        702: "ZZ",
        703: "AAA",
        18_278: "ZZZ",
        2**31 - 1: "FXSHRXW",
    }
    addresses_df = spark.createDataFrame(zip(columns), "col_no int").withColumn(
        "address", a1_address(lit(7), "col_no")
    )

    assert dict(collect_sorted_tuples(addresses_df)) == {
        col_no: f"{letters}7" for col_no, letters in columns.items()
    }
    assert all(
        CellRange.parse(f"{letters.lower()}7") == CellRange(7, col_no, 7, col_no)
        for col_no, letters in columns.items()
    )


def test_edits_to_missing_rows_are_recorded_as_ignored(spark, make_tables, tmp_path):
    steps = [
        ("fetch", 2),
        ("fetch", 3),
        ("replace", 3),
        ("delete", 3),
        ("replace", 3),
        ("append", 9),
        ("delete", 4),
        ("replace", None),
    ]
    changes = [
        {
            "change_id": i,
            "sheet_id": 1,
            "action": action,
            "row_no": row_no,
            "cells": [{"col_no": 2, "text": f"t{i}"}],
        }
        for i, (action, row_no) in enumerate(steps, 1)
    ]
    data_dir = make_tables(sheet_rows=changes)
    worksheets.sheet_apply_row_edits(spark, data_dir, str(tmp_path))

    state = JobState(spark, tmp_path)
    assert collect_sorted_tuples(state.read("rows"), "row_no", "cells.text") == [
        (2, ["t1"]),
        (4, ["t6"]),
    ]
    assert collect_sorted_tuples(state.read("ignored"), "change_id", "reason") == [
        (5, "already_deleted"),
        (7, "never_fetched"),
        (8, "never_fetched"),
    ]
    actual = collect_sorted_tuples(
        worksheets.sheet_cell_range(spark, data_dir, "A3:Z9", return_empty=False),
        "address",
        "cell_text",
    )
    assert actual == [("B3", "t2")]
