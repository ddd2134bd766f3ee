"""Edge case tests for the entry, media, item, record and event reports, with hand-computed expected results."""

from datetime import timedelta

import pytest

from rosterflow.operators.feeds.media import PLAYER_TYPE
from rosterflow.plans.defaults import WATERMARK
from tests.support.rows import (
    activity,
    make_commands,
    entry,
    hours_after_watermark,
    make_structs,
)
from tests.support.tables import at


def test_every_event_has_an_attendee_row(report):
    event = {
        "status": "canceled",
        "place": "Hall",
        "times": make_structs(
            "start_time",
            (hours_after_watermark(5),),
            (None,),
            (hours_after_watermark(2),),
        ),
        "attendees": make_structs(
            "email rel status", ("A", "host", None), ("A", "host", None)
        ),
    }
    rows = [
        entry("a", "event", event=event),
        entry("b", "event"),
        entry("c", "video", event=event),
    ]
    assert report("event_attendees", feed_entries=rows) == [
        ("a", 1, "A", "host", None, "Hall", hours_after_watermark(2)),
        ("a", 2, "A", "host", None, "Hall", hours_after_watermark(2)),
        ("b", 0, None, None, None, None, None),
    ]


def test_reminder_uses_only_first_populated_field(report):
    fields = "method absolute_time days hours minutes"
    reminders = make_structs(
        fields,
        ("a", hours_after_watermark(7), 1),
        ("b", None, 2, 3),
        ("c", None, 0, 0, -30),
        ("d", None, 0),
    )
    times = make_structs(
        "start_time reminders",
        (WATERMARK, reminders),
        (WATERMARK, []),
        (None, reminders[:2]),
    )
    assert report(
        "event_reminders", feed_entries=[entry("e", "event", event={"times": times})]
    ) == [
        ("e", 1, 1, WATERMARK, "a", "absolute_time", hours_after_watermark(7)),
        ("e", 1, 2, WATERMARK, "b", "days", hours_after_watermark(-48)),
        ("e", 1, 3, WATERMARK, "c", "minutes", hours_after_watermark(0.5)),
        ("e", 1, 4, WATERMARK, "d", "none", None),
        ("e", 3, 1, None, "a", "absolute_time", hours_after_watermark(7)),
        ("e", 3, 2, None, "b", "days", None),
    ]


def test_events_in_range_excludes_adjacent_intervals(report):
    start, end = at("2024-01-08"), at("2024-01-22")
    in_range = start + timedelta(seconds=1)
    times = make_structs(
        "start_time end_time",
        (at("2024-01-01"), start),
        (end, None),
        (in_range, None),
        (None, in_range),
        (in_range, start),
    )
    rows = [
        entry("a", "event", event={"times": times}),
        entry("b", "event", event={"times": times, "status": "canceled"}),
    ]
    assert report("events_in_range", feed_entries=rows) == [
        ("a", 3, "ann", None, in_range, in_range)
    ]


def test_album_usage_aggregates_by_album_and_photo_owner_independently(report):
    rows = [
        entry("full", "album"),
        entry("empty", "album", owner="bob"),
        *(entry(f"p{i}", "photo", parent_id="full") for i in range(25)),
        entry("guest", "photo", parent_id="full", owner="bob", size_bytes=100_000_000),
        entry("loose", "photo", size_bytes=100_000_001),
        *(
            entry(f"on {parent}", "comment", parent_id=parent)
            for parent in ("full", "guest", "loose", "on full")
        ),
    ]
    assert report("album_usage", feed_entries=rows) == [
        ("empty", "bob", 0, 0, 0, 25, 100_000_000, False),
        ("full", "ann", 26, 2, 100_000_000, 0, 100_000_001, True),
    ]


def test_children_are_numbered_by_position_with_nulls_last(report):
    def make_item(entry_id, position, *hrefs):
        links = make_structs("rel href", *(("related", href) for href in hrefs))
        return entry(
            entry_id,
            "playlist_item",
            parent_id="list",
            position_no=position,
            links=links,
        )

    rows = [
        entry("list", "playlist", title="Mix"),
        entry("v", "video", title="Clip"),
        entry("x", "photo", parent_id="gone"),
    ]
    rows += [
        make_item("a", None, "v"),
        make_item("b", 7, "list", "v"),
        make_item("c", 7),
        entry("d", "comment", parent_id="list"),
    ]
    assert report("child_feeds", feed_entries=rows) == [
        ("a", "list", "playlist_item", "Mix", None, 3, 3, "Clip"),
        ("b", "list", "playlist_item", "Mix", 7, 1, 3, None),
        ("c", "list", "playlist_item", "Mix", 7, 2, 3, None),
        ("d", "list", "comment", "Mix", None, 1, 1, None),
    ]


def test_author_filter_requires_full_case_insensitive_match(report):
    authors = make_structs(
        "name email", (" newsdesk",), None, (None, "ARCHIVE@example.org"), ("NewsDesk",)
    )
    rows = [
        entry("a", "video", authors=authors),
        entry("b", "video", owner="newsdesk", authors=authors[:2]),
    ]
    assert report("entry_author_filter", feed_entries=rows) == [
        ("a", "video", WATERMARK, 3, None)
    ]


def test_category_filter_matches_scheme_and_term_in_same_element(report):
    music = ("topic", "music")
    travel = (None, "travel")
    categories = {
        "a": [travel, music, ("x", "sports"), travel, (None, "news")],
        "b": [travel, music, ("topic", "news")],
        "c": [("topic", "travel"), ("x", "music")],
        "d": [music, ("topic", "Travel")],
    }
    rows = [
        entry(entry_id, "video", categories=make_structs("scheme term", *pairs))
        for entry_id, pairs in categories.items()
    ]
    assert report("entry_category_filter", feed_entries=rows) == [
        ("a", "video", None, "sports,travel")
    ]


def test_dry_run_validates_each_command_against_original_entries(report):
    edits = [
        ("delete", "e", None),
        ("update", "e", "W/9"),
        ("update", "e", "9"),
        ("update", "E", None),
    ]
    edits += [
        ("create", "e", None),
        ("create", "f", None),
        ("move", "e", None),
        ("create", None, None),
    ]
    rows = make_commands(
        *(
            ("entry", action, target, {"etag": etag, "title": "New"})
            for action, target, etag in edits
        )
    )
    actual = report(
        "entry_edits_dry_run",
        edit_commands=rows * 2,
        feed_entries=[entry("e", "video", title="Old", etag="1")],
    )
    assert actual == [
        (1, "e", "would_apply", "Old", None),
        (2, "e", "would_apply", "Old", "New"),
        (3, "e", "conflict", "Old", None),
        (4, "E", "missing", None, None),
        (5, "e", "exists", "Old", None),
        (6, "f", "would_apply", None, "New"),
        (7, "e", "invalid", "Old", None),
        (8, None, "invalid", None, None),
    ]


def test_entry_links_use_first_match_even_with_null_href(report):
    links = make_structs(
        "rel href",
        ("self", None),
        ("self", "later"),
        ("Edit", "x"),
        (None, "y"),
        ("preview", " p"),
    )
    assert report(
        "entry_links",
        feed_entries=[entry("a/b/", "video", links=links), entry("c", "video")],
    ) == [
        ("a/b/", "", None, None, None, None, None, " p"),
        ("c", *[None] * 7),
    ]


def test_entry_lookup_keeps_unmatched_keys(report):
    rows = [
        activity(f"a{i}", "bob", "any", video_id=key)
        for i, key in enumerate(["v", "v", "V", None])
    ]
    assert report(
        "entry_lookup", feed_entries=[*rows, entry("v", "photo", title="T", etag="1")]
    ) == [
        ("V", 1, False, None, None, None, None, None),
        ("v", 2, True, "photo", "ann", "T", "1", WATERMARK),
    ]


def test_title_filter_matches_case_sensitive_substring(report):
    titles = ["Budget", "Budget ", "reBudgeted", "budget", None]
    rows = [entry(str(i), "document", title=title) for i, title in enumerate(titles)]
    assert report(
        "entry_title_filter", feed_entries=[*rows, entry("v", "video", title="Budget")]
    ) == [
        ("0", "ann", "Budget", True),
        ("1", "ann", "Budget ", False),
        ("2", "ann", "reBudgeted", False),
    ]


def test_friendship_is_directed_and_feed_is_limited_to_25_entries(report):
    rows = [
        activity(f"f{i}", "ann", "friend_added", user_name=name)
        for i, name in enumerate(["bob", "bob", "ann", "Cy"])
    ]
    rows += [
        activity(f"b{i:02d}", "bob", None, at_hour=int(i == 29)) for i in range(30)
    ] + [activity("c", "cy", "any")]
    assert report("friend_activity", feed_entries=rows) == [
        ("ann", 1, "bob", "b29", None, hours_after_watermark(1)),
        *(("ann", i + 2, "bob", f"b{i:02d}", None, WATERMARK) for i in range(24)),
    ]


def test_user_feed_deduplicates_items_keeping_latest(report):
    rows = [
        activity(f"a{i}", "ann", "video_favorited", i, video_id=video_id)
        for i, video_id in enumerate(["v", "gone", "v", None])
    ]
    rows += [
        activity("f", "ann", "friend_added", user_name="bob"),
        entry("v", "video", title="Clip"),
    ]
    assert report("user_feeds", feed_entries=rows) == [
        ("ann", "favorites", 1, "v", "Clip", hours_after_watermark(2)),
        ("ann", "favorites", 2, "gone", None, hours_after_watermark(1)),
        ("ann", "friends", 1, "bob", None, WATERMARK),
    ]


def test_attribute_edit_removes_only_first_exact_match(report):
    red = ("color", "text", "red")
    attributes = make_structs(
        "name type value",
        None,
        ("color", None, "red"),
        (None,),
        red,
        red,
        (None,),
        ("label", "text", "reviewed"),
    )
    actual = report(
        "item_attribute_edit",
        feed_entries=[entry("a", "item", attributes=attributes), entry("b", "item")],
    )
    assert actual == [
        ("a", 1, "color", None, "red", 1),
        ("a", 2, None, None, None, 1),
        ("a", 3, *red, 2),
        ("a", 4, None, None, None, 2),
        ("a", 5, "label", "text", "reviewed", 1),
        ("a", 6, "label", "text", "reviewed", 2),
        ("b", 1, "label", "text", "reviewed", 1),
    ]


def test_item_search_groups_null_brands_and_sorts_prices_numerically(report):
    def make_item(entry_id, brand, price):
        pairs = (
            ("item_type", "products"),
            ("condition", "new"),
            ("price", price),
            ("price", "11"),
            ("brand", brand),
        )
        return entry(entry_id, "item", attributes=make_structs("name value", *pairs))

    offers = [
        ("a", None, "100"),
        ("b", None, " 20.5 "),
        ("c", None, "10"),
        ("d", "X", "100.0"),
        ("e", "X", "1e1"),
        ("f", "X", "9.99"),
    ]
    assert report(
        "item_search_crowded", feed_entries=[make_item(*offer) for offer in offers]
    ) == [
        ("b", None, 20.5, 2, 2),
        ("c", None, 10, 1, 1),
        ("d", "X", 100, 1, 3),
    ]


def test_distance_handles_antimeridian_crossing(report):
    positions = ["\t48.5 11 ", "-17 -179.9", "48.7 11", "48  11", "+48 11", "-17 180.1"]
    rows = [
        entry(str(i), "photo", geo_pos=position) for i, position in enumerate(positions)
    ]
    # One degree of latitude is 111.195 km; one degree of longitude at latitude 17 is that times cos(17 degrees).
    assert report("media_near_point", feed_entries=rows) == [
        ("dateline", "1", -17, -179.9, pytest.approx(21.267, abs=0.001)),
        ("inland", "0", 48.5, 11, pytest.approx(55.597, abs=0.001)),
    ]


def test_empty_tags_are_preserved(report):
    rows = [
        entry(str(i), "video", keywords=text)
        for i, text in enumerate([" a,, b ,\n", " ", None, "A,\ta"])
    ]
    assert report("media_tags", feed_entries=rows) == [
        ("0", 4, "a", "a, , b , "),
        ("1", 0, None, ""),
        ("2", 0, None, ""),
        ("3", 2, "A", "A, \ta"),
    ]


def test_duplicate_tag_increases_weight_but_not_photo_count(report):
    rows = [
        entry("a", "photo", keywords="x, X,,\tx", parent_id="gone"),
        entry("b", "photo", keywords="x"),
    ]
    assert report(
        "tag_weights", feed_entries=[*rows, entry("c", "video", keywords="x")]
    ) == [
        ("album", "gone", "X", 1, 1),
        ("album", "gone", "x", 2, 1),
        ("user", "ann", "X", 1, 1),
        ("user", "ann", "x", 3, 2),
    ]


def test_digest_uses_latest_title_even_if_null(report):
    rows = [
        entry("b", "record", title="B", updated=hours_after_watermark(1)),
        entry("Z", "record", updated=hours_after_watermark(1)),
        entry("a", "record"),
    ]
    assert report("record_digest", feed_entries=rows) == [
        ("ann", 3, WATERMARK, hours_after_watermark(1), None, "Z b a")
    ]


def test_digest_page_size_is_25(report):
    entry_ids = [f"r{i:02d}" for i in range(26)]
    assert report(
        "record_digest_pages",
        feed_entries=[entry(entry_id, "record") for entry_id in entry_ids],
    ) == [
        ("ann", 1, 26, True, " ".join(entry_ids[:25])),
        ("ann", 2, 26, False, "r25"),
    ]


def test_video_catalog_uses_first_matching_elements(report):
    video = {
        "views": 2**40,
        "no_embed": True,
        "draft": "yes",
        "state": "rejected",
        "contents": make_structs(
            "url type", ("a", "video/3gpp"), ("b", PLAYER_TYPE), ("c", PLAYER_TYPE)
        ),
        "thumbnails": make_structs("url", ("t",), None),
    }
    categories = make_structs(
        "scheme term",
        ("devtag", "d"),
        ("topic", "music"),
        ("devtag", None),
        ("topic", "x"),
        ("devtag", "d"),
    )
    rows = [
        entry(
            "a",
            "video",
            title=" T\n",
            summary="",
            visibility="private",
            video=video,
            categories=categories,
        ),
        entry("b", "video"),
    ]
    assert report("video_catalog", feed_entries=rows) == [
        (
            "a",
            "T",
            "",
            None,
            2**40,
            "b",
            2,
            "t",
            "music",
            "d,d",
            True,
            False,
            "rejected",
        ),
        ("b", None, None, None, None, None, 0, None, None, None, False, True, None),
    ]


def test_rating_summary_uses_latest_valid_rating_per_rater(report):
    ratings = [
        ("ann", 0, "v", 1),
        ("ann", 0, "v", 2),
        ("ann", 5, "v", 6),
        ("bob", 0, "v", 5),
        ("bob", 0, "w", None),
        ("cy", 0, None, 3),
    ]
    rows = [
        activity(f"a{i}", rater, "video_rated", hour, video_id=video_id, rating=rating)
        for i, (rater, hour, video_id, rating) in enumerate(ratings)
    ]
    assert report("video_rating_summary", feed_entries=rows) == [
        ("v", 2, 3.5, 1),
        ("w", 0, None, 1),
    ]
