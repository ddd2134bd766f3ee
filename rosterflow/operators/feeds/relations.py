"""Resolve relationships between entries: ID lookups, links, parents and friends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from rosterflow.functions.arrays import find_first_by_field
from rosterflow.operators.ordering import Descending, top_per_key
from rosterflow.operators.running import (
    OrderedGroups,
    group_size,
    running_row_number,
    with_running,
)
from rosterflow.operators.skew import lookup

# Maps each per-user feed to the activity type that populates it and the field that identifies the item.
PERSONAL_FEEDS = {
    "uploads": ("video_uploaded", "activity.video_id"),
    "favorites": ("video_favorited", "activity.video_id"),
    "subscriptions": ("user_subscription_added", "activity.user_name"),
    "friends": ("friend_added", "activity.user_name"),
}


def link_href(rel: str) -> Column:
    """Return the href of an entry's first link with the given relation, even if that href is null."""
    return find_first_by_field("links", "rel", rel)["href"]


def select_links(entries: DataFrame, *rels: str) -> DataFrame:
    """Add a ``<rel>_url`` column for each link relation."""
    return entries.withColumns({f"{rel}_url": link_href(rel) for rel in rels})


def link_rows(entries: DataFrame, *rels: str) -> DataFrame:
    """Explode links with the given relations into ``(entry_id, link_no, href)`` rows.

    ``link_no`` is the 1-based position among all of the entry's links.
    """
    links = entries.select("entry_id", posexplode("links").alias("index", "link"))
    matching_links = links.filter(
        col("link.rel").isin(*rels) & col("link.href").isNotNull()
    )
    return matching_links.select(
        "entry_id", (col("index") + 1).alias("link_no"), "link.href"
    )


def lookup_entries(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per requested ``entry_id``, with a ``requests`` count and a ``found`` flag.

    Entry columns are null for unmatched IDs.
    """
    request_counts = ids.groupBy("entry_id").agg(count("*").alias("requests"))
    return request_counts.join(
        entries.select(lit(True).alias("found"), "*"), "entry_id", "left"
    ).fillna(False, "found")


def child_entries(entries: DataFrame) -> DataFrame:
    """Join child entries to their parents and number them per parent and kind.

    Playlist items also get the title of the video they reference.
    """
    children = entries.filter(col("parent_id").isNotNull()).select(
        "entry_id",
        "parent_id",
        col("kind").alias("relation"),
        "position_no",
        "updated",
        when(col("kind") == "playlist_item", link_href("related")).alias("video_id"),
    )
    parents = entries.selectExpr("entry_id AS parent_id", "title AS parent_title")
    videos = entries.filter(col("kind") == "video").selectExpr(
        "entry_id AS video_id", "title AS video_title"
    )
    order = ["position_no", "updated", "entry_id"]
    numbered = with_running(
        children,
        ["parent_id", "relation"],
        order,
        child_no=running_row_number(),
        sibling_count=group_size(),
    )
    with_parent = lookup(numbered, parents, ["parent_id"], "inner", like=children)
    return lookup(with_parent, videos, ["video_id"], like=children).select(
        "entry_id",
        "parent_id",
        "relation",
        "parent_title",
        "position_no",
        "child_no",
        "sibling_count",
        "video_title",
    )


def personal_feeds(activities: DataFrame, videos: DataFrame) -> DataFrame:
    """Build each user's ``PERSONAL_FEEDS``, deduplicated by item and numbered newest first, with video titles."""
    item_exprs = [
        when(
            col("activity.type") == activity_type,
            struct(lit(feed).alias("feed"), col(field).alias("item")),
        )
        for feed, (activity_type, field) in PERSONAL_FEEDS.items()
    ]
    feed_items = activities.select(
        col("owner").alias("user_name"), "updated", inline(array(coalesce(*item_exprs)))
    ).dropna()
    latest_items = feed_items.groupBy("user_name", "feed", "item").agg(
        F.max("updated").alias("updated")
    )
    feeds = OrderedGroups(
        feed_items, ["user_name", "feed"], [Descending("updated"), "item"]
    )
    titles = videos.selectExpr("entry_id AS item", "title")
    with_titles = lookup(
        feeds.with_running(latest_items, item_no=running_row_number()),
        titles,
        ["item"],
        like=feed_items,
    )
    return with_titles.select(
        "user_name",
        "feed",
        "item_no",
        "item",
        "title",
        col("updated").alias("added_at"),
    )


def friendships(activities: DataFrame) -> DataFrame:
    """Return a directed ``(user_name, friend)`` edge for each ``friend_added`` activity, excluding self-loops."""
    friend_events = activities.filter(
        (col("activity.type") == "friend_added")
        & (col("activity.user_name") != col("owner"))
    )
    return friend_events.selectExpr(
        "owner AS user_name", "activity.user_name AS friend"
    )


def friend_activity(friends: DataFrame, activities: DataFrame, size: int) -> DataFrame:
    """Return the latest ``size`` activities across each user's friends, numbered in ``item_no``.

    Only a friend's latest ``size`` activities can qualify, so the limit is also applied before the join to cap fan-out.
    """
    newest_first = [Descending("updated"), "entry_id"]
    events = activities.selectExpr(
        "owner AS friend", "entry_id", "activity.type AS activity_type", "updated"
    )
    recent_events = top_per_key(events, ["friend"], newest_first, size, "own_no").drop(
        "own_no"
    )
    candidates = lookup(
        friends.distinct(), recent_events, ["friend"], "inner", like=friends
    )
    feeds = top_per_key(candidates, ["user_name"], newest_first, size, "item_no")
    return feeds.select("user_name", "item_no", *events.columns)
