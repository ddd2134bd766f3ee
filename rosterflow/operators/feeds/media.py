"""Operators for video, photo and album entries."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from rosterflow.functions.arrays import find_first_by_field, array_length
from rosterflow.functions.geo import KM_PER_DEGREE, distance_km
from rosterflow.functions.text import parse_decimal, trim_ascii
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.feeds.filters import in_period
from rosterflow.operators.feeds.paging import top_entries
from rosterflow.operators.skew import lookup

PLAYER_TYPE = "application/x-shockwave-flash"
LOWEST_RATING, HIGHEST_RATING = 1, 5


def split_tags(entries: DataFrame) -> DataFrame:
    """Split ``keywords`` into a ``tags`` array, preserving empty and duplicate tags."""
    keywords = trim_ascii("keywords")
    return entries.withColumn(
        "tags", when(keywords != "", F.split(keywords, ", *")).otherwise(array())
    )


def tag_rows(entries: DataFrame) -> DataFrame:
    """Explode ``keywords`` into one row per occurrence of a trimmed, non-empty ``tag``."""
    exploded = entries.withColumn("tag", explode(F.split("keywords", ",")))
    return exploded.withColumn("tag", trim_ascii("tag")).filter(col("tag") != "")


def tag_weights(entries: DataFrame, scopes: Mapping[str, str]) -> DataFrame:
    """Count each tag's occurrences and the entries containing it, per value of each scope column."""
    tags = array_remove(transform(F.split("keywords", ","), trim_ascii), "")
    exploded = with_columns_once(entries, tags=sort_array(tags)).select(
        "*", posexplode("tags").alias("index", "tag")
    )
    # Flag each tag's first occurrence in an entry to count entries without a separate distinct aggregation.
    is_first = (~get("tags", col("index") - 1).eqNullSafe(col("tag"))).alias("is_first")
    keyed = exploded.select(
        "tag", is_first, *(col(column).alias(scope) for scope, column in scopes.items())
    )
    scoped = keyed.unpivot(
        ["tag", "is_first"], list(scopes), "scope", "scope_key"
    ).filter("scope_key IS NOT NULL")
    return scoped.groupBy("scope", "scope_key", "tag").agg(
        count("*").alias("weight"), count_if("is_first").alias("entries")
    )


def flatten_media(videos: DataFrame, player_type: str = PLAYER_TYPE) -> DataFrame:
    """Flatten each video into a single catalog row."""
    developer_tags = array_compact(
        F.filter("categories", lambda category: category["scheme"] == "devtag")["term"]
    )
    return videos.select(
        "entry_id",
        trim_ascii("title").alias("title"),
        trim_ascii("summary").alias("description"),
        "video.duration",
        "video.views",
        find_first_by_field("video.contents", "type", player_type)["url"].alias(
            "player_url"
        ),
        array_length("video.thumbnails").alias("thumbnail_count"),
        get("video.thumbnails", 0)["url"].alias("thumbnail_url"),
        find_first_by_field("categories", "scheme", "topic")["term"].alias("category"),
        when(array_length(developer_tags) > 0, array_join(developer_tags, ",")).alias(
            "developer_tags"
        ),
        col("visibility").eqNullSafe("private").alias("is_private"),
        (~col("video.no_embed").eqNullSafe(True)).alias("embeddable"),
        when(col("video.draft") == "yes", col("video.state")).alias("draft_state"),
    )


def extract_points(entries: DataFrame) -> DataFrame:
    """Parse ``geo_pos`` into ``latitude`` and ``longitude``, dropping entries without valid coordinates."""
    split = with_columns_once(
        entries.filter(col("geo_pos").isNotNull()),
        _parts=F.split(trim_ascii("geo_pos"), " "),
    )
    latitude, longitude = (parse_decimal(get("_parts", index)) for index in (0, 1))
    points = with_columns_once(
        split.filter(F.size("_parts") == 2), latitude=latitude, longitude=longitude
    )
    return points.filter((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)).drop(
        "_parts"
    )


def filter_radius(
    points: DataFrame, places: Mapping[str, tuple[float, float]], radius_km: float
) -> DataFrame:
    """Return one row per point and named ``place`` within ``radius_km`` of it, with their ``distance_km``."""

    def distance_to(latitude: float, longitude: float) -> Column:
        # Prefilter by latitude band to skip the trigonometry for points that cannot be within the radius.
        in_band = F.abs(col("latitude") - latitude) <= radius_km / KM_PER_DEGREE + 1e-6
        return when(
            in_band,
            distance_km(
                col("latitude"), col("longitude"), lit(latitude), lit(longitude)
            ),
        )

    distances = [
        struct(lit(name).alias("place"), distance_to(*loc).alias("distance_km"))
        for name, loc in places.items()
    ]
    return points.select("*", inline(array(*distances))).filter(
        col("distance_km") <= radius_km
    )


def video_ratings(activities: DataFrame) -> DataFrame:
    """Extract video rating events with ``video_id``, ``rater`` and ``rating``. Out-of-range ratings become null."""
    events = activities.filter(
        (col("activity.type") == "video_rated") & col("activity.video_id").isNotNull()
    )
    rating = when(
        col("activity.rating").between(LOWEST_RATING, HIGHEST_RATING),
        col("activity.rating"),
    )
    return events.select(
        "activity.video_id",
        col("owner").alias("rater"),
        rating.alias("rating"),
        "updated",
        "entry_id",
    )


def latest_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid ``rating`` and the count of ``rejected`` ratings per video and rater."""
    is_valid = col("rating").isNotNull()
    latest = max_by("rating", when(is_valid, struct("updated", "entry_id")))
    return ratings.groupBy("video_id", "rater").agg(
        latest.alias("rating"), count_if(~is_valid).alias("rejected")
    )


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Return each video's rater count, the mean of their latest valid ratings, and the rejected rating count."""
    return (
        latest_valid_ratings(ratings)
        .groupBy("video_id")
        .agg(
            count("rating").alias("num_raters"),
            avg("rating").alias("average_rating"),
            F.sum("rejected").alias("rejected"),
        )
    )


def standard_charts(
    videos: DataFrame,
    ratings: DataFrame,
    periods: Sequence[str],
    now: datetime,
    size: int,
) -> DataFrame:
    """Rank the most viewed, top rated and recently featured videos among those published in each period."""
    avg_ratings = ratings.groupBy(col("video_id").alias("entry_id")).agg(
        avg("rating").alias("top_rated")
    )
    matching_periods = array(
        *(when(in_period("published", period, now), period) for period in periods)
    )
    metrics = videos.join(avg_ratings, "entry_id", "left").select(
        "entry_id",
        explode(matching_periods).alias("period"),
        col("video.views").cast("double").alias("most_viewed"),
        unix_seconds("video.featured_at").cast("double").alias("recently_featured"),
        "top_rated",
    )
    candidates = metrics.filter(col("period").isNotNull()).unpivot(
        ["entry_id", "period"], None, "chart", "metric"
    )
    top = top_entries(candidates, "metric", size, per=["chart", "period"])
    return top.select("chart", "period", "place_no", "entry_id", "metric")


def container_usage(entries: DataFrame, max_photos: int, quota_bytes: int) -> DataFrame:
    """Aggregate photos, comments and bytes per album, and check the album's photo limit and its owner's quota."""
    albums, photos, comments = (
        entries.filter(col("kind") == kind) for kind in ("album", "photo", "comment")
    )
    comment_counts = comments.groupBy(col("parent_id").alias("entry_id")).agg(
        count("*").alias("comments")
    )
    album_totals = (
        photos.join(comment_counts, "entry_id", "left")
        .groupBy(col("parent_id").alias("entry_id"))
        .agg(
            count("*").alias("photos"),
            F.sum("comments").alias("photo_comments"),
            F.sum("size_bytes").alias("bytes_used"),
        )
    )
    owner_totals = photos.groupBy("owner").agg(F.sum("size_bytes").alias("owner_bytes"))
    enriched_albums = lookup(
        albums.select("entry_id", "owner"), owner_totals, ["owner"]
    )
    usage = (
        enriched_albums.join(album_totals, "entry_id", "left")
        .join(comment_counts, "entry_id", "left")
        .fillna(0)
    )
    return usage.select(
        col("entry_id").alias("album_id"),
        "owner",
        "photos",
        (col("comments") + col("photo_comments")).alias("comments"),
        "bytes_used",
        greatest(max_photos - col("photos"), lit(0)).alias("photos_remaining"),
        "owner_bytes",
        (col("owner_bytes") > quota_bytes).alias("over_quota"),
    )
