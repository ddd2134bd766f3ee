"""Reports on videos, photos and user activity."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get

from rosterflow.operators.feeds import media, relations
from rosterflow.operators.feeds.related import related_by_signals, video_signals
from rosterflow.plans.defaults import NOW
from rosterflow.sources.tables import read_entries

# Coordinates are (latitude, longitude).
PLACES = {"inland": (48.0, 11.0), "dateline": (-17.0, 179.9)}
CHART_PERIODS = ("today", "this_week", "this_month", "all_time")


def media_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split video and photo keywords into tags, and rejoin them as a normalized string."""
    return media.split_tags(read_entries(spark, data_dir, "video", "photo")).select(
        "entry_id",
        F.size("tags").alias("tag_count"),
        get("tags", 0).alias("first_tag"),
        array_join("tags", ", ").alias("joined"),
    )


def tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photo tags per user and per album for tag clouds."""
    weights_df = media.tag_weights(
        read_entries(spark, data_dir, "photo"), {"user": "owner", "album": "parent_id"}
    )
    return weights_df.withColumnRenamed("entries", "photos")


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each video into a single catalog row."""
    return media.flatten_media(read_entries(spark, data_dir, "video"))


def media_near_point(
    spark: SparkSession,
    data_dir: str,
    places: Mapping[str, tuple[float, float]] = PLACES,
    radius_km: float = 75.0,
) -> DataFrame:
    """Find videos and photos taken within ``radius_km`` of each place."""
    nearby_df = media.filter_radius(
        media.extract_points(read_entries(spark, data_dir, "video", "photo")),
        places,
        radius_km,
    )
    return nearby_df.select("place", "entry_id", "latitude", "longitude", "distance_km")


def video_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each video's ratings, deduplicating by rater and excluding out-of-range values."""
    return media.rating_summary(
        media.video_ratings(read_entries(spark, data_dir, "activity"))
    )


def video_charts(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = CHART_PERIODS,
    now: datetime = NOW,
    size: int = 25,
) -> DataFrame:
    """Build the most viewed, top rated and recently featured charts for each period."""
    ratings_df = media.video_ratings(read_entries(spark, data_dir))
    return media.standard_charts(
        read_entries(spark, data_dir, "video"), ratings_df, periods, now, size
    )


def album_usage(
    spark: SparkSession,
    data_dir: str,
    max_photos: int = 25,
    quota_bytes: int = 100_000_000,
) -> DataFrame:
    """Report each album's capacity usage and whether its owner exceeds the storage quota."""
    return media.container_usage(read_entries(spark, data_dir), max_photos, quota_bytes)


def friend_activity(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Build a feed of the latest friend activity for each user."""
    activities_df = read_entries(spark, data_dir, "activity")
    return relations.friend_activity(
        relations.friendships(activities_df), activities_df, size
    )


def user_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's feeds of uploads, favorites, subscriptions and friends from their activity."""
    return relations.personal_feeds(
        read_entries(spark, data_dir, "activity"),
        read_entries(spark, data_dir, "video"),
    )


def related_videos(
    spark: SparkSession, data_dir: str, size: int = 10, orders: int = 3
) -> DataFrame:
    """Build a related-videos feed for each video based on shared tags, categories and fans."""
    signals_df = video_signals(
        read_entries(spark, data_dir, "video"),
        read_entries(spark, data_dir, "activity"),
    )
    return related_by_signals(signals_df, size, orders)
