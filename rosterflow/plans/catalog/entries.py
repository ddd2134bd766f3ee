"""Common feed queries: filtering, text search, sorting and pagination."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, element_at, when

from rosterflow.functions.text import substring_after_last
from rosterflow.operators.feeds import filters
from rosterflow.operators.feeds.filters import Category
from rosterflow.operators.feeds.paging import Page, page_by_offset, paginate
from rosterflow.operators.feeds.relations import (
    child_entries,
    lookup_entries,
    select_links,
)
from rosterflow.operators.feeds.search import rank_by_relevance, search_text
from rosterflow.operators.ordering import Descending
from rosterflow.sources.tables import repartition_if_small, read_entries

LINK_RELATIONS = ("self", "edit", "alternate", "license", "thumbnail", "preview")


def feed_query_page(
    spark: SparkSession,
    data_dir: str,
    topic: str = "music",
    updated_from: datetime = datetime(2023, 12, 1, tzinfo=UTC),
    start_index: int = 11,
    page_size: int = 25,
) -> DataFrame:
    """Return one page of public entries for a topic, newest first, with the total count and next start index."""
    public_df = read_entries(spark, data_dir).filter(col("visibility") == "public")
    recent_df = filters.filter_time_range(public_df, "updated", updated_from, None)
    topic_df = filters.filter_categories(recent_df, all_of=[Category(topic, "topic")])
    page_df = page_by_offset(
        topic_df, [Descending("updated")], Page(start_index, page_size)
    )
    return page_df.select(
        "entry_id",
        "result_no",
        "kind",
        "title",
        "updated",
        "total_results",
        "next_start",
    )


def feed_pagination(
    spark: SparkSession, data_dir: str, page_size: int = 25
) -> DataFrame:
    """Paginate the entries of each kind, most recently published first."""
    entries_df = read_entries(spark, data_dir).select("entry_id", "kind", "published")
    return paginate(entries_df, ["kind"], [Descending("published")], page_size).drop(
        "published"
    )


def entry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every entry referenced by an activity. Unmatched keys are kept with null values."""
    ids_df = (
        read_entries(spark, data_dir, "activity")
        .selectExpr("activity.video_id AS entry_id")
        .dropna()
    )
    return lookup_entries(
        read_entries(spark, data_dir).select(
            "entry_id", "kind", "owner", "title", "etag", "updated"
        ),
        ids_df,
    )


def entries_in_time_range(
    spark: SparkSession,
    data_dir: str,
    updated_from: datetime | None = datetime(2024, 1, 15, tzinfo=UTC),
    updated_before: datetime | None = datetime(2024, 1, 28, tzinfo=UTC),
    published_from: datetime | None = datetime(2024, 1, 1, tzinfo=UTC),
    published_before: datetime | None = datetime(2024, 1, 22, tzinfo=UTC),
    view: str = "base",
) -> DataFrame:
    """Filter entries by updated and published time ranges, and project the "base" or "full" view."""
    updated_df = filters.filter_time_range(
        read_entries(spark, data_dir), "updated", updated_from, updated_before
    )
    return filters.project_view(
        filters.filter_time_range(
            updated_df, "published", published_from, published_before
        ),
        view,
    )


def entry_text_search(
    spark: SparkSession,
    data_dir: str,
    word: str = "garden",
    phrases: Sequence[str] = ("winter market",),
    exclude: Sequence[str] = ("draft",),
) -> DataFrame:
    """Find entries containing the word and all phrases but no excluded term, with the word's hit count."""
    matches_df = search_text(read_entries(spark, data_dir), [word, *phrases], exclude)
    return matches_df.select(
        "entry_id", "kind", "title", col("hits")[0].alias("term_hits")
    )


def entry_relevance_ranking(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("garden", "winter market"),
) -> DataFrame:
    """Rank entries containing any of the search terms, most relevant first."""
    return rank_by_relevance(
        repartition_if_small(read_entries(spark, data_dir), "entry_id"), terms
    )


def entry_category_filter(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = ("music",),
    any_terms: Sequence[str] = ("travel", "sports"),
    excluded_topics: Sequence[str] = ("news",),
) -> DataFrame:
    """Filter entries by required topics, excluded topics and ``any_terms``, and list the terms that matched."""
    any_of = [Category(term) for term in sorted(set(any_terms))]
    required, excluded = (
        [Category(term, "topic") for term in terms]
        for terms in (topics, excluded_topics)
    )
    matches_df = filters.filter_categories(
        read_entries(spark, data_dir), required, any_of, excluded
    )
    matched_terms = concat_ws(
        ",", *(when(category.is_listed(), category.term) for category in any_of)
    )
    return matches_df.select(
        "entry_id", "kind", "title", matched_terms.alias("matched")
    )


def entry_author_filter(
    spark: SparkSession,
    data_dir: str,
    authors: Sequence[str] = ("newsdesk", "archive@example.org"),
) -> DataFrame:
    """Filter entries by author name or email, and report which author matched."""
    matches_df = filters.filter_authors(read_entries(spark, data_dir), authors)
    author_name = element_at("authors", col("author_no"))["name"].alias("author_name")
    return matches_df.select("entry_id", "kind", "updated", "author_no", author_name)


def entry_title_filter(
    spark: SparkSession, data_dir: str, title: str = "Budget", exact: bool = False
) -> DataFrame:
    """Find documents whose title contains the given text, and flag exact matches."""
    matches_df = filters.filter_title(
        read_entries(spark, data_dir, "document"), title, exact
    )
    return matches_df.select(
        "entry_id", "owner", "title", (col("title") == title).alias("is_exact")
    )


def entry_facet_filter(
    spark: SparkSession,
    data_dir: str,
    uploader: str = "partner",
    video_format: int = 5,
    safe_level: str = "moderate",
    viewability: str = "partial",
) -> DataFrame:
    """Filter public videos by uploader, format and minimum safety level, and public books by minimum viewability."""
    matches_df = filters.filter_facets(
        read_entries(spark, data_dir).filter(col("visibility") == "public"),
        video=filters.has_facets(
            equals={"video.uploader": uploader},
            contains={"video.contents.format": video_format},
            at_least={"video.safe_level": safe_level},
        ),
        volume=filters.has_facets(at_least={"viewability": viewability}),
    )
    level = when(col("kind") == "video", col("video.safe_level")).otherwise(
        col("viewability")
    )
    return matches_df.select("entry_id", "kind", "title", level.alias("facet_level"))


def entry_links(
    spark: SparkSession, data_dir: str, relations: Sequence[str] = LINK_RELATIONS
) -> DataFrame:
    """Return each entry's short ID and one column per link relation."""
    entries_df = read_entries(spark, data_dir).select(
        "entry_id", substring_after_last("entry_id", "/").alias("short_id"), "links"
    )
    return select_links(entries_df, *relations).drop("links")


def child_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parent's child entries in order: photos, playlist items, comments and event exceptions."""
    return child_entries(read_entries(spark, data_dir))
