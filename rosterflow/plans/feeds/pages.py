"""Jobs that process fetched feed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.changes import union_all
from rosterflow.operators.feeds import pages
from rosterflow.operators.feeds.atom import ENTRY_FIELDS, list_counts
from rosterflow.operators.sync.payloads import flatten_entries
from rosterflow.sources.feed_files import read_feed_pages
from rosterflow.sources.schemas import DIRECTORY_ENTRIES
from rosterflow.sources.tables import repartition_if_small, read_entries, read_table
from rosterflow.storage.state import publish_with_quarantine

CACHED_KINDS = ("video", "photo", "album", "volume", "item", "document")


def _read_stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        pages.fetched_pages(read_table(spark, data_dir, "http_responses")),
        "response_id",
    )


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Parse the stored pages, or the files in ``feed_dir``, and return one row per entry or unparseable page.

    Writes the ``entries`` and ``quarantine`` tables. Stored pages are keyed by ``response_id`` and files by ``path``.
    """
    source_df = (
        read_feed_pages(spark, feed_dir)
        if feed_dir
        else _read_stored_pages(spark, data_dir)
    )
    key_col = source_df.columns[0]
    parsed_df = pages.page_entries(source_df, namespaces=namespaces)
    output = publish_with_quarantine(
        output_dir,
        parsed_df,
        "entries",
        [key_col, "pos", *ENTRY_FIELDS],
        source_df.columns,
    )
    entries_df = output.read("entries").select(
        key_col,
        "pos",
        lit(True).alias("ok"),
        "entry_id",
        "title",
        "summary",
        "etag",
        "updated",
        *list_counts()
    )
    return union_all(
        entries_df,
        output.read("quarantine").selectExpr(key_col, "0 AS pos", "false AS ok"),
    )


def directory_export_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Parse the directory's exported contact pages into one row per contact entry.

    Writes the ``contacts`` table, which uses the directory table's nested schema, and the ``quarantine`` table.
    """
    exported_df = _read_stored_pages(spark, data_dir).filter(
        col("url").contains("/contacts/")
    )
    columns = ["response_id", "pos", *DIRECTORY_ENTRIES.names]
    output = publish_with_quarantine(
        output_dir,
        pages.parse_contact_entries(exported_df, namespaces),
        "contacts",
        columns,
        exported_df.columns,
    )
    name_cols = ("given_name", "family_name", "org_name", "org_title")
    contact_cols = ("email", "email_label", "phone_text", "phone_label")
    return flatten_entries(output.read("contacts")).select(
        "response_id", "pos", "remote_id", *name_cols, *contact_cols, "profile_url"
    )


def feed_unknown_parts(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """List entry elements and attributes not covered by the ingestion schema, to avoid silent data loss."""
    return pages.find_unknown_fields(_read_stored_pages(spark, data_dir), namespaces)


def feed_page_totals(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Check each page against its pagination metadata to detect incomplete pages."""
    return pages.extract_page_metadata(_read_stored_pages(spark, data_dir), namespaces)


def feed_follow_pages(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Reassemble feeds from their pages. Each feed starts at a URL without a query string."""
    return pages.concat_pages(
        _read_stored_pages(spark, data_dir), ~col("url").contains("?"), namespaces
    )


def feed_refresh_changed(
    spark: SparkSession, data_dir: str, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """List catalog entries that need a refresh because their current version is missing from the fetched pages."""
    cached_df = pages.cached_versions(_read_stored_pages(spark, data_dir), namespaces)
    stale_df = pages.find_stale_entries(
        cached_df, read_entries(spark, data_dir, *CACHED_KINDS)
    )
    return stale_df.select("entry_id", "reason", "cached_etag", "etag", "title")
