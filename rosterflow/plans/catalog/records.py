"""Reports on health records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.functions.arrays import find_first_by_field
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.feeds.paging import Page, grouped_page
from rosterflow.operators.feeds.records import (
    summarize_entries,
    paginate_entry_ids,
    extract_sections,
)
from rosterflow.sources.tables import read_entries
from rosterflow.storage.state import publish_with_quarantine


def record_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = ("Conditions", "Allergies", "LabResults", "Medications"),
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Extract the given sections from each record's XML as plain text, one row per section.

    Writes the results to the ``sections`` table and records with missing or malformed XML to ``quarantine``.
    """
    sections_df = extract_sections(
        read_entries(spark, data_dir, "record"), sections, namespaces
    )
    columns = sections_df.drop("content", "error").columns
    return publish_with_quarantine(
        output_dir, sections_df, "sections", columns, ["entry_id", "owner", "content"]
    ).read("sections")


def record_grouped_page(
    spark: SparkSession,
    data_dir: str,
    first_group: int = 2,
    max_groups: int = 3,
    first_row: int = 1,
    max_rows: int = 2,
) -> DataFrame:
    """Paginate item groups per owner and section, then the records within each group, newest first."""
    terms = {
        scheme: find_first_by_field("categories", "scheme", scheme)["term"]
        for scheme in ("section", "item")
    }
    records_df = with_columns_once(
        read_entries(spark, data_dir, "record"), **terms
    ).dropna(subset=list(terms))
    page_df = grouped_page(
        records_df,
        ["owner", "section"],
        "item",
        Page(first_group, max_groups),
        Page(first_row, max_rows),
    )
    return page_df.select(
        "entry_id", "owner", "section", "item", "group_no", "row_no", "group_size"
    )


def record_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each owner's records into one summary row, listing their IDs newest first."""
    return summarize_entries(read_entries(spark, data_dir, "record"), "owner").select(
        "owner",
        col("entry_count").alias("record_count"),
        "first_updated",
        "last_updated",
        "latest_title",
        "entry_ids",
    )


def record_digest_pages(
    spark: SparkSession, data_dir: str, page_size: int = 25
) -> DataFrame:
    """Paginate each owner's record IDs, newest first. Use this when a digest is too large for one row."""
    return paginate_entry_ids(
        read_entries(spark, data_dir, "record"), "owner", page_size
    )
