"""Jobs that validate or normalize timestamps, URLs and email hosts across a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.functions.hosts import KNOWN_TLDS
from rosterflow.functions.text import substring_after_last
from rosterflow.functions.urls import is_web_url
from rosterflow.operators import quality
from rosterflow.operators.feeds.relations import link_rows
from rosterflow.sources.tables import read_entries, read_table

# Query parameters that request a full Atom feed, and those that restrict it to one page.
FORMAT_PARAMETERS = {"alt": "atom", "v": "3"}
PAGING_PARAMETERS = ("start-index", "max-results")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize uploader-supplied dates to the RFC 3339 format that feeds require, rejecting invalid values."""
    dates_df = (
        read_entries(spark, data_dir)
        .select("entry_id", "date_text")
        .filter(col("date_text").isNotNull())
    )
    return quality.normalize_timestamps(dates_df, "date_text").drop("date_text")


def url_profile(
    spark: SparkSession,
    data_dir: str,
    relations: Sequence[str] = ("alternate", "related", "license"),
) -> DataFrame:
    """Parse each entry's web URLs into components, and report the first invalid component of each URL."""
    return quality.profile_urls(
        link_rows(read_entries(spark, data_dir), *relations), "href"
    ).drop("href")


def url_rewrite_params(
    spark: SparkSession,
    data_dir: str,
    put: Mapping[str, str] = FORMAT_PARAMETERS,
    drop: Sequence[str] = PAGING_PARAMETERS,
) -> DataFrame:
    """Rewrite each alternate link's query parameters: remove ``drop``, set ``put`` and normalize the rest."""
    links_df = link_rows(read_entries(spark, data_dir), "alternate").filter(
        is_web_url("href")
    )
    return quality.rewrite_url_params(links_df, "href", put, drop).drop("href")


def email_host_validation(
    spark: SparkSession, data_dir: str, tlds: Sequence[str] = KNOWN_TLDS
) -> DataFrame:
    """Classify the host of each email address to detect hosts that cannot be public mail domains."""
    emails_df = read_table(spark, data_dir, "emails").filter(col("email").contains("@"))
    return quality.validate_hosts(
        emails_df.select("email_id", substring_after_last("email", "@").alias("host")),
        "host",
        tlds,
    )
