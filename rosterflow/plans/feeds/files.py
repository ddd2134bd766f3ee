"""Jobs that export tables to files and load files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.functions import xml_read
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.feeds.atom import count_extractors
from rosterflow.sources.documents import ingest_files
from rosterflow.sources.feed_files import PAGE_SIZE, read_feed, write_feed
from rosterflow.sources.tables import read_entries
from rosterflow.storage.scratch import scratch_folder
from rosterflow.storage.state import publish


def feed_export(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Export all entries to a new folder as one paginated feed per kind, and return the parsed export."""
    feed_dir = feed_dir or scratch_folder(spark, "feeds")
    write_feed(
        read_entries(spark, data_dir),
        feed_dir,
        "kind",
        page_size,
        namespaces=namespaces,
    )
    fields = ("title", "summary", "etag", "published", "updated")
    count_fields = count_extractors(namespaces)
    untrimmed_id = xml_read.last(namespaces.atom.tag("id"))
    exported_df = read_feed(
        spark, feed_dir, namespaces, fields, entry_id=untrimmed_id, **count_fields
    )
    return exported_df.select(
        "entry_id", col("feed").alias("kind"), "page_no", *fields, *count_fields
    )


def load_documents(
    spark: SparkSession, file_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file's title, type and content into the ``documents`` table, and return the table."""
    return publish(spark, output_dir, documents=ingest_files(spark, file_dir)).read(
        "documents"
    )
