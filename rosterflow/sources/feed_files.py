"""Read and write folders of Atom feed files, with one page per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    sort_array,
    struct,
    substring_index,
    try_divide,
    try_url_decode,
    url_encode,
    when,
)

from rosterflow.functions import xml_read as xml
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.text import parse_unsigned_integer
from rosterflow.functions.times import format_rfc3339
from rosterflow.functions.xml_write import attribute, element, text_element
from rosterflow.operators.feeds.atom import (
    ENTRY_FIELDS,
    entry_extractor,
    entry_xml,
    normalize_entries,
)
from rosterflow.operators.feeds.pages import (
    explode_entries,
    pagination_shapes,
    parse_pages,
)
from rosterflow.operators.feeds.paging import paginate

PAGE_SIZE = 1_000
FEEDS_URL = "https://feeds.example.net/export"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``path``, ``modificationTime``, ``length`` and ``content`` of every file in a folder."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder as one page. Bodies stay binary because each declares its own encoding."""
    return read_files(spark, path).select("path", col("content").alias("body"))


def read_feed(
    spark: SparkSession,
    path: str,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
    fields: Sequence[str] = ENTRY_FIELDS,
    **extra_fields: xml.Extractor,
) -> DataFrame:
    """Parse a folder of feed files into typed entries, plus a row with an ``error`` for each unreadable file.

    ``feed`` is the last segment of the feed's id, and ``page_no`` is derived from the page's pagination metadata.
    Only ``fields`` and any ``extra_fields`` are extracted from the XML.
    """
    entries = xml.every(
        namespaces.atom.tag("entry"),
        entry_extractor(namespaces, fields, **extra_fields),
    )
    feed_id = xml.last(namespaces.atom.tag("id"))
    pages = parse_pages(
        read_feed_pages(spark, path),
        namespaces,
        feed_id=feed_id,
        entries=entries,
        **pagination_shapes(namespaces),
    )
    page_index = floor(
        try_divide(
            parse_unsigned_integer("start_index") - 1,
            parse_unsigned_integer("items_per_page"),
        )
    )
    feed_name = try_url_decode(substring_index("feed_id", "/", -1))
    numbered_pages = pages.select(
        "path",
        feed_name.alias("feed"),
        (page_index + 1).alias("page_no"),
        "error",
        "entries",
    )
    return normalize_entries(explode_entries(numbered_pages), fields)


def write_feed(
    entries: DataFrame,
    path: str,
    feed_column: str = "kind",
    page_size: int = PAGE_SIZE,
    base_url: str = FEEDS_URL,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> None:
    """Write one feed per value of ``feed_column`` to a new folder, ordered by ``entry_id``, with one file per page.

    Each page includes pagination metadata and links to the previous and next pages under ``base_url``.
    """
    paginated = paginate(
        entries.select(col(feed_column).alias("feed"), *ENTRY_FIELDS),
        ["feed"],
        [],
        page_size,
    )
    sorted_entries = sort_array(collect_list(struct("result_no", "xml")))["xml"]
    pages = (
        paginated.withColumn("xml", entry_xml())
        .groupBy("feed", "start_index", "total_results", "has_next")
        .agg(sorted_entries.alias("entries"), F.max("updated").alias("updated"))
    )
    url = concat(lit(f"{base_url}/"), url_encode("feed"))
    start_index = col("start_index")

    def build_link(rel: str, index: Column) -> Column:
        href = concat_ws("?start-index=", url, when(index > 1, index.cast("string")))
        return element("link", [lit(f' rel="{rel}"'), attribute("href", href)])

    document = element(
        "feed",
        [
            lit(
                namespaces.atom.declaration()
                + namespaces.data.declaration("d")
                + namespaces.search.declaration("s")
            )
        ],
        text_element("id", url),
        text_element("title", "feed"),
        element("updated", [], format_rfc3339("updated")),
        build_link("self", start_index),
        when(start_index > 1, build_link("previous", start_index - page_size)),
        when(col("has_next"), build_link("next", start_index + page_size)),
        element("s:totalResults", [], col("total_results").cast("string")),
        element("s:startIndex", [], start_index.cast("string")),
        element("s:itemsPerPage", [], lit(str(page_size))),
        col("entries"),
    )
    pages.select(document).write.option("maxRecordsPerFile", 1).text(
        path, compression="none"
    )
