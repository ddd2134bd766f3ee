"""Parse entries, pagination metadata and links from stored feed pages.

A pages DataFrame has a ``body`` column. Its first column is the page key; rows with the same key are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    substring_index,
    when,
)

from rosterflow.functions import xml_read as xml
from rosterflow.functions.arrays import find_first_by_field, array_length
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.text import (
    substring_after_last,
    trim_ascii,
    parse_unsigned_integer,
)
from rosterflow.operators.feeds.atom import (
    ENTRY_FIELDS,
    entry_extractor,
    links_extractor,
    normalize_entries,
)
from rosterflow.operators.graphs import traverse_chains
from rosterflow.operators.ordering import Descending, first_per_key
from rosterflow.operators.running import OrderedGroups, group_max, running_sum
from rosterflow.storage.scratch import materialize

# Child elements that Atom defines for an entry.
_ATOM_CHILDREN = "id title summary content published updated rights source author contributor category link".split()
# Maps each pagination column to its element in the search namespace.
_PAGINATION_FIELDS = {
    "total_results": "totalResults",
    "start_index": "startIndex",
    "items_per_page": "itemsPerPage",
}


def fetched_pages(responses: DataFrame) -> DataFrame:
    """Select GET responses with status 200, which are expected to contain a feed page."""
    return responses.filter((col("method") == "GET") & (col("status") == 200)).select(
        "response_id", "url", "body"
    )


def parse_pages(
    pages: DataFrame, namespaces: Namespaces, /, **parts: xml.Extractor
) -> DataFrame:
    """Parse pages into one column per extractor. Only unparseable pages retain their ``body``, with an ``error``."""
    feed = xml.parse_xml("body", xml.record(**parts), root=namespaces.atom.tag("feed"))
    parsed = pages.withColumn("_feed", feed).select(
        *pages.columns, "_feed.error", "_feed.value.*"
    )
    return parsed.withColumn("body", when(col("error").isNotNull(), col("body")))


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate by page key. Runs after parsing to shuffle the extracted fields rather than the raw bodies."""
    return parsed.dropDuplicates(parsed.columns[:1])


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode ``entries`` into rows with a 1-based ``pos``. An unparseable page yields one row with ``pos`` 0."""
    page_cols = parsed.drop("entries").columns
    exploded = parsed.select(
        *page_cols, posexplode_outer("entries").alias("_index", "_entry")
    )
    pos = coalesce(col("_index") + 1, lit(0)).alias("pos")
    return exploded.filter("_index IS NOT NULL OR error IS NOT NULL").select(
        *page_cols, pos, "_entry.*"
    )


def _distinct_entry_rows(
    pages: DataFrame, namespaces: Namespaces, extractor: xml.Extractor
) -> DataFrame:
    parsed = parse_pages(
        pages, namespaces, entries=xml.every(namespaces.atom.tag("entry"), extractor)
    )
    return explode_entries(_deduplicate_pages(parsed))


def page_entries(
    pages: DataFrame,
    fields: Sequence[str] = ENTRY_FIELDS,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Parse each feed's top-level entries into typed rows, with an error row for each unparseable page."""
    return normalize_entries(
        _distinct_entry_rows(pages, namespaces, entry_extractor(namespaces, fields)),
        fields,
    )


def parse_contact_entries(
    pages: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Parse contact feeds into the nested directory entry schema, with an error row for each unparseable page."""
    data_tag = namespaces.data.tag
    label_attrs = {"rel": xml.attribute("rel"), "primary": xml.attribute("primary")}
    contact_extractor = xml.record(
        id=xml.last(namespaces.atom.tag("id")),
        websites=xml.every(
            namespaces.contact.tag("website"),
            xml.record(rel=label_attrs["rel"], href=xml.attribute("href")),
        ),
        name=xml.first(
            data_tag("name"),
            xml.record(
                given=xml.first(data_tag("givenName")),
                family=xml.first(data_tag("familyName")),
            ),
        ),
        organization=xml.first(
            data_tag("organization"),
            xml.record(
                name=xml.first(data_tag("orgName")),
                title=xml.first(data_tag("orgTitle")),
            ),
        ),
        email=xml.first(
            data_tag("email"),
            xml.record(address=xml.attribute("address"), **label_attrs),
        ),
        phone=xml.first(
            data_tag("phoneNumber"), xml.record(text=xml.TEXT, **label_attrs)
        ),
    )

    def trim_fields(parent: str, *fields: str) -> list[Column]:
        return [trim_ascii(f"{parent}.{field}").alias(field) for field in fields]

    def build_label_columns(parent: str) -> list[Column]:
        is_primary = col(f"{parent}.primary") == "true"
        return [
            substring_after_last(f"{parent}.rel", "#").alias("label"),
            is_primary.alias("is_primary"),
        ]

    struct_fields = {
        "name": trim_fields("name", "given", "family"),
        "organization": trim_fields("organization", "name", "title"),
        "email": [col("email.address").alias("address"), *build_label_columns("email")],
        "phone": [*trim_fields("phone", "text"), *build_label_columns("phone")],
    }
    return _distinct_entry_rows(pages, namespaces, contact_extractor).select(
        *pages.columns,
        "error",
        "pos",
        substring_after_last(trim_ascii("id"), "/").alias("remote_id"),
        find_first_by_field("websites", "rel", "profile")["href"].alias("profile_url"),
        *(
            when(col(name).isNotNull(), struct(*fields)).alias(name)
            for name, fields in struct_fields.items()
        ),
    )


def find_unknown_fields(
    pages: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return one row per entry child element or attribute that is not in the entry schema."""
    known_tags = frozenset(map(namespaces.atom.tag, _ATOM_CHILDREN))
    extractor = xml.record(
        element=xml.children_except(known_tags, xml.record(tag=xml.TAG, text=xml.TEXT)),
        attribute=xml.ATTRIBUTES,
    )
    keys = [pages.columns[0], "pos"]
    unpivoted = _distinct_entry_rows(pages, namespaces, extractor).unpivot(
        keys, ["element", "attribute"], "part", "found"
    )
    unknown_fields = unpivoted.select(*keys, "part", inline("found")).select(
        *keys,
        "part",
        regexp_extract("tag", r"(?s)\A\{(.*)\}", 1).alias("namespace_uri"),
        substring_index("tag", "}", -1).alias("local_name"),
        trim_ascii("text").alias("part_text"),
    )
    return unknown_fields.filter("NOT (part = 'attribute' AND local_name = 'etag')")


def pagination_shapes(namespaces: Namespaces) -> dict[str, xml.Extractor]:
    """Return text extractors for a feed's three pagination fields."""
    return {
        column: xml.last(namespaces.search.tag(name))
        for column, name in _PAGINATION_FIELDS.items()
    }


def extract_page_metadata(
    pages: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return each parseable page's pagination fields and links, and whether it has the expected entry count."""
    entry_count = xml.count(namespaces.atom.tag("entry"))
    parsed = parse_pages(
        pages,
        namespaces,
        entry_count=entry_count,
        links=links_extractor(namespaces),
        **pagination_shapes(namespaces),
    )
    typed = parsed.filter(col("error").isNull()).withColumns(
        {name: parse_unsigned_integer(trim_ascii(name)) for name in _PAGINATION_FIELDS}
    )
    remaining = col("total_results") - col("start_index") + 1
    has_pagination = remaining.isNotNull() & col("items_per_page").isNotNull()
    expected = when(
        has_pagination, greatest(least(col("items_per_page"), remaining), lit(0))
    )
    metadata = typed.select(
        pages.columns[0],
        *_PAGINATION_FIELDS,
        col("entry_count").cast("bigint"),
        expected.alias("expected_count"),
        (col("entry_count") == expected).alias("complete"),
        *(
            find_first_by_field("links", "rel", rel)["href"].alias(f"{rel}_url")
            for rel in ("next", "previous")
        ),
    )
    return metadata.distinct()


def _latest_pages(pages: DataFrame, namespaces: Namespaces) -> DataFrame:
    """Return ``(url, next_link, entry_ids)`` from the latest parseable fetch of each URL."""
    entry_ids = xml.every(
        namespaces.atom.tag("entry"), xml.last(namespaces.atom.tag("id"))
    )
    parsed = parse_pages(
        pages.filter(col("url").isNotNull()),
        namespaces,
        links=links_extractor(namespaces),
        entry_ids=entry_ids,
    )
    valid = parsed.filter(col("error").isNull()).withColumn(
        "next_link", find_first_by_field("links", "rel", "next")
    )
    return first_per_key(valid, ["url"], [Descending(pages.columns[0])]).select(
        "url", "next_link", "entry_ids"
    )


def concat_pages(
    pages: DataFrame, is_first_page: Column, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return the entries of whole feeds by following next links from pages whose ``url`` matches ``is_first_page``.

    ``ending`` records why traversal stopped: the feed's "end", a "missing" page or a "cycle".
    """
    numbered = _latest_pages(pages, namespaces).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(numbered, "pages").rows
    targets = nodes.selectExpr("url AS href", "node AS next")
    edges = nodes.select("node", "next_link.href").join(targets, "href").drop("href")
    start_nodes = nodes.filter(is_first_page).selectExpr(
        "node AS start", "url AS first_url"
    )
    visited = traverse_chains(start_nodes, edges)

    # The last page visited determines the ending: no next link, a dangling link, or a link to a visited page.
    ending = (
        when(col("next_link").isNull(), "end")
        .when(col("next").isNull(), "missing")
        .otherwise("cycle")
    )
    feeds = OrderedGroups(visited, ["start"], ["steps"]).with_running(
        visited.join(start_nodes, "start")
        .join(nodes, "node")
        .join(edges, "node", "left"),
        entries_so_far=running_sum(array_length("entry_ids")),
        last=group_max(struct("steps", ending.alias("ending"))),
    )
    return feeds.select(
        "*",
        size("entry_ids").alias("size"),
        posexplode("entry_ids").alias("index", "id"),
    ).select(
        "first_url",
        (col("entries_so_far") - col("size") + col("index") + 1).alias("seq"),
        (col("steps") + 1).cast("int").alias("page_no"),
        trim_ascii("id").alias("entry_id"),
        "last.ending",
    )


def cached_versions(
    pages: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Return ``(entry_id, cached_etag)`` from the most recently fetched version of each entry."""
    fields = ("entry_id", "etag")
    extractor = xml.every(
        namespaces.atom.tag("entry"), entry_extractor(namespaces, fields)
    )
    versions = normalize_entries(
        explode_entries(parse_pages(pages, namespaces, entries=extractor)), fields
    )
    latest = first_per_key(
        versions, ["entry_id"], [Descending(pages.columns[0]), Descending("pos")]
    )
    return latest.select("entry_id", col("etag").alias("cached_etag"))


def find_stale_entries(cached: DataFrame, current: DataFrame) -> DataFrame:
    """Return current entries that are uncached or have a missing or changed ETag, with the ``reason`` to reload."""
    reason = (
        when(col("is_cached").isNull(), "not_cached")
        .when(col("etag").isNull() | col("cached_etag").isNull(), "no_etag")
        .when(col("etag") != col("cached_etag"), "changed")
    )
    joined = current.join(cached.withColumn("is_cached", lit(True)), "entry_id", "left")
    return (
        joined.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .drop("is_cached")
    )
