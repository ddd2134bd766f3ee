"""Parse Atom documents into typed entry rows and serialize them back to XML."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, transform

from rosterflow.functions import xml_read as xml
from rosterflow.functions.arrays import array_length
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.text import trim_ascii
from rosterflow.functions.times import format_rfc3339, parse_rfc3339
from rosterflow.functions.xml_write import attribute, element, text_element

# Entry columns and their source child elements.
_TEXT_FIELDS = {
    "entry_id": "id",
    "title": "title",
    "summary": "summary",
    "content": "content",
}
_TIMESTAMP_FIELDS = ("published", "updated")
_LIST_FIELDS = {"authors": "author", "categories": "category", "links": "link"}
ENTRY_FIELDS = (*_TEXT_FIELDS, "etag", *_TIMESTAMP_FIELDS, *_LIST_FIELDS)


def links_extractor(namespaces: Namespaces) -> xml.Extractor:
    """Build an extractor for the links of a feed or entry."""
    return xml.every(
        namespaces.atom.tag("link"),
        xml.record(rel=xml.attribute("rel"), href=xml.attribute("href")),
    )


def entry_extractor(
    namespaces: Namespaces, fields: Sequence[str] = ENTRY_FIELDS, **extra: xml.Extractor
) -> xml.Extractor:
    """Build an extractor for entry ``fields`` plus any ``extra`` fields. Scalar fields use the last occurrence."""
    atom = namespaces.atom.tag
    extractors = {
        **{column: xml.last(atom(name)) for column, name in _TEXT_FIELDS.items()},
        **{name: xml.last(atom(name)) for name in _TIMESTAMP_FIELDS},
        "etag": xml.local_attribute("etag"),
        "authors": xml.every(
            atom("author"),
            xml.record(name=xml.last(atom("name")), email=xml.last(atom("email"))),
        ),
        "categories": xml.every(
            atom("category"),
            xml.record(scheme=xml.attribute("scheme"), term=xml.attribute("term")),
        ),
        "links": links_extractor(namespaces),
    }
    return xml.record(**{field: extractors[field] for field in fields}, **extra)


def normalize_entries(raw_entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Trim the text fields and parse the timestamp fields extracted by :func:`entry_extractor`."""
    text_columns = {name: trim_ascii(name) for name in fields if name in _TEXT_FIELDS}
    timestamp_columns = {
        name: parse_rfc3339(trim_ascii(name))
        for name in fields
        if name in _TIMESTAMP_FIELDS
    }
    return raw_entries.withColumns(text_columns | timestamp_columns)


def parse_entries(
    df: DataFrame,
    column: str,
    fields: Sequence[str] = ENTRY_FIELDS,
    namespaces: Namespaces = DEFAULT_NAMESPACES,
    **extra: xml.Extractor,
) -> DataFrame:
    """Parse one entry document per row from ``column``, adding its fields and an ``error`` column for failures."""
    document = xml.parse_xml(
        column,
        entry_extractor(namespaces, fields, **extra),
        root=namespaces.atom.tag("entry"),
    )
    raw_entries = df.withColumn("_entry", document).select(
        *df.columns, "_entry.value.*", "_entry.error"
    )
    return normalize_entries(raw_entries, fields)


def count_extractors(namespaces: Namespaces) -> dict[str, xml.Extractor]:
    """Build extractors that count an entry's authors, categories and links without extracting the arrays."""
    return {
        f"{name}_count": xml.count(namespaces.atom.tag(name))
        for name in _LIST_FIELDS.values()
    }


def list_counts() -> list[Column]:
    """Return author, category and link counts computed from already extracted arrays."""
    return [
        array_length(column).alias(f"{name}_count")
        for column, name in _LIST_FIELDS.items()
    ]


def entry_xml() -> Column:
    """Serialize a row's ``ENTRY_FIELDS`` as an Atom entry.

    The enclosing feed must declare Atom as the default namespace and bind the ``d`` prefix.
    """

    def render_author(author: Column) -> Column:
        return element(
            "author",
            [],
            text_element("name", author["name"]),
            text_element("email", author["email"]),
        )

    def render_category(category: Column) -> Column:
        return element(
            "category",
            [
                attribute("scheme", category["scheme"]),
                attribute("term", category["term"]),
            ],
        )

    def render_link(link: Column) -> Column:
        return element(
            "link", [attribute("rel", link["rel"]), attribute("href", link["href"])]
        )

    renderers = {
        "authors": render_author,
        "categories": render_category,
        "links": render_link,
    }
    return element(
        "entry",
        [attribute("d:etag", "etag")],
        *(text_element(name, column) for column, name in _TEXT_FIELDS.items()),
        *(text_element(name, format_rfc3339(name)) for name in _TIMESTAMP_FIELDS),
        *(
            transform(array_compact(column), render)
            for column, render in renderers.items()
        ),
    )
