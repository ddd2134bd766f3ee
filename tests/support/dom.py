"""DOM-based XML parsing, used as an independent reference for the library's reader."""

import re
from datetime import datetime
from xml.dom import XMLNS_NAMESPACE, minidom
from xml.parsers.expat import ExpatError

from tests.support.tables import read_distinct_rows

ATOM, DATA, CONTACT, SEARCH, RECORD = (
    f"urn:example:{name}" for name in ("atom", "data", "contact", "search", "record")
)
WHITE_SPACE = " \t\n\r\x0b\x0c"


def parse_root(text, *name):
    """Return the root element, or None if the XML is malformed or the optional (namespace, local name) differs."""
    try:
        root = minidom.parseString(text or "").documentElement
    except ExpatError:
        return None
    return root if not name or (root.namespaceURI, root.localName) == name else None


def children(node, *name):
    elements = [
        child
        for child in (node.childNodes if node else [])
        if child.nodeType == child.ELEMENT_NODE
    ]
    return [
        child
        for child in elements
        if not name or (child.namespaceURI, child.localName) == name
    ]


def first_child(node, *name):
    return next(iter(children(node, *name)), None)


def all_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(all_text, node.childNodes))


def trimmed_text(node):
    return node and all_text(node).strip(WHITE_SPACE)


def last_text(node, *name):
    return trimmed_text(next(reversed(children(node, *name)), None))


def attribute(node, name):
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def attributes(node):
    return [
        attr
        for attr in node.attributes.values()
        if attr.namespaceURI != XMLNS_NAMESPACE
    ]


def etag(entry):
    return next(
        (attr.value for attr in attributes(entry) if attr.localName == "etag"), None
    )


def href(node, rel, name=(ATOM, "link")):
    return next(
        (
            attribute(link, "href")
            for link in children(node, *name)
            if attribute(link, "rel") == rel
        ),
        None,
    )


def updated(entry):
    text = (last_text(entry, ATOM, "updated") or "").upper()
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r".{10}T.{8}(\.\d+)?(Z|[+-]..:..)", text)
            else None
        )
    except ValueError:
        return None


def tail(text, separator):
    return text.rpartition(separator)[2] if text and separator in text else None


def read_fetched_feeds(data_dir):
    """Return ``(page, feed element or None)`` for each distinct fetched page, oldest first."""
    pages = [
        row
        for row in read_distinct_rows(data_dir, "http_responses")
        if (row["method"], row["status"]) == ("GET", 200)
    ]
    return [(page, parse_root(page["body"], ATOM, "feed")) for page in pages]


def read_fetched_entries(data_dir):
    """Return ``(page, 1-based position, entry element)`` for each entry, oldest page first."""
    feeds = read_fetched_feeds(data_dir)
    return [
        (page, pos, entry)
        for page, feed in feeds
        for pos, entry in enumerate(children(feed, ATOM, "entry"), 1)
    ]
