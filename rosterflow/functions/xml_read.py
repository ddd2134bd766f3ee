"""A namespace-aware alternative to ``from_xml``.

Spark's XML functions match prefixes literally, so a search for ``<entry>`` misses ``<a:entry>``.
Here an :class:`Extractor` specifies which values to extract from a document, and only those are returned to the JVM,
as raw strings. Trimming, casting and filtering are left to column expressions.

Tags use the format ``{namespace}local_name``.
"""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rosterflow.functions.text import ColumnOrName

# Python objects use several times the memory of the raw XML, so each task processes about this much XML at a time.
MAX_BATCH_LENGTH = 1 << 20


class Extractor(NamedTuple):
    """A function that extracts a value from an XML element, paired with the value's Arrow type."""

    type: pa.DataType
    read: Callable[[Element], Any]


TAG = Extractor(pa.string(), lambda node: node.tag)
TEXT = Extractor(
    pa.string(), lambda node: "".join(node.itertext()) if len(node) else node.text or ""
)
ATTRIBUTES = Extractor(
    pa.list_(pa.struct({"tag": pa.string(), "text": pa.string()})),
    lambda node: node.items(),
)


def attribute(name: str) -> Extractor:
    """Extract the attribute with exactly the given name."""
    return Extractor(pa.string(), lambda node: node.get(name))


def local_attribute(name: str) -> Extractor:
    """Extract the first attribute with the given local name, ignoring namespaces."""

    def read(node: Element) -> str | None:
        return next(
            (value for key, value in node.items() if key.rpartition("}")[2] == name),
            None,
        )

    return Extractor(pa.string(), read)


def record(**fields: Extractor) -> Extractor:
    """Extract several fields from one element into a struct."""
    readers = [field.read for field in fields.values()]
    struct_type = pa.struct({name: field.type for name, field in fields.items()})
    return Extractor(struct_type, lambda node: tuple([read(node) for read in readers]))


def first(tag: str, extractor: Extractor = TEXT) -> Extractor:
    """Extract the first child with the given tag, or null if none matches."""
    read = extractor.read
    return Extractor(
        extractor.type,
        lambda node: None if (child := node.find(tag)) is None else read(child),
    )


def last(tag: str, extractor: Extractor = TEXT) -> Extractor:
    """Extract the last child with the given tag, or null if none matches."""
    read = extractor.read
    return Extractor(
        extractor.type,
        lambda node: read(children[-1]) if (children := node.findall(tag)) else None,
    )


def count(tag: str) -> Extractor:
    """Count the children with the given tag. ``*`` matches any tag."""
    return Extractor(pa.int32(), lambda node: len(node.findall(tag)))


def _list_extractor(
    select: Callable[[Element], Any], extractor: Extractor
) -> Extractor:
    read = extractor.read
    return Extractor(
        pa.list_(extractor.type),
        lambda node: [read(element) for element in select(node)],
    )


def every(tag: str, extractor: Extractor) -> Extractor:
    """Extract all children with the given tag, in document order. ``*`` matches any tag."""
    return _list_extractor(lambda node: node.findall(tag), extractor)


def children_except(excluded_tags: frozenset[str], extractor: Extractor) -> Extractor:
    """Extract all children whose tag is not in ``excluded_tags``, in document order."""
    return _list_extractor(
        lambda node: (child for child in node if child.tag not in excluded_tags),
        extractor,
    )


def find_all_recursive(tag: str, extractor: Extractor) -> Extractor:
    """Extract all elements with the given tag at any depth, including the element itself, in document order."""
    return _list_extractor(lambda node: node.iter(tag), extractor)


def _batch_documents(documents: pa.Array) -> Iterator[list[str | bytes | None]]:
    """Yield batches of consecutive documents, flushing each once its total length reaches ``MAX_BATCH_LENGTH``."""
    batch, batch_length = [], 0
    for document in documents:
        batch.append(text := document.as_py())
        batch_length += len(text or "")
        if batch_length >= MAX_BATCH_LENGTH:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch


def parse_xml(
    document: ColumnOrName, extractor: Extractor, root: str | None = None
) -> Column:
    """Parse a string or binary XML column into ``struct<value, error>``; exactly one of the two fields is null.

    A document that is null, is malformed or has a root tag other than ``root`` produces an error message
    instead of failing the job. External entities are never fetched.
    """
    result_type = pa.struct({"value": extractor.type, "error": pa.string()})

    def parse_document(text: str | bytes | None) -> tuple:
        if text is None:
            return None, "no document"
        try:
            node = fromstring(text)
        except (ParseError, LookupError, ValueError) as error:
            return None, f"not well-formed: {error}"
        if root is not None and node.tag != root:
            return None, f"unexpected root: {node.tag}"
        return extractor.read(node), None

    @arrow_udf(from_arrow_type(result_type))
    def read_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            for texts in _batch_documents(documents):
                yield pa.array([parse_document(text) for text in texts], result_type)

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse every document twice.
    return read_xml.asNondeterministic()(document)
