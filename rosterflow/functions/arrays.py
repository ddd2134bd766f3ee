"""Array expressions that treat a null array as empty."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    exists,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from rosterflow.functions.text import ColumnOrName

Predicate = Callable[[Column], Column]


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal of the given type, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def array_length(items: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def any_match(items: ColumnOrName, predicate: Predicate) -> Column:
    """Return whether any element satisfies the predicate. Never null."""
    return coalesce(exists(items, predicate), lit(False))


def find_first_by_field(items: ColumnOrName, field: str, value: str | Column) -> Column:
    """Return the first struct whose ``field`` equals ``value``, or null if none matches."""
    return get(F.filter(items, lambda item: item[field] == value), 0)


def find_last_by_field(items: ColumnOrName, field: str, value: str | Column) -> Column:
    """Return the last struct whose ``field`` equals ``value``, or null if none matches."""
    return try_element_at(F.filter(items, lambda item: item[field] == value), lit(-1))


def find_first_position(items: ColumnOrName, predicate: Predicate) -> Column:
    """Return the 1-based position of the first element that satisfies the predicate, or 0 if none does."""
    return coalesce(array_position(transform(items, predicate), True), lit(0)).cast(
        "int"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_key(items: ColumnOrName, key_field: str) -> Column:
    """Deduplicate structs by key, keeping the last one at the first one's position. Sorts instead of searching."""
    indexed_items = transform(
        items,
        lambda item, index: struct(
            item[key_field].alias("key"), index.alias("place"), item.alias("item")
        ),
    )

    def deduplicate_sorted(entries: Column) -> Column:
        def get_group_boundaries(offset: int) -> Column:
            def is_boundary(entry: Column, index: Column) -> Column:
                neighbor = get(entries, index + offset)
                return neighbor.isNull() | ~neighbor["key"].eqNullSafe(entry["key"])

            return F.filter(entries, is_boundary)

        deduplicated = zip_with(
            get_group_boundaries(-1),
            get_group_boundaries(1),
            lambda first, last: struct(first["place"], last["item"].alias("item")),
        )
        return sort_array(deduplicated)["item"]

    return let(sort_array(indexed_items), deduplicate_sorted)
