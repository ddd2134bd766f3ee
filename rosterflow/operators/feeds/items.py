"""Operators for catalog items, whose attributes are an ordered list that allows duplicate names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
)

from rosterflow.functions.arrays import find_first_by_field
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.running import running_row_number, with_running


class Attribute(NamedTuple):
    """One element of an item's ``attributes``."""

    name: str
    type: str
    value: str

    def literal(self) -> Column:
        """Return the attribute as a struct literal."""
        return struct(
            *(lit(value).alias(field) for field, value in self._asdict().items())
        )


def attribute_value(name: str) -> Column:
    """Return the value of an item's first attribute with the given name."""
    return find_first_by_field("attributes", "name", name)["value"]


def edit_attributes(
    items: DataFrame, add: Sequence[Attribute] = (), remove: Sequence[Attribute] = ()
) -> DataFrame:
    """Remove the first occurrence of each attribute in ``remove``, then append those in ``add``."""
    edited = items.withColumn(
        "attributes", coalesce(array_compact("attributes"), array())
    )
    for to_remove in remove:
        with_position = with_columns_once(
            edited, _place=array_position("attributes", to_remove.literal())
        )
        remaining = F.filter("attributes", lambda _, index: index + 1 != col("_place"))
        edited = with_position.withColumn("attributes", remaining).drop("_place")
    for attribute in add:
        edited = edited.withColumn(
            "attributes", array_append("attributes", attribute.literal())
        )
    return edited


def item_attributes(items: DataFrame, name: str | None = None) -> DataFrame:
    """Explode attributes into one row each, optionally filtering by name.

    ``pos`` is the 1-based position in the item's list; ``value_no`` numbers the item's values for each name.
    """
    exploded = items.select("entry_id", posexplode("attributes").alias("index", "item"))
    fields = (col("item")[field].alias(f"attr_{field}") for field in Attribute._fields)
    flattened = exploded.select("entry_id", (col("index") + 1).alias("pos"), *fields)
    if name is not None:
        flattened = flattened.filter(col("attr_name") == name)
    numbered = with_running(
        flattened, ["entry_id", "attr_name"], ["pos"], value_no=running_row_number()
    )
    return numbered.withColumn("value_no", col("value_no").cast("int"))
