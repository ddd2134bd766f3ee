"""Jobs that search and edit product catalog items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from rosterflow.functions.text import parse_decimal
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.feeds.items import (
    Attribute,
    attribute_value,
    edit_attributes,
    item_attributes,
)
from rosterflow.operators.feeds.paging import limit_per_group
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.sources.tables import read_entries
from rosterflow.storage.scratch import materialize


def item_attribute_edit(
    spark: SparkSession,
    data_dir: str,
    add: Sequence[Attribute] = (Attribute("label", "text", "reviewed"),),
    remove: Sequence[Attribute] = (Attribute("color", "text", "red"),),
) -> DataFrame:
    """Remove and add attributes on all items, and return each item's resulting attributes."""
    return item_attributes(
        edit_attributes(read_entries(spark, data_dir, "item"), add, remove)
    )


def item_search_crowded(
    spark: SparkSession,
    data_dir: str,
    item_type: str = "products",
    condition: str = "new",
    min_price: float = 10.0,
    max_price: float = 100.0,
    per_brand: int = 2,
) -> DataFrame:
    """Search items by type, condition and price, cheapest first, with at most ``per_brand`` results per brand."""
    items_df = read_entries(spark, data_dir, "item")
    matches_df = items_df.filter(
        (attribute_value("item_type") == item_type)
        & (attribute_value("condition") == condition)
    )
    price = parse_decimal(trim(attribute_value("price")), signed=False)
    offers_df = with_columns_once(
        matches_df, brand=attribute_value("brand"), price=price
    ).select("entry_id", "brand", "price")
    results_df = limit_per_group(
        offers_df.filter(col("price").between(min_price, max_price)),
        "brand",
        per_brand,
        ["price"],
    )
    return with_running(
        materialize(results_df, "item-results").rows,
        [],
        ["price", "entry_id"],
        result_no=running_row_number(),
    )
