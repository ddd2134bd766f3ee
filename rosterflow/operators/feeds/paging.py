"""Sort and paginate results. Positions and start indexes are 1-based."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, when

from rosterflow.operators.ordering import (
    Descending,
    Order,
    require_positive,
    sort_columns,
    top_per_key,
)
from rosterflow.operators.running import (
    MAX_TOP_K,
    OrderedGroups,
    group_max,
    group_size,
    top_n_rows,
    running_row_number,
    with_running,
)
from rosterflow.storage.scratch import materialize


@dataclass(frozen=True)
class Page:
    """A page of ``size`` results beginning at position ``start``."""

    start: int
    size: int

    def __post_init__(self) -> None:
        require_positive(start=self.start, size=self.size)

    @property
    def end(self) -> int:
        """The last position on the page (inclusive)."""
        return self.start + self.size - 1


def order_entries(entries: DataFrame, order: Order) -> DataFrame:
    """Sort entries with nulls last, breaking ties by ``entry_id``."""
    return entries.orderBy(*sort_columns([*order, "entry_id"]))


def feed_totals(entries: DataFrame, page: Page) -> DataFrame:
    """Return one row of pagination metadata, including ``total_results`` and the next and previous start indexes."""
    total = count("*")
    return entries.agg(
        total.alias("total_results"),
        lit(page.start).cast("bigint").alias("start_index"),
        lit(page.size).cast("bigint").alias("items_per_page"),
        lit(max(page.start - page.size, 1) if page.start > 1 else None)
        .cast("bigint")
        .alias("previous_start"),
        when(total > page.end, page.end + 1).cast("bigint").alias("next_start"),
    )


def page_by_offset(entries: DataFrame, order: Order, page: Page) -> DataFrame:
    """Return one page of sorted entries, each with its ``result_no`` and the :func:`feed_totals` columns."""
    page_rows = top_n_rows(entries, [*order, "entry_id"], page.end, "result_no").filter(
        col("result_no") >= page.start
    )
    totals = feed_totals(entries, page).select(struct("*")).scalar()
    return page_rows.withColumn("_totals", totals).select(
        *page_rows.columns, "_totals.*"
    )


def page_by_key(
    df: DataFrame, key: str, start_key: str, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the keyset page from ``start_key`` for each ``per`` group, with ``item_no`` and a ``next_key`` cursor."""
    require_positive(size=size)
    remaining = df.filter(col(key) >= start_key)
    item_no = col("item_no")
    next_page_key = when(item_no > size, col(key))
    if size < MAX_TOP_K:
        top_rows = top_per_key(remaining, per, [key], size + 1, "item_no")
        return top_rows.withColumn(
            "next_key", F.max(next_page_key).over(Window.partitionBy(*per))
        ).filter(item_no <= size)
    groups = OrderedGroups(remaining, per, [key])
    top_rows = materialize(
        groups.with_running(remaining, item_no=running_row_number()).filter(
            item_no <= size + 1
        ),
        "page",
    ).rows
    page = groups.with_running(top_rows, next_key=group_max(next_page_key)).filter(
        item_no <= size
    )
    return page.withColumn("item_no", item_no.cast("int"))


def pages_by_key(
    df: DataFrame, key: str, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Paginate each group by key, adding ``item_no``, ``page_no`` and the next page's first key as ``next_key``."""
    require_positive(size=size)
    offset = col("item_no") - 1
    join_key = struct(*per, "page_no").alias("_page")
    numbered = with_running(df, per, [key], item_no=running_row_number()).withColumn(
        "page_no", floor(offset / size) + 1
    )
    paged = materialize(numbered, "pages").rows
    next_page_starts = paged.filter((offset % size == 0) & (offset > 0)).withColumn(
        "page_no", col("page_no") - 1
    )
    next_keys = next_page_starts.select(join_key, col(key).alias("next_key"))
    return paged.select("*", join_key).join(next_keys, "_page", "left").drop("_page")


def paginate(
    entries: DataFrame, feed_keys: Sequence[str], order: Order, size: int
) -> DataFrame:
    """Add each entry's position within its feed and the pagination metadata for its page."""
    require_positive(size=size)
    numbered = with_running(
        entries,
        feed_keys,
        [*order, "entry_id"],
        result_no=running_row_number(),
        total_results=group_size(),
    )
    page_index = floor((col("result_no") - 1) / size)
    return numbered.select(
        *entries.columns,
        "result_no",
        (page_index + 1).alias("page_no"),
        (page_index * size + 1).alias("start_index"),
        "total_results",
        ((page_index + 1) * size < col("total_results")).alias("has_next"),
    )


def top_entries(
    entries: DataFrame, metric: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` entries by non-null ``metric`` for each ``per`` group, ranked in ``place_no``."""
    require_positive(k=k)
    return top_per_key(
        entries.filter(col(metric).isNotNull()),
        per,
        [Descending(metric), "entry_id"],
        k,
        "place_no",
    )


def limit_per_group(entries: DataFrame, by: str, n: int, order: Order) -> DataFrame:
    """Keep the first ``n`` entries per value of ``by``, numbered in ``<by>_no``, so no group dominates the results."""
    require_positive(n=n)
    return top_per_key(entries, [by], [*order, "entry_id"], n, f"{by}_no")


def grouped_page(
    entries: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    group_page: Page,
    row_page: Page,
) -> DataFrame:
    """Return a page of groups sorted by ``group_col``, with a page of each group's rows, newest first.

    Groups are numbered separately for each value of ``partition_cols``. Adds ``group_no``, ``row_no`` and
    ``group_size``.
    """
    keys = [*partition_cols, group_col]
    group_sizes = entries.groupBy(*keys).agg(count("*").alias("group_size"))
    selected_groups = top_per_key(
        group_sizes, partition_cols, [group_col], group_page.end, "group_no"
    ).filter(col("group_no") >= group_page.start)
    latest_rows = top_per_key(
        entries, keys, [Descending("updated"), "entry_id"], row_page.end, "row_no"
    )
    return latest_rows.filter(col("row_no") >= row_page.start).join(
        selected_groups, keys
    )
