"""Operators for worksheets represented as rows of named values or as sparse cells.

Row tables have the schema ``(sheet_id, row_no, change_id, cells)``. Cell tables have one row per
``(sheet_id, row_no, col_no)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from rosterflow.functions.arrays import (
    deduplicate_by_key,
    find_last_by_field,
    array_length,
)
from rosterflow.functions.cells import CellRange, a1_address
from rosterflow.functions.text import trim_ascii
from rosterflow.operators.changes import union_all
from rosterflow.operators.ordering import Descending, Order, first_per_key
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

# Row 1 holds the column headers.
FIRST_DATA_ROW = 2

_ROW_KEY = ["sheet_id", "row_no"]
_CELL_KEY = [*_ROW_KEY, "col_no"]


def latest_fetched_rows(changes: DataFrame) -> DataFrame:
    """Return the latest fetched version of each row, ignoring edits."""
    fetches = changes.filter((col("action") == "fetch") & col("row_no").isNotNull())
    return first_per_key(fetches, _ROW_KEY, [Descending("change_id")])


def cell_text(header: str) -> Column:
    """Return the trimmed text of a row's last cell with the given header."""
    return trim_ascii(find_last_by_field("cells", "name", header)["text"])


def rows_to_table(rows: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Pivot ``cells`` into one text column per header, and count the remaining headers in ``other_columns``."""
    other_headers = array_except(array_compact("cells.name"), lit(list(headers)))
    value_columns = [cell_text(header).alias(header) for header in headers]
    return rows.select(
        *rows.drop("cells").columns,
        *value_columns,
        array_length(other_headers).alias("other_columns")
    )


def filter_rows(rows: DataFrame, predicate: Column, order: Order) -> DataFrame:
    """Filter rows by the predicate and number each sheet's matches in ``result_no`` using the given order."""
    results = materialize(rows.filter(predicate), "sheet-results").rows
    return with_running(
        results, ["sheet_id"], [*order, "row_no"], result_no=running_row_number()
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode rows into cells, dropping cells with a null key and keeping the last cell for a duplicate column."""
    col_numbers = col("cells.col_no")
    has_unique_columns = size(array_distinct(col_numbers)) == size(col_numbers)
    cells = when(has_unique_columns, col("cells")).otherwise(
        deduplicate_by_key("cells", "col_no")
    )
    return rows.select(*_ROW_KEY, "change_id", inline(cells)).dropna(subset=_CELL_KEY)


def cells_by_address(cells: DataFrame) -> DataFrame:
    """Add an ``address`` in A1 notation, dropping cells with invalid coordinates."""
    valid_cells = cells.filter((col("row_no") >= 1) & (col("col_no") >= 1))
    return valid_cells.withColumn("address", a1_address("row_no", "col_no"))


def cell_range(
    cells: DataFrame, bounds: CellRange, fill_sheets: DataFrame | None = None
) -> DataFrame:
    """Return the cells within ``bounds``.

    For sheets in ``fill_sheets``, empty positions are also returned, with ``has_cell`` set to false.
    """
    in_row_range = col("row_no").between(bounds.first_row, bounds.last_row)
    cells_in_range = cells.filter(
        in_row_range & col("col_no").between(bounds.first_col, bounds.last_col)
    ).withColumn("has_cell", lit(True))
    if fill_sheets is None:
        return cells_in_range
    grid = (
        fill_sheets.select("sheet_id")
        .distinct()
        .withColumn(
            "row_no", explode(sequence(lit(bounds.first_row), lit(bounds.last_row)))
        )
        .withColumn(
            "col_no", explode(sequence(lit(bounds.first_col), lit(bounds.last_col)))
        )
    )
    return grid.join(cells_in_range, _CELL_KEY, "left").fillna(False, "has_cell")


def apply_row_edits(changes: DataFrame) -> DataFrame:
    """Apply row replacements, deletes and appends, recording the action that produced each row in ``origin``.

    Deletes are permanent and never shift row numbers, so a fetched row is kept unless it has a delete, and
    takes its latest replacement. Appended rows are numbered after the sheet's highest fetched row.
    """
    action = col("action")
    keyed_changes = changes.filter(
        action.isin("fetch", "replace", "delete") & col("row_no").isNotNull()
    )
    effective_change = max_by(
        struct("action", "change_id", "cells"),
        struct(action == "delete", action == "replace", "change_id"),
    )
    row_states = keyed_changes.groupBy(*_ROW_KEY).agg(
        effective_change.alias("newest"), bool_or(action == "fetch").alias("is_fetched")
    )
    active_rows = row_states.filter("is_fetched AND newest.action <> 'delete'").select(
        *_ROW_KEY, "newest.*"
    )

    appends = changes.filter(action == "append").drop("row_no")
    last_rows = (
        changes.filter(action == "fetch")
        .groupBy("sheet_id")
        .agg(F.max("row_no").alias("last_row"))
    )
    numbered_appends = lookup(
        with_running(appends, ["sheet_id"], ["change_id"], place=running_row_number()),
        last_rows,
        ["sheet_id"],
        like=appends,
    )
    row_no = (coalesce("last_row", lit(FIRST_DATA_ROW - 1)) + col("place")).cast("int")
    rows = union_all(active_rows, numbered_appends.withColumn("row_no", row_no))
    return rows.select(*_ROW_KEY, action.alias("origin"), "change_id", "cells")


def ignored_row_edits(changes: DataFrame) -> DataFrame:
    """Return replacements and deletes that matched no row, with a ``reason``: "never_fetched" or "already_deleted"."""
    action = col("action")
    row_states = changes.groupBy(*_ROW_KEY).agg(
        bool_or(action == "fetch").alias("is_fetched"),
        F.min(when(action == "delete", col("change_id"))).alias("deleted_by"),
    )
    reason = when(~col("is_fetched").eqNullSafe(True), "never_fetched").when(
        col("deleted_by") < col("change_id"), "already_deleted"
    )
    edits = lookup(
        changes.filter(action.isin("replace", "delete")), row_states, _ROW_KEY
    )
    return edits.select(*changes.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def update_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit for each cell, adding ``edited`` and ``old_value``. An empty input deletes the cell."""
    existing = cells.select(*_CELL_KEY, col("input_value").alias("old_value"))
    merged = (
        union_all(existing, edits.select(*_CELL_KEY, "change_id", "input_value"))
        .groupBy(*_CELL_KEY)
        .agg(
            max_by("input_value", "change_id").alias("new_value"),
            (count("change_id") > 0).alias("edited"),
            F.max("old_value").alias("old_value"),
        )
    )
    input_value = (
        when(col("edited"), col("new_value"))
        .otherwise(col("old_value"))
        .alias("input_value")
    )
    return merged.select(*_CELL_KEY, input_value, "edited", "old_value").filter(
        col("input_value") != ""
    )
