"""Jobs that read or edit all worksheets in bulk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit

from rosterflow.functions.arrays import array_length
from rosterflow.functions.cells import CellRange
from rosterflow.functions.text import parse_decimal, trim_ascii
from rosterflow.operators import sheets
from rosterflow.operators.ordering import Descending
from rosterflow.sources.tables import read_table
from rosterflow.storage.state import publish


def sheet_records(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("name", "city", "quantity", "price", "total", "note"),
) -> DataFrame:
    """Convert the fetched rows to a table with one string column per header."""
    rows_df = sheets.latest_fetched_rows(read_table(spark, data_dir, "sheet_rows"))
    return sheets.rows_to_table(rows_df.select("sheet_id", "row_no", "cells"), columns)


def sheet_row_query(
    spark: SparkSession,
    data_dir: str,
    min_quantity: float = 10.0,
    price_below: float = 50.0,
) -> DataFrame:
    """Filter rows by quantity and price thresholds, and number them within each sheet by descending price."""
    raw_df = read_table(spark, data_dir, "sheet_rows").withColumns(
        {name: sheets.cell_text(name) for name in ("quantity", "price")}
    )
    parsed_df = sheets.latest_fetched_rows(raw_df).select(
        "sheet_id",
        "row_no",
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("price").alias("price"),
    )
    predicate = (col("quantity") >= min_quantity) & (col("price") < price_below)
    return sheets.filter_rows(parsed_df, predicate, [Descending("price")])


def sheet_cells_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fetched cell with its A1 address, input value and display value."""
    cells_df = sheets.explode_cells(
        sheets.latest_fetched_rows(read_table(spark, data_dir, "sheet_rows"))
    )
    formula = col("input_value").alias("formula")
    display_value = trim_ascii("text").alias("cell_value")
    return sheets.cells_by_address(cells_df).select(
        "sheet_id",
        "address",
        "row_no",
        "col_no",
        formula,
        display_value,
        "numeric_value",
    )


def sheet_cell_range(
    spark: SparkSession,
    data_dir: str,
    a1_range: str = "B2:E20",
    return_empty: bool = True,
) -> DataFrame:
    """Read the same cell range from every fetched worksheet, optionally including empty cells."""
    bounds = CellRange.parse(a1_range)
    fetches_df = read_table(spark, data_dir, "sheet_rows").filter(
        col("action") == "fetch"
    )
    cells_df = sheets.cell_range(
        sheets.explode_cells(sheets.latest_fetched_rows(fetches_df)),
        bounds,
        fetches_df if return_empty else None,
    )
    return sheets.cells_by_address(cells_df).select(
        "sheet_id",
        "row_no",
        "col_no",
        "address",
        "has_cell",
        "input_value",
        col("text").alias("cell_text"),
    )


def sheet_apply_row_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply row-level appends, replacements and deletes, and return the resulting rows.

    Writes the results to the ``rows`` table and edits with no matching row to ``ignored``.
    """
    changes_df = read_table(spark, data_dir, "sheet_rows")
    output = publish(
        spark,
        output_dir,
        rows=sheets.apply_row_edits(changes_df),
        ignored=sheets.ignored_row_edits(changes_df),
    )
    row_text = coalesce(array_join("cells.text", "|", ""), lit("")).alias("row_text")
    return output.read("rows").select(
        "sheet_id",
        "row_no",
        "origin",
        "change_id",
        array_length("cells").alias("cell_count"),
        row_text,
    )


def sheet_update_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply cell-level edits without evaluating formulas. Writes and returns the ``cells`` table."""
    changes_df = read_table(spark, data_dir, "sheet_rows")
    existing_df = sheets.explode_cells(sheets.latest_fetched_rows(changes_df))
    edits_df = sheets.explode_cells(changes_df.filter(col("action") == "set"))
    return publish(
        spark, output_dir, cells=sheets.update_cells(existing_df, edits_df)
    ).read("cells")
