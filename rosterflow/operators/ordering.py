"""Sort order helpers and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    concat,
    desc_nulls_last,
    isnan,
    lit,
    row_number,
    translate,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)


class Descending(str):
    """A column name marked for descending sort order."""


# Column names in order of sort priority. Nulls sort last in both directions.
Order = Sequence[str | Descending]


def sort_columns(order: Order) -> list[Column]:
    """Convert a sort order to ``orderBy`` expressions."""
    return [
        desc_nulls_last(name) if isinstance(name, Descending) else asc_nulls_last(name)
        for name in order
    ]


def sort_key(df: DataFrame, order: Order) -> list[Column]:
    """Build a composite sort key that reproduces ``order`` when compared lexicographically, as in a struct."""
    key_parts = []
    for name in order:
        column = col(name)
        data_type = df.schema[name].dataType
        key_parts += [
            column.isNull(),
            *(
                _descending_sort_key(column, data_type)
                if isinstance(name, Descending)
                else [column]
            ),
        ]
    return key_parts


def _descending_sort_key(column: Column, data_type: DataType) -> list[Column]:
    """Return expressions whose ascending order matches the column's descending order."""
    if isinstance(data_type, IntegralType | BooleanType):
        return [bitwise_not(column.cast("bigint"))]
    if isinstance(data_type, FractionalType):
        return [~isnan(column), 0 - column]
    if isinstance(data_type, TimestampType):
        return [bitwise_not(unix_micros(column))]
    if isinstance(data_type, DateType):
        return [bitwise_not(unix_date(column))]
    if data_type in (StringType(), BinaryType()):
        # The "G" terminator sorts after every hex digit, so a prefix sorts after the longer values that start with it.
        return [
            concat(
                translate(F.hex(column), "0123456789ABCDEF", "FEDCBA9876543210"),
                lit("G"),
            )
        ]
    raise TypeError(
        f"a column of type {data_type.simpleString()} can only be sorted in ascending order"
    )


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` if any value, such as a start index, size or limit, is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be positive, not {value}")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) before the shuffle,
    so each map task emits at most ``limit`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= limit
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row in the given order."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")
