"""Load a validated copy of the sync's source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rosterflow.functions.text import ColumnOrName
from rosterflow.operators.changes import union_all
from rosterflow.operators.sync.extract import contact_log
from rosterflow.sources.tables import Sources, read_checked_table
from rosterflow.storage.scratch import run_concurrently
from rosterflow.storage.state import publish

_COUNT_COLUMNS = ("rows_read", "rows_stored", "null_contact", "unknown_contact")


def source_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and copy the six source tables, and report row counts and referential integrity violations.

    All schemas are validated before anything is written. The copies are published together under their source table
    names and overwrite any previous load.
    """
    validated = run_concurrently(
        spark,
        *(
            partial(read_checked_table, spark, data_dir, name)
            for name in Sources._fields
        )
    )
    sources = dict(zip(Sources._fields, validated, strict=True))
    state = publish(
        spark, output_dir, **{name: df.distinct() for name, df in sources.items()}
    )
    stored = {name: state.read(name) for name in sources}

    references = _union_with_table_name(
        {**stored, "change_log": contact_log(stored["change_log"])}, "contact_id"
    )
    reference_counts = references.groupBy("table_name", "contact_id").count()
    unmatched = reference_counts.join(stored["contacts"], "contact_id", "left").filter(
        col("is_deleted").isNull()
    )
    is_null = col("contact_id").isNull()
    counts = union_all(
        _union_with_table_name(sources, count("*").alias("rows_read")),
        _union_with_table_name(stored, count("*").alias("rows_stored")),
        unmatched.select(
            "table_name",
            when(is_null, col("count")).alias("null_contact"),
            when(~is_null, col("count")).alias("unknown_contact"),
        ),
    )
    return (
        counts.groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna(0)
    )


def _union_with_table_name(
    tables: dict[str, DataFrame], column: ColumnOrName
) -> DataFrame:
    """Union ``column`` from all tables, tagging each row with its source ``table_name``."""
    return union_all(
        *(
            df.select(lit(name).alias("table_name"), column)
            for name, df in tables.items()
        )
    )
