"""The document table schema and the edge-case handling shared by all operators.

Operators require the columns ``doc_id`` and ``text``. Other columns may have any name, including one that an operator
uses internally. Every row is a separate document, even if it duplicates another row or its id. Documents follow
*corpus order*: sorted by id, nulls last, with ties broken deterministically by content.
Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from rosterflow.operators.running import running_row_number, with_running
from rosterflow.sources.tables import table_path
from rosterflow.storage.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def with_surrogate_key(docs: DataFrame) -> DataFrame:
    """Add a unique bigint key that increases in corpus order, returning ``(key, doc_id, text, row)``.

    ``row`` is the full input row as a struct. Ids are used as keys if they are all non-null and unique. Otherwise the
    rows are numbered and materialized once.
    """
    rows = docs.select(
        col("doc_id").cast("bigint").alias("id"), struct("*").alias("row")
    )
    row_count, distinct_id_count = rows.agg(count("*"), count_distinct("id")).first()
    if row_count == distinct_id_count:
        keyed = rows.withColumn("key", col("id"))
    else:
        # Identical rows are interchangeable, so the input partition id can break ties and spread them across slices.
        sortable = rows.withColumns(
            {"content": xxhash64(to_json("row")), "part": spark_partition_id()}
        )
        keyed = materialize(
            with_running(
                sortable, [], ["id", "content", "part"], key=running_row_number()
            ),
            "keys",
        ).rows
    return keyed.select(
        "key", col("id").alias("doc_id"), sanitize_text("row.text").alias("text"), "row"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
