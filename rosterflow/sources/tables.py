"""Read input tables from a Parquet directory or from the contact database over JDBC."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.sources.schemas import TABLES


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


class Sources(NamedTuple):
    """The six source tables read by the sync."""

    contacts: DataFrame
    emails: DataFrame
    phones: DataFrame
    change_log: DataFrame
    group_members: DataFrame
    id_map: DataFrame


@dataclass(frozen=True)
class Database:
    """A JDBC database with a table or view matching each source's declared name and columns.

    ``properties`` holds the credentials and any other JDBC options.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 16


Location = str | Database


def table_path(data_dir: str, name: str) -> str:
    """Return the table's ``NAME.parquet`` path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if isinstance(location, Database):
        return _read_database_table(spark, location, name)
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> list[DataFrame]:
    """Read the named input tables, in the order given."""
    return [read_table(spark, location, name) for name in names]


def _read_database_table(
    spark: SparkSession, database: Database, name: str
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on its leading ID column."""
    schema = TABLES[name]
    properties = dict(database.properties)
    key = schema[0].name
    df = spark.read.jdbc(database.url, name, properties=properties)
    min_id, max_id = df.agg(F.min(key), F.max(key)).first()
    if min_id is not None:
        df = spark.read.jdbc(
            database.url,
            name,
            key,
            min_id,
            max_id,
            database.partitions,
            properties=properties,
        )
    return df.select([col(column.name).cast(column.dataType) for column in schema])


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but validate the schema of every file.

    A missing or mistyped column raises :class:`SchemaError` instead of being read as nulls.
    """
    df = read_table(spark, data_dir, name)
    for file, schema in _read_stored_schemas(spark, table_path(data_dir, name)):
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        mismatches = [
            f"{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in df.dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"table {name}, in {file}: {'; '.join(mismatches)}")
    return df


def _read_stored_schemas(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, StructType]]:
    """Yield ``(example file, schema)`` for each distinct schema in a Parquet table.

    Spark infers the schema from a single footer, so for multi-file tables all footers are read on the executors.
    """
    inferred_df = spark.read.parquet(path)
    if len(inferred_df.inputFiles()) == 1:
        yield path, inferred_df.schema
        return
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    schemas = (
        files.mapInArrow(_read_footer_schemas, "file string, schema string")
        .groupBy("schema")
        .agg(F.min("file"))
    )
    for schema, file in schemas.toLocalIterator():
        yield file, StructType.fromJson(json.loads(schema))


def _read_footer_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        parquet_schema = pq.read_metadata(path, filesystem=filesystem).schema
        # Spark's legacy INT96 timestamps represent instants, even though they have no time zone.
        has_int96 = any(column.physical_type == "INT96" for column in parquet_schema)
        schema = from_arrow_schema(
            parquet_schema.to_arrow_schema(), prefer_timestamp_ntz=not has_int96
        )
        yield pa.record_batch({"file": [uri], "schema": [schema.json()]})


def scan_sources(
    spark: SparkSession, location: Location, **overrides: DataFrame
) -> Sources:
    """Read the sync's source tables. Tables in ``overrides`` are used as is and need not exist at ``location``."""
    return Sources(
        *(
            overrides[name] if name in overrides else read_table(spark, location, name)
            for name in Sources._fields
        )
    )


def read_entries(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read feed entries, filtered to ``kinds`` if any are given."""
    entries = read_table(spark, data_dir, "feed_entries")
    return entries.where(col("kind").isin(*kinds)) if kinds else entries


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged.

    Small files may contain a single row group each, which limits parallelism to one task per file.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism, key) if is_small else df
