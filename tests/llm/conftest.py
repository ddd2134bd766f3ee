import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql.functions import lit

from tests.llm.prose import build_mixed_corpus

settings.register_profile("patient", deadline=None)
settings.load_profile("patient")

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "key row id part content size weight target queue epoch place start end spans chosen fingerprint component shingle "
    "guess score features learned signatures shard slot turn count _slice _salt _place"
).split()


@pytest.fixture(scope="session")
def corpus():
    return build_mixed_corpus()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for multi-partition DataFrames of ``(doc_id, text, ...)`` rows plus ``CLASHING_COLUMNS``."""

    def create_documents_df(rows, *extra_columns):
        schema = pa.schema(
            {"doc_id": pa.int64()}
            | dict.fromkeys(["text", *extra_columns], pa.string())
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        return (
            spark.createDataFrame(table)
            .coalesce(3)
            .withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
        )

    return create_documents_df
