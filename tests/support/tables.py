"""Helpers for building, reading and comparing small test tables."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterflow.sources.schemas import TABLES


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def create_df(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir, **tables):
    """Write each input table as up to three Parquet files. Omitted tables are written empty."""
    for name in TABLES:
        rows = list(tables.pop(name, []))
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(3 if len(rows) > 20 else 1):
            pq.write_table(
                _to_arrow_table(name, rows[part::3] if len(rows) > 20 else rows),
                path / f"part-{part}.parquet",
            )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def append_table_file(table_dir, name, rows):
    """Append rows to a table directory as a new Parquet file."""
    table_dir = Path(table_dir)
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows),
        table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_distinct_rows(data_dir, name):
    """Return a table's rows, deduplicated and sorted by ID (the first column)."""
    rows_by_id = {next(iter(row.values())): row for row in read_rows(data_dir, name)}
    return [rows_by_id[key] for key in sorted(rows_by_id)]


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 6) if isinstance(value, float) else value


def assert_same_rows(actual_df, expected):
    """Assert that a DataFrame matches the expected tuples, ignoring row order but counting duplicates."""
    actual_counts = Counter(
        tuple(map(_normalize_value, row.values())) for row in collect_dicts(actual_df)
    )
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
