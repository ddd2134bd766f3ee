"""Tests for parsing XML columns too large for a task to materialize as Python objects."""

import sys

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, repeat, when

from rosterflow.functions import xml_read as xml
from tests.support.tables import collect_sorted_tuples

PAGES, ENTRIES = 1_000, 1_000


def create_numbered_pages_df(spark):
    """Pages made up for the test, in one partition. Of every ten, one is missing and one is cut short."""
    valid_body = format_string(
        '<feed no="%d">%s</feed>', "id", repeat(lit("<e>café</e>"), ENTRIES)
    )
    body = when(col("id") % 10 == 3, "<feed").when(col("id") % 10 != 7, valid_body)
    return spark.range(PAGES, numPartitions=1).withColumn("body", body)


def test_parse_xml_bounds_python_memory_usage_per_task(spark):
    allocated_blocks = xml.Extractor(pa.int64(), lambda node: sys.getallocatedblocks())
    parsed_col = xml.parse_xml(
        "body", xml.record(entries=xml.every("e", xml.TEXT), alive=allocated_blocks)
    )
    block_counts_df = create_numbered_pages_df(spark).select(
        parsed_col["value"]["alive"].alias("alive")
    )
    assert (
        block_counts_df.agg(F.max("alive") - F.min("alive")).first()[0]
        < PAGES * ENTRIES / 4
    )


def test_parse_xml_preserves_row_alignment_across_slices(spark):
    page_number = xml.parse_xml("body", xml.attribute("no"))
    entry_count = xml.parse_xml("body", xml.count("e"))
    parsed_df = create_numbered_pages_df(spark).select(
        "id", page_number["value"].alias("no"), entry_count["value"].alias("size")
    )
    assert collect_sorted_tuples(parsed_df) == [
        (i, None, None) if i % 10 in (3, 7) else (i, str(i), ENTRIES)
        for i in range(PAGES)
    ]
