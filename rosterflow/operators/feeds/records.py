"""Operators for health records: entries whose content is an XML document with named sections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from rosterflow.functions import xml_read as xml
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.operators.feeds.paging import paginate
from rosterflow.operators.ordering import Descending
from rosterflow.operators.running import OrderedGroups

# Maps section names to XML element names where they differ. Other section names are used as is.
SECTION_ELEMENTS = {
    "Conditions": "Problems",
    "Allergies": "Alerts",
    "LabResults": "Results",
    "TestResults": "Results",
}

_NEWEST_FIRST = [Descending("updated"), "entry_id"]


def extract_sections(
    records: DataFrame,
    sections: Sequence[str],
    namespaces: Namespaces = DEFAULT_NAMESPACES,
) -> DataFrame:
    """Return one row per matching section element, at any depth.

    An unparseable record yields one row with its ``error`` and raw ``content``.
    """
    element_extractor = xml.record(child_count=xml.count("*"), text=xml.TEXT)
    extractors = {
        name: xml.find_all_recursive(
            namespaces.record.tag(SECTION_ELEMENTS.get(name, name)), element_extractor
        )
        for name in sections
    }
    parsed = records.select(
        "entry_id",
        "owner",
        "content",
        xml.parse_xml("content", xml.record(**extractors)).alias("xml"),
    )

    def label_matches(name: str) -> Column:
        return transform(
            col("xml.value")[name],
            lambda match, index: match.withField("section", lit(name)).withField(
                "section_no", index + 1
            ),
        )

    matches = inline_outer(concat(*map(label_matches, extractors)))
    exploded = parsed.select(
        "entry_id", "owner", "content", "xml.error", matches
    ).filter("section IS NOT NULL OR error IS NOT NULL")
    return exploded.select(
        "entry_id",
        "section",
        "section_no",
        "owner",
        "child_count",
        trim(regexp_replace("text", r"\s+", " ")).alias("section_text"),
        when(col("error").isNotNull(), col("content")).alias("content"),
        "error",
    )


def summarize_entries(entries: DataFrame, by: str) -> DataFrame:
    """Return the update time range, latest title, entry count and entry IDs (newest first) per value of ``by``."""
    ids = OrderedGroups(entries, [by], _NEWEST_FIRST).joined(entries, "entry_id", " ")
    stats = entries.groupBy(by).agg(
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
        min_by("title", struct(-unix_micros("updated"), "entry_id")).alias(
            "latest_title"
        ),
    )
    return stats.join(ids, by).withColumnsRenamed(
        {"items": "entry_count", "joined": "entry_ids"}
    )


def paginate_entry_ids(entries: DataFrame, by: str, size: int) -> DataFrame:
    """Paginate the ID lists of :func:`summarize_entries` so row size stays bounded for large groups."""
    paged = paginate(
        entries.select(by, "entry_id", "updated"), [by], [Descending("updated")], size
    )
    sorted_ids = sort_array(collect_list(struct("result_no", "entry_id")))["entry_id"]
    return paged.groupBy(by, "page_no", "total_results", "has_next").agg(
        array_join(sorted_ids, " ").alias("entry_ids")
    )
