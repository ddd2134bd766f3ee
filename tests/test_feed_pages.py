"""Tests for the XML jobs, using a plain DOM traversal of each document as the reference implementation."""

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, substring_index

from rosterflow.functions import xml_read
from rosterflow.functions.namespaces import Namespace, Namespaces
from rosterflow.operators.feeds.atom import parse_entries
from rosterflow.operators.feeds.pages import concat_pages
from rosterflow.plans.catalog.records import record_sections
from rosterflow.plans.feeds import pages
from rosterflow.plans.feeds.files import feed_export, load_documents
from rosterflow.sources.feed_files import read_feed, write_feed
from rosterflow.sources.schemas import DIRECTORY_ENTRIES
from rosterflow.storage.state import JobState
from rosterflow.streaming.feeds import feed_upsert_stream
from tests.support import dom
from tests.support.dom import (
    ATOM,
    CONTACT,
    DATA,
    RECORD,
    SEARCH,
    children,
    first_child,
    last_text,
    trimmed_text,
)
from tests.support.tables import (
    assert_same_rows,
    at,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)


def find_malformed_pages(data_dir, url_part=""):
    malformed = [
        page
        for page, feed in dom.read_fetched_feeds(data_dir)
        if not feed and url_part in (page["url"] or "")
    ]
    return [(page["response_id"], page["body"]) for page in malformed]


def test_ingest_keeps_every_entry_and_quarantines_malformed_pages(
    spark, data_dir, tmp_path
):
    expected = [
        (response_id, 0, False, *[None] * 8)
        for response_id, _ in find_malformed_pages(data_dir)
    ]
    for page, pos, entry in dom.read_fetched_entries(data_dir):
        texts = [last_text(entry, ATOM, name) for name in ("id", "title", "summary")]
        counts = [
            len(children(entry, ATOM, name)) for name in ("author", "category", "link")
        ]
        expected.append(
            (
                page["response_id"],
                pos,
                True,
                *texts,
                dom.etag(entry),
                dom.updated(entry),
                *counts,
            )
        )

    assert_same_rows(pages.feed_ingest(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = (
        JobState(spark, tmp_path).read("quarantine").filter(col("error") != "")
    )
    assert_same_rows(
        quarantine_df.select("response_id", "body"), find_malformed_pages(data_dir)
    )


def test_directory_export(spark, data_dir, tmp_path):
    expected = []
    for page, pos, entry in dom.read_fetched_entries(data_dir):
        if "/contacts/" not in (page["url"] or ""):
            continue
        name, org, email, phone = (
            first_child(entry, DATA, tag)
            for tag in ("name", "organization", "email", "phoneNumber")
        )
        nested_fields = [
            (name, "givenName"),
            (name, "familyName"),
            (org, "orgName"),
            (org, "orgTitle"),
        ]
        expected.append(
            (
                page["response_id"],
                pos,
                dom.tail(last_text(entry, ATOM, "id"), "/"),
                *(
                    trimmed_text(first_child(parent, DATA, tag))
                    for parent, tag in nested_fields
                ),
                dom.attribute(email, "address"),
                dom.tail(dom.attribute(email, "rel"), "#"),
                trimmed_text(phone),
                dom.tail(dom.attribute(phone, "rel"), "#"),
                dom.href(entry, "profile", (CONTACT, "website")),
            )
        )

    assert_same_rows(
        pages.directory_export_read(spark, data_dir, str(tmp_path)), expected
    )
    state = JobState(spark, tmp_path)
    assert state.read("contacts").drop("response_id", "pos").schema == DIRECTORY_ENTRIES
    assert_same_rows(
        state.read("quarantine").select("response_id", "body"),
        find_malformed_pages(data_dir, "/contacts/"),
    )


def test_reports_unknown_elements_and_attributes(spark, data_dir):
    known_tags = "id title summary content published updated rights source author contributor category link".split()
    expected = []
    for page, pos, entry in dom.read_fetched_entries(data_dir):
        unknown = [
            child
            for child in children(entry)
            if child.namespaceURI != ATOM or child.localName not in known_tags
        ]
        parts = [("element", child, dom.all_text(child)) for child in unknown]
        parts += [
            ("attribute", attr, attr.value)
            for attr in dom.attributes(entry)
            if attr.localName != "etag"
        ]
        for node_type, node, text in parts:
            expected.append(
                (
                    page["response_id"],
                    pos,
                    node_type,
                    node.namespaceURI or "",
                    node.localName,
                    text.strip(dom.WHITE_SPACE),
                )
            )

    assert_same_rows(pages.feed_unknown_parts(spark, data_dir), expected)


def test_page_totals(spark, data_dir):
    expected = []
    for page, feed in dom.read_fetched_feeds(data_dir):
        if not feed:
            continue
        texts = [
            last_text(feed, SEARCH, name)
            for name in ("totalResults", "startIndex", "itemsPerPage")
        ]
        total, start, size = page_info = [
            int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None
            for text in texts
        ]
        entry_count = len(children(feed, ATOM, "entry"))
        expected_count = (
            None if None in page_info else max(min(size, total - start + 1), 0)
        )
        is_complete = None if expected_count is None else entry_count == expected_count
        expected.append(
            (
                page["response_id"],
                *page_info,
                entry_count,
                expected_count,
                is_complete,
                dom.href(feed, "next"),
                dom.href(feed, "previous"),
            )
        )

    assert_same_rows(pages.feed_page_totals(spark, data_dir), expected)


def test_follows_next_page_links(spark, data_dir):
    latest_by_url = {
        page["url"]: feed
        for page, feed in dom.read_fetched_feeds(data_dir)
        if feed and page["url"] is not None
    }
    expected = []
    for first_url in (url for url in latest_by_url if "?" not in url):
        visited, url = [], first_url
        while url in latest_by_url and url not in visited:
            visited.append(url)
            url = dom.href(latest_by_url[url], "next")
        stop_reason = "end" if url is None else "cycle" if url in visited else "missing"
        entries = [
            (page_no, entry)
            for page_no, url in enumerate(visited, 1)
            for entry in children(latest_by_url[url], ATOM, "entry")
        ]
        expected += [
            (first_url, seq, page_no, last_text(entry, ATOM, "id"), stop_reason)
            for seq, (page_no, entry) in enumerate(entries, 1)
        ]

    assert_same_rows(pages.feed_follow_pages(spark, data_dir), expected)


def test_refresh_changed(spark, data_dir):
    cache = {
        last_text(entry, ATOM, "id"): dom.etag(entry)
        for _, _, entry in dom.read_fetched_entries(data_dir)
    }
    expected = []
    for entry in read_rows(data_dir, "feed_entries"):
        cached_etag = cache.get(entry["entry_id"])
        current_etag = entry["etag"]
        if entry["kind"] in pages.CACHED_KINDS and (
            cached_etag != current_etag or current_etag is None
        ):
            stale_reason = (
                "no_etag" if None in (cached_etag, current_etag) else "changed"
            )
            reason = stale_reason if entry["entry_id"] in cache else "not_cached"
            expected.append(
                (entry["entry_id"], reason, cached_etag, current_etag, entry["title"])
            )

    assert_same_rows(pages.feed_refresh_changed(spark, data_dir), expected)


def test_upsert_stream_keeps_latest_version_per_entry(spark, data_dir, tmp_path):
    versions_by_id = defaultdict(list)
    for page, pos, entry in dom.read_fetched_entries(data_dir):
        updated = dom.updated(entry)
        version = (last_text(entry, ATOM, "title"), updated, page["response_id"])
        versions_by_id[last_text(entry, ATOM, "id")].append(
            ((updated or at("0001-01-01"), page["response_id"], pos), version)
        )
    expected = [
        (entry_id, *max(versions)[1], len(versions))
        for entry_id, versions in versions_by_id.items()
        if entry_id
    ]

    assert_same_rows(feed_upsert_stream(spark, data_dir, str(tmp_path)), expected)
    quarantine_df = JobState(spark, tmp_path).history("quarantine")
    assert_same_rows(
        quarantine_df.select("response_id", "body"), find_malformed_pages(data_dir)
    )


def test_record_sections(spark, data_dir, tmp_path):
    section_tags = {
        "Conditions": "Problems",
        "Allergies": "Alerts",
        "LabResults": "Results",
        "Medications": "Medications",
    }
    expected, malformed = [], []
    for record in (
        entry
        for entry in read_rows(data_dir, "feed_entries")
        if entry["kind"] == "record"
    ):
        if not (root := dom.parse_root(record["content"])):
            malformed.append((record["entry_id"], record["content"]))
            continue
        for section, tag in section_tags.items():
            for match_no, match in enumerate(
                root.ownerDocument.getElementsByTagNameNS(RECORD, tag), 1
            ):
                text = re.sub(f"[{dom.WHITE_SPACE}]+", " ", trimmed_text(match))
                expected.append(
                    (
                        record["entry_id"],
                        section,
                        match_no,
                        record["owner"],
                        len(children(match)),
                        text,
                    )
                )

    assert_same_rows(record_sections(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(
        JobState(spark, tmp_path).read("quarantine").select("entry_id", "content"),
        malformed,
    )


def test_export_round_trips(spark, data_dir, tmp_path):
    def sanitize(text, strip_chars=dom.WHITE_SPACE):
        return text and re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", "", text).strip(
            strip_chars
        )

    feeds = defaultdict(list)
    for entry in sorted(
        read_rows(data_dir, "feed_entries"), key=lambda entry: entry["entry_id"]
    ):
        page_no = len(feeds[entry["kind"]]) // 40 + 1
        fields = (
            sanitize(entry["entry_id"], ""),
            entry["kind"],
            page_no,
            sanitize(entry["title"]),
            sanitize(entry["summary"]),
        )
        counts = [
            sum(item is not None for item in entry[name] or [])
            for name in ("authors", "categories", "links")
        ]
        feeds[entry["kind"]].append(
            (
                *fields,
                sanitize(entry["etag"], ""),
                entry["published"],
                entry["updated"],
                *counts,
            )
        )
    expected = [row for rows in feeds.values() for row in rows]

    assert_same_rows(
        feed_export(spark, data_dir, str(tmp_path / "feeds"), page_size=40), expected
    )
    documents = [
        text
        for path in (tmp_path / "feeds").glob("part-*")
        if (text := path.read_bytes())
    ]
    assert len(documents) == len({row[1:3] for row in expected})
    assert all(dom.parse_root(text, ATOM, "feed") for text in documents)


def test_write_feed_preserves_nested_values_and_links_pages(spark, table, tmp_path):
    fields = {
        "content": "<p>a & b</p>\r\nend",
        "published": at("1969-12-31T23:59:59.000001"),
        "updated": at("2024-03-10T05:45:00"),
        "authors": [{"name": "Ana", "email": None}],
        "categories": [{"scheme": None, "term": 'say "hi"\n'}],
        "links": [{"rel": "self", "href": "https://example.org/?a=1&b=2"}],
    }
    output_dir = str(tmp_path / "feeds")
    namespaces = Namespaces(atom=Namespace("http://www.w3.org/2005/Atom"))
    entries_df = table(
        "feed_entries",
        [{"entry_id": f"e{i}", "kind": "photo", **fields} for i in range(5)],
    )
    write_feed(entries_df, output_dir, page_size=2, namespaces=namespaces)

    assert (
        collect_dicts(read_feed(spark, output_dir, namespaces).select(*fields))
        == [fields] * 5
    )
    assert (
        read_feed(spark, output_dir)
        .filter(col("error").startswith("unexpected root"))
        .count()
        == 3
    )

    texts = [path.read_text() for path in Path(output_dir).glob("part-*")]
    responses = [
        {
            "response_id": i,
            "url": dom.href(dom.parse_root(text), "self", (namespaces.atom, "link")),
            "body": text,
        }
        for i, text in enumerate(texts)
    ]
    feed_df = concat_pages(
        table("http_responses", responses).select("response_id", "url", "body"),
        ~col("url").contains("?"),
        namespaces,
    )
    assert collect_sorted_tuples(feed_df, "seq", "page_no", "entry_id", "ending") == [
        (i + 1, i // 2 + 1, f"e{i}", "end") for i in range(5)
    ]

    with pytest.raises(AnalysisException, match="already exists"):
        write_feed(entries_df, output_dir)


def test_file_ingest_respects_declared_encoding(spark, tmp_path):
    template = '<?xml version="1.0" encoding="{}"?><feed xmlns="urn:example:atom"><entry><title>café</title></entry></feed>'
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "latin.xml").write_bytes(
        template.format("ISO-8859-1").encode("latin-1")
    )
    (tmp_path / "wide.xml").write_bytes(template.format("UTF-16").encode("utf-16"))
    (tmp_path / "unknown.xml").write_text(template.format("no-such-encoding"))

    ingested_df = pages.feed_ingest(spark, "unused", feed_dir=str(tmp_path))
    assert collect_sorted_tuples(ingested_df, "ok", "title") == [
        (False, None),
        (True, "café"),
        (True, "café"),
    ]


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "private.txt").write_text("made up for the test")
    xxe_doctype = (
        f'<!DOCTYPE entry [<!ENTITY x SYSTEM "{(tmp_path / "private.txt").as_uri()}">]>'
    )
    template = (
        '<entry xmlns="urn:example:atom"><title> {} </title><size unit="kB"/></entry>'
    )
    documents_df = spark.createDataFrame(
        [(1, template.format("plain")), (2, xxe_doctype + template.format("&x;"))],
        "id int, xml string",
    )

    unit = xml_read.first("{urn:example:atom}size", xml_read.attribute("unit"))
    parsed_df = parse_entries(documents_df, "xml", ["title"], unit=unit)
    assert collect_sorted_tuples(
        parsed_df, "id", "title", "unit", col("error").isNull()
    ) == [(1, "plain", "kB", True), (2, None, None, False)]


def test_load_documents_infers_mime_type_from_file_extension(spark, tmp_path):
    input_dir = tmp_path / "files.d"
    input_dir.mkdir()
    for name in ("a.TXT", "b.tar.gz", "plain", "c.xlsx"):
        (input_dir / name).write_bytes(b"\xff" + name.encode())

    documents_df = load_documents(spark, str(input_dir))
    file_name = substring_index("title", "/", -1)
    assert collect_sorted_tuples(
        documents_df, file_name, "extension", "mime_type", "size_bytes", "content"
    ) == [
        ("a.TXT", "txt", "text/plain", 6, b"\xffa.TXT"),
        ("b.tar.gz", "gz", None, 9, b"\xffb.tar.gz"),
        ("c.xlsx", "xlsx", "application/vnd.ms-excel", 7, b"\xffc.xlsx"),
        ("plain", None, None, 6, b"\xffplain"),
    ]


def test_known_extensions_map_to_mime_types(spark, tmp_path):
    extensions_by_type = {
        "text/plain": "txt",
        "text/csv": "csv",
        "text/tab-separated-values": "tsv tab",
        "text/html": "html htm",
        "application/msword": "doc",
        "application/vnd.oasis.opendocument.spreadsheet": "ods",
        "application/vnd.oasis.opendocument.text": "odt",
        "application/rtf": "rtf",
        "application/vnd.sun.xml.writer": "sxw",
        "application/vnd.ms-excel": "xls xlsx",
        "application/vnd.ms-powerpoint": "ppt pps",
        None: "docx",
    }
    expected = {
        extension: mime_type
        for mime_type, extensions in extensions_by_type.items()
        for extension in extensions.split()
    }
    for extension in expected:
        (tmp_path / f"file.{extension}").write_text("x")
    assert (
        dict(
            collect_sorted_tuples(
                load_documents(spark, str(tmp_path)), "extension", "mime_type"
            )
        )
        == expected
    )


def test_load_documents_includes_empty_hidden_and_nested_files(spark, tmp_path):
    contents = {
        "_notes.txt": b"a",
        ".plan.csv": b"b",
        "empty.txt": b"",
        "_drafts/x=1/.old/50% [a].gz": b"c",
    }
    (tmp_path / "no files").mkdir()
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    documents = dict(
        collect_sorted_tuples(load_documents(spark, str(tmp_path)), "title", "content")
    )
    assert documents == {
        f"file:{tmp_path}/{name}": content for name, content in contents.items()
    }
