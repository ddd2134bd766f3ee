"""Edge case tests for dates, URLs and worksheets, with hand-computed expected results."""

from rosterflow.functions.times import parse_rfc3339
from tests.support.rows import entry, make_sheet_changes, make_structs
from tests.support.tables import at, collect_sorted_tuples


def test_normalize_timestamps_applies_first_matching_rule(report):
    rejected = [
        "253402300800",
        "2023-02-29 00:00:00",
        " 2024-01-05",
        "13/01/2024",
        "2024-01-05T10:11",
        "-1",
        "1\n",
        "",
    ]
    cases = {
        "20240105": ("epoch", "1970-08-23T06:15:05+00:00"),
        "253402300799": ("epoch", "9999-12-31T23:59:59+00:00"),
        "2024-1399": ("unchanged", "2024-1399"),
        "20240105t101112.5-0130": ("unchanged", "20240105t101112.5-0130"),
        "2024-01-05T10:11:12": ("parsed", "2024-01-05T10:11:12+00:00"),
        "02/29/2024": ("parsed", "2024-02-29T00:00:00+00:00"),
        "01 Jan 2024 00:11:12 +0100": ("parsed", "2023-12-31T23:11:12+00:00"),
        **dict.fromkeys(rejected, ("rejected", None)),
    }
    rows = [entry(text, "document", date_text=text) for text in cases] + [
        entry("undated", "document")
    ]
    assert {
        text: tuple(result)
        for text, *result in report("normalize_timestamps", feed_entries=rows)
    } == cases


def test_parse_rfc3339_accepts_leap_seconds_and_full_offset_range(spark):
    cases = {
        "2016-12-31T23:59:60Z": at("2017-01-01"),
        "2024-01-02t00:00:00.5+19:00": at("2024-01-01T05:00:00.5"),
        "2024-01-01T00:00:01.1234567-23:59": at("2024-01-01T23:59:01.123456"),
        **dict.fromkeys(
            [
                "2024-01-01T00:00:61Z",
                "2023-02-29T00:00:00Z",
                "2024-01-01T00:00:00+24:00",
                "2024-01-01T00:00:00",
            ]
        ),
    }
    assert (
        dict(
            collect_sorted_tuples(
                spark.createDataFrame(zip(cases), "text string"),
                "text",
                parse_rfc3339("text"),
            )
        )
        == cases
    )


def test_url_profile_reports_first_invalid_component(report):
    cases = {
        "HTTPS://u:p@a-1.example:65535/p%2F?q=?#f": (
            "u:p",
            "a-1.example",
            "65535",
            "/p%2F",
            "q=?",
            "f",
            None,
        ),
        "http://@example:#?/": (None, "example", None, None, None, "?/", None),
        "ftp://example/": (None, None, None, None, None, None, "scheme"),
        "http://a@b@example:0": ("a", "b@example", "0", None, None, None, "host"),
        "http:///p": (None, None, None, "/p", None, None, "host"),
        "http://example:65536/ ": (None, "example", "65536", "/ ", None, None, "port"),
        "http://example?%zz#é": (None, "example", None, None, "%zz", "é", "query"),
        "http://example##": (None, "example", None, None, None, "#", "fragment"),
    }
    links = make_structs(
        "rel href",
        ("self", "http://example"),
        ("related", None),
        *(("license", url) for url in cases)
    )
    assert report("url_profile", feed_entries=[entry("e", "video", links=links)]) == [
        ("e", position, *parts) for position, parts in enumerate(cases.values(), 3)
    ]


def test_sheet_cells_use_latest_fetch_and_last_cell_per_column(report):
    fields = "col_no input_value text numeric_value"
    cells = make_structs(
        fields,
        (26, "old"),
        (703, "=A1", " 7\n", 7.0),
        (0, "x"),
        (None, "y"),
        None,
        (26, "0"),
        (27,),
    )
    rows = make_sheet_changes(
        ("fetch", 2, make_structs(fields, (1, "stale"))),
        ("fetch", 2, cells),
        ("fetch", 0, cells),
        ("set", 2, cells[:1]),
    )
    assert report("sheet_cells_by_address", sheet_rows=rows) == [
        (1, "AA2", 2, 27, None, None, None),
        (1, "AAA2", 2, 703, "=A1", "7", 7),
        (1, "Z2", 2, 26, "0", None, None),
    ]


def test_sheet_records_use_last_cell_per_header_as_text(report):
    pairs = (
        ("name", "A"),
        ("name", None),
        ("quantity", " 007 "),
        ("City", "x"),
        ("City", "y"),
        ("extra",),
        (None, "z"),
    )
    rows = make_sheet_changes(
        ("fetch", 2, make_structs("name text", *pairs)),
        ("fetch", 3, None),
        ("fetch", None, []),
        ("delete", 2, None),
    )
    assert report("sheet_records", sheet_rows=rows) == [
        (1, 2, None, None, "007", None, None, None, 2),
        (1, 3, None, None, None, None, None, None, 0),
    ]


def test_row_query_parses_only_plain_decimals(report):
    values = [
        ("10", "-1"),
        (" 10.5", "49.99"),
        ("10", "-1"),
        ("1,200", "5"),
        ("10", "50"),
        ("9", "5"),
        ("10", ".5"),
    ]
    rows = [
        (
            "fetch",
            row_no,
            make_structs(
                "name text numeric_value",
                ("quantity", quantity, 99.0),
                ("price", price, 1.0),
            ),
        )
        for row_no, (quantity, price) in enumerate(values, 2)
    ]
    assert report("sheet_row_query", sheet_rows=make_sheet_changes(*rows)) == [
        (1, 2, 10, -1, 2),
        (1, 3, 10.5, 49.99, 1),
        (1, 4, 10, -1, 3),
    ]


def test_cell_edit_overrides_later_fetch(report):
    def make_cells(*pairs):
        return make_structs("col_no input_value", *pairs)

    rows = make_sheet_changes(
        ("set", 2, make_cells((1, "first"), (2, ""), (3, None))),
        ("set", 2, make_cells((1, "x"), (1, "0"))),
        ("fetch", 2, make_cells((1, "a"), (2, "b"), (3, "c"), (4, " =A1"), (5, ""))),
        ("set", 9, make_cells((1, "new"), (None, "lost"))),
        ("delete", 2, None),
    )
    assert report("sheet_update_cells", sheet_rows=rows) == [
        (1, 2, 1, "0", True, "a"),
        (1, 2, 4, " =A1", False, " =A1"),
        (1, 9, 1, "new", True, None),
    ]
