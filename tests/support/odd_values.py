"""Awkward values for every sort of text that the jobs interpret. All are made up for the tests."""

TEXTS = [
    "",
    "0",
    " ",
    "00",
    " padded ",
    "a&b <c> \"d\" 'e' ]]> &amp;",
    "line\r\nbreak\t",
    "bell\x07\x0b",
    "é🌿￮",
    "x" * 300,
]

SEARCH_TEXTS = [
    "Garden, GARDEN_garden; winter-market",
    "gardens winter market",
    "garden winter  \n market DRAFT",
    "garden wintermarket winter",
    "market garden garden2 égarden winter…market drafts",
    "<garden>winter</garden> market",
]

DATES = [
    "0",
    "20240105",
    "253402300799",
    "253402300800",
    "0" * 30 + "5",
    "9" * 30,
    "-5",
    "12\n",
    "٣",
    "",
    "2024-01-05",
    "202401-05",
    "2024-13-45",
    "2024-01-05t10:11:12z",
    "20240105T101112.5+0100",
    "2024-01-05T10:11Z",
    "2024-01-05 10:11:12",
    "2024-01-05T10:11:12",
    "2024-01-05t10:11:12",
    "2024-03-10 02:30:00",
    " 2024-01-05",
    "2023-02-29 00:00:00",
    "2024-02-29 23:59:59",
    "2024-01-05 24:00:00",
    "1500-02-28 00:00:00",
    "1582-10-10 12:00:00",
    "01/05/2024",
    "13/05/2024",
    "1/5/2024",
    "02/30/2024",
    "05 Jan 2024 00:11:12 +0100",
    "31 Dec 2023 23:59:59 -0730",
    "05 jan 2024 10:11:12 +0100",
    "31 Apr 2024 10:11:12 +0100",
    "31 Dec 9999 23:59:59 -0100",
    "5 Jan 2024 10:11:12 GMT",
]

URLS = [
    "http://",
    "HTTPS://Example.org",
    "ftp://example.org/",
    " http://example.org",
    "http://example.org\n",
    "http://u:p@h.example:80/a/b?x=1#f",
    "http://a@b@c:1:2/",
    "http://@:/?#",
    "http://h:0",
    "http://h:65535",
    "http://h:65536",
    "http://h:000000080",
    "http://h:" + "9" * 25,
    "http://a..b/",
    "http://a.b./",
    "http://[::1]/",
    "http://" + "a" * 64 + ".org",
    "http://h/%4",
    "http://h/%zz",
    "http://h/é",
    "http://h/" + "a%20" * 5000,
    "http://h#f?x=1",
    "http://h?a=1#b#c\nd",
    "http://h?v=2&alt=rss&v=1&ALT=x",
    "http://h?=1&&a&b==&c=%",
    "http://h?start%2Dindex=3&max-results=2&%61=1&a=2",
    "http://h?q=caf%c3%a9+%20%ff%2b*~é🌿&r=%%41%4",
    "http://h?k\n=v\n",
]

HOSTS = [
    "",
    "a.b",
    "a.org",
    "EXAMPLE.ORG",
    "example.org.",
    ".org",
    "a..org",
    "localhost",
    "a_b.org",
    "-a.org",
    "a-.org",
    "a-b-.org",
    "ab--c.org",
    "a--b.org",
    "abc--d.org",
    "ü.org",
    "example.org\n",
    "a" * 63 + ".org",
    "a" * 64 + ".org",
    "a." * 125 + "info",
    "a." * 126 + "org",
    "1.2.3.4",
    "255.255.255.255",
    "256.1.1.1",
    "01.2.3.4",
    "1.2.3",
    "::",
    "::1",
    "1::",
    "fF::1",
    "1:2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7::",
    "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8",
    "1::2::3",
    ":::",
    ":1:2:3:4:5:6:7",
    "12345::",
    "::ffff:1.2.3.4",
    "::1.2.3.4",
    "1:2:3:4:5:6:1.2.3.4",
    "1:2:3:4:5::1.2.3.4",
    "1:2:3:4:5:6::1.2.3.4",
    "::1.2.3.256",
    "1.2.3.4::",
    "[::1]",
]

POSITIONS = [
    "48 11",
    "\t48.5 11.5\n",
    "-17 -179.9",
    "-17.0 180",
    "-17 180.1",
    "48  11",
    "48. 11",
    "+48 11",
    "4.8e1 11",
    "48.674 11",
]

KEYWORDS = ["a,, b ,", " , ", "\t", "a,\tb,  a,A", ","]

NUMBERS = [
    "10",
    "9.99",
    " 49.5 ",
    "50",
    "100",
    "100.01",
    "-3",
    "1,200",
    "1e1",
    ".5",
    "12.",
    "007",
    "20\n",
    "NaN",
    "9" * 400,
]

_RULES = [
    "FREQ=DAILY",
    "FREQ=DAILY;INTERVAL=10;COUNT=9",
    "FREQ=DAILY;UNTIL=20240201T090000Z",
    "COUNT=1;FREQ=DAILY",
    "FREQ=DAILY;INTERVAL=30;COUNT=99999999999999999999",
    "FREQ=WEEKLY;INTERVAL=3",
    "FREQ=WEEKLY;BYDAY=SU,MO,MO;COUNT=7",
    "FREQ=WEEKLY;INTERVAL=2;BYDAY=MO,WE,SU",
    "FREQ=MONTHLY",
    "FREQ=MONTHLY;COUNT=5",
    "FREQ=MONTHLY;INTERVAL=02;COUNT=3",
    "FREQ=YEARLY",
    "FREQ=YEARLY;COUNT=3",
    "FREQ=YEARLY;COUNT=2",
    "FREQ=YEARLY;INTERVAL=3",
]
_INVALID_RULES = [
    "",
    "FREQ=HOURLY",
    "INTERVAL=2",
    "FREQ=DAILY;INTERVAL=0",
    "FREQ=DAILY;COUNT=-1",
    "FREQ=DAILY;BYDAY=MO",
    "freq=daily",
    "FREQ=WEEKLY;BYDAY=1MO",
    "FREQ=WEEKLY;BYDAY=",
    "FREQ=DAILY;FREQ=DAILY",
    "FREQ=DAILY;UNTIL=20240230T000000Z",
]
_STARTS = [
    "20240131T090000Z",
    "20230831T233000Z",
    "20160229T000000Z",
    "20240331T235959Z",
    "20240401T000000Z",
]
RECURRENCES = [
    *(
        f"DTSTART:{start}\r\nDTEND:{start[:9]}120000Z\r\nRRULE:{rule}\r\n"
        for start in _STARTS
        for rule in _RULES
    ),
    *(
        f"DTSTART:20240108T090000Z\nDTEND:20240108T100000Z\nRRULE:{rule}"
        for rule in _INVALID_RULES
    ),
    "DTSTART:20240230T090000Z\nDTEND:20240301T100000Z\nRRULE:FREQ=DAILY",
    "DTSTART:20240108T090000\nDTEND:20240108T100000\nRRULE:FREQ=DAILY",
    "RRULE:FREQ=DAILY",
]

RECORDS = [
    "",
    "<Record>",
    "<Record><Problems>no namespace</Problems></Record>",
    '<Problems xmlns="urn:example:record"> a\n<Problems>b<x/>c</Problems>'
    "<!-- note --> <![CDATA[<d>]]>&amp; </Problems>",
    '<r:R xmlns:r="urn:example:record"><r:Alerts/><r:alerts/>'
    '<o:Results xmlns:o="urn:other"/><r:Results>1</r:Results>2</r:R>',
]

ERROR_BODIES = [
    "<errors/>",
    "<errors>text</errors>",
    '<errors xmlns="urn:x"><error errorCode="1"/></errors>',
    "<errors><error",
    '<errors><error errorCode="1" reason="a"/><error reason="b"/></errors>',
    '<errors><error errorCode=""/></errors>',
    '<errors><error errorCode="1" reason="a" invalidInput="x"/><other errorCode="01" reason=" &lt; " invalidInput=""/>'
    '<error errorCode="1"/></errors>',
]

CREATE_BODIES = [
    "",
    "<entry><id>a/b</id></entry>",
    '<entry xmlns="urn:example:atom"/>',
    *(
        f'<a:entry xmlns:a="urn:example:atom"><a:id>x/first</a:id><a:id>{last_id}</a:id></a:entry>'
        for last_id in ("\n x/y/new ", "x/", "bare", "x/0")
    ),
]

_NAMESPACE_DECLARATIONS = " ".join(
    f'xmlns:{name[0]}="urn:example:{name}"'
    for name in ("atom", "data", "contact", "search")
)
_ENTRIES = """
<a:entry/>
<entry><id>no namespace</id></entry>
<a:entry etag="plain" xml:lang="en" d:flag=" 0042 "><a:id>first</a:id><a:id> x/second\n</a:id><a:title> </a:title>
  <a:updated>2024-02-30T00:00:00Z</a:updated><d:title>foreign <b>bold</b> tail</d:title><plain/><a:rights/>
  <d:inner><a:entry><a:id>nested</a:id></a:entry></d:inner><a:author/><a:author/><a:link/></a:entry>
<a:entry d:etag="W/&quot;1&quot;"><a:id>x/second</a:id><a:title>007</a:title><a:summary><![CDATA[<i>]]>&amp;</a:summary>
  <a:updated> 2024-01-05t10:11:12.123456+05:30 </a:updated>
  <c:website rel="profile"/><c:website rel="profile" href="late"/>
  <d:name><d:givenName> </d:givenName><d:givenName>later</d:givenName></d:name><d:organization/>
  <d:email rel="plain" address=" a@example.org "/>
  <d:phoneNumber rel="a#b#home" primary="false"> 1 </d:phoneNumber></a:entry>
<a:entry><a:id>bare</a:id><a:updated>2024-01-05T10:11:12</a:updated></a:entry>
<a:entry><a:id/><a:updated>2024-01-05</a:updated></a:entry>
"""


def _feed(children=_ENTRIES, next_url=None):
    link = (
        f'<a:link rel="next" href="{next_url}"/><a:link rel="next" href="ignored"/>'
        if next_url
        else ""
    )
    return f"<a:feed {_NAMESPACE_DECLARATIONS}>{link}{children}</a:feed>"


def _build_pagination_xml(total, start, size):
    pagination = {"totalResults": total, "startIndex": start, "itemsPerPage": size}
    return "".join(f"<s:{name}>{text}</s:{name}>" for name, text in pagination.items())


# (URL, response body) pairs in fetch order.
PAGES = [
    *(
        ("/contacts/bad", body)
        for body in (None, "", "<a:feed", "<feed/>", "<html/>", _feed() + "trailing")
    ),
    (
        "/contacts/1",
        '<?xml version="1.0" encoding="ISO-8859-1"?>'
        + _feed(_ENTRIES.replace("007", "é")),
    ),
    (
        None,
        _feed(
            _build_pagination_xml(1, 1, 1)
            + _build_pagination_xml(" 7 ", "3", "9")
            + _ENTRIES
        ),
    ),
    ("figures", _feed(_build_pagination_xml(1, 5, 2))),
    ("long", _feed(_build_pagination_xml("1" * 19, "-1", "1.0"))),
    ("self", _feed(next_url="self")),
    ("lost", _feed(next_url="lost?2")),
    ("ring", _feed(next_url="outdated")),
    ("ring", _feed(next_url="ring?2")),
    ("ring", "cut off"),
    ("ring?2", _feed("", next_url="ring?3")),
    ("ring?3", _feed(next_url="ring?2")),
    ("joins", _feed(next_url="ring?3")),
    ("hands-over", _feed("", next_url="lost")),
]
