"""Edge case tests for accounts, nicknames and mailing lists, with hand-computed expected results."""

from tests.support.rows import make_commands, link

NAMES = [f"m{i:03d}" for i in range(101)]
LINK_COMMANDS = make_commands(
    link("nickname", "Ann", "zed"),
    link("nickname", "ann", "Éa"),
    link("nickname", "bob", "ZED"),
    link("nickname", "bob", "gone"),
    link("nickname", "bob", "gone", "delete"),
    link("nickname", "bob", None),
    link("recipient", "team", "early"),
    ("list", "delete", "TEAM"),
    link("recipient", "team", "late"),
    ("list", "create", "empty"),
)


def test_link_lookup_sorts_by_code_point_and_drops_recipients_on_list_delete(report):
    assert report("account_link_lookup", edit_commands=LINK_COMMANDS) == [
        ("lists_of_recipient", "late", 1, "team"),
        ("nicknames_of_user", "ann", 2, "zed,éa"),
        ("nicknames_of_user", "bob", 1, "zed"),
        ("recipients_of_list", "team", 1, "late"),
    ]


def test_link_pages_deduplicate_shared_nicknames(report):
    assert report("account_link_pages", edit_commands=LINK_COMMANDS) == [
        ("lists", "", "empty", 1, 1, None),
        ("lists_of_recipient", "late", "team", 1, 1, None),
        ("nicknames", "", "zed", 1, 1, None),
        ("nicknames", "", "éa", 2, 1, None),
        ("nicknames_of_user", "ann", "zed", 1, 1, None),
        ("nicknames_of_user", "ann", "éa", 2, 1, None),
        ("nicknames_of_user", "bob", "zed", 1, 1, None),
        ("recipients_of_list", "team", "late", 1, 1, None),
    ]


def test_full_last_page_has_no_next_key(report):
    actual = report(
        "account_link_pages",
        edit_commands=make_commands(*(("list", "create", name) for name in NAMES[:50])),
    )
    assert [row[3:] for row in actual] == [
        (position, 1, "m025") for position in range(1, 26)
    ] + [(position, 2, None) for position in range(26, 51)]


def test_recipient_page_begins_at_start_key(report):
    rows = [link("recipient", "big", name) for name in ("lz", "M", *NAMES[:30])] + [
        link("recipient", "early", "a")
    ]
    assert report(
        "list_recipient_pages",
        edit_commands=make_commands(*rows, link("recipient", "small", "z")),
    ) == [
        *(
            ("big", position, name, "m024")
            for position, name in enumerate(["m", *NAMES[:24]], 1)
        ),
        ("small", 1, "z", None),
    ]


def test_account_page_skips_deleted_accounts(report):
    rows = [("user", "create", name) for name in ("a", *NAMES, "n")] + [
        ("user", "delete", "M050")
    ]
    actual = report("user_account_page", edit_commands=make_commands(*rows))
    assert [(row[0], *row[-2:]) for row in actual] == [
        (name, position, "n")
        for position, name in enumerate(NAMES[:50] + NAMES[51:], 1)
    ]


def test_nested_list_expansion_uses_shortest_path_and_treats_deleted_list_as_recipient(
    report,
):
    rows = [("list", "create", name) for name in "abcde"] + [("list", "delete", "d")]
    edges = ["ab", "bc", "ca", "cc", "cd", "dy", "cx", "ax", "bz", "ee"]
    actual = report(
        "nested_list_expansion",
        edit_commands=make_commands(
            *rows, *(link("recipient", *edge) for edge in edges)
        ),
    )
    assert actual == [
        *[("a", "d", 3), ("a", "x", 1), ("a", "z", 2)],
        *[("b", "d", 2), ("b", "x", 2), ("b", "z", 1)],
        *[("c", "d", 1), ("c", "x", 1), ("c", "z", 3)],
    ]
