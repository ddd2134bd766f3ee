"""Tests for URL rewriting and host validation, using the standard library as a reference."""

import re
from ipaddress import ip_address
from itertools import product
from urllib.parse import quote_plus, unquote_to_bytes

from rosterflow.operators.quality import rewrite_url_params, validate_hosts
from rosterflow.plans.quality.values import email_host_validation, url_rewrite_params
from tests.support.odd_values import HOSTS
from tests.support.tables import assert_same_rows, read_rows, collect_sorted_tuples


def rewrite_url(url):
    url_without_fragment, hash_sign, fragment = url.partition("#")
    base_url, _, query = url_without_fragment.partition("?")
    raw_params = [param.replace("+", " ").partition("=") for param in query.split("&")]
    params = {
        unquote_to_bytes(key): unquote_to_bytes(value) for key, _, value in raw_params
    } | {b"alt": b"atom", b"v": b"3"}
    encoded_params = [
        f"{quote_plus(key)}={quote_plus(params[key])}"
        for key in params
        if key not in (b"", b"start-index", b"max-results")
    ]
    return f"{base_url}?{'&'.join(encoded_params).replace('~', '%7E')}{hash_sign}{fragment}"


def test_rewritten_urls_match_reference(spark, data_dir):
    expected = [
        (entry["entry_id"], link_no, rewrite_url(link["href"]))
        for entry in read_rows(data_dir, "feed_entries")
        for link_no, link in enumerate(entry["links"] or [], 1)
        if link
        and link["rel"] == "alternate"
        and re.match("(?ia)https?://", link["href"] or "")
    ]
    assert_same_rows(url_rewrite_params(spark, data_dir), expected)


def test_rewrite_encodes_new_params_and_omits_empty_query(spark):
    urls_df = spark.createDataFrame([("http://h/?a+b=1#top",)], "url string")

    assert collect_sorted_tuples(
        rewrite_url_params(urls_df, "url", {"a b": "~é&"}), "new_url"
    ) == [("http://h/?a+b=%7E%C3%A9%26#top",)]
    assert collect_sorted_tuples(
        rewrite_url_params(urls_df, "url", {}, ["a b"]), "new_url"
    ) == [("http://h/#top",)]


def test_ip_classification_matches_standard_library(spark):
    def get_ip_version(host):
        try:
            return f"ipv{ip_address(host).version}"
        except ValueError:
            return None

    ipv6_prefixes = (
        groups
        for length in range(1, 10)
        for groups in product(["", "a1"], repeat=length)
    )
    hosts = {
        *HOSTS,
        *(
            ":".join([*groups, suffix])
            for groups in ipv6_prefixes
            for suffix in ("", "F", "1.2.3.4")
        ),
    }
    classified_df = validate_hosts(
        spark.createDataFrame([(host,) for host in hosts], "host string"), "host"
    )

    ip_hosts_df = classified_df.filter("host_class LIKE 'ipv%'").select(
        "host", "host_class"
    )
    assert_same_rows(
        ip_hosts_df,
        [(host, get_ip_version(host)) for host in hosts if get_ip_version(host)],
    )


def test_top_level_domains_are_configurable(spark, make_tables):
    data_dir = make_tables(
        emails=[
            {"email_id": 1, "email": "a@mail.test"},
            {"email_id": 2, "email": "a@example.org"},
        ]
    )
    classified_df = email_host_validation(spark, data_dir, tlds=["TEST"])
    assert collect_sorted_tuples(classified_df, "email_id", "host_class", "reason") == [
        (1, "dns", None),
        (2, "local", "tld"),
    ]
