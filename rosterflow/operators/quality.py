"""Validate and normalize timestamps, URLs and hostnames."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    substr,
    substring_index,
    timestamp_seconds,
    when,
)

from rosterflow.functions import hosts, times, urls
from rosterflow.functions.text import null_if_empty, split_at_first
from rosterflow.operators.columns import with_columns_once


def normalize_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Add ``normalized``, the date string in a feed-compatible format, and ``form``, which classifies the input.

    ``form`` is "epoch", "unchanged", "parsed" or, if the value could not be normalized, "rejected".
    """
    is_epoch = times.is_epoch_seconds(column)
    is_feed_date = times.is_feed_date(column)
    seconds = when(is_epoch, col(column).try_cast("bigint")).when(
        ~is_feed_date, times.parse_date_to_epoch_seconds(column)
    )
    input_format = (
        when(is_epoch, "epoch").when(is_feed_date, "unchanged").otherwise("parsed")
    )
    parsed = with_columns_once(df, _shape=input_format, _seconds=seconds)
    normalized = when(col("_shape") == "unchanged", col(column)).when(
        col("_seconds").between(times.MIN_EPOCH_SECONDS, times.MAX_EPOCH_SECONDS),
        times.format_rfc3339(timestamp_seconds("_seconds")),
    )
    form = when(col("normalized").isNull(), "rejected").otherwise(col("_shape"))
    return parsed.withColumn("normalized", normalized).select(
        *df.columns, form.alias("form"), "normalized"
    )


def split_urls(df: DataFrame, column: str) -> DataFrame:
    """Add a column for each URL component, without decoding or normalizing it. Empty components become null."""
    parsed = df.withColumn(
        "_rest", when(urls.is_web_url(column), split_at_first(column, "://")[1])
    )
    for part, separator in (("fragment", "#"), ("query", "?")):
        before, after = split_at_first("_rest", separator)
        parsed = parsed.withColumns({"_rest": before, part: after})
    authority = substring_index("_rest", "/", 1)
    parsed = parsed.withColumns(
        {"_rest": authority, "path": substr("_rest", length(authority) + 1)}
    )
    (user_info, host_port), has_user_info = split_at_first("_rest", "@"), col(
        "_rest"
    ).contains("@")
    parsed = parsed.withColumns(
        {
            "user_info": when(has_user_info, user_info),
            "_rest": when(has_user_info, host_port).otherwise(col("_rest")),
        }
    )
    host, port = split_at_first("_rest", ":")
    parsed = parsed.withColumns({"host": host, "port": port})
    return parsed.select(
        *df.columns, *(null_if_empty(part).alias(part) for part in urls.URL_PARTS)
    )


def profile_urls(df: DataFrame, column: str) -> DataFrame:
    """Split URLs into components and report the leftmost invalid component in ``problem``."""
    invalid_part = when(~urls.is_web_url(column), "scheme")
    for part in urls.URL_PARTS:
        invalid_part = invalid_part.when(urls.is_invalid_part(part, part), part)
    return split_urls(df, column).withColumn("problem", invalid_part)


def rewrite_url_params(
    df: DataFrame,
    column: str,
    set_params: Mapping[str, str],
    drop_params: Collection[str] = (),
) -> DataFrame:
    """Add ``new_url``, the URL with ``drop_params`` removed from its query and ``set_params`` added or replaced."""
    with_params = with_columns_once(
        df,
        _pairs=urls.update_query_params(
            urls.parse_query_params(column), set_params, drop_params
        ),
    )
    return with_params.withColumn("new_url", urls.with_query(column, "_pairs")).drop(
        "_pairs"
    )


def validate_hosts(
    df: DataFrame, column: str, tlds: Collection[str] = hosts.KNOWN_TLDS
) -> DataFrame:
    """Classify each host in ``host_class`` and add a ``reason`` for hostnames that are not public.

    The class is "ipv4", "ipv6", "dns", "local" (well-formed, but not public) or "invalid".
    """
    ip_class = when(hosts.is_ipv4(column), "ipv4").when(hosts.is_ipv6(column), "ipv6")
    validated = df.withColumn("_address", ip_class).withColumn(
        "reason",
        when(col("_address").isNull(), hosts.dns_validation_error(column, tlds)),
    )
    hostname_class = (
        when(~hosts.has_valid_labels(column).eqNullSafe(True), "invalid")
        .when(col("reason").isNull(), "dns")
        .otherwise("local")
    )
    return validated.select(
        *df.columns, coalesce("_address", hostname_class).alias("host_class"), "reason"
    )
