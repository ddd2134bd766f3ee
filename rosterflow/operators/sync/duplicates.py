"""Detect duplicate people in the contact database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    length,
    lower,
    regexp_replace,
    size,
    trim,
)

from rosterflow.operators.changes import union_all
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.ordering import top_per_key
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.extract import live_people
from rosterflow.storage.scratch import materialize

MIN_PHONE_DIGITS = 7
# An email or phone shared by more contacts than this is generic (a front desk or placeholder), not personal.
MAX_CONTACTS_PER_KEY = 20


def identity_keys(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Return ``(contact_id, key)`` rows with emails and phones normalized into match keys.

    Only email keys contain "@", so the two key types cannot collide.
    """
    email_keys = emails.filter(col("email").contains("@")).select(
        "contact_id", lower(trim("email")).alias("key")
    )
    phone_keys = phones.select(
        "contact_id", regexp_replace("phone", "[^0-9]+", "").alias("key")
    )
    return union_all(email_keys, phone_keys.filter(length("key") >= MIN_PHONE_DIGITS))


def shared_key_links(
    keys: DataFrame, max_contacts_per_key: int = MAX_CONTACTS_PER_KEY
) -> DataFrame:
    """Return edges ``(a, b)`` from each key's lowest contact id to its other contacts, skipping generic keys.

    One contact over the limit is enough to identify a key as generic, so no further rows are shuffled.
    """
    capped_keys = top_per_key(
        keys.distinct(), ["key"], ["contact_id"], max_contacts_per_key + 1, "holder_no"
    )
    contacts_by_key = capped_keys.groupBy("key").agg(
        collect_list("contact_id").alias("ids")
    )
    shared_keys = contacts_by_key.filter(size("ids").between(2, max_contacts_per_key))
    return (
        shared_keys.select(array_min("ids").alias("a"), explode("ids").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def duplicate_clusters(
    contacts: DataFrame,
    emails: DataFrame,
    phones: DataFrame,
    max_contacts_per_key: int = MAX_CONTACTS_PER_KEY,
) -> DataFrame:
    """Return active people linked by shared emails or phones, with their cluster's lowest contact id and size."""
    keys = lookup(
        identity_keys(emails, phones),
        live_people(contacts).select("contact_id"),
        ["contact_id"],
        "inner",
    )
    edges = materialize(
        shared_key_links(keys, max_contacts_per_key), "contact-links"
    ).rows
    members = connected_components(edges).withColumnRenamed("node", "contact_id")
    clusters = members.groupBy("component").agg(
        F.min("contact_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(members, clusters, ["component"], "inner").drop("component")
