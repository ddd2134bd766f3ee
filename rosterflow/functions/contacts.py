"""Expressions that map contact fields to the directory's labels and formats."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, substr, when

from rosterflow.functions.text import (
    ColumnOrName,
    as_column,
    null_if_placeholder,
    parse_unsigned_integer,
)

# The contact database's location codes and phone type codes.
HOME, WORK, MAIN, BILLING = 1, 2, 3, 5
PHONE, MOBILE, FAX, PAGER = 1, 2, 3, 4


def email_label(location_id: ColumnOrName) -> Column:
    """Return the directory label for an email. Unlike for phones, main and billing locations map to "other"."""
    location = as_column(location_id)
    return (
        when(location == HOME, "home").when(location == WORK, "work").otherwise("other")
    )


def phone_label(type_id: ColumnOrName, location_id: ColumnOrName) -> Column:
    """Return the directory label for a phone. Only landline and fax labels depend on the location."""
    phone_type = as_column(type_id)
    location = as_column(location_id)
    location_label = when(location == HOME, "home").when(
        location.isin(WORK, MAIN, BILLING), "work"
    )
    label = (
        when(phone_type == PHONE, location_label)
        .when(phone_type == MOBILE, "mobile")
        .when(phone_type == FAX, concat_ws("_", location_label, lit("fax")))
        .when(phone_type == PAGER, "pager")
    )
    return coalesce(label, lit("other"))


def phone_text(
    number: ColumnOrName = "phone", extension: ColumnOrName = "phone_ext"
) -> Column:
    """Format a phone number, appending `` x`` and the extension if present. Return null if the number is missing."""
    return when(
        null_if_placeholder(number).isNotNull(),
        concat_ws(" x", number, null_if_placeholder(extension)),
    )


def build_profile_url(contact_id: ColumnOrName, prefix: str) -> Column:
    """Build the URL that links a directory entry to the contact's profile page."""
    return concat(lit(prefix), as_column(contact_id).cast("string"))


def extract_contact_id(url: ColumnOrName, prefix: str) -> Column:
    """Extract the contact id from a profile URL. Return null for any other URL."""
    return when(
        as_column(url).startswith(prefix),
        parse_unsigned_integer(substr(url, lit(len(prefix) + 1))),
    )


def sync_action(is_deleted: ColumnOrName, is_mapped: Column) -> Column:
    """Return the directory sync action for a contact: "create", "update", "delete" or "noop"."""
    action_if_deleted = when(is_mapped, "delete").otherwise("noop")
    return (
        when(as_column(is_deleted), action_if_deleted)
        .when(is_mapped, "update")
        .otherwise("create")
    )
