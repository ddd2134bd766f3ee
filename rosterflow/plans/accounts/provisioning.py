"""Jobs that apply account commands and query the resulting state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rosterflow.operators import accounts
from rosterflow.operators.changes import union_all
from rosterflow.operators.feeds.paging import page_by_key, pages_by_key
from rosterflow.sources.tables import read_table
from rosterflow.storage.scratch import materialize
from rosterflow.storage.state import publish, publish_routed

LOOKUPS = {
    "nicknames_of_user": accounts.LinkLookup("nickname", key="target", item="member"),
    "recipients_of_list": accounts.LinkLookup("recipient", key="target", item="member"),
    "lists_of_recipient": accounts.LinkLookup("recipient", key="member", item="target"),
}
LISTINGS = {
    "nicknames": accounts.LinkLookup("nickname", key=None, item="member"),
    "lists": accounts.LinkLookup("list", key=None, item="target"),
}


def provision_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply create, update, suspend, restore and delete commands, and return the resulting accounts.

    Writes the tables ``accounts`` and ``refused`` (rejected commands with their reasons).
    """
    commands = read_table(spark, data_dir, "edit_commands")
    validated = materialize(
        accounts.validate_user_commands(commands), "user-commands"
    ).rows
    rejected = validated.filter(col("reason").isNotNull()).drop(
        "suspended", "refused_before"
    )
    return publish(
        spark,
        output_dir,
        accounts=accounts.get_existing_accounts(validated),
        refused=rejected,
    ).read("accounts")


def user_account_page(
    spark: SparkSession, data_dir: str, start_key: str = "m", page_size: int = 100
) -> DataFrame:
    """Return a page of the resulting accounts in user name order from ``start_key``, with the next page's key."""
    existing = accounts.get_existing_accounts(
        accounts.validate_user_commands(read_table(spark, data_dir, "edit_commands"))
    )
    return page_by_key(
        existing.drop("last_command_id", "refused"), "user_name", start_key, page_size
    )


def account_link_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply add and remove commands for nicknames, lists and recipients, and return the resulting links.

    Writes the tables ``nicknames``, ``lists`` and ``recipients``.
    """
    links = accounts.apply_link_edits(read_table(spark, data_dir, "edit_commands"))
    tables = {f"{link_type}s": links.columns for link_type in accounts.LINK_TYPES}
    published = publish_routed(
        output_dir, links, concat("object_type", lit("s")), **tables
    )
    return union_all(*map(published.read, tables))


def account_link_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up nicknames by user, recipients by list and lists by recipient, for all keys."""
    links = accounts.apply_link_edits(
        read_table(spark, data_dir, "edit_commands"), ["nickname", "recipient"]
    )
    return accounts.resolve_links(links, LOOKUPS)


def account_link_pages(
    spark: SparkSession, data_dir: str, page_size: int = 25
) -> DataFrame:
    """Paginate all nicknames, lists and results of the three link lookups alphabetically, returning every page."""
    links = accounts.apply_link_edits(read_table(spark, data_dir, "edit_commands"))
    items = materialize(
        accounts.link_items(links, LISTINGS | LOOKUPS).distinct(), "link-items"
    ).rows
    return pages_by_key(
        items, "item", page_size, per=["lookup", "lookup_key"]
    ).withColumnRenamed("lookup", "feed")


def list_recipient_pages(
    spark: SparkSession, data_dir: str, start_key: str = "m", page_size: int = 25
) -> DataFrame:
    """Return one page of recipients per mailing list, in alphabetical order from ``start_key``."""
    links = accounts.apply_link_edits(
        read_table(spark, data_dir, "edit_commands"), ["recipient"]
    )
    recipients = links.selectExpr("target AS list_address", "member AS recipient")
    page = page_by_key(
        recipients, "recipient", start_key, page_size, per=["list_address"]
    )
    return page.select("list_address", "item_no", "recipient", "next_key")


def nested_list_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mailing list's final recipients, expanding nested lists to any depth and handling cycles."""
    return accounts.expand_mailing_lists(
        accounts.apply_link_edits(
            read_table(spark, data_dir, "edit_commands"), ["list", "recipient"]
        )
    )
