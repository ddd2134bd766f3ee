"""Convert flat snapshots to nested directory entries and serialize them as XML payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from rosterflow.functions.contacts import (
    email_label,
    phone_label,
    phone_text,
    build_profile_url,
)
from rosterflow.functions.namespaces import DEFAULT_NAMESPACES, Namespaces
from rosterflow.functions.text import null_if_placeholder
from rosterflow.functions.xml_write import attribute, element, escape_text, text_element

PROFILE_URL = "https://crm.example.org/contact/view?reset=1&cid="
ORGANIZATION_LABEL = "work"


def _optional_struct(required_col: Column, **fields: Column) -> Column:
    return when(
        required_col.isNotNull(),
        struct(*(value.alias(name) for name, value in fields.items())),
    )


def directory_entries(
    snapshots: DataFrame,
    profile_url: str = PROFILE_URL,
    *passthrough_cols: str | Column,
) -> DataFrame:
    """Build nested directory entries from snapshots, retaining ``passthrough_cols``.

    A struct with no content is null. Primary flags are either true or null.
    """
    given_name = null_if_placeholder("first_name")
    family_name = null_if_placeholder("last_name")
    employer = null_if_placeholder("organization")
    title = null_if_placeholder("job_title")
    address = null_if_placeholder("email")
    number = phone_text()
    email_is_primary, phone_is_primary = (
        when(col(flag), True) for flag in ("email_is_primary", "phone_is_primary")
    )
    number_label = phone_label("phone_type_id", "phone_location_id")
    return snapshots.select(
        null_if_placeholder("remote_id").alias("remote_id"),
        build_profile_url("contact_id", profile_url).alias("profile_url"),
        _optional_struct(
            coalesce(given_name, family_name), given=given_name, family=family_name
        ).alias("name"),
        _optional_struct(coalesce(employer, title), name=employer, title=title).alias(
            "organization"
        ),
        _optional_struct(
            address,
            address=address,
            label=email_label("email_location_id"),
            is_primary=email_is_primary,
        ).alias("email"),
        _optional_struct(
            number, text=number, label=number_label, is_primary=phone_is_primary
        ).alias("phone"),
        *passthrough_cols,
    )


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the nested structs of directory entries into top-level columns."""
    struct_cols = ("name", "organization", "email", "phone")
    return entries.select(
        *(column for column in entries.columns if column not in struct_cols),
        col("name.given").alias("given_name"),
        col("name.family").alias("family_name"),
        col("organization.name").alias("org_name"),
        col("organization.title").alias("org_title"),
        when(col("organization").isNotNull(), ORGANIZATION_LABEL).alias("org_label"),
        col("email.address").alias("email"),
        col("email.label").alias("email_label"),
        col("email.is_primary").alias("email_primary"),
        col("phone.text").alias("phone_text"),
        col("phone.label").alias("phone_label"),
        col("phone.is_primary").alias("phone_primary"),
    )


def render_entries(
    entries: DataFrame, namespaces: Namespaces = DEFAULT_NAMESPACES
) -> DataFrame:
    """Add an ``xml`` column containing each directory entry serialized as an Atom document.

    Entries with a remote id use the wildcard ETag to overwrite the stored version unconditionally.
    """

    def build_rel_attribute(label: Column) -> Column:
        return attribute("rel", concat(lit(f"{namespaces.data}#"), label))

    def build_label_attributes(struct_col: str) -> list[Column]:
        return [
            build_rel_attribute(col(f"{struct_col}.label")),
            when(col(f"{struct_col}.is_primary"), ' primary="true"'),
        ]

    def build_optional_element(
        struct_col: str, tag: str, attributes: list[Column], *children: Column
    ) -> Column:
        return when(col(struct_col).isNotNull(), element(tag, attributes, *children))

    ns_declarations = (
        namespaces.atom.declaration()
        + namespaces.data.declaration("d")
        + namespaces.contact.declaration("c")
    )
    category_attributes = [
        attribute("scheme", lit(f"{namespaces.data}#kind")),
        attribute("term", lit(f"{namespaces.contact}#contact")),
    ]
    name_elements = text_element("d:givenName", "name.given"), text_element(
        "d:familyName", "name.family"
    )
    org_elements = text_element("d:orgName", "organization.name"), text_element(
        "d:orgTitle", "organization.title"
    )
    document = element(
        "entry",
        [lit(ns_declarations), when(col("remote_id").isNotNull(), ' d:etag="*"')],
        element("category", category_attributes),
        element("c:website", [lit(' rel="profile"'), attribute("href", "profile_url")]),
        build_optional_element("name", "d:name", [], *name_elements),
        build_optional_element(
            "organization",
            "d:organization",
            [build_rel_attribute(lit(ORGANIZATION_LABEL))],
            *org_elements,
        ),
        build_optional_element(
            "email",
            "d:email",
            [*build_label_attributes("email"), attribute("address", "email.address")],
        ),
        build_optional_element(
            "phone",
            "d:phoneNumber",
            build_label_attributes("phone"),
            escape_text("phone.text"),
        ),
    )
    return entries.withColumn("xml", document)
