"""Schemas for the input tables and the sync's state tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def list_of(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given fields."""
    return ArrayType(struct_of(**fields))


CONTACTS = struct_of(
    contact_id=BIGINT,
    contact_type=STRING,
    first_name=STRING,
    last_name=STRING,
    organization=STRING,
    job_title=STRING,
    is_deleted=BOOLEAN,
)
EMAILS = struct_of(
    email_id=BIGINT,
    contact_id=BIGINT,
    email=STRING,
    location_id=INT,
    is_primary=BOOLEAN,
)
PHONES = struct_of(
    phone_id=BIGINT,
    contact_id=BIGINT,
    phone=STRING,
    phone_ext=STRING,
    type_id=INT,
    location_id=INT,
    is_primary=BOOLEAN,
)
CHANGE_LOG = struct_of(
    log_id=BIGINT, entity_table=STRING, entity_id=BIGINT, modified_at=TIMESTAMP
)
GROUP_MEMBERS = struct_of(group_id=BIGINT, contact_id=BIGINT)
ID_MAP = struct_of(contact_id=BIGINT, remote_id=STRING, synced_at=TIMESTAMP)

# Snapshot of a contact at enqueue time.
SNAPSHOT = struct_of(
    contact_id=BIGINT,
    remote_id=STRING,
    first_name=STRING,
    last_name=STRING,
    organization=STRING,
    job_title=STRING,
    email=STRING,
    email_location_id=INT,
    email_is_primary=BOOLEAN,
    phone=STRING,
    phone_ext=STRING,
    phone_type_id=INT,
    phone_location_id=INT,
    phone_is_primary=BOOLEAN,
    is_deleted=BOOLEAN,
)
SYNC_QUEUE = StructType([*struct_of(queue_id=BIGINT), *SNAPSHOT])
# The persisted queue adds the enqueue reason, the number of failed delivery attempts, and how many of those
# failures were caused by the row itself rather than an outage.
STORED_QUEUE = StructType(
    [*SYNC_QUEUE, *struct_of(reason=STRING, attempts=BIGINT, refusals=BIGINT)]
)
DEAD_LETTERS = StructType(
    [*STORED_QUEUE, *struct_of(last_status=INT, last_error=STRING)]
)
# Sync outcome per contact and run.
OUTCOMES = StructType(
    [
        *STORED_QUEUE,
        *struct_of(
            rows_queued=BIGINT,
            action=STRING,
            origin=STRING,
            entry_id=STRING,
            status=INT,
            error=STRING,
        ),
        *struct_of(
            ok=BOOLEAN,
            unavailable=BOOLEAN,
            given_up=BOOLEAN,
            run_no=BIGINT,
            run_at=TIMESTAMP,
        ),
    ]
)
# Run log, with one row per sync run.
RUNS = struct_of(
    run_no=BIGINT,
    run_at=TIMESTAMP,
    max_processed=BIGINT,
    refilled=BOOLEAN,
    mark=TIMESTAMP,
    created=BIGINT,
    updated=BIGINT,
    deleted=BIGINT,
    processed=BIGINT,
    failed=BIGINT,
    unavailable=BIGINT,
    dead=BIGINT,
    processed_total=BIGINT,
    remaining=BIGINT,
    result=STRING,
    message=STRING,
)

DIRECTORY_ENTRIES = struct_of(
    remote_id=STRING,
    profile_url=STRING,
    name=struct_of(given=STRING, family=STRING),
    organization=struct_of(name=STRING, title=STRING),
    email=struct_of(address=STRING, label=STRING, is_primary=BOOLEAN),
    phone=struct_of(text=STRING, label=STRING, is_primary=BOOLEAN),
)
HTTP_RESPONSES = struct_of(
    response_id=BIGINT,
    received_at=TIMESTAMP,
    method=STRING,
    url=STRING,
    status=INT,
    body=STRING,
    run_no=BIGINT,
    queue_id=BIGINT,
)
FEED_ENTRIES = struct_of(
    entry_id=STRING,
    kind=STRING,
    owner=STRING,
    parent_id=STRING,
    position_no=INT,
    title=STRING,
    summary=STRING,
    content=STRING,
    etag=STRING,
    published=TIMESTAMP,
    updated=TIMESTAMP,
    date_text=STRING,
    visibility=STRING,
    viewability=STRING,
    keywords=STRING,
    geo_pos=STRING,
    size_bytes=BIGINT,
    authors=list_of(name=STRING, email=STRING),
    categories=list_of(scheme=STRING, term=STRING),
    links=list_of(rel=STRING, href=STRING),
    attributes=list_of(name=STRING, type=STRING, value=STRING),
    video=struct_of(
        duration=INT,
        views=BIGINT,
        uploader=STRING,
        safe_level=STRING,
        no_embed=BOOLEAN,
        draft=STRING,
        state=STRING,
        featured_at=TIMESTAMP,
        contents=list_of(url=STRING, type=STRING, format=INT),
        thumbnails=list_of(url=STRING, width=INT, height=INT),
    ),
    event=struct_of(
        status=STRING,
        place=STRING,
        recurrence=STRING,
        original_start=TIMESTAMP,
        times=list_of(
            start_time=TIMESTAMP,
            end_time=TIMESTAMP,
            reminders=list_of(
                method=STRING, absolute_time=TIMESTAMP, days=INT, hours=INT, minutes=INT
            ),
        ),
        attendees=list_of(email=STRING, rel=STRING, status=STRING),
    ),
    activity=struct_of(type=STRING, video_id=STRING, user_name=STRING, rating=INT),
)
SHEET_ROWS = struct_of(
    change_id=BIGINT,
    sheet_id=BIGINT,
    action=STRING,
    row_no=INT,
    cells=list_of(
        col_no=INT, name=STRING, input_value=STRING, numeric_value=DOUBLE, text=STRING
    ),
)
EDIT_COMMANDS = struct_of(
    command_id=BIGINT,
    issued_at=TIMESTAMP,
    object_type=STRING,
    action=STRING,
    target=STRING,
    member=STRING,
    given_name=STRING,
    family_name=STRING,
    quota_mb=INT,
    etag=STRING,
    title=STRING,
)

TABLES = {
    "contacts": CONTACTS,
    "emails": EMAILS,
    "phones": PHONES,
    "change_log": CHANGE_LOG,
    "group_members": GROUP_MEMBERS,
    "id_map": ID_MAP,
    "sync_queue": SYNC_QUEUE,
    "directory_entries": DIRECTORY_ENTRIES,
    "http_responses": HTTP_RESPONSES,
    "feed_entries": FEED_ENTRIES,
    "sheet_rows": SHEET_ROWS,
    "edit_commands": EDIT_COMMANDS,
}
