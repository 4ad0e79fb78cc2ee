"""Input and warehouse schemas. Timestamps have no time zone and are interpreted as UTC."""

from clickhub.functions.cells import CELLS_TYPE

ACCESS_LOG_SCHEMA = "seq bigint, received_at timestamp_ntz, line string"
EXCLUDED_PAGES_SCHEMA = "request string"
LEGACY_LOG_SCHEMA = "seq bigint, line string"
VISITOR_LABELS_SCHEMA = "guid string, is_robot boolean"

CHANGE_ENTRIES_SCHEMA = (
    "batch_id bigint, entry_index int, polled_at timestamp_ntz, entry_type string, "
    "logfile_name string, logfile_offset bigint, execute_time bigint, "
    "schema_name string, table_name string, event_type string, "
    f"row_images array<struct<before_cols:{CELLS_TYPE},after_cols:{CELLS_TYPE}>>"
)
TOPIC_MESSAGES_SCHEMA = (
    "topic string, topic_partition bigint, topic_offset bigint, published_at timestamp_ntz, "
    "msg_key binary, msg_value binary"
)
CHANGE_RECORDS_SCHEMA = "record_id bigint, body string"

USER_ACCOUNTS_SCHEMA = (
    "id bigint, username string, password_hash string, nickname string"
)
USER_SAVES_SCHEMA = f"save_id bigint, saved_at timestamp_ntz, {USER_ACCOUNTS_SCHEMA}"
USER_LOOKUPS_SCHEMA = (
    "lookup_id bigint, requested_at timestamp_ntz, lookup_kind string, "
    "id bigint, username string, password_hash string"
)

INPUT_SCHEMAS = {
    "access_log": ACCESS_LOG_SCHEMA,
    "excluded_pages": EXCLUDED_PAGES_SCHEMA,
    "legacy_log": LEGACY_LOG_SCHEMA,
    "visitor_labels": VISITOR_LABELS_SCHEMA,
    "change_entries": CHANGE_ENTRIES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "change_records": CHANGE_RECORDS_SCHEMA,
    "user_accounts": USER_ACCOUNTS_SCHEMA,
    "user_saves": USER_SAVES_SCHEMA,
    "user_lookups": USER_LOOKUPS_SCHEMA,
}

# Clean log columns, matching the warehouse's column order.
WEBLOG_COLUMNS = (
    "valid",
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "guid",
)

# Page view table columns, matching the warehouse's column order and spelling.
PAGE_VIEW_COLUMNS = (
    "session",
    "remote_addr",
    "time_local",
    "request",
    "visit_step",
    "page_staylong",
    "htp_referer",
    "http_user_agent",
    "body_bytes_send",
    "status",
    "guid",
)

# Visit table columns, matching the warehouse's column order and spelling.
VISIT_COLUMNS = (
    "guid",
    "session",
    "remote_addr",
    "intime",
    "outtime",
    "inpage",
    "outpage",
    "referal",
    "pagevisits",
)

# Warehouse columns not listed here default to string.
COLUMN_TYPES = {
    "seq": "bigint",
    "valid": "boolean",
    "visit_step": "int",
    "page_staylong": "bigint",
    "pagevisits": "int",
}


def build_warehouse_schema(*columns: str) -> str:
    """Build the DDL schema string for a warehouse table with the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)
