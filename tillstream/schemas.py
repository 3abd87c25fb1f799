"""Schemas for the shop's records and feeds. All schemas are explicit; none is inferred from data."""

Schema = dict[str, str]

MONEY_TYPE = "decimal(14,2)"


def text(*names: str) -> Schema:
    """Build a schema of string columns with the given names."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Record schemas. `mid` is the device ID, `uid` the user ID, `ch` the install channel, `vs` the app version,
# `evid` the event type, `pgid` and `npgid` the current and next page IDs, and `ts` epoch milliseconds.
LAUNCH_SCHEMA = text("mid", "uid", "appid", "area", "os", "ch", "type", "vs") | {
    "ts": "bigint"
}
EVENT_SCHEMA = text(
    "mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"
) | {"ts": "bigint"}
ORDER_SCHEMA = text(
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
ORDER_LINE_SCHEMA = text(
    "id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"
)
# Only public user fields are ever read: no password, name, phone or email.
USER_SCHEMA = text("id", "login_name", "user_level", "birthday", "gender")
SALE_SCHEMA = (
    text(
        "order_detail_id",
        "order_id",
        "order_status",
        "create_time",
        "user_id",
        "sku_id",
        "user_gender",
    )
    | {"user_age": "int", "user_level": "string", "sku_price": MONEY_TYPE}
    | text("sku_name", "dt")
)
ALERT_SCHEMA = (
    text("alert_id", "mid", "alert_date")
    | {"ts": "bigint"}
    | dict.fromkeys(("uids", "item_ids", "events"), "array<string>")
)
EMPLOYEE = text("empid", "name", "gender", "hobby") | {
    "balance": "double",
    "age": "int",
}
DOCUMENT_KEY = text("index_name", "doc_type", "doc_id")

TOPIC_SCHEMAS = {
    "startup": LAUNCH_SCHEMA,
    "event": EVENT_SCHEMA,
    "order": ORDER_SCHEMA,
    "order_line": ORDER_LINE_SCHEMA,
    "user": USER_SCHEMA,
}

# A message's position in its topic. `row_pos` orders the rows produced by a single database change.
POSITION = {"msg_offset": "bigint", "row_pos": "int"}
DELIVERY_METADATA = POSITION | {"arrived_at": "timestamp"}
MESSAGE = text("topic") | DELIVERY_METADATA | text("key", "payload")

ROW_IMAGE = "array<struct<name:string,value:string>>"
LOG_POST = {"post_id": "bigint", "received_at": "timestamp", "body": "string"}
CHANGE_ENTRY = (
    {"seq": "bigint", "logged_at": "timestamp"}
    | text("db_name", "table_name", "entry_type", "event_type")
    | {"row_images": f"array<{ROW_IMAGE}>"}
)
DOCUMENT_ACTION = (
    {"seq": "bigint", "bulk_id": "bigint", "op": "string"} | DOCUMENT_KEY | text("doc")
)

INPUT_TABLES = {
    "log_posts": LOG_POST,
    "change_entries": CHANGE_ENTRY,
    "topic_messages": MESSAGE,
    "startup_logs": DELIVERY_METADATA | LAUNCH_SCHEMA,
    "event_logs": DELIVERY_METADATA | EVENT_SCHEMA,
    "order_info": DELIVERY_METADATA | ORDER_SCHEMA,
    "order_detail": DELIVERY_METADATA | ORDER_LINE_SCHEMA,
    "user_info": DELIVERY_METADATA | USER_SCHEMA,
    "device_reviews": {"mid": "string", "reviewed_on": "date", "abusive": "boolean"},
    "staff_docs": DOCUMENT_KEY | EMPLOYEE,
    "doc_actions": DOCUMENT_ACTION,
    "search_requests": {
        "request_id": "bigint",
        "req_date": "string",
        "startpage": "int",
        "page_size": "int",
        "keyword": "string",
    },
}
