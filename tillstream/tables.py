"""Table definitions shared by multiple jobs. Job-specific tables are defined alongside their job."""

from tillstream import schemas
from tillstream.schemas import DOCUMENT_KEY, MONEY_TYPE, POSITION, text
from tillstream.sources.store import Table

LOG_ARCHIVE = Table(
    "log_archive",
    text("payload", "log_date"),
    partition_by=("log_date",),
    clustered=False,
    format="text",
)

FIRST_LAUNCHES = Table(
    "first_launches",
    schemas.LAUNCH_SCHEMA | text("log_date", "log_hour") | {"msg_offset": "bigint"},
    partition_by=("log_date",),
    key=("log_date", "mid"),
    version=("ts", "msg_offset"),
    lowest_wins=True,
)

# One row per device, partitioned by its earliest launch date so a day's new devices are in a single partition.
FIRST_SEEN = Table(
    "first_seen",
    text("mid", "log_date"),
    ("log_date",),
    key=("mid",),
    version=("log_date",),
    lowest_wins=True,
)

ORDERS = Table(
    "orders",
    schemas.ORDER_SCHEMA
    | {"total_amount": MONEY_TYPE}
    | text("create_date", "create_hour")
    | POSITION,
    partition_by=("create_date",),
    key=("id",),
    version=tuple(POSITION),
)

USERS = Table(
    "users", schemas.USER_SCHEMA | POSITION, key=("id",), version=tuple(POSITION)
)

USER_HISTORY = Table(
    "user_history",
    {"id": "string", "version": "int"}
    | schemas.USER_SCHEMA
    | {"valid_from": "timestamp", "valid_to": "timestamp", "messages": "bigint"},
    key=("id", "version"),
)

ALERTS = Table(
    "alerts", schemas.ALERT_SCHEMA, partition_by=("alert_date",), key=("alert_id",)
)

SALES = Table(
    "sales",
    schemas.SALE_SCHEMA
    | {"buyer_known": "boolean"}
    | {"line_offset": "bigint", "line_pos": "int", "line_arrived_at": "timestamp"}
    | {"order_offset": "bigint", "order_pos": "int", "order_arrived_at": "timestamp"},
    partition_by=("dt",),
    key=("order_detail_id",),
    version=("line_offset", "line_pos", "order_offset", "order_pos"),
)

# Deleted documents are kept as tombstones so that a late-arriving older write cannot restore them.
# Documents without an id are distinguished by `auto_id`, which identifies the action that inserted them.
DOCUMENTS = Table(
    "documents",
    DOCUMENT_KEY
    | {"auto_id": "bigint", "seq": "bigint", "deleted": "boolean"}
    | schemas.EMPLOYEE
    | text("collection"),
    partition_by=("collection",),
    key=(*DOCUMENT_KEY, "auto_id"),
    version=("seq",),
)

FAILED_ITEMS = Table(
    "failed_items",
    schemas.DOCUMENT_ACTION | text("error", "reason"),
    partition_by=("error",),
    key=("seq",),
)


def get_rejects_table(job: str) -> Table:
    """Return the quarantine table for a job's rejected input records."""
    return Table(f"rejects/{job}", text("topic") | POSITION | text("reason", "payload"))


def get_dedup_table(job: str) -> Table:
    """Return the table of change events a job has seen, sorted by `seq` so a batch reads only its own range."""
    return Table(f"ledgers/{job}", {"seq": "bigint"}, sort_by=("seq",))


def get_high_water_mark_table(job: str) -> Table:
    """Return the single-row table that stores the latest arrival time a streaming job has seen."""
    return Table(f"horizons/{job}", {"horizon": "bigint"}, clustered=False)


def get_batch_reports_table(job: str) -> Table:
    """Return the table of a streaming job's batch metrics: duration and row counts per stage."""
    schema = {
        "batch_id": "bigint",
        "ended_at": "timestamp",
        "duration_ms": "bigint",
        "counts": "map<string,bigint>",
    }
    return Table(f"reports/{job}", schema, clustered=False)
