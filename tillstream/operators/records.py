"""Parse JSON messages into typed records and validate them."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    MINUTE,
    local_time_to_millis,
    is_valid_time,
    local_day_hour,
    order_day_hour,
)
from tillstream.functions.evaluation import evaluate_once
from tillstream.functions.json_text import (
    restore_literals,
    is_valid_json_object,
    json_number,
    parse_object,
    parse_number_literals,
)
from tillstream.functions.numbers import parse_amount
from tillstream.functions.people import mask_phone
from tillstream.schemas import DELIVERY_METADATA, TOPIC_SCHEMAS, Schema


@functools.cache
def _build_json_columns(
    column: str, *declared: tuple[str, str]
) -> tuple[Column, Column]:
    text, schema = F.col(column), dict(declared)
    parsed_json = F.struct(
        parse_object(text, schema).alias("parsed"),
        parse_number_literals(text, schema).alias("spellings"),
    )
    record = F.when(F.isnull("_json.spellings"), F.col("_json.parsed")).otherwise(
        restore_literals("_json.parsed", "_json.spellings", schema)
    )
    return evaluate_once(parsed_json), evaluate_once(
        F.when(is_valid_json_object(text, F.col("_json.parsed")), record)
    )


def read_json(df: DataFrame, column: str, schema: Schema) -> DataFrame:
    """Parse a JSON column into `record` using `schema`; null unless the text is a single valid JSON object."""
    parsed_json, record = _build_json_columns(column, *schema.items())
    return (
        df.withColumn("_json", parsed_json).withColumn("record", record).drop("_json")
    )


def record_fields(schema: Schema) -> dict[str, Column]:
    """Return typed columns for the `record` added by `read_json`. Numeric fields are null on a type mismatch."""
    return {
        name: (
            F.expr(f"record.`{name}`")
            if data_type == "string"
            else json_number(F.col("record")[name], data_type)
        )
        for name, data_type in schema.items()
    }


def reject_reason(topic: str) -> Column:
    """Return the first validation failure for a record of `topic`, or null if the record is valid."""
    if topic in ("startup", "event"):
        reason = F.when(F.isnull("mid"), "no_key").when(F.isnull("ts"), "bad_time")
        return (
            reason.when(F.isnull("evid"), "no_action") if topic == "event" else reason
        )
    reason = F.when(F.isnull("id"), "no_key")
    if topic == "order":
        reason = reason.when(~is_valid_time("create_time"), "bad_time")
        return reason.when(F.isnull(parse_amount("total_amount")), "bad_amount")
    if topic == "order_line":
        reason = reason.when(F.isnull("order_id"), "no_key")
        return reason.when(F.isnull(parse_amount("order_price")), "bad_amount")
    return reason


@functools.cache
def _build_decode_spec(*topics: str) -> tuple[Schema, dict[str, Column], Column]:
    """Build the merged schema, typed columns and reject reason for `topics`. Cached, as every batch needs them."""
    schema = {
        name: data_type
        for topic in topics
        for name, data_type in TOPIC_SCHEMAS[topic].items()
    }
    reason = F.when(~F.col("topic").isin(*topics), "unknown_topic").when(
        F.isnull("record"), "unreadable"
    )
    for topic in topics:
        reason = reason.when(F.col("topic") == topic, reject_reason(topic))
    return schema, record_fields(schema), reason


def decode(
    messages: DataFrame, *topics: str, refusal: Column | None = None
) -> DataFrame:
    """Parse messages using the schemas of `topics`, and set a reject `reason` on the invalid ones.

    `refusal` is an optional job-specific reject reason for otherwise valid messages.
    """
    schema, columns, reason = _build_decode_spec(*topics)
    return (
        read_json(messages, "payload", schema)
        .withColumns(columns)
        .withColumn(
            "reason", reason if refusal is None else F.coalesce(reason, refusal)
        )
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        .drop("record")
    )


def accepted(decoded: DataFrame, topic: str) -> DataFrame:
    """Select the valid records of one topic from decoded messages."""
    is_accepted = F.isnull("reason") & (F.col("topic") == topic)
    return decoded.filter(is_accepted).select(*DELIVERY_METADATA, *TOPIC_SCHEMAS[topic])


def select_rejects(decoded: DataFrame) -> DataFrame:
    """Select the rejected messages with their raw payloads."""
    return decoded.filter("reason IS NOT NULL").select(
        "topic", "msg_offset", "row_pos", "reason", "payload"
    )


def usable(records: DataFrame, topic: str) -> DataFrame:
    """Return the records that pass validation for `topic`."""
    # A separate not-null filter on the required fields can be pushed down to the Parquet scan.
    required_fields = {
        "startup": ["mid", "ts"],
        "event": ["mid", "ts", "evid"],
        "order_line": ["id", "order_id"],
    }.get(topic, ["id"])
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_fields)
    return records.filter(not_null_filter).filter(F.isnull(reject_reason(topic)))


def with_log_date_and_hour(logs: DataFrame) -> DataFrame:
    """Add the local day and hour to launches or events."""
    return logs.withColumns(local_day_hour("ts"))


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Add the day and hour to valid orders, parse the exact amount and mask the phone number."""
    cleaned_columns = {
        "total_amount": parse_amount("total_amount"),
        "consignee_tel": mask_phone("consignee_tel"),
    }
    return orders.withColumns(order_day_hour("create_time") | cleaned_columns)


def is_late(*topics: str, delay: int = MINUTE) -> Column:
    """Check if a decoded message arrived more than `delay` after its event time. Order lines and users have none."""
    event_times = [F.col("ts")] if {"startup", "event"} & set(topics) else []
    event_times += [local_time_to_millis("create_time")] if "order" in topics else []
    return F.coalesce(*event_times, F.lit(None)) < F.unix_millis("arrived_at") - delay


def redact_personal_data(rejects: DataFrame) -> DataFrame:
    """Redact rejects for storage by nulling out user payloads and the phone number in order payloads."""
    redacted = F.regexp_replace(
        "payload", r'("consignee_tel"\s*:\s*)("(?:[^"\\]++|\\.)*+"?|[^,}]*)', "$1null"
    )
    return rejects.withColumn(
        "payload", F.when(~F.col("topic").eqNullSafe("user"), redacted)
    )
