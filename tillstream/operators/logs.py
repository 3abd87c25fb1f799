"""App log ingestion: timestamping, topic routing, and field and lateness profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, SECOND, batch_start, floor_div, local_day
from tillstream.functions.evaluation import evaluate_once
from tillstream.functions.json_text import (
    json_type,
    deduplicate_by_name,
    split_raw_members,
    with_integer_member,
    without_member,
)
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.ordered import with_preceding_max
from tillstream.operators.records import read_json
from tillstream.schemas import EVENT_SCHEMA, LAUNCH_SCHEMA, text
from tillstream.sources.scratch import materialize

LATENESS_ALLOWANCES_S = (10, 60, 600, 3600, 86400)


def route_logs(log_type: Column) -> Column:
    """Return the topic for a log type: "startup" for launches and "event" for everything else."""
    return F.when(log_type == "startup", "startup").otherwise("event")


def add_receive_timestamps(posts: DataFrame) -> DataFrame:
    """Convert posts to messages with `ts` set to the receive time, since device clocks are unreliable.

    A post that is not a JSON object keeps its raw body as `payload` and gets a reject `reason`.
    """
    is_parsed = F.col("record").isNotNull()
    ts = F.unix_millis("received_at")
    body_without_ts = without_member(F.col("body"), "ts")
    return read_json(posts, "body", text("mid", "type")).select(
        F.when(is_parsed, route_logs(F.col("record.type"))).alias("topic"),
        F.col("post_id").alias("msg_offset"),
        F.lit(0).alias("row_pos"),
        F.col("received_at").alias("arrived_at"),
        F.col("record.mid").alias("key"),
        F.when(is_parsed, with_integer_member(body_without_ts, "ts", ts))
        .otherwise(F.col("body"))
        .alias("payload"),
        local_day(ts).alias("log_date"),
        F.when(~is_parsed, "unreadable").alias("reason"),
    )


def profile_log_fields(posts: DataFrame) -> DataFrame:
    """Count parseable posts by topic, top-level field and JSON type, with the first and last day seen."""
    field = F.col("field")
    members = F.arrays_zip(
        F.json_object_keys("body").alias("key"),
        split_raw_members("body").alias("value"),
    )
    in_schema = F.when(
        F.col("topic") == "startup", field.isin(*LAUNCH_SCHEMA)
    ).otherwise(field.isin(*EVENT_SCHEMA))
    return (
        read_json(posts, "body", text("type"))
        .filter("record IS NOT NULL")
        .select(
            route_logs(F.col("record.type")).alias("topic"),
            "received_at",
            evaluate_once(members).alias("members"),
        )
        .select(
            "topic",
            "received_at",
            F.inline(deduplicate_by_name(F.col("members"), "key")),
        )
        .groupBy(
            "topic",
            F.col("key").alias("field"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("posts"),
            local_day(F.unix_millis(F.min("received_at"))).alias("first_day"),
            local_day(F.unix_millis(F.max("received_at"))).alias("last_day"),
        )
        .select(
            "topic",
            "field",
            "json_type",
            in_schema.alias("declared"),
            "posts",
            "first_day",
            "last_day",
        )
    )


def profile_lateness(
    logs: DataFrame,
    allowances_s: Sequence[int] = LATENESS_ALLOWANCES_S,
    batch_interval: int = 10 * SECOND,
) -> DataFrame:
    """Count the logs a watermark would drop, for each `topic` and allowed lateness.

    A log's lag is the maximum `ts` of all earlier batches minus its own `ts`.
    """
    batched_logs = logs.filter("ts IS NOT NULL").select(
        "topic", "ts", batch_start("arrived_at", batch_interval).alias("batch")
    )
    batches = batched_logs.groupBy("topic", "batch").agg(F.max("ts").alias("newest"))
    batches_by_day = batches.withColumn("day", floor_div("batch", DAY))
    watermarks = with_preceding_max(
        batches_by_day, ["topic"], "day", ["batch"], F.col("newest"), "mark"
    )
    joined = skew_safe_join(
        batched_logs,
        materialize(watermarks.select("topic", "batch", "mark")),
        ["topic", "batch"],
    )
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowance_s"),
            F.expr(f"count_if(ts < try_subtract(mark, {seconds * SECOND}))").alias(
                "late_rows"
            ),
        )
        for seconds in allowances_s
    ]
    return (
        joined.groupBy("topic")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("greatest(max(try_subtract(mark, ts)), 0)").alias("max_lag_ms"),
            F.array(*late_counts).alias("late"),
        )
        .select("*", F.inline("late"))
        .withColumn("late_share", F.expr("late_rows / row_count"))
        .select(
            "topic", "allowance_s", "row_count", "late_rows", "late_share", "max_lag_ms"
        )
    )
