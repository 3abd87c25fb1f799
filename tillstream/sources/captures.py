"""Restore the arrival order of captured messages for replay."""

import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, MINUTE, SECOND, batch_start
from tillstream.operators.coupons import VIEW
from tillstream.schemas import POSITION
from tillstream.sources.files import Folder
from tillstream.sources.inputs import read_files
from tillstream.sources.scratch import NO_SUCCESS_FILE

# Glob pattern that jobs use to read an ordered copy of a capture.
ORDERED_FILES = "copy-*/*.parquet"
# Time past the last arrival that is enough to close every window a message can fall in.
WATERMARK_ADVANCE = 2 * DAY


def _build_heartbeat_message(messages: DataFrame) -> DataFrame:
    """Build a heartbeat that only advances the watermark: a synthetic view event that claims no coupon."""
    ts = F.unix_millis(F.max("arrived_at")) + WATERMARK_ADVANCE
    event = F.struct(
        F.lit("end of capture").alias("mid"), F.lit(VIEW).alias("evid"), ts.alias("ts")
    )
    heartbeat = messages.agg(
        F.timestamp_millis(ts).alias("arrived_at"), F.to_json(event).alias("payload")
    )
    return heartbeat.filter("arrived_at IS NOT NULL").selectExpr(
        "'event' AS topic", "-1L AS msg_offset", "*"
    )


def order_capture(
    spark: SparkSession,
    source: str,
    destination: str,
    topics: Collection[str] = (),
    add_heartbeat: bool = False,
) -> None:
    """Copy captured messages not yet in `destination` into files that a stream reads in arrival order.

    The file source reads files by modification time and splits batches at file boundaries. No minute spans two
    files, so batch size does not affect a job's results. With `add_heartbeat`, a final event is appended
    `WATERMARK_ADVANCE` after the last arrival to close any open windows.
    """
    folder = Folder(spark, destination)
    messages = read_files(spark, source, "topic_messages")
    num_files = max(len(messages.inputFiles()), 1)
    messages = messages.filter(F.col("topic").isin(*topics)) if topics else messages
    if existing_copies := folder.glob("copy-*"):
        existing_messages = read_files(
            spark, f"{destination}/{ORDERED_FILES}", "topic_messages"
        )
        messages = messages.join(existing_messages, ["topic", *POSITION], "left_anti")
    if add_heartbeat:
        messages = messages.unionByName(
            _build_heartbeat_message(messages), allowMissingColumns=True
        )

    staging_dir = f"draft-{uuid.uuid4().hex}"
    ordered = messages.repartitionByRange(num_files, batch_start("arrived_at", MINUTE))
    ordered.write.options(**NO_SUCCESS_FILE).parquet(f"{destination}/{staging_dir}")
    now_ms = round(time.time() * SECOND)
    for _, name in folder.glob(f"{staging_dir}/part-*"):
        folder.set_modified(f"{staging_dir}/{name}", now_ms + int(name.split("-")[1]))
    folder.rename(staging_dir, f"copy-{len(existing_copies)}")
