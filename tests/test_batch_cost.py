"""Check that a micro-batch reads a similar number of stored rows at any history size. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import append_parquet_file, message, to_epoch_millis
from tillstream.functions.clock import local_day
from tillstream.sources.store import Store
from tillstream.streaming.alerts import start_alert_job
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.sales import start_sale_job
from tillstream.streaming.users import start_user_job

START = "2021-01-01 00:00:00"
NOW = "2021-04-01 12:00:00"
ORDER = {"user_id": "17", "create_time": START, "total_amount": "1"}
# Per job: start functions, historical payload fields by topic, and a small batch with late data from the first day.
CASES = {
    "sales": (
        (start_user_job, start_sale_job),
        {
            "user": "string(id) AS id",
            "order": "string(id) AS id, string(id) AS user_id, day || ' 00:00:00' AS create_time, '1' AS total_amount",
            "order_line": "md5(string(id)) AS id, string(id) AS order_id, '1' AS order_price",
        },
        [
            message("order", 10**6, NOW, id="new", **ORDER),
            message(
                "order_line",
                10**6,
                NOW,
                id="a new line",
                order_id="new",
                order_price="1",
            ),
            message(
                "order_line",
                10**6 + 1,
                START,
                id="0 an old line",
                order_id="0",
                order_price="1",
            ),
        ],
    ),
    "alerts": (
        (start_alert_job,),
        {"event": "string(id % 100) AS mid, string(id) AS uid, 'coupon' AS evid, ts"},
        [
            *(
                message(
                    "event",
                    10**6 + n,
                    NOW,
                    mid="0",
                    uid=f"u{n}",
                    evid="coupon",
                    ts=to_epoch_millis(START),
                )
                for n in range(2)
            ),
            message(
                "event", 10**6 + 2, NOW, mid="1", evid="coupon", ts=to_epoch_millis(NOW)
            ),
        ],
    ),
}


def count_input_rows(spark, query):
    """Wait for a streaming query to terminate and return the total input row count of its stages."""
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early; they read no rows.
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize("job", CASES)
def test_batch_input_rows_stay_bounded_as_history_grows(spark, tmp_path, job):
    start_functions, fields_by_topic, batch = CASES[job]

    def measure_rows_read(history_size):
        store = Store(spark, str(tmp_path / str(history_size)))
        ts = F.col("id") * 20_000 + to_epoch_millis(START)
        history_df = spark.range(history_size).withColumns(
            {"ts": ts, "day": local_day(ts), "arrived_at": F.timestamp_millis(ts)}
        )
        source = f"{store.path}/topic_messages.parquet"
        for topic, fields_sql in fields_by_topic.items():
            messages_df = history_df.selectExpr(
                f"'{topic}' AS topic",
                "id AS msg_offset",
                "arrived_at",
                f"to_json(struct({fields_sql})) AS payload",
            )
            messages_df.write.mode("append").parquet(source)
        for start_job in start_functions:
            start_job(spark, source, store.path, AVAILABLE_NOW).awaitTermination()
        return count_input_rows(
            spark,
            start_functions[-1](
                spark,
                append_parquet_file(store.path, "topic_messages", batch),
                store.path,
                AVAILABLE_NOW,
            ),
        )

    small_history_reads = measure_rows_read(10_000)
    large_history_reads = measure_rows_read(100_000)
    assert 0 < large_history_reads <= 2 * small_history_reads < 30_000
