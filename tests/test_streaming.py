"""Batch-by-batch tests of the streaming jobs on handwritten cases. All messages are synthetic."""

import json
import re
from pathlib import Path

import pytest

from tests.support import (
    append_parquet_file,
    connect_duckdb,
    local,
    message,
    to_epoch_millis,
    collect_sorted_rows,
    write_tables,
)
from tillstream.functions.clock import SECOND
from tillstream.jobs.dashboard import realtime_total
from tillstream.plans.feeds.queries import log_ingest_job, message_quarantine
from tillstream.plans.revenue.queries import gmv_job
from tillstream.plans.sales.queries import sale_detail_job
from tillstream.sources.topics import PUBLISHED_MESSAGES
from tillstream.streaming import watermarked
from tillstream.streaming.active_devices import start_dau_job
from tillstream.streaming.alerts import (
    WALL_CLOCK_ALERTS,
    start_alert_job,
    start_wall_clock_alert_job,
)
from tillstream.streaming.chains import run_chain
from tillstream.streaming.dashboard import hourly_figures, start_dashboard_job
from tillstream.streaming.health import build_health_report
from tillstream.streaming.ingest import start_change_ingest, start_log_ingest
from tillstream.streaming.orders import start_gmv_job
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.sales import start_sale_job
from tillstream.streaming.users import start_user_job
from tillstream.tables import (
    ALERTS,
    FIRST_LAUNCHES,
    LOG_ARCHIVE,
    SALES,
    get_rejects_table,
    get_batch_reports_table,
)

START = "2021-04-28 16:00:00"


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends messages to the topics and runs a job until it has processed them."""

    def run_job(start_job, messages, **options):
        source = append_parquet_file(tmp_path, "topic_messages", messages)
        start_job(
            spark, source, store.path, AVAILABLE_NOW, **options
        ).awaitTermination()

    return run_job


def time_after_start(seconds):
    return (
        f"2021-04-28 {16 + seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )


def launch(offset, mid, time):
    return message(
        "startup", offset, "2021-04-24 00:00:30", mid=mid, ts=to_epoch_millis(time)
    )


def event(mid, seconds, uid, evid, item_id=1):
    time = time_after_start(seconds)
    return message(
        "event",
        seconds,
        time,
        mid=mid,
        uid=uid,
        evid=evid,
        itemid=item_id,
        ts=to_epoch_millis(time),
    )


def order(offset, order_id, seconds=0, **fields):
    defaults = {
        "id": order_id,
        "user_id": "u",
        "create_time": START,
        "total_amount": "9.5",
    }
    return message("order", offset, time_after_start(seconds), **defaults | fields)


def line(offset, line_id, order_id, seconds):
    return message(
        "order_line",
        offset,
        time_after_start(seconds),
        id=line_id,
        order_id=order_id,
        order_price="2",
    )


def make_post(post_id, body):
    return {"post_id": post_id, "received_at": local(START), "body": body}


BURSTS = [
    *[
        event("A", sec, uid, "coupon", item_id)
        for sec, uid, item_id in [(10, "u1", 1), (20, "u2", 2), (30, None, 2)]
    ],
    event("A", 25, "u2", "addCart", 9),
    event("A", 28, "no coupon", "clickItem"),
    *[event("B", sec, f"u{sec}", "coupon") for sec in (10, 20, 30)],
    event("B", 40, "u30", "clickItem"),
    *[
        event("two accounts", sec, uid, "coupon")
        for sec, uid in [(10, "u1"), (20, "u1"), (30, "u2")]
    ],
    *[event("too slow", sec, f"u{sec}", "coupon") for sec in (0, 150, 300)],
]


def collect_elapsed_seconds(df, column):
    return sorted(
        (mid, (ts - to_epoch_millis(START)) // SECOND)
        for mid, ts in collect_sorted_rows(df, "mid", column)
    )


@pytest.mark.parametrize(
    "start", [start_dau_job, watermarked.start_watermarked_dau_job]
)
def test_earlier_launch_replaces_stored_launch(feed, store, start):
    feed(
        start,
        [
            launch(1, "m1", "2021-04-23 08:30:00"),
            launch(2, "m1", "2021-04-23 11:00:00"),
        ],
    )
    midnight_launches = [
        launch(4, "m2", "2021-04-23 23:59:59.999"),
        launch(5, "m2", "2021-04-24 00:00:00"),
    ]
    feed(start, [launch(3, "m1", "2021-04-23 07:59:00"), *midnight_launches])
    assert collect_sorted_rows(
        store.read(FIRST_LAUNCHES), "mid", "log_date", "log_hour"
    ) == [
        ("m1", "2021-04-23", "07"),
        ("m2", "2021-04-23", "23"),
        ("m2", "2021-04-24", "00"),
    ]


def test_first_launch_is_preserved_after_device_state_expires(feed, store):
    for offset, time in enumerate(["08:30:00", "11:00:00"]):
        messages = [launch(offset, "m1", f"2021-04-23 {time}")]
        feed(watermarked.start_watermarked_dau_job, messages, memory="1 millisecond")
    assert len(store.read(FIRST_LAUNCHES).inputFiles()) == 2
    assert collect_sorted_rows(store.read(FIRST_LAUNCHES), "mid", "log_hour") == [
        ("m1", "08")
    ]


def test_batch_reports_and_health(feed, store, tmp_path):
    feed(start_dau_job, [launch(1, "m1", "2021-04-24 00:00:00")])
    duplicates = [
        launch(2, "m1", "2021-04-24 00:00:05"),
        *[launch(offset, "m2", "2021-04-23 09:00:00") for offset in (3, 4)],
    ]
    feed(start_dau_job, [*duplicates, message("startup", 5, mid="m3")])
    (report,) = (
        store.read(get_batch_reports_table("dau")).filter("batch_id = 1").collect()
    )
    assert report.counts == {
        "received": 4,
        "failed": 1,
        "parsed": 3,
        "late": 2,
        "unseen": 2,
        "kept": 1,
    }
    assert collect_sorted_rows(
        store.read(get_rejects_table("dau")), "msg_offset", "reason"
    ) == [(5, "bad_time")]

    source = append_parquet_file(
        tmp_path,
        "topic_messages",
        [launch(6, "m4", "2021-04-24 00:00:00"), order(1, "other topic")],
    )
    health_by_job = {
        row.job: row for row in build_health_report(store, source).collect()
    }
    health = health_by_job["dau"]
    assert (
        health.received_rows,
        health.backlog_rows,
        health.failed_rows,
        health.late_rows,
    ) == (5, 1, 1, 2)
    assert (health.interval_s, health.recent_batches) == (10, 2)
    durations = [
        duration
        for (duration,) in collect_sorted_rows(
            store.read(get_batch_reports_table("dau")), "duration_ms"
        )
    ]
    assert health.state_bytes > 0 and health.max_batch_ms == max(durations) > 0
    assert health.overruns == sum(duration > 10_000 for duration in durations)
    assert health.status == ("slow" if health.overruns else "ok")
    assert (health_by_job["gmv"].status, health_by_job["users"].status) == (
        "stalled",
        "idle",
    )
    assert (
        build_health_report(store, source, ["dau"], recent=1).first().status
        == "stalled"
    )


def test_alerts_are_throttled_and_corrected_by_late_events(feed, store):
    feed(start_alert_job, BURSTS)
    alerts_df = store.read(ALERTS)
    assert collect_elapsed_seconds(alerts_df, "ts") == [
        *[("A", end) for end in (50, 110, 170, 230, 290, 310)],
        ("B", 40),
    ]
    assert collect_sorted_rows(
        alerts_df.filter("alert_id = 'A_2021-04-28 16:00'"),
        "uids",
        "item_ids",
        "events",
    ) == [((None, "u1", "u2"), ("1", "2"), ("coupon", "coupon", "addCart", "coupon"))]
    feed(
        start_alert_job,
        [event("A", 95, "u1", "clickItem"), event("too slow", 299, "u0", "coupon")],
    )
    corrected = [
        ("A", 50),
        ("A", 90),
        ("B", 40),
        ("too slow", 350),
        ("too slow", 410),
        ("too slow", 450),
    ]
    assert collect_elapsed_seconds(store.read(ALERTS), "ts") == corrected


def test_wall_clock_alerts_use_arrival_time_and_are_never_retracted(feed, store):
    def clock_at(seconds):
        return {"clock": local(time_after_start(seconds)).timestamp}

    late_claim = event("A", 0, "u3", "coupon") | {
        "arrived_at": local(time_after_start(1105))
    }
    feed(
        start_wall_clock_alert_job,
        [event("A", 1000, "u1", "coupon"), event("A", 1010, "u2", "coupon")],
        **clock_at(1020),
    )
    assert store.read(WALL_CLOCK_ALERTS).isEmpty()
    feed(start_wall_clock_alert_job, [late_claim], **clock_at(1111))
    assert collect_elapsed_seconds(store.read(WALL_CLOCK_ALERTS), "ts") == [("A", 1111)]
    feed(
        start_wall_clock_alert_job,
        [event("other", 1200, "u9", "addCart")],
        **clock_at(1212),
    )
    feed(
        start_wall_clock_alert_job,
        [event("A", 1265, "u1", "clickItem")],
        **clock_at(1273),
    )
    assert collect_elapsed_seconds(store.read(WALL_CLOCK_ALERTS), "window_end") == [
        ("A", end) for end in (1130, 1190, 1250, 1260)
    ]
    assert collect_elapsed_seconds(store.read(WALL_CLOCK_ALERTS), "ts") == [
        ("A", sec) for sec in (1212, 1212, 1273, 1273)
    ]


def test_watermarked_alerts_are_emitted_after_window_closes(feed, store):
    feed(watermarked.start_watermarked_alert_job, BURSTS)
    closed_windows = collect_elapsed_seconds(
        store.read(watermarked.CLOSED_ALERT_WINDOWS), "window_end"
    )
    assert closed_windows == [*[("A", end) for end in range(40, 241, 10)], ("B", 40)]
    feed(
        watermarked.start_watermarked_alert_job, [event("other", 5000, "u9", "coupon")]
    )
    closed_windows = collect_elapsed_seconds(
        store.read(watermarked.CLOSED_ALERT_WINDOWS), "window_end"
    )
    assert closed_windows == [*[("A", end) for end in range(40, 311, 10)], ("B", 40)]


@pytest.mark.parametrize(
    "start", [start_sale_job, watermarked.start_watermarked_sale_job]
)
def test_orders_and_lines_join_within_five_minutes_in_either_arrival_order(
    feed, store, start
):
    feed(
        start,
        [
            order(1, "first"),
            line(1, "at once", "first", 0),
            line(2, "early", "second", 0),
        ],
    )
    feed(
        start_user_job, [message("user", 1, id="u", gender="F", birthday="1991-05-06")]
    )
    lines = [
        line(3, "on the limit", "first", 300),
        line(4, "too late", "first", 301),
        line(5, "alone", "none", 100),
    ]
    feed(start, [order(2, "second", 100), *lines])
    assert collect_sorted_rows(
        store.read(SALES), "order_detail_id", "user_gender", "user_age"
    ) == [
        ("at once", None, 0),
        ("early", "F", 30),
        ("on the limit", "F", 30),
    ]


def test_two_bursts_in_one_batch_both_trigger_alerts(feed, store):
    feed(
        start_wall_clock_alert_job,
        [
            event("A", sec, f"u{sec}", "coupon")
            for sec in (1, 2, 3, 18001, 18002, 18003)
        ],
    )
    assert {*collect_sorted_rows(store.read(WALL_CLOCK_ALERTS), "uids")} == {
        (("u1", "u2", "u3"),),
        (("u18001", "u18002", "u18003"),),
    }


def test_future_event_does_not_suppress_alerts_and_dropped_events_go_to_rejects(
    feed, store
):
    def make_unrelated_event(offset, event_seconds, arrival_seconds):
        return event("stray", 0, "u", "coupon") | message(
            "event",
            offset,
            time_after_start(arrival_seconds),
            mid="stray",
            evid="coupon",
            ts=to_epoch_millis(START) + event_seconds * SECOND,
        )

    start = watermarked.start_watermarked_alert_job
    feed(
        start,
        [
            make_unrelated_event(1, 7200, 0),
            make_unrelated_event(2, 90_000, 0),
            make_unrelated_event(3, -61, 0),
            message("event", 4, START),
        ],
    )
    feed(
        start,
        [
            *(event("A", sec, f"u{sec}", "coupon") for sec in (11, 12, 13)),
            make_unrelated_event(5, 1000, 1000),
        ],
    )
    feed(start, [make_unrelated_event(6, 20, 20)])
    closed_windows = collect_elapsed_seconds(
        store.read(watermarked.CLOSED_ALERT_WINDOWS), "window_end"
    )
    assert closed_windows == [("A", end) for end in range(20, 311, 10)]
    rejects_df = store.read(get_rejects_table("watermarked_alerts")).filter(
        "payload IS NOT NULL"
    )
    assert collect_sorted_rows(rejects_df, "msg_offset", "reason") == [
        (2, "too_early"),
        (3, "too_late"),
        (4, "no_key"),
        (6, "behind_watermark"),
    ]
    totals_df = store.read(get_batch_reports_table("watermarked_alerts")).selectExpr(
        *(f"sum(counts.{name})" for name in ("failed", "dropped", "written"))
    )
    assert totals_df.first() == (4, 3, 30)


def test_order_line_behind_watermark_goes_to_rejects(feed, store):
    feed(
        watermarked.start_watermarked_sale_job,
        [order(1, "old"), order(2, "new", 9000), line(1, "paired", "new", 9000)],
    )
    feed(watermarked.start_watermarked_sale_job, [line(2, "overtaken", "old", 10)])
    assert collect_sorted_rows(store.read(SALES), "order_detail_id") == [("paired",)]
    assert collect_sorted_rows(
        store.read(get_rejects_table("watermarked_sales")), "msg_offset", "reason"
    ) == [(2, "behind_watermark")]


def test_late_launch_reassigns_new_device_to_first_seen_date(feed, store):
    feed(
        start_dau_job,
        [
            launch(1, "m1", "2021-04-23 08:30:00"),
            launch(2, "m2", "2021-04-23 09:00:00"),
        ],
    )
    feed(start_dau_job, [launch(3, "m1", "2021-04-20 10:00:00")])
    for date, expected in {
        "2021-04-23": [2, 1, None],
        "2021-04-20": [1, 1, None],
    }.items():
        totals_df = realtime_total(store, date)
        assert [row.value for row in totals_df.collect()] == expected and all(
            date in file for file in totals_df.inputFiles()
        )


def test_json_numbers_are_preserved_verbatim(spark, tmp_path):
    numbers = ["12345678.90", "19.90", "10000000.5", "1e2", "1.500", "1e400"]
    messages = []
    for offset, number in enumerate(numbers):
        templates = order(
            offset, str(offset), total_amount="N", order_status="N"
        ), line(offset, str(offset), str(offset), 0)
        messages += [
            row
            | {
                "payload": re.sub(
                    r'"N"|(?<="order_price": )"2"', number, row["payload"]
                )
            }
            for row in templates
        ]
    body = '{"mid":1.50,"ts":1,"huge":1e400,"deep":{"ts":[0.1000000000000000000000000000000000000001]}}'
    data = write_tables(
        tmp_path, topic_messages=messages, log_posts=[make_post(1, body)]
    )

    valid_amounts = sorted((number, float(number)) for number in numbers[:3])
    assert (
        collect_sorted_rows(gmv_job(spark, data), "order_status", "total_amount")
        == valid_amounts
    )
    assert (
        collect_sorted_rows(sale_detail_job(spark, data), "order_status", "sku_price")
        == valid_amounts
    )
    assert collect_sorted_rows(
        message_quarantine(spark, data), "msg_offset", "reason"
    ) == [(offset, "bad_amount") for offset in (3, 3, 4, 4, 5, 5)]
    timestamped_body = f'{{"ts":{to_epoch_millis(START)},' + body[1:].replace(
        '"ts":1,', ""
    )
    assert collect_sorted_rows(log_ingest_job(spark, data), "mid", "message") == [
        ("1.50", timestamped_body)
    ]


def test_batch_reports_written_order_count_including_zero(feed, store):
    feed(start_gmv_job, [order(5, "o1"), order(6, "o2")])
    feed(start_gmv_job, [order(1, "o1")])
    feed(start_gmv_job, [order(7, "o3", total_amount="n/a")])
    feed(start_gmv_job, [order(8, "o1", create_time="2021-04-23 07:00:00")])
    assert collect_sorted_rows(
        store.read(get_batch_reports_table("gmv")), "batch_id", "counts.written"
    ) == [(0, 2), (1, 0), (2, 0), (3, 1)]


def test_dashboard_drops_hours_left_empty_by_corrections(feed, store):
    feed(start_dashboard_job, [launch(1, "m1", "2021-04-23 08:30:00"), order(1, "o1")])
    assert collect_sorted_rows(hourly_figures(store)) == [
        ("2021-04-23", 8, 1, 1, 0, 0.0),
        ("2021-04-28", 16, 0, 0, 1, 9.5),
    ]
    corrected_order = order(
        2, "o1", create_time="2021-04-23 07:00:00", total_amount="0.25"
    )
    feed(
        start_dashboard_job,
        [
            launch(2, "m1", "2021-04-23 07:59:00"),
            corrected_order,
            order(3, "o1", total_amount="n/a"),
        ],
    )
    assert collect_sorted_rows(hourly_figures(store)) == [
        ("2021-04-23", 7, 1, 1, 1, 0.25)
    ]


def test_every_post_is_either_published_and_archived_or_rejected(
    spark, store, tmp_path
):
    for posts in (
        [make_post(1, '{"type":"startup"}'), make_post(2, "ping")],
        [make_post(3, '{\n"ts":1}'), make_post(4, "{}")],
    ):
        start_log_ingest(
            spark,
            append_parquet_file(tmp_path, "log_posts", posts),
            store.path,
            AVAILABLE_NOW,
        ).awaitTermination()
    assert collect_sorted_rows(
        store.read(PUBLISHED_MESSAGES), "msg_offset", "topic"
    ) == [(1, "startup"), (3, "event"), (4, "event")]
    rejects_df = store.read(get_rejects_table("log_ingest"))
    assert collect_sorted_rows(rejects_df, "msg_offset", "reason", "payload") == [
        (2, "unreadable", "ping")
    ]
    files = Path(store.path, LOG_ARCHIVE.name).glob("*/log_date=2021-04-28/*.txt")
    archived = sorted(
        (text,) for file in files for text in file.read_text().splitlines()
    )
    assert archived == sorted(
        collect_sorted_rows(store.read(PUBLISHED_MESSAGES), "payload")
    )


def test_change_ingest_accepts_json_lines(spark, store, tmp_path):
    entry = {
        "seq": 7,
        "logged_at": f"{START}+08:00",
        "db_name": "shop",
        "table_name": "user_info",
    }
    entry |= {
        "entry_type": "ROWDATA",
        "event_type": "UPDATE",
        "row_images": [[{"name": "id", "value": "u"}]],
    }
    source = tmp_path / "changes.json"
    source.write_text(json.dumps(entry))
    start_change_ingest(
        spark, str(source), store.path, AVAILABLE_NOW
    ).awaitTermination()
    published_df = store.read(PUBLISHED_MESSAGES).selectExpr(
        "topic", "msg_offset", "unix_millis(arrived_at)", "payload"
    )
    assert collect_sorted_rows(published_df) == [
        ("user", 7, to_epoch_millis(START), '{"id":"u"}')
    ]


def test_published_messages_match_post_bodies_with_ts_set_to_receive_time(
    spark, odd_data
):
    posts = connect_duckdb(odd_data).sql(
        "SELECT post_id, body, epoch_us(received_at) // 1000 FROM log_posts WHERE json_type(TRY(body::JSON)) = 'OBJECT'"
    )
    expected = {
        post_id: json.loads(body) | {"ts": ts} for post_id, body, ts in posts.fetchall()
    }
    published = log_ingest_job(spark, odd_data).collect()
    assert len(published) == len(expected)
    assert {row.post_id: json.loads(row.message) for row in published} == expected
    assert all(
        (row.mid, row.ts) == (expected[row.post_id]["mid"], expected[row.post_id]["ts"])
        for row in published
    )


def test_chain_in_follow_mode_processes_new_posts(spark, store, tmp_path):
    queries = run_chain(
        spark,
        "active-devices",
        append_parquet_file(tmp_path, "log_posts", []),
        store.path,
        follow=True,
    )
    try:
        append_parquet_file(
            tmp_path, "log_posts", [make_post(1, '{"type":"startup","mid":"m1"}')]
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(store.read(FIRST_LAUNCHES), "mid", "log_hour") == [
        ("m1", "16")
    ]
