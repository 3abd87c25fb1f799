"""Tests for the day-close job and account erasure. All messages and personal data are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_parquet_file,
    make_dataframe,
    local,
    message,
    to_epoch_millis,
    collect_sorted_rows,
)
from tillstream.functions.clock import HOUR
from tillstream.jobs import erasure
from tillstream.schemas import CHANGE_ENTRY
from tillstream.sources.files import Folder
from tillstream.sources.store import Store
from tillstream.streaming import day_close
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.tables import ORDERS, SALES, USERS, get_rejects_table


def at(day_and_time):
    return f"2021-04-{day_and_time}"


def log(topic, offset, event_time, arrival_time=None, **fields):
    return message(
        topic,
        offset,
        at(arrival_time or event_time),
        mid="m",
        ts=to_epoch_millis(at(event_time)),
        **fields,
    )


def test_day_close_keeps_results_and_evicts_state_even_after_crash(
    spark, store, tmp_path, monkeypatch
):
    def process_messages(*messages):
        source = append_parquet_file(tmp_path, "topic_messages", messages)
        day_close.start_day_close_job(
            spark, source, store.path, AVAILABLE_NOW, delay=HOUR
        ).awaitTermination()

    def rename_or_crash(folder, staging_dir, name, original_rename=Folder.rename):
        if name.endswith(".close") and folder.path.endswith("waiting_orders"):
            monkeypatch.undo()
            raise OSError("staged crash")
        original_rename(folder, staging_dir, name)

    monkeypatch.setattr(Folder, "rename", rename_or_crash)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        process_messages(
            log("startup", 1, "23 09:00:00"),
            log("event", 1, "23 09:00:00", uid="early", evid="coupon"),
            *(
                log("event", offset, "23 23:59:00", uid=str(offset), evid="coupon")
                for offset in (2, 3)
            ),
            message(
                "order",
                1,
                at("23 10:00:00"),
                id="o",
                create_time=at("23 10:00:00"),
                total_amount="1",
            ),
            message(
                "order_line",
                1,
                at("23 10:01:00"),
                id="l",
                order_id="o",
                order_price="1",
            ),
            message("user", 1, at("24 01:00:00"), id="only moves the clock"),
        )
    process_messages(
        log("event", 4, "24 00:03:30", "24 01:30:00", uid="4", evid="coupon"),
        log("startup", 2, "23 08:00:00", "24 01:30:00"),
    )

    expected_summaries = [
        ("2021-04-23", True, 6, 1, 1, 1, 0),
        ("2021-04-24", False, 1, 0, 0, 0, 2),
    ]
    assert collect_sorted_rows(
        store.read(get_rejects_table(day_close.JOB)), "topic", "msg_offset", "reason"
    ) == [("startup", 2, "day_closed")]
    for _ in range(2):
        assert (
            collect_sorted_rows(day_close.summarize_days(store, HOUR))
            == expected_summaries
        )
        assert [
            store.read(table, ["2021-04-23"]).count()
            for table, _ in day_close.STATE_RETENTION
        ] == [2, 0, 0, 0]
        day_close.close_days(store, "2021-04-24")
    assert store.read(SALES, ["2021-04-23"]).count() == 1


@pytest.fixture
def changes(spark):
    order = {"create_time": at("23 10:00:00"), "total_amount": "5"}
    pii_fields = dict.fromkeys(
        ["consignee", "consignee_tel", "delivery_address", "order_comment"], "secret"
    )
    rows = [
        (
            "user_info",
            "INSERT",
            {
                "id": "secret",
                "gender": "secret",
                "user_level": "secret",
                "birthday": "2000-01-01",
            },
        ),
        ("user_info", "DELETE", {"id": "back"}),
        ("user_info", "INSERT", {"id": "back", "gender": "F"}),
        (
            "order_info",
            "INSERT",
            order | pii_fields | {"id": "o1", "user_id": "secret"},
        ),
        ("order_info", "INSERT", order | {"id": "o2", "user_id": "back"}),
        *(
            (
                "order_detail",
                "INSERT",
                {"id": f"l{n}", "order_id": f"o{n}", "order_price": "5"},
            )
            for n in (1, 2)
        ),
        ("user_info", "DELETE", {"id": "secret"}),
    ]
    base_entry = {
        "logged_at": local(at("23 10:00:00")),
        "db_name": "shop",
        "entry_type": "ROWDATA",
    }
    entries = [
        base_entry
        | {
            "seq": seq,
            "table_name": table,
            "event_type": event_type,
            "row_images": [list(fields.items())],
        }
        for seq, (table, event_type, fields) in enumerate(rows)
    ]
    return make_dataframe(spark, CHANGE_ENTRY, entries).coalesce(1)


def files_with_secrets(store):
    return [
        str(file)
        for file in Path(store.path).rglob("*.parquet")
        if "secret" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_all_copies_of_pii_and_is_idempotent(store, changes):
    erasure.load_from_changes(store, changes)
    erasure.erase_accounts(store, erasure.deleted_accounts(changes))
    assert not files_with_secrets(store)
    assert collect_sorted_rows(
        store.read(SALES), "order_detail_id", "user_id", "user_age", "sku_price"
    ) == [("l1", None, None, 5), ("l2", "back", 0, 5)]
    assert collect_sorted_rows(
        erasure.remaining_records(store).filter("erased"), "id"
    ) == [("l1",), ("o1",)]
    files_before = sorted(Path(store.path).rglob("*"))
    erasure.erase_accounts(store, erasure.deleted_accounts(changes))
    assert sorted(Path(store.path).rglob("*")) == files_before


def test_erasure_lists_earlier_run_folders_as_superseded_without_deleting_them(
    spark, store, changes
):
    erasure.load_from_changes(store, changes)
    erasure.erase_accounts(Store(spark, store.path), erasure.deleted_accounts(changes))
    superseded = tuple(
        folder for table in (USERS, ORDERS, SALES) for folder in store.superseded(table)
    )
    assert (
        len(superseded) == 3
        and [file.startswith(superseded) for file in files_with_secrets(store)]
        == [True] * 3
    )


def test_erasure_aborts_if_financial_totals_would_change(store, changes, monkeypatch):
    erasure.load_from_changes(store, changes)
    monkeypatch.setattr(
        erasure,
        "BOOKED",
        [erasure.RetainedTable("order", ORDERS, "total_amount", ("total_amount",))],
    )
    with pytest.raises(RuntimeError, match="2021-04-23"):
        erasure.erase_accounts(store, erasure.deleted_accounts(changes))
    assert collect_sorted_rows(store.read(ORDERS), "total_amount") == [(5,), (5,)]
