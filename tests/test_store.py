"""Tests for stored tables: upserts, idempotent writes, reloads, compaction and scratch space."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillstream.functions.clock import HOUR, MINUTE, local_day
from tillstream.schemas import to_ddl
from tillstream.sources import merging, scratch
from tillstream.sources.files import Folder
from tillstream.sources.store import Store, Table

ITEMS = Table(
    "items",
    {"id": "string", "day": "string", "at": "int"},
    ("day",),
    key=("id",),
    version=("at",),
)
LOG = Table("log", ITEMS.schema, ("day",))


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(ITEMS.schema))


def test_upsert_keeps_highest_version_regardless_of_write_order(store, items):
    store.write(ITEMS, items(("a", "mon", 5), ("b", "mon", 1), (None, None, 1)))
    snapshot_df = store.read(ITEMS)
    store.write(ITEMS, items(("a", "mon", 4), ("b", "mon", 2), (None, None, 2)))
    assert collect_sorted_rows(store.read(ITEMS)) == [
        ("a", "mon", 5),
        ("b", "mon", 2),
        (None, None, 2),
    ]
    assert collect_sorted_rows(store.read(ITEMS, [None])) == [(None, None, 2)]
    assert collect_sorted_rows(snapshot_df) == [
        ("a", "mon", 5),
        ("b", "mon", 1),
        (None, None, 1),
    ]


def test_moved_row_is_removed_from_old_partition(store, items):
    for batch_df in (
        items(("a", "mon", 1), ("b", "mon", 1)),
        items(("a", "tue", 3)),
        items(("a", "wed", 2)),
    ):
        upserts_df = merging.select_winning_rows(
            ITEMS, batch_df, merging.lookup_stored_rows(store, ITEMS, batch_df)
        )
        store.write(ITEMS, merging.with_partition_move_tombstones(ITEMS, upserts_df))
    monday_df = store.read(ITEMS, ["mon"])
    assert collect_sorted_rows(monday_df) == [("b", "mon", 1)]
    assert all("day=mon" in file for file in monday_df.inputFiles())
    assert collect_sorted_rows(store.read(ITEMS)) == [("a", "tue", 3), ("b", "mon", 1)]


def test_labelled_write_is_idempotent_and_hidden_from_its_own_batch(
    spark, store, items
):
    store.write(LOG, items(("a", "mon", 1)))
    for _ in range(2):
        batch_store = Store(spark, store.path, "batch0")
        batch_store.write(LOG, items(("b", "mon", 1)))
        assert collect_sorted_rows(batch_store.read(LOG)) == [("a", "mon", 1)]
    assert collect_sorted_rows(store.read(LOG)) == [("a", "mon", 1), ("b", "mon", 1)]


def test_reload_overwrites_target_partitions_even_without_new_rows(store, items):
    store.write(LOG, items(("a", "mon", 1), ("b", "tue", 1), ("c", "wed", 1)))
    store.reload(LOG, items(("d", "mon", 1), ("ignored", "wed", 1)), ["mon", "tue"])
    assert collect_sorted_rows(store.read(LOG)) == [("c", "wed", 1), ("d", "mon", 1)]
    assert collect_sorted_rows(store.reload(LOG, items(("e", "fri", 1)))) == [
        ("e", "fri", 1)
    ]
    assert [Path(folder).is_dir() for folder in store.superseded(LOG)] == [True, True]


def test_failed_write_leaves_table_unchanged(store, items):
    store.write(LOG, items(("a", "mon", 1)))
    with pytest.raises(PySparkException):
        store.reload(
            LOG, items(("b", "mon", 1)).withColumn("at", F.raise_error("staged crash"))
        )
    assert collect_sorted_rows(store.read(LOG)) == [("a", "mon", 1)]


def test_compaction_leaves_one_folder_per_partition_and_skips_unchanged_partitions(
    store, items
):
    store.write(ITEMS, items(("gone", "mon", 0), ("alone", "tue", 0)))
    tuesday_folders = store.folders(ITEMS, ["tue"])
    for version in range(3):
        deletes_df = items(("gone", "mon", 1)) if version == 1 else items()
        store.write(
            ITEMS,
            merging.with_tombstones(
                items((str(version % 2), "mon", version)), deletes_df
            ),
        )
    for _ in range(2):
        store.compact(ITEMS)
        assert collect_sorted_rows(store.read(ITEMS), "id", "at") == [
            ("0", 2),
            ("1", 1),
            ("alone", 0),
        ]
        assert (
            len(store.folders(ITEMS, ["mon"])) == 1
            and store.folders(ITEMS, ["tue"]) == tuesday_folders
        )
    assert len(store.superseded(ITEMS)) == 4


def test_compacted_reload_still_replaces_older_rows(store, items):
    for i in range(2):
        store.write(LOG, items(("old", "mon", i), ("old", "tue", i)))
    store.reload(LOG, items(), ["mon"])
    for i in range(2):
        store.write(LOG, items(("new", "mon", i)))
    rows_before = collect_sorted_rows(store.read(LOG))
    store.compact(LOG)
    assert (
        len(store.folders(LOG)) == 2
        and collect_sorted_rows(store.read(LOG)) == rows_before
    )
    assert {row[:2] for row in rows_before} == {("new", "mon"), ("old", "tue")}
    for folder in store.superseded(LOG):
        shutil.rmtree(folder)
        assert collect_sorted_rows(store.read(LOG)) == rows_before


@pytest.mark.parametrize(
    "table", [LOG, Table("flat", LOG.schema)], ids=["by day", "flat"]
)
def test_compaction_allows_concurrent_writes_and_batch_retries(
    spark, store, items, table, monkeypatch
):
    def write_batch(batch_id):
        batch_store = Store(spark, store.path, f"batch{batch_id}")
        batch_store.write(table, items(("a", "mon", batch_id)))
        return batch_store

    def write_batch_then_rename(folder, staging_dir, name):
        monkeypatch.undo()
        write_batch(3)
        folder.rename(staging_dir, name)

    for batch_id in range(3):
        write_batch(batch_id)
    monkeypatch.setattr(Folder, "rename", write_batch_then_rename)
    store.compact(table)
    assert collect_sorted_rows(write_batch(2).read(table), "at") == [(0,), (1,)]
    assert (
        collect_sorted_rows(store.read(table), "at") == [(0,), (1,), (2,), (3,)]
        and len(store.folders(table)) == 3
    )


def test_read_lists_all_writes_with_one_glob_and_caches_the_listing(
    store, items, monkeypatch
):
    for i in range(4):
        store.write(LOG, items(("a", "mon", i)))
    patterns, glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: patterns.append(pattern) or glob(folder, pattern),
    )
    assert store.read(LOG, ["mon"]).count() == 4 and len(patterns) == 2
    assert store.read(LOG, ["mon"]).count() == 4 and patterns[2:] == ["*"]


@pytest.mark.parametrize("limit", [3, 100])
def test_lookup_finds_edge_case_keys_above_and_below_pushdown_limit(
    store, items, limit, monkeypatch
):
    keys = ["", None, "it's", "a\\b", "${x}", "设备", " 1", "1"]
    monkeypatch.setattr(merging, "MAX_PUSHED_KEYS", limit)
    store.write(ITEMS, items(*((key, "mon", 1) for key in [*keys, "other"])))
    lookup_df = items(*((key, "tue", 2) for key in keys))
    assert collect_sorted_rows(
        merging.lookup_stored_rows(store, ITEMS, lookup_df), "id"
    ) == collect_sorted_rows(lookup_df, "id")


def test_read_time_spans_returns_all_matching_rows_above_span_limit(spark, store):
    table = Table("times", {"ts": "bigint", "day": "string"}, ("day",))
    timestamps = [-(2**63), *range(-20 * HOUR, 80 * HOUR, MINUTE), 2**63 - 1]
    stored_df = spark.createDataFrame([(ts,) for ts in timestamps], "ts bigint")
    store.write(table, stored_df.withColumn("day", local_day("ts")))
    targets = [timestamps[0], *timestamps[1::120], timestamps[-1]]
    spans = merging.compute_time_spans(
        stored_df.filter(F.col("ts").isin(targets)), "ts", margin=3 * MINUTE
    )
    assert len(spans) > merging.MAX_SPANS
    actual = {
        ts
        for (ts,) in collect_sorted_rows(
            merging.read_time_spans(store, table, "ts", spans), "ts"
        )
    }
    assert (
        {
            ts
            for ts in timestamps
            if any(abs(ts - target) <= 3 * MINUTE for target in targets)
        }
        <= actual
        < set(timestamps)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(scratch.get_scratch_root(make_session("local[8]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_session("yarn"))
