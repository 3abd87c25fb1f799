"""End-to-end CLI tests, from loading tables to printing results."""

import json

import pytest

from tests.support import collect_sorted_rows
from tillstream.cli import COMMANDS, main
from tillstream.operators.activity import count_devices, first_launches
from tillstream.plans.catalog import all_queries, all_tables, list_stored_tables
from tillstream.session import configured
from tillstream.sources.history import History
from tillstream.sources.inputs import BATCH_BYTES_SETTING
from tillstream.sources.store import Store

DAY = "2025-03-09"


@pytest.fixture
def run(spark, odd_data, tmp_path, capsys):
    def run_command(line):
        main(
            line.format(
                data=odd_data, target=tmp_path / "target", out=tmp_path / "out", day=DAY
            ).split()
        )
        return capsys.readouterr().out

    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield run_command
    assert spark.conf.get("spark.sql.session.timeZone") == original_time_zone


def test_streaming_jobs_populate_dashboard(run):
    run(
        "stream dau --source {data}/topic_messages.parquet --target {target} --catch-up"
    )
    run(
        "chain revenue --source {data}/change_entries.parquet --target {target} --catch-up"
    )
    totals = {
        row["id"]: row["value"]
        for row in json.loads(run("total --target {target} --date {day}"))
    }
    for series in ("dau", "order_amount"):
        hourly_totals = json.loads(
            run("hours --target {target} --date {day} --id " + series)
        )
        assert (
            sum(hourly_totals["today"].values()) == pytest.approx(totals[series])
            and hourly_totals["yesterday"]
        )


def test_chain_runs_all_downstream_jobs_for_a_feed(run):
    run("chain logs --source {data}/log_posts.parquet --target {target} --catch-up")
    assert json.loads(run("alert-items --target {target} --date {day}"))
    jobs = {
        row["job"]: row
        for row in json.loads(run("health --source {target} --target {target}"))
    }
    assert {name for name, job in jobs.items() if job["received_rows"]} == {
        "dau",
        "alerts",
    }
    assert not any(job["backlog_rows"] for job in jobs.values())


def test_backfilled_sales_can_be_repaired_searched_and_exported(
    spark, odd_data, run, tmp_path
):
    run("backfill-sales --data {data} --target {target}")
    run(
        "stream users --source {data}/topic_messages.parquet --target {target} --catch-up"
    )
    run("repair-buyers --target {target}")
    expected_sales = (
        History(spark, odd_data)
        .sales()
        .filter(f"dt = '{DAY}' AND sku_name RLIKE '手|机'")
        .collect()
    )
    response = json.loads(
        run("search --target {target} --date {day} --keyword 手机 --size 100")
    )
    assert response["total"] == len(expected_sales) > 0
    assert {sale["es_metadata_id"] for sale in response["detail"]} == {
        sale.order_detail_id for sale in expected_sales
    }
    run("export-sales --target {target}")
    assert list(
        tmp_path.glob(f"target/sale_export/*/index_name=sale_detail_{DAY}/*.json")
    )


def test_backfilled_alerts_produce_item_rankings(run):
    for _ in range(2):
        run("backfill-alerts --data {data} --target {target}")
    assert json.loads(run("alert-items --target {target} --date {day}"))[0]["rank"] == 1
    assert len(run("superseded alerts --target {target}").splitlines()) == 1


def test_device_sketches_update_incrementally(spark, odd_data, run):
    exact_counts = (
        count_devices(first_launches(History(spark, odd_data).launches()))
        .orderBy("log_date")
        .collect()
    )
    first_day, *later_days = (row.log_date for row in exact_counts)
    initial_counts = json.loads(
        run("sketch-devices --data {data} --target {target} --days " + first_day)
    )
    for _ in range(2):
        later_counts = json.loads(
            run(
                "sketch-devices --data {data} --target {target} --days "
                + " ".join(later_days)
            )
        )
        assert initial_counts + later_counts == [row.asDict() for row in exact_counts]


def test_compaction_preserves_day_close_tables_from_ordered_capture(
    spark, run, tmp_path
):
    source = run(
        "order-capture --source {data}/topic_messages.parquet --target {out}"
    ).strip()
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        run(
            "stream day-close --target {target} --catch-up --set delay=3600000 --source "
            + source
        )
    store = Store(spark, str(tmp_path / "target"))
    before = {
        table.name: collect_sorted_rows(store.read(table))
        for table in list_stored_tables(store)
    }
    run("compact --target {target}")
    assert {
        table.name: collect_sorted_rows(store.read(table))
        for table in list_stored_tables(store)
    } == before
    assert run("superseded reports/day_close --target {target}") and len(before) > 10


def test_erase_accounts_lists_directories_pending_deletion(run):
    run(
        "chain changes --source {data}/change_entries.parquet --target {target} --catch-up"
    )
    directories = run("erase-accounts --data {data} --target {target}").split()
    assert {directory.split("/")[-2] for directory in directories} == {
        "users",
        "orders",
        "sales",
    }


def test_stored_documents_can_be_searched(run):
    run("load-documents --data {data} --target {target}")
    run(
        "stream documents --source {data}/doc_actions.parquet --target {target} --catch-up"
    )
    all_results = json.loads(
        run("search-documents --target {target} --keyword chess --size 100")
    )
    assert len(all_results["hits"]) == all_results["hits"][0]["total"]
    staff_results = json.loads(
        run(
            "search-documents --target {target} --keyword chess --size 100 --collections staff"
        )
    )
    assert (
        len(staff_results["hits"])
        == sum(hit["index_name"] == "staff" for hit in all_results["hits"])
        > 0
    )
    hits_with_gender = [
        hit for hit in staff_results["hits"] if hit["gender"] is not None
    ]
    assert sum(bucket["doc_count"] for bucket in staff_results["genders"]) == len(
        hits_with_gender
    )


def test_query_stores_table_under_target_directory(spark, odd_data, run, tmp_path):
    run("query new_devices --data {data} --set target={target}")
    run("compact --target {target}")
    run("read new_devices --target {target} --output {out}")
    devices_df = History(spark, odd_data).launches().select("mid").distinct()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "mid"
    ) == collect_sorted_rows(devices_df)
    assert len(run("tables").splitlines()) == len(all_tables())


def test_query_accepts_settings_and_writes_output(spark, run, tmp_path):
    run(
        "query document_search_hits --data {data} --set keyword=chess --set size=3 --output {out}"
    )
    assert [
        row.hobby for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == ["chess"] * 3
    assert len(run("queries").splitlines()) == len(all_queries())


@pytest.mark.parametrize(
    "line",
    [
        "query nothing --data {data}",
        "compact --tables topics --target {target}",
        "read users --target {target} --days {day}",
        "query new_devices --data {data} --set nothing=1",
        "hours --target {target} --date {day} --id gmv",
        "total --target {target} --date tomorrow",
        "stream sessions --source {data}/event_logs.parquet --target {target}",
    ],
)
def test_invalid_arguments_exit_with_error(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"usage: tillstream {name}" in capsys.readouterr().out
