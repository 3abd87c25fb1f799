"""Tests for batch job outputs, partition pruning and idempotency."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    with_delivery_metadata,
    make_dataframe,
    to_epoch_millis,
    collect_sorted_rows,
    write_tables,
)
from tillstream.jobs import (
    archive,
    backfills,
    collections,
    dashboard,
    maintenance,
    sale_search,
)
from tillstream.operators.coupons import build_coupon_alerts, assign_sliding_windows
from tillstream.operators.records import normalize_orders
from tillstream.operators.sales import enrich_sales_point_in_time, sale_fields
from tillstream.operators.search import score_matches
from tillstream.sources.history import History
from tillstream.sources.store import Store
from tillstream.tables import ALERTS, FAILED_ITEMS, FIRST_LAUNCHES, SALES


@pytest.fixture
def history(spark, odd_data):
    return History(spark, odd_data)


def scanned_date_partitions(df):
    return {Path(file).parent.name.partition("=")[2] for file in df.inputFiles()}


class TestDashboard:
    @pytest.fixture(scope="class")
    @staticmethod
    def store(spark, tmp_path_factory):
        launches = [
            ("m1", "22 09:00:00"),
            ("m1", "23 07:59:00"),
            ("m1", "23 11:00:00"),
            ("m2", "23 23:59:59"),
        ]
        orders = [("1", "23 05:10:00", "100.5")] * 2 + [
            ("2", "23 05:59:59", "20.25"),
            ("3", "23 17:00:00", "9.0"),
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("dashboard"),
            startup_logs=with_delivery_metadata(
                {"mid": mid, "ts": to_epoch_millis(f"2021-04-{time}")}
                for mid, time in [*launches, ("m2", "24 00:00:00")]
            ),
            order_info=with_delivery_metadata(
                {
                    "id": order_id,
                    "create_time": f"2021-04-{time}",
                    "total_amount": amount,
                }
                for order_id, time, amount in [*orders, ("4", "22 00:00:00", "1.0")]
            ),
        )
        store = Store(spark, f"{data_dir}/store")
        history = History(spark, data_dir)
        dashboard.load_tables(store, history.launches(), history.orders())
        return store

    @pytest.mark.parametrize(
        "date, values",
        [
            ("2021-04-23", [2, 1, 129.75]),
            ("2021-04-24", [1, 0, None]),
            ("2020-01-01", [0, 0, None]),
        ],
    )
    def test_totals_for_date(self, store, date, values):
        totals = dashboard.realtime_total(store, date)
        assert [(row.id, row.value) for row in totals.collect()] == list(
            zip(dashboard.TOTALS, values)
        )
        assert scanned_date_partitions(totals) <= {date}

    @pytest.mark.parametrize(
        "series, answer",
        [
            ("dau", ({"09": 1}, {"07": 1, "23": 1})),
            ("order_amount", ({"0": 1.0}, {"5": 120.75, "17": 9.0})),
        ],
    )
    def test_hourly_series_for_date(self, store, series, answer):
        hourly_df = dashboard.realtime_hours(store, "2021-04-23", series)
        assert hourly_df.collect() == [answer]
        assert scanned_date_partitions(hourly_df) == {"2021-04-22", "2021-04-23"}

    def test_hourly_series_for_date_without_data(self, store):
        assert dashboard.realtime_hours(store, "2021-04-25", "dau").collect() == [
            ({"00": 1}, {})
        ]

    @pytest.mark.parametrize(
        "date, series", [("2021-04-23", "gmv"), ("23.4.2021", "dau")]
    )
    def test_rejects_invalid_date_or_series(self, store, date, series):
        with pytest.raises(ValueError):
            dashboard.realtime_hours(store, date, series)


class TestSaleSearch:
    @pytest.fixture(scope="class")
    @staticmethod
    def store(spark, tmp_path_factory):
        purchases = [
            ("red phone", "M", 19),
            ("Red phone case", "F", 20),
            ("blue phone", "U", 30),
        ]
        purchases += [
            ("red kettle", None, 0),
            ("green kettle", "M", 45),
            ("智能手机", "F", 29),
        ]
        sales = [
            {
                "order_detail_id": f"s{i}",
                "sku_name": name,
                "user_gender": gender,
                "user_age": age,
                "dt": "2021-04-29",
            }
            for i, (name, gender, age) in enumerate(purchases, 1)
        ]
        next_day_sale = sales[0] | {"order_detail_id": "s7", "dt": "2021-04-30"}
        store = Store(spark, str(tmp_path_factory.mktemp("search")))
        sale_search.index_sales(
            store,
            store.reload(
                SALES, make_dataframe(spark, SALES.schema, [*sales, next_day_sale])
            ),
        )
        return store

    def test_relevance_scores(self, store):
        scores = score_matches(
            store.read(SALES, ["2021-04-29"]), "sku_name", "red phone red", "dt"
        )
        expected = {"s1": 1.509826, "s2": 1.281449, "s3": 0.754913, "s4": 0.754913}
        assert dict(
            collect_sorted_rows(scores, "order_detail_id", "score")
        ) == pytest.approx(expected, abs=1e-6)

    @pytest.mark.parametrize(
        "keyword, page, total, shares, ids",
        [
            ("red phone", 2, 4, [[50.0, 25.0, 25.0], [33.33, 66.67]], ["s3", "s4"]),
            ("手机", 1, 1, [[0.0, 100.0, 0.0], [0.0, 100.0]], ["s6"]),
            ("anvil", 1, 0, [[None] * 3, [None] * 2], []),
        ],
    )
    @pytest.mark.parametrize("indexed", [False, True])
    def test_returns_summary_and_requested_page(
        self, store, keyword, page, total, shares, ids, indexed
    ):
        summary, sales = sale_search.sale_detail_search(
            store, "2021-04-29", keyword, page, 2, indexed
        )
        (response,) = summary.collect()
        assert response.total == total
        assert [
            [option.value for option in chart.options] for chart in response.stat
        ] == shares
        assert [sale.es_metadata_id for sale in sales.collect()] == ids

    def test_indexed_date_without_sales_has_no_hits(self, store):
        sale_search.index_sales(store, store.read(SALES), ["2021-04-28"])
        assert (
            sale_search.sale_detail_search(store, "2021-04-28", "red", indexed=True)
            .summaries.first()
            .total
            == 0
        )

    def test_rejects_page_zero_and_missing_or_stale_index(self, spark, store):
        with pytest.raises(ValueError):
            sale_search.sale_detail_search(store, "2021-04-29", "red", 0, indexed=True)
        for sale_id in ("s8", "s9"):
            store.write(
                SALES,
                make_dataframe(
                    spark,
                    SALES.schema,
                    [
                        {
                            "order_detail_id": sale_id,
                            "sku_name": "red",
                            "dt": "2021-05-01",
                        }
                    ],
                ),
            )
            with pytest.raises(ValueError):
                sale_search.sale_detail_search(store, "2021-05-01", "red", indexed=True)
            sale_search.index_sales(store, store.read(SALES), ["2021-05-01"])
        assert (
            sale_search.sale_detail_search(store, "2021-05-01", "red", indexed=True)
            .summaries.first()
            .total
            == 2
        )


def test_search_handles_rare_demographics_and_max_page_size(spark, store):
    buyers = [
        {"user_gender": f"g{i % 20}" if i % 40 < 20 else "M", "user_age": i % 120}
        for i in range(1200)
    ]
    sales = [
        buyer | {"order_detail_id": f"{i:04}", "sku_name": "red", "dt": "2021-04-29"}
        for i, buyer in enumerate(buyers)
    ]
    store.write(SALES, make_dataframe(spark, SALES.schema, sales))
    summary, page = sale_search.sale_detail_search(
        store, "2021-04-29", "red", size=2**31 - 1
    )
    assert [
        [option.value for option in chart.options] for chart in summary.first().stat
    ] == [[16.67, 8.33, 75], [50, 50]]
    assert [sale.es_metadata_id for sale in page.collect()] == [
        sale["order_detail_id"] for sale in sales
    ]


def test_alert_backfill_overwrites_only_requested_dates(store, history):
    all_alerts = collect_sorted_rows(
        build_coupon_alerts(assign_sliding_windows(history.events())), *ALERTS.schema
    )
    backfills.backfill_alerts(store, history.events())
    assert collect_sorted_rows(store.read(ALERTS)) == all_alerts
    backfills.backfill_alerts(
        store, history.events().filter("evid != 'coupon'"), ["2025-03-09"]
    )
    assert (
        collect_sorted_rows(store.read(ALERTS))
        == [alert for alert in all_alerts if "2025-03-09" not in alert]
        != all_alerts
    )
    backfills.backfill_alerts(store, history.events(), ["2025-03-09"])
    assert collect_sorted_rows(store.read(ALERTS)) == all_alerts


def test_sales_backfill_preserves_other_dates(store, history):
    store.reload(
        SALES, history.sales_with_buyers().withColumn("sku_name", F.lit("stale"))
    )
    backfills.backfill_sales(store, history, ["2025-03-09"])
    sales = store.read(SALES)
    assert sales.count() == history.sales().count()
    assert sales.filter("(dt = '2025-03-09') = (sku_name <=> 'stale')").isEmpty()
    invalid_count = (
        history.table("order_detail").count() - history.line_messages().count()
    )
    assert (
        store.read(backfills.SALE_REJECTS).filter("topic = 'order_line'").count()
        == invalid_count
        > 0
    )


def test_merging_same_launches_again_writes_no_files(store, history):
    maintenance.merge_launches(store, history.launches())
    merged = store.read(FIRST_LAUNCHES)
    maintenance.merge_launches(store, history.launches())
    assert (
        sorted(store.read(FIRST_LAUNCHES).inputFiles())
        == sorted(merged.inputFiles())
        != []
    )


def test_repair_updates_only_buyer_fields_and_is_idempotent(store, history):
    store.reload(
        SALES, enrich_sales_point_in_time(history.sales(), history.user_messages())
    )
    assert not maintenance.repair_buyers(store, history.users()).isEmpty()
    assert collect_sorted_rows(
        store.read(SALES), *sale_fields()
    ) == collect_sorted_rows(history.sales_with_buyers(), *sale_fields())
    assert maintenance.repair_buyers(store, history.users()).isEmpty()


def test_compaction_detects_mismatch_and_preserves_source(
    spark, store, history, monkeypatch
):
    maintenance.append_orders(store, normalize_orders(history.order_messages()))
    monkeypatch.setattr(
        maintenance,
        "latest",
        lambda orders, keys: orders.orderBy("msg_offset").dropDuplicates(keys),
    )
    with pytest.raises(RuntimeError, match="differ"):
        maintenance.compact_orders(store, Store(spark, f"{store.path}-compacted"))
    assert (
        store.read(maintenance.APPENDED_ORDERS).count()
        == history.order_messages().count()
    )


def test_archive_replay_is_idempotent(store, history):
    archive.archive_logs(store, history.table("log_posts"))
    archive.replay_archive(store)
    initial_summary = collect_sorted_rows(archive.replay_summary(store))
    archive.replay_archive(store, ["2025-03-09"])
    assert collect_sorted_rows(archive.replay_summary(store)) == initial_summary


def test_put_documents_is_idempotent(store, history):
    inputs = history.table("staff_docs"), history.table("doc_actions")
    documents = collect_sorted_rows(collections.put_documents(store, *inputs))
    failures = collect_sorted_rows(store.read(FAILED_ITEMS))
    assert collect_sorted_rows(collections.put_documents(store, *inputs)) == documents
    assert collect_sorted_rows(store.read(FAILED_ITEMS)) == failures
    assert {(error, bool(reason)) for *_, error, reason in failures} >= {
        ("bad_json", True),
        ("bad_field", True),
    }


def test_bulk_items_are_either_accepted_or_failed(store, history):
    collections.route_bulk_items(store, history.table("doc_actions"))
    stored = (
        store.read(collections.ACCEPTED_ITEMS)
        .select("seq")
        .union(store.read(FAILED_ITEMS).select("seq"))
    )
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        history.table("doc_actions").select("seq").distinct()
    )


def test_exported_documents_match_source_sales(store, history):
    sales = history.sales_with_buyers()
    expected = {
        sale.order_detail_id: {
            name: value for name, value in sale.asDict().items() if value is not None
        }
        for sale in sales.select(*sale_fields()).collect()
    }
    exported = collections.export_sales(store, sales).collect()
    assert len(exported) == len(expected)
    for row in exported:
        sale = expected[row.doc_id]
        assert (json.loads(row.doc), row.field_count, row.index_name) == (
            sale,
            len(sale),
            f"sale_detail_{sale['dt']}",
        )
    for index_name, document_count in collect_sorted_rows(
        store.read(collections.EXPORT_REPORT)
    ):
        files = Path(store.path, collections.SALE_EXPORT.name).glob(
            f"*/index_name={index_name}/*.json"
        )
        assert (
            sum(len(file.read_bytes().splitlines()) for file in files) == document_count
        )
