"""Streaming results do not depend on batch boundaries, batch order, or a mid-batch crash."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, collect_sorted_rows, started_ahead
from tillstream.plans.catalog import all_queries
from tillstream.plans.statements import has_sql_file
from tillstream.sources.files import Folder
from tillstream.sources.inputs import BATCH_BYTES_SETTING

# Maps each query to the table whose write fails in the second batch. The batch's other writes succeed.
FAILING_WRITES = {
    "change_ingest_job": "topics",
    "change_table_mirror": "mirror",
    "event_dedup_stream": "clean_events",
    "dau_job": "reports/dau",
    "watermarked_dau_job": "first_launches",
    "posts_to_active_devices": "log_archive",
    "device_sessions_stream": "session_accounts",
    "gmv_job": "orders",
    "changes_to_hourly_revenue": "ledgers/change_ingest",
    "live_dashboard_stream": "hourly_figures",
    "coupon_alert_job": "alerts",
    "posts_to_alerted_devices": "alert_events",
    "alert_stage_counts_stream": "window_load",
    "trending_coupon_items_stream": "trending_items",
    "roaming_accounts_stream": "roaming_accounts",
    "sale_detail_job": "waiting_lines",
    "changes_to_sale_detail": "sales",
    "unmatched_orders_lines_stream": "unmatched",
    "document_bulk_job": "failed_items",
    "user_dimension_job": "users",
    "buyer_lookup_stream": "order_buyers",
    "day_close_job": "day_messages",
    "watermarked_sale_job": "sales",
    "closed_alert_windows": "closed_alert_windows",
    "coupon_alert_wall_clock": "wall_clock_alerts",
}


@pytest.fixture(scope="module")
def checks(request, spark, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("recovery")
    paths_to_fail = {f"{root}/{name}/{table}" for name, table in FAILING_WRITES.items()}
    original_rename = Folder.rename

    def rename_or_crash(folder, staging_dir, increment):
        if folder.path in paths_to_fail and "-batch1." in increment:
            paths_to_fail.remove(folder.path)
            raise OSError("staged crash")
        original_rename(folder, staging_dir, increment)

    def check_recovery(name):
        target = f"{root}/{name}"
        query = all_queries()[name]
        session = spark.newSession()
        session.conf.set(BATCH_BYTES_SETTING, "1")
        with pytest.raises(StreamingQueryException, match="staged crash"):
            query(session, odd_data, target=target)
        resumed_df = query(session, odd_data, target=target)
        if has_sql_file(query):
            return assert_matches_sql(resumed_df, query, odd_data)
        # Only the wall-clock timestamps may differ from a single-batch run.
        assert collect_sorted_rows(resumed_df.drop("ts")) == collect_sorted_rows(
            query(spark, odd_data).drop("ts")
        )
        return resumed_df.count()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_or_crash)
        with started_ahead(request, check_recovery) as futures:
            yield futures


@pytest.mark.parametrize("name", FAILING_WRITES)
def test_job_recovers_without_data_loss_or_duplicates(request, checks, name):
    assert checks[request.node.nodeid].result() > 0
