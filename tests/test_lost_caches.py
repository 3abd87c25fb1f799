"""Losing an executor drops its cached partitions. Recomputing them must yield the rows the micro-batch already used."""

import pytest

from tests.support import assert_matches_sql, started_ahead
from tillstream.plans.catalog import all_queries
from tillstream.sources.inputs import BATCH_BYTES_SETTING
from tillstream.streaming.runner import MicroBatch

# Jobs that read and write the same table within one micro-batch.
QUERY_NAMES = [
    "alert_stage_counts_stream",
    "change_ingest_job",
    "coupon_alert_job",
    "gmv_job",
    "live_dashboard_stream",
    "roaming_accounts_stream",
]


@pytest.fixture(scope="module")
def checks(request, spark, odd_data):
    original_keep = MicroBatch.keep

    def keep_and_unpersist(batch, df, **stages):
        result_df = original_keep(batch, df, **stages)
        df.unpersist(blocking=True)
        return result_df

    def check_query(name):
        query = all_queries()[name]
        session = spark.newSession()
        session.conf.set(BATCH_BYTES_SETTING, "1")
        return assert_matches_sql(query(session, odd_data), query, odd_data)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MicroBatch, "keep", keep_and_unpersist)
        with started_ahead(request, check_query) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_results_match_sql_after_cache_loss(request, checks, name):
    assert checks[request.node.nodeid].result() > 0
