"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, HOUR, MINUTE, local_day
from tillstream.models.recommendations import CLUSTER_IDS, recommend_products
from tillstream.operators.keyed import latest, skew_safe_join
from tillstream.plans.devices.queries import dau_by_hour, dau_job
from tillstream.plans.sales.queries import top_products_daily
from tillstream.session import apply_default_settings
from tillstream.sources.merging import (
    read_time_spans,
    stored_versions,
    compute_time_spans,
)
from tillstream.sources.store import Store, Table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_row_counts(node):
    """Yield the row count of each broadcast at or below a node of a plan that has already been executed."""
    name = node.nodeName()
    if name == "BroadcastExchange":
        yield node.metrics().apply("numOutputRows").value()
    elif name == "AdaptiveSparkPlan":
        yield from broadcast_row_counts(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from broadcast_row_counts(node.plan())
    for i in range(node.children().size()):
        yield from broadcast_row_counts(node.children().apply(i))


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds, so small inputs get large-scale plans."""
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def make_skewed_dataframe(session):
    return session.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition(cramped, how):
    versions = cramped.range(5000).selectExpr("id % 1000 AS key", "id AS version")
    joined = skew_safe_join(
        make_skewed_dataframe(cramped),
        latest(versions, ["key"], ["version"]),
        ["key"],
        how,
    )
    aggregated = joined.groupBy("key").agg(F.max(F.hash(*joined.columns)))
    aggregated.collect()
    assert "skew=true" in get_executed_plan(aggregated)


def test_skewed_partition_is_written_by_multiple_tasks(cramped, tmp_path):
    table = Table("values", {"day": "bigint", "value": "bigint"}, partition_by=("day",))
    stored = Store(cramped, str(tmp_path)).reload(
        table, make_skewed_dataframe(cramped).withColumn("day", F.col("key") % 5)
    )
    assert sum("day=0" in file for file in stored.inputFiles()) > 3


def test_upsert_pushes_down_key_filter_and_prunes_columns(cramped, tmp_path):
    table = Table(
        "notes",
        {"id": "bigint", "at": "int", "note": "string"},
        key=("id",),
        version=("at",),
    )
    store = Store(cramped, str(tmp_path))
    store.write(
        table, cramped.range(100).selectExpr("id", "1 AS at", "'long text' AS note")
    )
    plan = get_executed_plan(stored_versions(store, table, cramped.range(40, 50)))
    assert "In(id, [40,41,42,43,44,45,46,47,48,49])" in plan
    assert "ReadSchema: struct<id:bigint,at:int,_removed:boolean>" in plan


def test_time_span_read_prunes_partitions_and_pushes_down_range_filter(
    cramped, tmp_path
):
    table = Table(
        "times",
        {"ts": "bigint", "day": "string"},
        partition_by=("day",),
        sort_by=("ts",),
    )
    store = Store(cramped, str(tmp_path))
    store.write(
        table,
        cramped.range(0, 5 * DAY, MINUTE).toDF("ts").withColumn("day", local_day("ts")),
    )
    in_range_df = read_time_spans(
        store,
        table,
        "ts",
        compute_time_spans(cramped.range(HOUR, HOUR + 1), "id", margin=MINUTE),
    )
    assert all("day=1970-01-01" in file for file in in_range_df.inputFiles())
    assert (
        f"GreaterThanOrEqual(ts,{HOUR - MINUTE}), LessThanOrEqual(ts,{HOUR + MINUTE})"
        in get_executed_plan(in_range_df)
    )


def test_first_launches_use_predicate_pushdown_and_partial_window_limit(
    cramped, odd_data
):
    plan = get_executed_plan(dau_by_hour(cramped, odd_data))
    assert "PushedFilters: [IsNotNull(mid), IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<msg_offset:bigint,mid:string,ts:bigint>" in plan
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)


def test_sales_reports_prune_wide_columns(cramped, odd_data):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            get_executed_plan(top_products_daily(cramped, odd_data)),
        )
    )
    assert "order_price" in read_schemas
    assert not re.search("order_comment|sku_name|img_url|consignee", read_schemas)


def test_recommendation_broadcasts_are_bounded_by_cluster_count(
    spark, store, monkeypatch
):
    broadcast_sizes = []

    def with_broadcast_metrics(write):
        def wrapper(writer, *args, **options):
            writer._df.collect()
            broadcast_sizes.extend(
                broadcast_row_counts(writer._df._jdf.queryExecution().executedPlan())
            )
            write(writer, *args, **options)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_broadcast_metrics(getattr(DataFrameWriter, method)),
        )
    sales = spark.range(1500).selectExpr(
        "string(id % 300) AS user_id",
        "string(id % 199) AS sku_id",
        "if(id < 1200, '2025-03-03', '2025-03-25') AS dt",
    )
    assert recommend_products(store, sales, "2025-03-24").count() == 3000
    assert 0 < max(broadcast_sizes) <= len(CLUSTER_IDS)


def test_queries_and_jobs_preserve_caller_session_config(spark, odd_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    for query in (dau_by_hour, dau_job):
        query(session, odd_data).collect()
    assert session.conf.getAll == original_conf
