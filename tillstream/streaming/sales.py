"""Streaming jobs that join orders to order lines: one maintains the sales table, the other tracks unmatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import local_day
from tillstream.operators.records import accepted, usable
from tillstream.operators.sales import (
    LINE_FIELDS,
    ORDER_FIELDS,
    WAIT_LIMIT,
    arrivals,
    enrich_sales,
    join_orders_lines,
    flag_matched_arrivals,
)
from tillstream.schemas import DELIVERY_METADATA, Schema, text
from tillstream.sources.inputs import stream_files
from tillstream.sources.merging import (
    read_time_spans,
    lookup_stored_rows,
    stored_versions,
    compute_time_spans,
    with_tombstones,
)
from tillstream.sources.store import Store, Table
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import SALES, USERS

JOB, INTERVAL_S = "sales", 5
# Larger batches are joined in chunks in case they are skewed towards a single order.
MESSAGES_PER_CHUNK = 1_000_000


def _define_arrival_table(
    name: str, schema: Schema, key: tuple[str, ...] = ()
) -> Table:
    """Define a table sorted by arrival time, so a batch reads only the time ranges around its own messages."""
    full_schema = schema | {"arrival": "bigint", "arrival_date": "string"}
    return Table(
        name, full_schema, partition_by=("arrival_date",), key=key, sort_by=("arrival",)
    )


ARRIVAL = (
    {"side": "string", "msg_offset": "bigint"}
    | text("order_id", "line_id")
    | {"arrived_at": "timestamp"}
)

PENDING_ORDERS = _define_arrival_table(
    "waiting_orders", DELIVERY_METADATA | text(*ORDER_FIELDS)
)
PENDING_LINES = _define_arrival_table(
    "waiting_lines", DELIVERY_METADATA | text(*LINE_FIELDS)
)
ARRIVALS = _define_arrival_table("arrivals", ARRIVAL)
UNMATCHED = _define_arrival_table(
    "unmatched", ARRIVAL, key=("order_id", "side", "msg_offset")
)


def _with_arrival_columns(df: DataFrame) -> DataFrame:
    arrival_ms = F.unix_millis("arrived_at")
    return df.withColumns(
        {"arrival": arrival_ms, "arrival_date": local_day(arrival_ms)}
    )


def upsert_sales(batch: MicroBatch, pairs: DataFrame, users: Store) -> DataFrame:
    """Enrich order-line pairs with current buyer data and upsert them into the sales table; return the input pairs."""
    pairs = batch.keep(pairs)
    stored_sales_future = batch.start(stored_versions, batch.store, SALES, pairs)
    buyers = lookup_stored_rows(users, USERS, pairs.selectExpr("user_id AS id"))
    batch.merge(
        SALES,
        enrich_sales(pairs, buyers),
        stored_sales_future.result(),
        written=ALL_ROWS,
    )
    return pairs


def join_and_upsert_sales(
    batch: MicroBatch, decoded: DataFrame, users: Store, limit: int = WAIT_LIMIT
) -> DataFrame:
    """Join the batch's orders and lines to each other and to pending ones, upsert the sales, and return the pairs."""
    store = batch.store
    orders = accepted(decoded, "order")
    lines = accepted(decoded, "order_line")
    batch.start(
        lambda: store.write(
            PENDING_ORDERS, _with_arrival_columns(accepted(decoded, "order"))
        )
    )
    batch.start(
        lambda: store.write(
            PENDING_LINES, _with_arrival_columns(accepted(decoded, "order_line"))
        )
    )
    if not store.is_new(PENDING_ORDERS):
        spans = compute_time_spans(
            decoded.select(F.unix_millis("arrived_at").alias("arrival")),
            "arrival",
            margin=limit,
        )

        def union_pending(
            df: DataFrame, table: Table, join_keys: DataFrame
        ) -> DataFrame:
            return df.unionByName(
                read_time_spans(store, table, "arrival", spans, join_keys),
                allowMissingColumns=True,
            )

        orders_future = batch.start(
            union_pending, orders, PENDING_ORDERS, lines.selectExpr("order_id AS id")
        )
        lines = union_pending(lines, PENDING_LINES, orders.selectExpr("id AS order_id"))
        orders = orders_future.result()
    num_chunks = 1 + batch.counts["parsed"] // MESSAGES_PER_CHUNK
    return upsert_sales(
        batch, join_orders_lines(orders, lines, limit, num_chunks), users
    )


def start_sale_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
    limit: int = WAIT_LIMIT,
    users: str | None = None,
) -> StreamingQuery:
    """Join lines to orders that arrived within `limit` of them, enrich with buyer data, and upsert the sales.

    `users` is the user job's target path and defaults to this job's `target`.
    """

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        decoded = batch.decode(messages, "order", "order_line")
        join_and_upsert_sales(
            batch, decoded, Store(batch.store.spark, users or target), limit
        )

    return start_job(
        JOB,
        read_topics(spark, source, "order", "order_line"),
        process_batch,
        target,
        interval_s,
    )


def start_unmatched_job(
    spark: SparkSession,
    orders_source: str,
    lines_source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
    limit: int = WAIT_LIMIT,
) -> StreamingQuery:
    """Track orders and lines with no match within `limit`, deleting each entry when its match arrives."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        store = batch.store
        incoming = batch.keep(_with_arrival_columns(batch_df.distinct()))
        batch.write(ARRIVALS, incoming)
        spans = (
            []
            if store.is_new(ARRIVALS)
            else compute_time_spans(incoming, "arrival", margin=limit)
        )
        stored_arrivals = read_time_spans(
            store, ARRIVALS, "arrival", spans, matching=incoming.select("order_id")
        )
        stored_unmatched = read_time_spans(
            store, UNMATCHED, "arrival", spans, matching=incoming.select("order_id")
        )
        unmatched = flag_matched_arrivals(
            incoming, incoming.unionByName(stored_arrivals), limit
        ).filter("NOT partnered")
        newly_matched = flag_matched_arrivals(stored_unmatched, incoming, limit).filter(
            "partnered"
        )
        batch.write(UNMATCHED, with_tombstones(unmatched, newly_matched))

    stream = arrivals(
        usable(stream_files(spark, orders_source, "order_info"), "order"),
        usable(stream_files(spark, lines_source, "order_detail"), "order_line"),
    )
    return start_job("unmatched", stream, process_batch, target, interval_s)
