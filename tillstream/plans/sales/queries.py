"""Sales queries: building and maintaining the sales table, reporting and keyword search."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import sale_search
from tillstream.jobs.backfills import backfill_sales
from tillstream.jobs.collections import export_sales
from tillstream.jobs.maintenance import repair_buyers
from tillstream.models.recommendations import recommend_products
from tillstream.operators import sales
from tillstream.operators.baskets import find_frequent_itemsets
from tillstream.operators.search import match_text, paginate_hits, score_matches
from tillstream.parallel import Background
from tillstream.plans import HOLDOUT_START
from tillstream.sources.history import History
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store
from tillstream.streaming.replay import replay, replay_chain, replay_in_order
from tillstream.streaming.sales import (
    ARRIVAL,
    UNMATCHED,
    start_sale_job,
    start_unmatched_job,
)
from tillstream.streaming.users import start_user_job
from tillstream.streaming.watermarked import start_watermarked_sale_job
from tillstream.tables import SALES

KEYWORD = "red 手机"


def sale_detail_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales table by replaying users, then joining orders and lines that arrive within five minutes."""
    store = replay(spark, start_user_job, data_dir, "topic_messages", target=target)
    replay(spark, start_sale_job, data_dir, "topic_messages", target=store.path)
    return store.read(SALES).select(*sales.sale_fields())


def watermarked_sale_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales table with a watermarked stream-stream join backed by Spark's state store."""
    store = replay(spark, start_user_job, data_dir, "topic_messages", target=target)
    replay_in_order(
        spark,
        start_watermarked_sale_job,
        data_dir,
        "order",
        "order_line",
        target=store.path,
    )
    return store.read(SALES).select(*sales.sale_fields())


def changes_to_sale_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales table end to end from the change log, via three topics and the user table."""
    store = replay_chain(spark, "sales", data_dir, "change_entries", target)
    return store.read(SALES).select(*sales.sale_fields())


def unmatched_orders_lines_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the orders and lines still unmatched after five minutes, which the sale job silently drops."""
    store = replay(
        spark,
        start_unmatched_job,
        data_dir,
        "order_info",
        "order_detail",
        target=target,
    )
    return store.read(UNMATCHED).select(*ARRIVAL)


def sale_detail_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the sales table with no wait limit, flagging the sales that the streaming job would miss."""
    sales_df = backfill_sales(Store(spark, target), History(spark, data_dir))
    return sales_df.select(
        *sales.sale_fields(), sales.exceeds_wait_limit().alias("beyond_limit")
    )


def sale_buyer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales with point-in-time buyer attributes, then repair the stale rows."""
    store = Store(spark)
    history = History(spark, data_dir)
    store.reload(
        SALES,
        sales.enrich_sales_point_in_time(history.sales(), history.user_messages()),
    )
    return repair_buyers(store, history.users())


def sale_bulk_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all sales as JSON documents for bulk loading into a search store's daily collections."""
    return export_sales(
        Store(spark, target), History(spark, data_dir).sales_with_buyers()
    )


def order_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders and lines match within one five-second batch and which must be buffered."""
    history = History(spark, data_dir)
    return sales.pair_orders_lines(history.order_messages(), history.line_messages())


def line_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each wait limit would match or drop, to help tune the sale job's limit."""
    history = History(spark, data_dir)
    return sales.profile_wait_limits(history.raw_orders(), history.lines())


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order totals that differ from their lines, orders without lines and lines without an order."""
    history = History(spark, data_dir)
    return sales.reconcile_totals(history.orders(), history.lines())


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each day."""
    return sales.get_top_products(History(spark, data_dir).sales())


def product_buyer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age and gender distribution of each product's buyers."""
    return sales.compute_buyer_demographics(
        History(spark, data_dir).sales_with_buyers()
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return find_frequent_itemsets(History(spark, data_dir).sales())


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    start: str = HOLDOUT_START,
    target: str | None = None,
) -> DataFrame:
    """Recommend ten products each buyer has not yet purchased, training on the sales before `start`."""
    return recommend_products(
        Store(spark, target), History(spark, data_dir).sales(), start
    )


def sale_match_scores(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD, page_size: int = 5
) -> DataFrame:
    """Score, rank and paginate each day's sales whose product name matches `keyword`."""
    sales_df = (
        History(spark, data_dir).sales().select("order_detail_id", "dt", "sku_name")
    )
    return paginate_hits(
        score_matches(sales_df, "sku_name", keyword, "dt"),
        ["dt"],
        "order_detail_id",
        page_size,
    )


def sale_match_facets(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Count each day's sales matching `keyword` by buyer gender and exact age."""
    return sale_search.buyer_facets(
        match_text(History(spark, data_dir).sales_with_buyers(), "sku_name", keyword)
    )


def sale_term_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the daily token tables over product names and return each token's statistics."""
    return sale_search.index_sales(
        Store(spark, target), History(spark, data_dir).sales_with_buyers()
    )


def sale_detail_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run each stored search request, returning total hits, age and gender shares, and one row per sale on its page.

    A request with an empty page yields one row with a null rank. The responses and their sales are written as JSON.
    """
    store = Store(spark, target)
    history = History(spark, data_dir)
    requests = history.table("search_requests")
    index = sale_search.build_index_for_requests(
        materialize(sale_search.requested_sales(history, requests)), requests
    )
    summaries, pages = sale_search.execute_searches(index, requests)
    with Background(spark) as background:
        background.start(
            store.reload, sale_search.RESPONSES, sale_search.format_responses(summaries)
        )
        pages = store.reload(sale_search.RESPONSE_PAGES, pages)
    return summaries.join(
        pages.select("request_id", "rank", "order_detail_id"), "request_id", "left"
    )
