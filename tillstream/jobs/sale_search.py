"""Keyword search over a day's sales, returning the hit count, buyer age and gender shares, and a page of results.

Searches run against an inverted index. For closed days the index is persisted, so a search reads only matching
sales instead of scanning every product name. Otherwise it is built for the query tokens in a single scan.
"""

import datetime
import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import order_day_hour, parse_date
from tillstream.functions.text import bm25, tokens
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.ordered import rank_top_rows
from tillstream.operators.sales import (
    age_shares,
    enrich_sales,
    gender_shares,
    project_sales,
    sale_fields,
)
from tillstream.operators.search import (
    relevance_order,
    postings,
    compute_term_statistics,
    terms_facet,
)
from tillstream.schemas import SALE_SCHEMA, to_ddl, text
from tillstream.sources.history import History
from tillstream.sources.merging import read_matching
from tillstream.sources.scratch import materialize
from tillstream.sources.store import INCREMENT_PREFIX, Store, Table
from tillstream.tables import SALES

# Maximum number of buckets per facet.
FACET_SIZES = {"gender": 10, "age": 100}

# Chart title -> share column -> display label.
CHARTS = {
    "Buyers by age": {
        "age_under_20": "Under 20",
        "age_20_to_29": "20 to 29",
        "age_30_up": "30 and over",
    },
    "Buyers by gender": {"male": "Male", "female": "Female"},
}

_BUYER_FIELDS = {"user_gender": "string", "user_age": "int"}

# Buyer gender and age are denormalized into the postings, so only the sales on the requested page are fetched.
POSTINGS = Table(
    "sale_postings",
    text("dt", "token", "order_detail_id")
    | _BUYER_FIELDS
    | dict.fromkeys(("frequency", "ordinal", "length"), "int"),
    partition_by=("dt",),
    sort_by=("token",),
)
TERMS = Table(
    "sale_terms",
    text("dt", "token")
    | dict.fromkeys(("sale_count", "occurrences", "day_sales"), "bigint")
    | dict.fromkeys(("mean_length", "idf"), "double"),
    partition_by=("dt",),
    sort_by=("token",),
)
# The sale table directories each day's index was built from, used to detect a stale index.
INDEXED_FOLDERS = Table("indexed_folders", text("dt", "folder"), partition_by=("dt",))
RESPONSES = Table(
    "search_responses",
    {
        "request_id": "bigint",
        "error": "string",
        "total": "bigint",
        "stat": "array<struct<title string, options array<struct<name string, value double>>>>",
    },
    format="json",
)
RESPONSE_PAGES = Table(
    "search_pages",
    {"request_id": "bigint", "rank": "bigint"}
    | SALE_SCHEMA
    | {"sku_price": "double"}
    | text("es_metadata_id"),
    format="json",
)

# Requests are joined to ranked hits on rank buckets of this size, to spread a very large page across tasks.
_RANKS_PER_BUCKET = 256
_SEARCH_KEY = ["dt", "terms"]
_SALE_KEY = ["dt", "order_detail_id"]


class SaleIndex(NamedTuple):
    """Sales with the postings and term statistics of their product names."""

    sales: DataFrame
    postings: DataFrame
    terms: DataFrame


class SearchResults(NamedTuple):
    """Search output: `summaries` has one row per request, and `pages` has one row per sale on a request's page."""

    summaries: DataFrame
    pages: DataFrame


def _build_postings(sales: DataFrame) -> DataFrame:
    return postings(sales, "sku_name", "dt", "order_detail_id", *_BUYER_FIELDS)


def _compute_term_statistics(postings_df: DataFrame) -> DataFrame:
    column_mapping = {"doc_count": "sale_count", "collection_docs": "day_sales"}
    return compute_term_statistics(postings_df, "dt").withColumnsRenamed(column_mapping)


def _extract_query_tokens(requests: DataFrame) -> DataFrame:
    return requests.select(
        F.col("req_date").alias("dt"), F.explode(tokens("keyword")).alias("token")
    ).distinct()


def _sale_folders(paths: Iterable[str]) -> set[tuple[str, str]]:
    """Extract (day, increment directory) pairs from the paths that belong to the sale table."""
    matches = (
        re.search(rf"/{SALES.name}/({INCREMENT_PREFIX}[^/]+)/dt=([^/]+)", path)
        for path in paths
    )
    return {(match[2], match[1]) for match in matches if match}


def index_sales(
    store: Store, sales: DataFrame, days: Collection[str] | None = None
) -> DataFrame:
    """Rebuild the stored index for `days` (all days by default) and return the term statistics."""
    term_stats = store.reload(
        TERMS,
        _compute_term_statistics(store.reload(POSTINGS, _build_postings(sales), days)),
        days,
    )
    folders = store.spark.createDataFrame(
        sorted(_sale_folders(sales.inputFiles())), to_ddl(INDEXED_FOLDERS.schema)
    )
    store.reload(INDEXED_FOLDERS, folders.coalesce(1), days)
    return term_stats


def load_stored_index(
    store: Store, requests: DataFrame, days: Collection[str]
) -> SaleIndex:
    """Load the stored index entries for the query tokens on `days`. Raises if any day's index is stale."""
    indexed_folders = set(map(tuple, store.read(INDEXED_FOLDERS, days).collect()))
    if stale_days := sorted(
        {day for day, _ in indexed_folders ^ _sale_folders(store.folders(SALES, days))}
    ):
        raise ValueError(
            f"the sales of {', '.join(stale_days)} have not been indexed since they were last written"
        )
    query_tokens = _extract_query_tokens(requests).select("token")
    postings_df, term_stats = (
        read_matching(store, table, query_tokens, days) for table in (POSTINGS, TERMS)
    )
    return SaleIndex(store.read(SALES, days), postings_df, term_stats)


def build_index_for_requests(sales: DataFrame, requests: DataFrame) -> SaleIndex:
    """Build an index for only the query tokens, in a single scan of the product names."""
    query_tokens = _extract_query_tokens(requests).withColumn("asked", F.lit(True))
    postings_df = materialize(
        skew_safe_join(_build_postings(sales), query_tokens, ["dt", "token"]).filter(
            "asked OR ordinal = 0"
        )
    )
    return SaleIndex(
        sales, postings_df.filter("asked"), _compute_term_statistics(postings_df)
    )


def requested_sales(history: History, requests: DataFrame) -> DataFrame:
    """Return the sales on the requested dates, enriched with buyer fields."""
    order_date = order_day_hour("create_time")["create_date"]
    orders = skew_safe_join(
        history.raw_orders().withColumn("req_date", order_date),
        requests.select("req_date"),
        ["req_date"],
        "left_semi",
    )
    return enrich_sales(project_sales(orders, history.lines()), history.users()).select(
        *SALE_SCHEMA
    )


def buyer_facets(hits: DataFrame) -> DataFrame:
    """Return daily hit counts for the most frequent buyer genders and exact ages."""
    counts = hits.groupBy("dt", "user_gender", "user_age").agg(
        F.count("*").alias("sales")
    )
    gender_facet, age_facet = (
        terms_facet(counts, ["dt"], f"user_{facet}", size, weight="sales").selectExpr(
            "dt",
            f"'{facet}' AS facet",
            f"string(user_{facet}) AS bucket",
            "doc_count AS hits",
            "rank",
        )
        for facet, size in FACET_SIZES.items()
    )
    return gender_facet.unionByName(age_facet)


def _validate_requests(requests: DataFrame) -> DataFrame:
    error = F.when(F.isnull(parse_date("req_date")), "bad_date").when(
        F.expr("(startpage >= 1 AND page_size >= 0) IS NOT TRUE"), "bad_page"
    )
    return requests.select(
        "request_id",
        error.alias("error"),
        F.when(F.isnull(error), F.col("req_date")).alias("dt"),
        F.sort_array(F.array_distinct(tokens("keyword"))).alias("terms"),
        F.expr("(bigint(startpage) - 1) * page_size AS skipped"),
        "page_size",
    )


def _scored_hits(index: SaleIndex, searches: DataFrame) -> DataFrame:
    """Return the sales matching each distinct search, with their BM25 `score` and buyer gender and age."""
    query_terms = searches.withColumn("token", F.explode("terms")).join(
        index.terms, ["dt", "token"]
    )
    term_score = bm25(
        F.col("idf"), F.col("frequency"), F.col("length"), F.col("mean_length")
    )
    return (
        skew_safe_join(index.postings, query_terms, ["dt", "token"], "inner").groupBy(
            *_SEARCH_KEY, "order_detail_id", *_BUYER_FIELDS
        )
        # Decimal sums are order-independent, which keeps the ranking deterministic across task retries.
        .agg(F.sum(term_score.cast("decimal(28,18)")).alias("score"))
    )


def _summarize_hits(hits: DataFrame) -> DataFrame:
    """Compute each search's `total` hit count and the age and gender shares over all its hits."""
    grouped_hits = hits.withColumn("sale_count", F.lit(1)).groupBy(*_SEARCH_KEY)
    return grouped_hits.agg(
        F.count("*").alias("total"), *age_shares(), *gender_shares()
    )


def _paginate_hits(
    summaries: DataFrame, hits: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the sales on each request's page with their `rank`. Only deeply paginated searches need a full sort."""
    page_bounds = summaries.filter("page_size > 0 AND skipped < total")
    page_bounds = page_bounds.selectExpr(
        "request_id",
        *_SEARCH_KEY,
        "skipped",
        "least(skipped + page_size, total) AS depth",
    )
    ranked_hits = rank_top_rows(
        hits.drop(*_BUYER_FIELDS),
        _SEARCH_KEY,
        relevance_order("order_detail_id"),
        page_bounds,
    )
    rank_buckets = F.expr(
        f"explode(sequence(skipped div {_RANKS_PER_BUCKET}, (depth - 1) div {_RANKS_PER_BUCKET}))"
    )
    ranked_hits = ranked_hits.withColumn(
        "stretch", F.expr(f"(rank - 1) div {_RANKS_PER_BUCKET}")
    )
    candidates = skew_safe_join(
        page_bounds.withColumn("stretch", rank_buckets),
        ranked_hits,
        [*_SEARCH_KEY, "stretch"],
        "inner",
    )
    return skew_safe_join(
        candidates.filter("rank > skipped AND rank <= depth"), sales, _SALE_KEY, "inner"
    ).select(
        "request_id",
        F.col("rank").cast("bigint"),
        *sale_fields(),
        F.col("order_detail_id").alias("es_metadata_id"),
    )


def execute_searches(index: SaleIndex, requests: DataFrame) -> SearchResults:
    """Return each request's `total`, age and gender shares and result page, or its `error` if it is invalid.

    The total and shares cover all hits. Requests with the same day and tokens are deduplicated into one search.
    """
    validated = _validate_requests(requests)
    hits = materialize(
        _scored_hits(
            index, validated.filter("error IS NULL").select(*_SEARCH_KEY).distinct()
        )
    )
    summaries = materialize(
        skew_safe_join(validated, _summarize_hits(hits), _SEARCH_KEY)
    )
    share_cols = [name for chart in CHARTS.values() for name in chart]
    return SearchResults(
        summaries.selectExpr(
            "request_id",
            "error",
            "if(error IS NULL, coalesce(total, 0), NULL) AS total",
            *share_cols,
        ),
        _paginate_hits(summaries, hits, index.sales),
    )


def format_responses(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the dashboard's nested response schema, with `total` and `stat`."""

    def build_chart(title: str, labels: dict[str, str]) -> Column:
        options = [
            F.struct(F.lit(label).alias("name"), F.col(name).alias("value"))
            for name, label in labels.items()
        ]
        return F.struct(F.lit(title).alias("title"), F.array(*options).alias("options"))

    charts = F.array(*[build_chart(title, labels) for title, labels in CHARTS.items()])
    return summaries.select("request_id", "error", "total", charts.alias("stat"))


def sale_detail_search(
    store: Store,
    date: str,
    keyword: str,
    page_number: int = 1,
    size: int = 5,
    indexed: bool = False,
) -> SearchResults:
    """Return one search's `total`, `stat` and sorted page. Reads only that day, via the stored index if `indexed`."""
    if page_number < 1 or size < 0:
        raise ValueError("pages are numbered from 1 and cannot have a negative size")
    date = datetime.date.fromisoformat(date).isoformat()
    fields = {
        "req_date": date,
        "startpage": page_number,
        "page_size": size,
        "keyword": keyword,
    }
    request = store.spark.range(1, numPartitions=1).toDF("request_id")
    request = request.withColumns(
        {name: F.lit(value) for name, value in fields.items()}
    )
    index = (
        load_stored_index(store, request, [date])
        if indexed
        else build_index_for_requests(store.read(SALES, [date]), request)
    )
    summary, page = execute_searches(index, request)
    return SearchResults(
        format_responses(summary).select("total", "stat"),
        page.orderBy("rank").drop("request_id", "rank"),
    )
