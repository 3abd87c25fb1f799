"""Document collections: write and search employees, export sales, and read all kinds with a merged schema."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.documents import (
    build_bulk_report,
    validate_actions,
    failed_items,
    with_collection,
    build_initial_documents,
    get_latest_puts,
)
from tillstream.operators.sales import sale_fields
from tillstream.operators.search import (
    get_top_hits,
    match_text,
    score_matches,
    terms_facet,
)
from tillstream.parallel import Background
from tillstream.schemas import (
    DOCUMENT_KEY,
    DOCUMENT_ACTION,
    EMPLOYEE,
    SALE_SCHEMA,
    text,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table
from tillstream.tables import DOCUMENTS, FAILED_ITEMS

SALE_COLLECTION_PREFIX = "sale_detail_"
SALE_DOC_TYPE = "_doc"

PUT_DOCUMENTS = Table(
    "put_documents",
    DOCUMENT_KEY | EMPLOYEE | {"version": "bigint"} | text("form", "collection"),
    partition_by=("collection",),
    key=tuple(DOCUMENT_KEY),
)
ACCEPTED_ITEMS = Table(
    "accepted_items", DOCUMENT_ACTION | text("outcome"), key=("seq",)
)
SALE_EXPORT = Table(
    "sale_export",
    SALE_SCHEMA | {"sku_price": "double", "index_name": "string"},
    partition_by=("index_name",),
    format="json",
)
EXPORT_REPORT = Table(
    "sale_export_report", {"index_name": "string", "documents": "bigint"}
)


def load_documents(store: Store, documents: DataFrame) -> None:
    """Load existing documents into the bulk job's collections. Idempotent."""
    store.write(DOCUMENTS, build_initial_documents(documents))


def current_documents(store: Store) -> DataFrame:
    """Return the bulk job's non-deleted documents, each with the sequence number of its last write."""
    return (
        store.read(DOCUMENTS)
        .filter("NOT deleted")
        .select(*DOCUMENT_KEY, "seq", *EMPLOYEE)
    )


def put_documents(
    store: Store, typed_documents: DataFrame, actions: DataFrame
) -> DataFrame:
    """Upsert typed documents, then JSON documents with an explicit ID, and return the full table."""
    validated_actions = materialize(validate_actions(actions.filter("op = 'index'")))
    with Background(store.spark) as background:
        background.start(store.write, FAILED_ITEMS, failed_items(validated_actions))
        store.write(
            PUT_DOCUMENTS,
            with_collection(get_latest_puts(typed_documents, validated_actions)),
        )
    return store.read(PUT_DOCUMENTS).drop("collection")


def route_bulk_items(store: Store, actions: DataFrame) -> DataFrame:
    """Write accepted and failed actions to separate tables, and report the outcomes of each bulk request."""
    validated_actions = materialize(validate_actions(actions))
    with Background(store.spark) as background:
        background.start(store.write, FAILED_ITEMS, failed_items(validated_actions))
        store.write(ACCEPTED_ITEMS, validated_actions.filter("NOT failed"))
    return build_bulk_report(validated_actions)


def _filter_by_index_names(
    documents: DataFrame, index_names: Collection[str]
) -> DataFrame:
    return (
        documents.filter(F.col("index_name").isin(*index_names))
        if index_names
        else documents
    )


def search_documents(
    documents: DataFrame,
    field: str,
    keyword: str,
    index_names: Collection[str] = (),
    size: int = 10,
) -> DataFrame:
    """Return a keyword's top hits in the given collections (default: all), with the total hit count and max score."""
    scored = score_matches(
        _filter_by_index_names(documents, index_names), field, keyword, "index_name"
    )
    return get_top_hits(scored, list(DOCUMENT_KEY), size).select(
        "rank", *DOCUMENT_KEY, "score", *EMPLOYEE, "total", "max_score"
    )


def gender_facet(
    documents: DataFrame,
    field: str,
    keyword: str,
    index_names: Collection[str] = (),
    size: int = 10,
) -> DataFrame:
    """Return the most frequent genders among a keyword's hits, each with its document count and average age."""
    hits = match_text(_filter_by_index_names(documents, index_names), field, keyword)
    facet = terms_facet(hits, [], "gender", size, F.avg("age").alias("avg_age"))
    return facet.select("gender", "rank", "doc_count", "avg_age")


def sales_to_documents(sales: DataFrame) -> DataFrame:
    """Convert sales to documents in daily collections, keyed by order line ID."""
    return sales.select(
        F.concat(F.lit(SALE_COLLECTION_PREFIX), "dt").alias("index_name"),
        F.lit(SALE_DOC_TYPE).alias("doc_type"),
        F.col("order_detail_id").alias("doc_id"),
        *sale_fields(),
    )


def export_sales(store: Store, sales: DataFrame) -> DataFrame:
    """Export sales as JSON Lines, partitioned by daily collection, and return the exported lines."""
    store.reload(SALE_EXPORT, sales_to_documents(sales))
    json_lines = store.read(
        replace(SALE_EXPORT, schema=text("doc", "index_name"), format="text")
    )
    store.reload(
        EXPORT_REPORT,
        json_lines.groupBy("index_name").agg(F.count("*").alias("documents")),
    )
    return json_lines.select(
        "index_name",
        F.lit(SALE_DOC_TYPE).alias("doc_type"),
        F.get_json_object("doc", "$.order_detail_id").alias("doc_id"),
        F.size(F.json_object_keys("doc")).alias("field_count"),
        "doc",
    )


def write_collections(documents: DataFrame, root: str, kind: str) -> None:
    """Write keyed documents of one kind with their own schema, partitioned by collection."""
    path = f"{root}/kind={kind}"
    with_collection(documents).hint("rebalance", "collection").write.partitionBy(
        "collection"
    ).parquet(path)
    # Write an empty file so readers can infer this kind's schema even when it has no documents.
    documents.limit(0).write.parquet(f"{path}/collection=-")


def scan_collections(spark: SparkSession, root: str) -> DataFrame:
    """Read all documents under `root` with a merged schema; fields belonging to other kinds are null."""
    documents = spark.read.option("mergeSchema", "true").parquet(root)
    return documents.select(
        "kind",
        *[name for name in documents.columns if name not in ("kind", "collection")],
    )
