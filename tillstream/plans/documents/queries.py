"""Queries that write to and search the employee document collections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import collections
from tillstream.parallel import Background
from tillstream.sources.history import History
from tillstream.sources.inputs import read_table
from tillstream.sources.scratch import new_scratch_path
from tillstream.sources.store import Store
from tillstream.streaming.documents import start_document_job
from tillstream.streaming.replay import replay

KEYWORD = "购物"


def document_put_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write typed and raw JSON documents with explicit IDs and return the resulting collections."""
    typed_docs = read_table(spark, data_dir, "staff_docs")
    actions = read_table(spark, data_dir, "doc_actions")
    return collections.put_documents(Store(spark, target), typed_docs, actions)


def document_bulk_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the feed of bulk upserts and deletes and return the resulting collections."""
    store = Store(spark, target)
    collections.load_documents(store, read_table(spark, data_dir, "staff_docs"))
    return collections.current_documents(
        replay(spark, start_document_job, data_dir, "doc_actions", target=store.path)
    )


def bulk_write_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the number of successful items and the failure reasons for each bulk request."""
    return collections.route_bulk_items(
        Store(spark, target), read_table(spark, data_dir, "doc_actions")
    )


def document_search_hits(
    spark: SparkSession,
    data_dir: str,
    field: str = "hobby",
    keyword: str = KEYWORD,
    index_names: Collection[str] = (),
    size: int = 10,
) -> DataFrame:
    """Return a keyword's top hits, total hit count and maximum score. Searches all collections by default."""
    return collections.search_documents(
        read_table(spark, data_dir, "staff_docs"), field, keyword, index_names, size
    )


def document_search_facets(
    spark: SparkSession, data_dir: str, field: str = "hobby", keyword: str = KEYWORD
) -> DataFrame:
    """Return the count and mean age of employees matching a keyword, grouped by gender."""
    return collections.gender_facet(
        read_table(spark, data_dir, "staff_docs"), field, keyword
    )


def all_collections_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write employee and sales collections with their own schemas, then read them back as a single DataFrame."""
    root = new_scratch_path(spark, "collections")
    history = History(spark, data_dir)
    docs_by_kind = {
        "staff": history.table("staff_docs"),
        "sale": collections.sales_to_documents(history.sales_with_buyers()),
    }
    with Background(spark) as background:
        for kind, documents in docs_by_kind.items():
            background.start(collections.write_collections, documents, root, kind)
    fields = dict.fromkeys(
        name for documents in docs_by_kind.values() for name in documents.columns
    )
    return collections.scan_collections(spark, root).select("kind", *fields)
