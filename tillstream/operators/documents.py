"""Validate and resolve write actions on employee document collections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import safe_partition_name
from tillstream.operators.keyed import first_row_per_key, latest
from tillstream.operators.records import read_json, record_fields
from tillstream.schemas import DOCUMENT_KEY, EMPLOYEE

FAILURE_REASONS = {
    "bad_op": "the operation is neither index nor delete",
    "bad_address": "the collection or the type is missing, or the id of a delete",
    "bad_json": "the document is not one JSON object",
    "bad_field": "age is not a 32-bit integer, or balance is not a number",
}


def validate_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate actions, parse their document fields, and add an `outcome` and a `failed` flag."""
    is_delete = F.col("op") == "delete"
    type_mismatches = [
        F.isnull(name) & F.col("record")[name].isNotNull()
        for name in ("age", "balance")
    ]
    outcome = (
        F.when(F.expr("op IS NULL OR op NOT IN ('index', 'delete')"), "bad_op")
        .when(
            F.isnull("index_name")
            | F.isnull("doc_type")
            | (is_delete & F.isnull("doc_id")),
            "bad_address",
        )
        .when(is_delete, "deleted")
        .when(F.isnull("record"), "bad_json")
        .when(F.greatest(*type_mismatches), "bad_field")
        .when(F.isnull("doc_id"), "appended")
        .otherwise("indexed")
    )
    return (
        read_json(first_row_per_key(actions, ["seq"], ["bulk_id"]), "doc", EMPLOYEE)
        .withColumns(record_fields(EMPLOYEE))
        .withColumn("outcome", outcome)
        .withColumn("failed", F.col("outcome").isin(*FAILURE_REASONS))
        .drop("record")
    )


def failed_items(validated_actions: DataFrame) -> DataFrame:
    """Return the failed actions with an `error` code and a human-readable `reason`."""
    reasons = F.map_from_arrays(
        F.lit(list(FAILURE_REASONS)), F.lit(list(FAILURE_REASONS.values()))
    )
    return validated_actions.filter("failed").withColumns(
        {"error": F.col("outcome"), "reason": reasons[F.col("outcome")]}
    )


def with_collection(documents: DataFrame) -> DataFrame:
    """Add the `collection` partition column, derived from `index_name`."""
    return documents.withColumn("collection", safe_partition_name(F.col("index_name")))


def build_initial_documents(documents: DataFrame) -> DataFrame:
    """Convert typed documents to stored rows with a null `seq`, so any action on the same key supersedes them."""
    default_metadata = {
        "seq": F.lit(None),
        "auto_id": F.lit(None),
        "deleted": F.lit(False),
    }
    return with_collection(documents).withColumns(default_metadata)


def get_latest_mutations(validated_actions: DataFrame) -> DataFrame:
    """Return the latest successful action per document key as a stored row. All writes without an ID are kept."""
    mutations = validated_actions.filter("NOT failed").withColumns(
        {
            "auto_id": F.expr("if(doc_id IS NULL, seq, NULL)"),
            "deleted": F.expr("outcome = 'deleted'"),
        }
    )
    return with_collection(latest(mutations, [*DOCUMENT_KEY, "auto_id"], ["seq"]))


def get_latest_puts(typed_writes: DataFrame, validated_actions: DataFrame) -> DataFrame:
    """Return the latest document and its `version` per key, applying typed writes before JSON writes."""
    writes = typed_writes.withColumn("form", F.lit("typed")).unionByName(
        validated_actions.filter("outcome = 'indexed'").select(
            *DOCUMENT_KEY, *EMPLOYEE, "seq", F.lit("json").alias("form")
        ),
        allowMissingColumns=True,
    )
    return (
        writes.groupBy(*DOCUMENT_KEY)
        .agg(
            F.max(F.struct("seq", "form", *EMPLOYEE)).alias("last"),
            F.count("*").alias("version"),
        )
        .select(*DOCUMENT_KEY, "last.*", "version")
    )


def build_bulk_report(validated_actions: DataFrame) -> DataFrame:
    """Report the item count, first sequence number and total request size per bulk request and outcome."""
    return (
        validated_actions.groupBy("bulk_id", "outcome", "failed")
        .agg(F.count("*").alias("item_count"), F.min("seq").alias("first_seq"))
        .withColumn(
            "bulk_size", F.sum("item_count").over(Window.partitionBy("bulk_id"))
        )
    )
