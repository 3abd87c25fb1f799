"""Streaming job that applies bulk upserts and deletes to the document collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.documents import (
    validate_actions,
    failed_items,
    get_latest_mutations,
)
from tillstream.sources.inputs import stream_files
from tillstream.streaming.runner import MicroBatch, start_job
from tillstream.tables import DOCUMENTS, FAILED_ITEMS


def _apply_mutations(batch: MicroBatch, actions: DataFrame) -> None:
    validated = batch.keep(
        validate_actions(actions), written="NOT failed", failed="failed"
    )
    batch.write(DOCUMENTS, get_latest_mutations(validated))
    batch.write(FAILED_ITEMS, failed_items(validated))


def start_document_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = 5
) -> StreamingQuery:
    """Apply actions to the collections under `target` by sequence number, regardless of arrival order.

    Failed actions are recorded with their errors and do not block other actions.
    """
    return start_job(
        "documents",
        stream_files(spark, source, "doc_actions"),
        _apply_mutations,
        target,
        interval_s,
    )
