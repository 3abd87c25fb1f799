"""End-to-end pipelines from raw feeds to result tables. Each stage checkpoints and resumes independently."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.streaming.active_devices import start_dau_job
from tillstream.streaming.alerts import start_alert_job
from tillstream.streaming.ingest import start_change_ingest, start_log_ingest
from tillstream.streaming.orders import start_gmv_job
from tillstream.streaming.runner import AVAILABLE_NOW
from tillstream.streaming.sales import start_sale_job
from tillstream.streaming.users import start_user_job

# The first stage ingests the feed and publishes topics; the rest consume them. Only one instance of a stage
# can run per target at a time, so use `logs` or `changes` to stream several outputs from the same feed.
CHAINS: dict[str, tuple[Callable[..., StreamingQuery], ...]] = {
    "active-devices": (start_log_ingest, start_dau_job),
    "alerts": (start_log_ingest, start_alert_job),
    "revenue": (start_change_ingest, start_gmv_job),
    "sales": (start_change_ingest, start_user_job, start_sale_job),
    "logs": (start_log_ingest, start_dau_job, start_alert_job),
    "changes": (start_change_ingest, start_gmv_job, start_user_job, start_sale_job),
}


def run_chain(
    spark: SparkSession, chain: str, source: str, target: str, follow: bool = False
) -> list[StreamingQuery]:
    """Run a chain's stages sequentially on all available data, so each sees the full upstream output.

    With `follow`, then restart all stages at their default trigger intervals and return the running queries.
    """
    ingest, *consumers = CHAINS[chain]
    stages = [(ingest, source), *[(consumer, target) for consumer in consumers]]
    for start_stage, stage_source in stages:
        start_stage(spark, stage_source, target, AVAILABLE_NOW).awaitTermination()
    return (
        [
            start_stage(spark, stage_source, target)
            for start_stage, stage_source in stages
        ]
        if follow
        else []
    )
