"""Shared infrastructure for streaming jobs: checkpointed query setup and micro-batch helpers.

Job state is persisted in tables, so records are processed no matter how late they arrive. Every write is
tagged with its batch's label, which makes retries idempotent: when Spark reruns a batch after a restart,
the job reads the tables as they were before that batch and performs only the missing writes.
"""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import SECOND
from tillstream.operators.records import (
    decode,
    is_late,
    select_rejects,
    redact_personal_data,
)
from tillstream.parallel import Background
from tillstream.session import configured, get_unset_defaults
from tillstream.sources.merging import (
    KEYS_PER_LIST,
    select_winning_rows,
    lookup_stored_rows,
    stored_versions,
    with_partition_move_tombstones,
)
from tillstream.sources.store import BATCH_LABEL, Store, Table
from tillstream.tables import (
    get_high_water_mark_table,
    get_rejects_table,
    get_batch_reports_table,
)

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None
ALL_ROWS = "true"

# Applied to the query's own session while a batch is processed.
BATCH_SETTINGS = {
    # Spark disables AQE for stateful queries, but the sink's joins and writes need it to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # A batch's cached data is too short-lived to be worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Batch plans are small and have explicit filters, so inferring more filters only adds planning time.
    "spark.sql.constraintPropagation.enabled": "false",
    # Above this threshold, an IN filter is pushed down to Parquet only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
}

logger = logging.getLogger(__name__)


class MicroBatch:
    """Context for one micro-batch. Its writes run concurrently and all finish before the batch is committed."""

    def __init__(self, job: str, store: Store, actions: Background, cleanup: ExitStack):
        self.job = job
        self.store = store
        self.counts: dict[str, int] = {}
        self._actions = actions
        self._cleanup = cleanup
        self._started_at = time.monotonic()

    def start(self, action: Callable, *args) -> Future:
        """Run an action in the background. If it fails, the batch fails."""
        return self._actions.start(action, *args)

    def count(self, df: DataFrame, **stages: Column | str) -> int:
        """Return the row count, and record how many rows match each stage's condition for the batch report."""
        conditions = [
            F.expr(condition) if isinstance(condition, str) else condition
            for condition in stages.values()
        ]
        total, *counts = df.agg(F.count("*"), *map(F.count_if, conditions)).first()
        self.counts.update(zip(stages, counts))
        return total

    def keep(self, df: DataFrame, **stages: Column | str) -> DataFrame:
        """Cache `df` until the batch ends and materialize it with `count`, so joins are planned on its actual size."""
        self._cleanup.callback(df.persist().unpersist)
        return df if self.count(df, **stages) else df.limit(0)

    def write(self, table: Table, df: DataFrame) -> None:
        """Write to a table in the background. A batch may write to each table only once."""
        self.start(self.store.write, table, df)

    def wait(self) -> None:
        """Wait for all background actions started so far."""
        self._actions.wait()

    def advance(self, messages: DataFrame) -> tuple[int | None, int | None]:
        """Advance the job's high-water mark (latest arrival time) and return its value before and after this batch."""
        table = get_high_water_mark_table(self.job)
        arrivals = messages.select(F.unix_millis("arrived_at").alias("arrival"))
        combined = arrivals.unionByName(
            self.store.read(table), allowMissingColumns=True
        )
        before, after = combined.selectExpr(
            "max(horizon)", "greatest(max(horizon), max(arrival))"
        ).first()
        self.start(
            self.store.reload, table, self._one_row(F.lit(after).alias("horizon"))
        )
        return before, after

    def _one_row(self, *columns: Column) -> DataFrame:
        return self.store.spark.range(1, numPartitions=1).select(*columns)

    def screen(self, messages: DataFrame, **stages: Column | str) -> DataFrame:
        """Cache and count messages, quarantine those with a rejection `reason`, and return all of the messages."""
        messages = self.keep(
            messages, received=ALL_ROWS, failed="reason IS NOT NULL", **stages
        )
        if self.counts["failed"]:
            self.write(
                get_rejects_table(self.job),
                redact_personal_data(select_rejects(messages)),
            )
        return messages

    def decode(
        self,
        messages: DataFrame,
        *topics: str,
        refusal: Column | None = None,
        **stages: str,
    ) -> DataFrame:
        """Decode and cache messages, quarantining those that are invalid or have a non-null `refusal` reason."""
        decoded = decode(messages, *topics, refusal=refusal)
        return self.screen(
            decoded, parsed="reason IS NULL", late=is_late(*topics), **stages
        )

    def stored(self, table: Table, df: DataFrame, *columns: str) -> DataFrame:
        """Look up rows from earlier batches that match `df` on `columns`, or on the table key by default."""
        return lookup_stored_rows(self.store, table, df, *columns)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        existing: DataFrame | None = None,
        **stages: str,
    ) -> DataFrame:
        """Upsert rows that supersede their key's `existing` version; return them with that version as `previous`."""
        existing = (
            stored_versions(self.store, table, df) if existing is None else existing
        )
        upserts = self.keep(select_winning_rows(table, df, existing), **stages)
        can_move = (
            table.partition_by
            and table.partition_by[0] not in table.key
            and not self.store.is_new(table)
        )
        self.write(
            table,
            with_partition_move_tombstones(table, upserts) if can_move else upserts,
        )
        return upserts

    def accumulate(self, table: Table, deltas: DataFrame) -> None:
        """Add `deltas` (one row per key) to the stored totals. All non-key columns are summed."""
        if not self.store.is_new(table):
            deltas = self.keep(deltas)
            sum_exprs = [
                F.sum(name).alias(name)
                for name in table.schema
                if name not in table.key
            ]
            deltas = (
                deltas.unionByName(self.stored(table, deltas))
                .groupBy(*table.key)
                .agg(*sum_exprs)
            )
        self.write(table, deltas)

    def report(self, batch_id: int) -> None:
        """Wait for the batch's writes, then log and store its duration and per-stage row counts."""
        self.wait()
        duration_ms = round((time.monotonic() - self._started_at) * SECOND)
        logger.info(
            "%s, batch %d, %d ms: %s", self.job, batch_id, duration_ms, self.counts
        )
        counts = F.create_map(
            *[F.lit(part) for entry in self.counts.items() for part in entry]
        )
        report_df = self._one_row(F.lit(batch_id), F.now(), F.lit(duration_ms), counts)
        table = get_batch_reports_table(self.job)
        self.write(table, report_df.toDF(*table.schema))


def start_job(
    job: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch, DataFrame], None],
    target: str,
    interval_s: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch. Tables, reports and the checkpoint are stored under `target`."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query ID is tied to the checkpoint, so labels from a new checkpoint never collide with earlier writes.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = Store(spark, target, f"{BATCH_LABEL}{batch_id}.{query_id[:8]}")
        with configured(spark, BATCH_SETTINGS), ExitStack() as cleanup, Background(
            spark
        ) as actions:
            batch = MicroBatch(job, store, actions, cleanup)
            process_batch(batch, batch_df)
            batch.report(batch_id)

    trigger = (
        {"availableNow": True}
        if interval_s is AVAILABLE_NOW
        else {"processingTime": f"{interval_s} seconds"}
    )
    writer = (
        stream.writeStream.queryName(f"{job} -> {target}")
        .outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{target}/_checkpoints/{job}")
        .trigger(**trigger)
    )
    # The query clones the session on start, so the caller's settings can be restored afterwards.
    with configured(stream.sparkSession, get_unset_defaults(stream.sparkSession)):
        return writer.start()
