"""Precomputed device activity summaries that let downstream queries avoid rescanning launches."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import seen_filter, sketches
from tillstream.operators.activity import DEVICE_DAY_KEYS, new_devices
from tillstream.schemas import text
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table

_DAILY_PARTITIONING = {"partition_by": ("log_date",)}

NEW_DEVICES = Table(
    "new_devices",
    text("mid", "log_date", "log_hour", "uid", "area", "os", "ch", "vs")
    | {"ts": "bigint"},
    **_DAILY_PARTITIONING,
)
CHANNEL_SKETCHES = Table(
    "channel_sketches",
    text("log_date", "ch") | {"sketch": "binary"},
    **_DAILY_PARTITIONING,
)
AUDIENCE_SKETCHES = Table(
    "audience_sketches", text("log_date") | {"sketch": "binary"}, **_DAILY_PARTITIONING
)
# Snapshots of the Bloom filter layers, each as of its `through` date. A run writes only the layer it inserts into.
SEEN_DEVICES_BLOOM_FILTER = Table(
    "seen_filter",
    {
        "through": "string",
        "layer": "int",
        "blocks": "bigint",
        "block": "bigint",
        "bits": "binary",
    },
    partition_by=("through",),
)


def store_new_devices(store: Store, launches: DataFrame) -> DataFrame:
    """Rebuild and return the table of each device's first-ever launch."""
    return store.reload(NEW_DEVICES, new_devices(launches))


def store_channel_sketches(
    store: Store, launches: DataFrame, days: Collection[str] | None = None
) -> None:
    """Overwrite the per-channel device sketches for the given days (default: all)."""
    store.reload(CHANNEL_SKETCHES, sketches.channel_sketches(launches), days)


def active_devices(store: Store) -> DataFrame:
    """Estimate 1-, 7- and 30-day active devices per day and channel, using only the stored sketches."""
    return sketches.estimate_active(store.read(CHANNEL_SKETCHES))


def store_audience_sketches(
    store: Store, launches: DataFrame, days: Collection[str] | None = None
) -> None:
    """Overwrite the daily audience sketches for the given days (default: all)."""
    store.reload(AUDIENCE_SKETCHES, sketches.audience_sketches(launches), days)


def audience_overlaps(store: Store) -> DataFrame:
    """Estimate the audience overlap for each pair of days, using only the stored sketches."""
    return sketches.estimate_overlaps(store.read(AUDIENCE_SKETCHES))


def count_new_devices(
    store: Store, launches: DataFrame, days: Collection[str] | None = None
) -> DataFrame:
    """Count new devices for the given days against the stored Bloom filter, and add them to the filter.

    Days must be added in chronological order, though the most recent ones may be reprocessed. Without `days`,
    the filter is rebuilt from all launches.
    """
    partitions = store.partitions(SEEN_DEVICES_BLOOM_FILTER)
    prior_partitions = [
        snapshot_date
        for snapshot_date in partitions
        if days and snapshot_date < min(days)
    ]
    if days and len(partitions) > len(prior_partitions) + 1:
        raise ValueError(f"the filter has moved on from {min(days)}; rebuild it")
    launches = launches.filter(
        F.col("log_date").isin(*days) if days else F.isnotnull("log_date")
    )
    device_days = unseen = materialize(launches.select(*DEVICE_DAY_KEYS).distinct())

    blocks = store.read(SEEN_DEVICES_BLOOM_FILTER, prior_partitions)
    layer_dates = {}
    set_bit_counts = {}
    layer_stats = blocks.groupBy("through", "layer", "blocks").agg(
        F.sum(F.bitmap_count("bits"))
    )
    for snapshot_date, layer_index, block_count, set_bit_count in sorted(
        layer_stats.collect()
    ):
        layer = seen_filter.BloomLayer(layer_index, block_count)
        layer_dates[layer], set_bit_counts[layer] = snapshot_date, set_bit_count
    for layer, snapshot_date in layer_dates.items():
        unseen = materialize(
            seen_filter.filter_unseen_devices(
                unseen, blocks.filter(F.col("through") == snapshot_date), layer
            )
        )
    unseen_count, last_day = unseen.agg(
        F.count_distinct("mid"), F.max("log_date")
    ).first()
    first_seen, updated_blocks = seen_filter.insert_device_days(
        unseen,
        blocks.drop("through"),
        seen_filter.get_layer_with_capacity(set_bit_counts, unseen_count),
    )

    snapshot_date = max(days) if days else last_day
    store.reload(
        SEEN_DEVICES_BLOOM_FILTER,
        updated_blocks.withColumn("through", F.lit(snapshot_date)),
        partitions - {*layer_dates.values()} | {snapshot_date},
    )
    device_counts = device_days.groupBy("log_date").agg(F.count("*").alias("devices"))
    return device_counts.join(
        first_seen.groupBy("log_date").agg(F.count("*").alias("new_devices")),
        "log_date",
        "left",
    ).fillna(0)
