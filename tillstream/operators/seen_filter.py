"""A distributed, scalable Bloom filter of device IDs (Almeida et al., 2007).

Each layer consists of 4 KB blocks, stored one per row. Hashing a device ID selects its block and the bits within it.
When a layer reaches capacity, a larger one with more bits per device is added. This keeps the false positive rate
(new devices reported as already seen) below 1% however large the filter grows.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.keyed import skew_safe_join

BLOCK_BITS = 32_768
_BLOCK_KEYS = ["layer", "blocks", "block"]


class BloomLayer(NamedTuple):
    """A Bloom filter layer, defined by its 0-based number and its block count."""

    number: int
    blocks: int

    @property
    def capacity(self) -> int:
        """Device capacity at a false positive rate of 0.5% for the first layer, scaled by 0.4 for each later one."""
        return self.blocks * BLOCK_BITS // (11 + 2 * self.number)

    @property
    def probes(self) -> int:
        """Number of hash functions, each of which sets one bit per device."""
        return 7 + self.number

    def devices(self, set_bit_count: int) -> float:
        """Estimate the number of devices in the layer from the number of set bits."""
        total_bits = self.blocks * BLOCK_BITS
        return -total_bits / self.probes * math.log1p(-set_bit_count / total_bits)


def get_layer_with_capacity(
    set_bit_counts: dict[BloomLayer, int], num_devices: int
) -> BloomLayer:
    """Return the last layer if it has capacity for `num_devices` more devices, otherwise a new layer."""
    last = max(set_bit_counts, default=BloomLayer(-1, 0))
    if (
        set_bit_counts
        and last.devices(set_bit_counts[last]) + num_devices <= last.capacity
    ):
        return last
    return BloomLayer(
        last.number + 1,
        max(
            1,
            2 * last.blocks,
            math.ceil(num_devices / BloomLayer(last.number + 1, 1).capacity),
        ),
    )


def _with_bit_positions(devices: DataFrame, layer: BloomLayer) -> DataFrame:
    """Add the block that each `mid` hashes to in `layer`, and its bit `positions` within that block."""
    positions = ", ".join(
        f"pmod(xxhash64(mid, {layer.number}, {probe}), {BLOCK_BITS})"
        for probe in range(layer.probes)
    )
    block = f"pmod(xxhash64(mid), {layer.blocks}) AS block"
    return devices.selectExpr(
        "*",
        f"{layer.number} AS layer",
        f"{layer.blocks}L AS blocks",
        block,
        f"array({positions}) AS positions",
    )


def _has_unset_bit() -> Column:
    byte = "int(conv(hex(substr(bits, int(at div 8) + 1, 1)), 16, 10))"
    return F.expr(
        f"bits IS NULL OR exists(positions, at -> bit_get({byte}, int(at % 8)) = 0)"
    )


def filter_unseen_devices(
    devices: DataFrame, blocks: DataFrame, layer: BloomLayer
) -> DataFrame:
    """Return the rows whose `mid` is definitely absent from the given Bloom filter layer."""
    return (
        skew_safe_join(_with_bit_positions(devices, layer), blocks, _BLOCK_KEYS)
        .filter(_has_unset_bit())
        .select(devices.columns)
    )


def insert_device_days(
    device_days: DataFrame, blocks: DataFrame, layer: BloomLayer
) -> tuple[DataFrame, DataFrame]:
    """Insert distinct (`log_date`, `mid`) rows into a layer in date order.

    Return the rows whose `mid` is definitely absent from earlier days of the input, and the layer's updated blocks.
    """
    hashed = _with_bit_positions(device_days, layer)
    daily_bitmaps = (
        hashed.withColumn("position", F.explode("positions"))
        .groupBy(*_BLOCK_KEYS, "log_date")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
    )
    preceding_days = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bitmaps = daily_bitmaps.withColumn(
        "bits", F.bitmap_or_agg("bits").over(preceding_days)
    )
    unseen = (
        skew_safe_join(hashed, prior_bitmaps, [*_BLOCK_KEYS, "log_date"])
        .filter(_has_unset_bit())
        .select(device_days.columns)
    )
    all_bitmaps = blocks.filter(F.col("layer") == layer.number).unionByName(
        daily_bitmaps.drop("log_date")
    )
    return unseen, all_bitmaps.groupBy(*_BLOCK_KEYS).agg(
        F.bitmap_or_agg("bits").alias("bits")
    )
