"""Sliding windows encoded as bitmasks.

Spark's `window()` duplicates a row for every window that contains it: thirty copies for a five-minute
window with a ten-second slide. This module groups thirty consecutive windows into a block and sets
one bit for each window in the block that contains the row. That needs at most two copies instead of
thirty, and per-window existence checks become a `bit_or`, which Spark partially aggregates before
the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, SECOND, floor_div

WINDOWS_PER_BLOCK = 30


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of `length` milliseconds, ending at every multiple of `slide`."""

    length: int = 5 * MINUTE
    slide: int = 10 * SECOND

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def overlap(self) -> int:
        """Number of windows that contain any given timestamp."""
        return self.length // self.slide

    @property
    def block_span(self) -> int:
        """Time between consecutive blocks, in milliseconds."""
        return WINDOWS_PER_BLOCK * self.slide

    def first_window(self, time_col: Column | str) -> Column:
        """Return the index of the earliest window that contains the timestamp."""
        return floor_div(time_col, self.slide) + 1

    def end_of(self, window_index: Column | str) -> Column:
        """Return the end timestamp of the window with the given index."""
        return F.try_multiply(window_index, F.lit(self.slide))

    def copy_to_windows(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Explode each row into one row per `window` index. Intended for input pre-aggregated per slide."""
        first_index = self.first_window(time_col)
        return df.withColumn(
            "window",
            F.explode(F.sequence(first_index, first_index + (self.overlap - 1))),
        )

    def spread(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Explode each row into one row per `block`, with a `mask` of the block's windows that contain it."""
        last_index = F.col("_first") + (self.overlap - 1)
        blocks = F.sequence(
            floor_div("_first", WINDOWS_PER_BLOCK),
            floor_div(last_index, WINDOWS_PER_BLOCK),
        )
        offset = f"int(_first - block * {WINDOWS_PER_BLOCK})"
        mask = f"shiftleft(1L, least({offset} + {self.overlap}, {WINDOWS_PER_BLOCK})) - shiftleft(1L, greatest({offset}, 0))"
        return (
            df.withColumn("_first", self.first_window(time_col))
            .withColumn("block", F.explode(blocks))
            .withColumn("mask", F.expr(mask))
            .drop("_first")
        )

    def each_window(self, blocks: DataFrame, mask_col: str) -> DataFrame:
        """Explode a bitmask into one row per set bit, adding its `bit` index and `window_end`."""
        return (
            blocks.withColumn(
                "bit", F.expr(f"explode(sequence(0, {WINDOWS_PER_BLOCK - 1}))")
            )
            .filter(has_window(mask_col))
            .withColumn(
                "window_end", self.end_of(F.expr(f"block * {WINDOWS_PER_BLOCK} + bit"))
            )
        )


def has_window(mask_col: str) -> Column:
    """Return whether the row's window `bit` is set in the bitmask."""
    return F.expr(f"bit_get(`{mask_col}`, bit) = 1")


def aggregate_window_mask() -> Column:
    """Aggregate the `bit` indices of a block's rows into a bitmask."""
    return F.expr("bit_or(shiftleft(1L, bit))")


def count_per_window(
    mask_col: str, weight: str = "1", size: int = WINDOWS_PER_BLOCK
) -> Column:
    """Aggregate a block's bitmasks into an array of weighted counts per window, indexed by `bit`."""
    sums = ", ".join(
        f"sum(bit_get(`{mask_col}`, {bit}) * {weight})" for bit in range(size)
    )
    return F.expr(f"array({sums})")
