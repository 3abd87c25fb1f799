"""Market basket analysis: products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.keyed import skew_safe_join
from tillstream.sources.scratch import materialize

# A prefix's projected database is mined in a single task only if it has fewer items than this.
MAX_LOCAL_ITEMS = 2_000_000


def find_frequent_itemsets(
    sales: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products, with their support and lift.

    Infrequent products are filtered out before baskets are built, so basket size is bounded by the number
    of frequent products. Mining uses PrefixSpan over single-element sequences: unlike FP-growth, it stops
    at `max_size` and keeps splitting a hot product's projected database until each part fits in a task.
    """
    order_items = materialize(
        sales.filter("sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    )
    basket_count = order_items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    frequent_items = materialize(
        order_items.groupBy("sku_id")
        .agg(F.count("*").alias("own"))
        .filter(F.col("own") >= min_count)
    )
    baskets = materialize(
        skew_safe_join(order_items, frequent_items, ["sku_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.array(F.collect_list("sku_id")).alias("sequence"))
        .filter("size(sequence[0]) > 1")
        .select("sequence")
    )
    # PrefixSpan converts relative support back to a count; subtracting 0.5 avoids rounding errors.
    relative_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    miner = PrefixSpan(
        minSupport=relative_support,
        maxPatternLength=max_size,
        maxLocalProjDBSize=MAX_LOCAL_ITEMS,
    )
    itemsets = (
        miner.findFrequentSequentialPatterns(baskets)
        .selectExpr(
            "sort_array(sequence[0]) AS sku_ids",
            "size(sequence[0]) AS set_size",
            "freq AS baskets",
        )
        .filter(f"set_size > 1 AND baskets >= {min_count}")
    )
    support = F.col("baskets") / basket_count
    return (
        skew_safe_join(
            itemsets.withColumn("sku_id", F.explode("sku_ids")),
            frequent_items,
            ["sku_id"],
        )
        .groupBy("sku_ids", "set_size", "baskets")
        .agg(F.product(F.col("own") / basket_count).alias("by_chance"))
        .withColumns({"support": support, "lift": support / F.col("by_chance")})
        .drop("by_chance")
    )
