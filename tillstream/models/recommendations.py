"""Recommend products by clustering buyers with similar purchase histories.

Each best-seller seeds a cluster with its buyers. Every buyer is then assigned to the cluster that
maximizes the likelihood of their purchases, as in a mixture of multinomials, and is recommended its most
probable products that they have not bought. Every product is ranked for every cluster, and no user-user
or item-item pairs are built, so the cost scales with the number of sales.
"""

import datetime
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.keyed import skew_safe_join, top_n_per_key
from tillstream.operators.ordered import rank_within_groups
from tillstream.parallel import Background
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table

# A buyer's clusters are stored as a bitmask. Cluster 0 has no seed product and represents overall popularity.
CLUSTER_IDS = range(33)
POPULARITY_CLUSTER_ID = 0


class Hyperparameters(NamedTuple):
    """Model settings, tuned with `evaluate_hyperparameters` on the week before the holdout week.

    `prior_share` is the fraction of all purchases added to each cluster as smoothing, so that a few similar
    buyers cannot skew it. `passes` is the number of cluster assignment iterations, each using the preferences
    computed from the previous assignment.
    """

    prior_share: float = 1 / 16
    passes: int = 2


PARAM_GRID = [
    Hyperparameters(share, passes)
    for passes in (1, 2, 3)
    for share in (1 / 4, 1 / 16, 1 / 64)
]

USER_ITEM_KEYS = ["user_id", "sku_id"]
RECOMMENDATIONS = Table(
    "recommendations",
    {"user_id": "string", "rank": "int", "sku_id": "string", "score": "double"},
    key=("user_id", "rank"),
)
RECOMMENDATION_HITS = Table(
    "recommendation_hits", {"start": "string", "method": "string", "users": "bigint"}
)


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to `df`, so that neither side of the join has to fit in one process.

    Spark estimates a materialized DataFrame's size from its compressed files and an exploded one's from its
    input. Without the hint, it would broadcast millions of buyers, products or ranking rows.
    """
    return df.hint("merge")


def _initialize_clusters(purchases: DataFrame) -> DataFrame:
    """Return the buyers of best-sellers with a `groups` bitmask that has one bit set per best-seller bought."""
    product_counts = purchases.groupBy("sku_id").count()
    best_sellers = top_n_per_key(
        product_counts, [], [F.desc("count"), "sku_id"], max(CLUSTER_IDS), "group"
    )
    seed_purchases = skew_safe_join(purchases, best_sellers, ["sku_id"], "inner")
    return seed_purchases.groupBy("user_id").agg(
        F.expr("bit_or(shiftleft(1L, group)) AS groups")
    )


def _weights(preferences: DataFrame) -> DataFrame:
    """Return one row per cluster and product, with the smoothed buyer count as `weight`."""
    counts = preferences.select(
        "sku_id", "prior", F.posexplode("fans").alias("group", "count")
    )
    return counts.selectExpr("group", "sku_id", "count + prior AS weight")


def _compute_cluster_preferences(
    clustered_purchases: DataFrame, prior_share: float
) -> tuple[DataFrame, list[float]]:
    """Return each product's buyer counts per cluster (`fans`) and pseudocount (`prior`), and each cluster's total weight."""
    buyer_counts = _array_expr(
        (
            "0L"
            if cluster_id == POPULARITY_CLUSTER_ID
            else f"sum(bit_get(groups, {cluster_id}))"
        )
        for cluster_id in CLUSTER_IDS
    )
    preferences = materialize(
        clustered_purchases.groupBy("sku_id").agg(
            buyer_counts.alias("fans"), (F.count("*") * prior_share).alias("prior")
        )
    )
    total_weights = dict(_weights(preferences).groupBy("group").sum("weight").collect())
    return preferences, [
        total_weights.get(cluster_id, 1.0) for cluster_id in CLUSTER_IDS
    ]


def _assign_clusters(
    clustered_purchases: DataFrame, preferences: DataFrame, total_weights: list[float]
) -> DataFrame:
    """Return each buyer's maximum-likelihood cluster (`group`) and number of purchased `products`.

    A buyer's own purchases are left out of the cluster counts; otherwise nobody would leave their initial cluster.
    """
    # Integer sums do not depend on row order, which keeps the cluster assignment deterministic.
    log_likelihoods = _array_expr(
        f"sum(bigint(1e6 * ln((fans[{cluster_id}] - bit_get(groups, {cluster_id}) + prior) / {total_weight}D)))"
        for cluster_id, total_weight in zip(CLUSTER_IDS, total_weights)
    )
    return (
        skew_safe_join(
            clustered_purchases, _hint_sort_merge_join(preferences), ["sku_id"]
        )
        .groupBy("user_id")
        .agg(log_likelihoods.alias("fit"), F.count("*").alias("products"))
        .selectExpr(
            "user_id",
            "int(array_position(fit, array_max(fit))) - 1 AS group",
            "products",
        )
    )


def _rank_cluster_products(
    preferences: DataFrame, total_weights: list[float]
) -> DataFrame:
    """Return each product's rank (`place`) per cluster by `score`, its probability of being the next purchase."""
    scores = _weights(preferences).select(
        "group",
        "sku_id",
        (F.col("weight") / F.lit(total_weights)[F.col("group")]).alias("score"),
    )
    return rank_within_groups(scores, ["group"], [F.desc("score"), "sku_id"], "place")


def _select_top_recommendations(
    assignments: DataFrame, rankings: DataFrame, purchases: DataFrame, n: int
) -> DataFrame:
    """Return each buyer's top `n` unpurchased products per `method`: cluster ranking and popularity baseline.

    At most `products` entries are excluded as already purchased, so only the top `products + n` ranks are needed.
    """
    methods_expr = f"stack(2, 'model', group, 'popular', {POPULARITY_CLUSTER_ID}) AS (method, group)"
    candidate_ranks = assignments.selectExpr(
        "user_id", methods_expr, f"explode(sequence(1, products + {n})) AS place"
    )
    candidates = skew_safe_join(
        candidate_ranks, _hint_sort_merge_join(rankings), ["group", "place"], "inner"
    ).join(_hint_sort_merge_join(purchases), USER_ITEM_KEYS, "left_anti")
    return top_n_per_key(candidates, ["user_id", "method"], ["place"], n).select(
        "method", *RECOMMENDATIONS.schema
    )


def recommend_products(
    store: Store,
    sales: DataFrame,
    start_date: str,
    n: int = 10,
    settings: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Write and return `n` unpurchased products for each buyer, based on sales before `start_date`.

    Also writes how many buyers later bought a recommended product, for the model and a top-`n` popularity baseline.
    """
    valid_sales = sales.filter("user_id IS NOT NULL AND sku_id IS NOT NULL")
    first_purchases = materialize(
        valid_sales.groupBy(*USER_ITEM_KEYS).agg(
            F.bool_or(F.col("dt") < start_date).alias("before_start")
        )
    )
    purchases = first_purchases.filter("before_start").select(*USER_ITEM_KEYS)

    clustered_purchases = materialize(
        skew_safe_join(
            purchases,
            _hint_sort_merge_join(_initialize_clusters(purchases)),
            ["user_id"],
        ).fillna({"groups": 0})
    )
    for _ in range(settings.passes):
        assignments = materialize(
            _assign_clusters(
                clustered_purchases,
                *_compute_cluster_preferences(
                    clustered_purchases, settings.prior_share
                ),
            )
        )
        clustered_purchases = skew_safe_join(
            purchases,
            _hint_sort_merge_join(
                assignments.selectExpr("user_id", "shiftleft(1L, group) AS groups")
            ),
            ["user_id"],
        )
    recommendations = materialize(
        _select_top_recommendations(
            assignments,
            _rank_cluster_products(
                *_compute_cluster_preferences(clustered_purchases, settings.prior_share)
            ),
            purchases,
            n,
        )
    )

    hits = (
        recommendations.join(
            _hint_sort_merge_join(first_purchases.filter("NOT before_start")),
            USER_ITEM_KEYS,
            "left",
        )
        .groupBy("method")
        .agg(F.expr("count(DISTINCT if(before_start IS NULL, NULL, user_id)) AS users"))
    )
    store.write(RECOMMENDATION_HITS, hits.withColumn("start", F.lit(start_date)))
    return store.reload(RECOMMENDATIONS, recommendations.filter("method = 'model'"))


def evaluate_hyperparameters(
    sales: DataFrame,
    start_date: str,
    param_grid: Iterable[Hyperparameters] = PARAM_GRID,
) -> dict[Hyperparameters, int]:
    """Count the buyers with a recommendation hit in the week before `start_date`, for each entry in `param_grid`.

    Sales on or after `start_date` are excluded.
    """
    past_sales = materialize(
        sales.filter(F.col("dt") < start_date).select(*USER_ITEM_KEYS, "dt")
    )
    validation_start = (
        datetime.date.fromisoformat(start_date) - datetime.timedelta(days=7)
    ).isoformat()

    def count_buyers_with_hits(settings: Hyperparameters) -> int:
        store = Store(sales.sparkSession)
        recommend_products(store, past_sales, validation_start, settings=settings)
        return (
            store.read(RECOMMENDATION_HITS)
            .filter("method = 'model'")
            .agg(F.zeroifnull(F.max("users")))
            .first()[0]
        )

    with Background(sales.sparkSession) as background:
        trials = {
            settings: background.start(count_buyers_with_hits, settings)
            for settings in param_grid
        }
    return {settings: trial.result() for settings, trial in trials.items()}
