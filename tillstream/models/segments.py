"""Segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.accounts import summarize_orders_by_user
from tillstream.parallel import Background
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table

RFM_COLUMNS = ("recency_days", "order_count", "gmv")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

BUYER_SEGMENTS = Table(
    "buyer_segments",
    {"segment": "int", "buyers": "bigint"}
    | {f"mean_{name}": "double" for name in RFM_COLUMNS},
)


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add `features`: each RFM metric log-transformed and scaled to zero mean and unit variance, or 0 if constant."""
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = buyers.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.max(col) > F.min(col))
            for col in log_cols
        ]
    ).first()
    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return buyers.withColumn("features", array_to_vector(F.array(*scaled_cols)))


def segment_buyers(store: Store, orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's RFM metrics and `segment`, and write each segment's size and mean metrics."""
    summaries = materialize(summarize_orders_by_user(orders))
    latest_order_date, buyer_count = summaries.agg(
        F.max("last_order_date"), F.count("user_id")
    ).first()
    recency = F.datediff(
        F.to_date(F.lit(latest_order_date)), F.to_date("last_order_date")
    )
    buyers = (
        summaries.filter("user_id IS NOT NULL")
        .withColumn("recency_days", recency)
        .select("user_id", *RFM_COLUMNS)
    )
    if buyer_count:
        buyer_features = _standardize_features(buyers)
        estimators = [
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=0.003,
                predictionCol="segment",
            )
            for seed in SEEDS
        ]
        with Background(store.spark) as background:
            futures = [
                background.start(estimator.fit, buyer_features)
                for estimator in estimators
            ]
        best_model = min(
            (future.result() for future in futures),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = best_model.transform(buyer_features).drop("features")
    else:
        assignments = buyers.withColumn("segment", F.lit(0))
    means = [F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS]
    store.reload(
        BUYER_SEGMENTS,
        assignments.groupBy("segment").agg(F.count("*").alias("buyers"), *means),
    )
    return assignments
