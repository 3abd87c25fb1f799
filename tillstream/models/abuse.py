"""Score devices for coupon abuse with a model trained on past review labels.

Features cover a device's full history, so accounts that claim hours apart count as much as a burst of claims.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.models.classifier import fit_and_save, with_probability
from tillstream.operators.coupons import IS_CLAIM, VIEW
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table

# Device-level aggregates over the per-account `events`, `claims` and `views` counts.
FEATURES = {
    "accounts": "ln(1 + count(uid))",
    "claimers": "ln(1 + count_if(claims > 0))",
    "blind_claimers": "ln(1 + count_if(claims > 0 AND views = 0))",
    "blind_share": "count_if(claims > 0 AND views = 0) / (count(*) + 1)",
    "claim_share": "sum(claims) / (sum(events) + 5)",
    "view_share": "sum(views) / (sum(events) + 5)",
    "events_per_account": "ln(avg(events))",
}

MODEL_QUALITY = Table(
    "abuse_model_quality",
    {"model": "string", "abusive": "bigint", "honest": "bigint", "auc": "double"},
)


def build_device_features(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of features per device."""
    return (
        events.groupBy("mid", "uid")
        .agg(
            F.count("*").alias("events"),
            F.expr(f"count_if({IS_CLAIM})").alias("claims"),
            F.expr(f"count_if(evid = '{VIEW}')").alias("views"),
        )
        .groupBy("mid")
        .agg(*[F.expr(expr).alias(name) for name, expr in FEATURES.items()])
    )


def score_devices(
    store: Store, events: DataFrame, reviews: DataFrame, holdout_start: str
) -> DataFrame:
    """Return each device's `score` and `split`. Reviews on or after `holdout_start` are used only for evaluation."""
    labels = reviews.filter("abusive IS NOT NULL").select(
        "mid",
        F.col("abusive").alias("label"),
        F.when(F.col("reviewed_on") < F.to_date(F.lit(holdout_start)), "train")
        .otherwise("test")
        .alias("split"),
    )
    devices = materialize(
        build_device_features(events)
        .join(labels, "mid", "left")
        .fillna({"split": "unlabelled"})
    )
    model_path = fit_and_save(
        store, "abuse", devices.filter("split = 'train'"), list(FEATURES), penalty=0.05
    )
    scored = with_probability(devices, model_path, list(FEATURES), "score")
    store.write(
        MODEL_QUALITY,
        _evaluate_model(scored.filter("split = 'test'")).withColumn(
            "model", F.lit(model_path)
        ),
    )
    return scored.select("mid", "split", "score")


def _evaluate_model(test_predictions: DataFrame) -> DataFrame:
    """Return the holdout set's class counts and ROC AUC. The AUC is null unless both classes are present."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(
        test_predictions.select("score", F.col("label").cast("double"))
    )
    class_counts = test_predictions.selectExpr(
        "count_if(label) AS abusive", "count_if(NOT label) AS honest"
    )
    return class_counts.withColumn("auc", F.when(F.least("abusive", "honest") > 0, auc))
