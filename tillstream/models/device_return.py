"""Predict which known devices will be active in the coming week.

The model is trained on the week before the start date, using features as of the beginning of that week
and labelling each device by whether it returned during it. It then scores features as of the start date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shift_day
from tillstream.models.classifier import fit_and_save, with_probability
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store

DAYS_PER_WEEK = 7

# Aggregates over a device's active days, where `ago` is the number of days before the prediction date.
# They are rates and logarithms with no cutoff, so they generalize to a history that is one week longer.
FEATURES = {
    "idle_days": "ln(min(ago))",
    "days_last_week": f"ln(1 + count_if(ago <= {DAYS_PER_WEEK}))",
    "active_share": "ln((count(ago) - 0.5) / (max(ago) + 2))",
    "visits_missed": "ln(1 + (min(ago) - 1) * count(ago) / (max(ago) - min(ago) + 3))",
}


def _build_feature_snapshot(active_days: DataFrame, as_of_day: int) -> DataFrame:
    """Build point-in-time features for each device seen before `as_of_day`.

    `label` is true if the device had a launch in the week starting on that day.
    """
    return (
        active_days.withColumn(
            "ago", F.when(F.col("day") < as_of_day, as_of_day - F.col("day"))
        )
        .groupBy("mid")
        .agg(
            F.min("ago").alias("last_ago"),
            F.bool_or(
                F.col("day").between(as_of_day, as_of_day + DAYS_PER_WEEK - 1)
            ).alias("label"),
            *[F.expr(expr).alias(name) for name, expr in FEATURES.items()],
        )
        .filter("last_ago IS NOT NULL")
    )


def predict_returns(store: Store, launches: DataFrame, start_date: str) -> DataFrame:
    """Predict the return `probability` of each device seen before `start_date`, and report whether it `returned`."""
    day_offset = F.datediff(F.to_date("log_date"), F.to_date(F.lit(start_date)))
    active_days = materialize(
        launches.select("mid", day_offset.alias("day"))
        .filter(F.col("day") < DAYS_PER_WEEK)
        .distinct()
    )
    model_path = fit_and_save(
        store,
        "device-return",
        _build_feature_snapshot(active_days, -DAYS_PER_WEEK),
        list(FEATURES),
        penalty=0.002,
    )
    return with_probability(
        _build_feature_snapshot(active_days, 0),
        model_path,
        list(FEATURES),
        "probability",
    ).select(
        "mid",
        shift_day(F.lit(start_date), -F.col("last_ago")).alias("last_date"),
        "probability",
        F.col("label").alias("returned"),
    )
