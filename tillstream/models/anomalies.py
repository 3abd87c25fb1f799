"""Unsupervised anomaly scoring of daily device activity.

Each signal is compared with its empirical distribution over all device-days. Its surprisal is the
negative log of the fraction of device-days with an equal or higher value, and the score is the sum of the
surprisals (based on Li et al., "ECOD", 2022). The signal with the highest surprisal indicates the anomaly type.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, floor_div, hour_of_day, local_day
from tillstream.operators.coupons import IS_CLAIM, VIEW
from tillstream.sources.scratch import materialize

NIGHT_HOURS = (1, 5)

# Aggregates over the per-account and per-minute counts of a device-day.
SIGNALS = {
    "accounts": "count(uid)",
    "blind_claimers": "count_if(claims > 0 AND views = 0)",
    "excess_claims": "greatest(sum(claims) - sum(views), 0)",
    "events": "sum(events)",
    "launches": "sum(launches)",
    "night_actions": "sum(at_night)",
    "busiest_minute": "max(minute_events)",
}

# Counts are binned on a log scale, which limits each signal's histogram to BIN_COUNT bins.
BINS_PER_DOUBLING = 4
BIN_COUNT = 64 * BINS_PER_DOUBLING


def _log_bin(count: Column | str) -> Column:
    return F.floor(F.log2(F.try_add(count, F.lit(1))) * BINS_PER_DOUBLING).cast("int")


def compute_device_day_signals(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the anomaly signals for each device and day."""
    columns = ["mid", "uid", "ts"]
    actions = launches.select(*columns).unionByName(
        events.select(*columns, "evid"), allowMissingColumns=True
    )
    count_conditions = {
        "launches": "evid IS NULL",
        "events": "evid IS NOT NULL",
        "claims": IS_CLAIM,
        "views": f"evid = '{VIEW}'",
    }
    is_night = hour_of_day("ts").between(*NIGHT_HOURS)
    minute_counts = materialize(
        actions.groupBy(
            "mid",
            "uid",
            local_day("ts").alias("log_date"),
            floor_div("ts", MINUTE).alias("minute"),
        ).agg(
            F.count_if(is_night).alias("at_night"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ],
        )
    )
    account_counts = minute_counts.groupBy("mid", "log_date", "uid").agg(
        *[F.sum(name).alias(name) for name in (*count_conditions, "at_night")]
    )
    device_minute_counts = minute_counts.groupBy("mid", "log_date", "minute").agg(
        F.sum("events").alias("minute_events")
    )
    return (
        account_counts.unionByName(device_minute_counts, allowMissingColumns=True)
        .groupBy("mid", "log_date")
        .agg(*[F.expr(expr).alias(name) for name, expr in SIGNALS.items()])
    )


def _compute_bin_surprisals(device_days: DataFrame) -> dict[str, list[float]]:
    """Return each signal's surprisal per bin, up to its highest non-empty bin."""
    histograms = {name: [0] * BIN_COUNT for name in SIGNALS}
    bin_counts = (
        device_days.unpivot([], list(SIGNALS), "signal", "value")
        .groupBy("signal", _log_bin("value"))
        .count()
    )
    for name, bin_index, count in bin_counts.collect():
        histograms[name][bin_index] = count
    return {
        name: [
            math.log(sum(counts) / sum(counts[bin_index:]))
            for bin_index in range(BIN_COUNT)
            if any(counts[bin_index:])
        ]
        or [0.0]
        for name, counts in histograms.items()
    }


def score_device_days(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return each device-day with its signals, non-negative anomaly `score` and top contributor (`main_signal`)."""
    device_days = materialize(compute_device_day_signals(launches, events))
    surprisals = {
        name: F.get(
            F.expr(
                f"array({', '.join(f'{surprisal!r}D' for surprisal in bin_surprisals)})"
            ),
            _log_bin(name),
        )
        for name, bin_surprisals in _compute_bin_surprisals(device_days).items()
    }
    signal_structs = [
        F.struct(surprisal.alias("surprise"), F.lit(name).alias("signal"))
        for name, surprisal in surprisals.items()
    ]
    score = sum(surprisals.values())
    main_signal = F.greatest(*signal_structs)["signal"]
    return device_days.select(
        "mid",
        "log_date",
        score.alias("score"),
        main_signal.alias("main_signal"),
        *SIGNALS,
    )
