"""Forecast one week of hourly revenue.

Each hour's forecast is the typical order count for that weekday, times the hour's share of daily orders,
times the typical order amount. Order counts are less noisy than revenue totals. Typical values are medians
across days, and the hourly shares weight all days equally, so a sales spike counts no more than any other day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shift_day
from tillstream.functions.numbers import sum_amounts
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table

FORECAST_HORIZON_HOURS = 7 * 24

FORECAST_ERRORS = Table(
    "forecast_errors",
    {"start": "string"}
    | dict.fromkeys(("forecast_error", "constant_error", "ratio"), "double"),
)


def forecast_week(
    store: Store, orders: DataFrame, start_date: str, baseline_days: int = 21
) -> DataFrame:
    """Return hourly `forecast` and `actual` revenue for the week from `start_date`, fitted on all earlier days.

    Also writes the total absolute error of the forecast and of a constant baseline that predicts the mean
    hourly revenue of the last `baseline_days` days.
    """
    weekday = F.weekday(F.to_date("create_date")).alias("weekday")
    hourly_totals = materialize(
        orders.groupBy(
            "create_date", F.col("create_hour").cast("int").alias("hour")
        ).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    history = hourly_totals.filter(F.col("create_date") < start_date)
    daily_totals = history.groupBy("create_date").agg(
        F.sum("orders").alias("orders"), sum_amounts("amount").alias("amount")
    )
    stats = (
        daily_totals.withColumn(
            "recent",
            F.col("create_date") >= shift_day(F.lit(start_date), -baseline_days),
        )
        .selectExpr(
            "coalesce(median(orders), 0) AS day_orders",
            "greatest(median(amount / orders), 0) AS order_amount",
            "greatest(count(*), 1) AS day_count",
            f"coalesce(sum(if(recent, amount, 0)), 0) / {baseline_days * 24} AS hour_amount",
        )
        .first()
    )

    hour_shares = (
        history.selectExpr(
            "hour", "orders / sum(orders) OVER (PARTITION BY create_date) AS share"
        ).groupBy("hour")
        # Decimal sums do not depend on row order, which keeps the forecast deterministic.
        .agg(
            F.expr(
                f"double(sum(CAST(share AS decimal(13, 12)))) / {stats.day_count} AS hour_share"
            )
        )
    )
    expected_orders = F.coalesce("day_orders", F.lit(stats.day_orders)) * F.zeroifnull(
        "hour_share"
    )
    forecast = materialize(
        store.spark.range(FORECAST_HORIZON_HOURS, numPartitions=1)
        .select(
            shift_day(F.lit(start_date), F.expr("int(id div 24)")).alias("create_date"),
            F.expr("int(id % 24) AS hour"),
        )
        .select("*", weekday)
        .join(
            daily_totals.groupBy(weekday).agg(F.median("orders").alias("day_orders")),
            "weekday",
            "left",
        )
        .join(hour_shares, "hour", "left")
        .join(hourly_totals, ["create_date", "hour"], "left")
        .select(
            "create_date",
            "hour",
            (expected_orders * stats.order_amount).alias("forecast"),
            F.zeroifnull("amount").cast("double").alias("actual"),
        )
    )
    errors = forecast.agg(
        F.lit(start_date).alias("start"),
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
        F.sum(F.abs(F.col("actual") - stats.hour_amount)).alias("constant_error"),
    )
    store.write(
        FORECAST_ERRORS,
        errors.withColumn("ratio", F.try_divide("forecast_error", "constant_error")),
    )
    return forecast
