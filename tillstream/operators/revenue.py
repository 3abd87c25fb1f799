"""Revenue metrics over current, normalized orders. All orders are included, regardless of status or amount sign."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import local_time_to_millis, order_day_hour, shift_day
from tillstream.functions.numbers import sum_amounts, parse_amount
from tillstream.functions.people import mask_outcome
from tillstream.operators.changes import explode_changed_rows, filter_row_changes
from tillstream.operators.graphs import find_roots
from tillstream.operators.keyed import skew_safe_join, with_group_aggregates
from tillstream.operators.records import reject_reason
from tillstream.operators.temporal import asof_join_max

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def aggregate_gmv(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate `order_count` and `gmv` by day and any additional grouping columns."""
    return orders.groupBy("create_date", *group_cols).agg(
        F.count("*").alias("order_count"), sum_amounts("total_amount").alias("gmv")
    )


def aggregate_hourly_gmv(orders: DataFrame) -> DataFrame:
    """Aggregate `order_count` and `gmv` for each hour that has orders."""
    return aggregate_gmv(orders, "create_hour")


def zero_fill_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Return the exact `amount` for all 24 hours of each day that has orders, filling empty hours with 0."""
    return (
        orders.groupBy("create_date", F.col("create_hour").cast("int").alias("hour"))
        .agg(F.sum("total_amount").alias("amount"))
        .groupBy("create_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "amount"))).alias(
                "amounts"
            )
        )
        .selectExpr("create_date", "amounts", "explode(sequence(0, 23)) AS hour")
        .selectExpr("create_date", "hour", "coalesce(amounts[hour], 0) AS amount")
    )


def compute_day_over_day_pace(orders: DataFrame) -> DataFrame:
    """Compute each day's running revenue by hour and its ratio to the previous day's at the same hour."""
    hour_window = Window.partitionBy("hour").orderBy("create_date")
    previous_day_has_orders = F.lag("create_date").over(hour_window) == shift_day(
        "create_date", -1
    )
    running_total = F.sum("amount").over(
        Window.partitionBy("create_date").orderBy("hour")
    )
    return (
        zero_fill_hourly_revenue(orders)
        .select(
            "create_date",
            "hour",
            F.expr("double(amount) AS gmv"),
            running_total.cast("double").alias("running_gmv"),
        )
        .withColumn(
            "yesterday_running_gmv",
            F.when(previous_day_has_orders, F.lag("running_gmv").over(hour_window)),
        )
        .withColumn("pace", F.try_divide("running_gmv", "yesterday_running_gmv"))
    )


def roll_up_revenue(orders: DataFrame, *levels: str) -> DataFrame:
    """Roll up order count, distinct buyers and revenue over `levels`. `depth` 0 is the grand total."""
    depth = len(levels) - F.bit_count(F.grouping_id())
    return (
        orders.groupBy(*levels, "user_id")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            sum_amounts("amount").alias("gmv"),
        )
        .select(
            "depth",
            *levels,
            "order_count",
            "buyers",
            "gmv",
            F.expr("gmv / order_count AS mean_amount")
        )
    )


def revenue_by_status(change_log: DataFrame) -> DataFrame:
    """Compare booked revenue with current revenue after the change log's updates and deletes, by day and status."""
    fields = {
        name: F.col("fields")[name]
        for name in ("id", "create_time", "total_amount", "order_status")
    }
    amount = parse_amount("total_amount").alias("amount")
    is_booking = (F.col("event_type") == "INSERT") & F.isnull(reject_reason("order"))
    booking = F.struct(
        "seq",
        "row_pos",
        order_day_hour("create_time")["create_date"].alias("day"),
        amount,
    )
    change = F.struct(
        "seq",
        "row_pos",
        F.expr("event_type = 'DELETE' AS deleted"),
        "order_status",
        amount,
    )
    return (
        explode_changed_rows(
            filter_row_changes(change_log).filter("table_name = 'order_info'")
        )
        .withColumns(fields)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max(F.when(is_booking, booking)).alias("booking"),
            F.max(change).alias("last"),
        )
        .filter("booking IS NOT NULL")
        .groupBy(
            F.expr("booking.day AS create_date"),
            F.expr("last.deleted AS deleted"),
            F.expr("if(last.deleted, NULL, last.order_status) AS order_status"),
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_amounts("booking.amount").alias("booked_gmv"),
            sum_amounts(F.expr("if(last.deleted, 0, coalesce(last.amount, 0))")).alias(
                "current_gmv"
            ),
        )
    )


def revenue_by_last_launch(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Attribute daily revenue to the channel and OS of the buyer's last launch at or before the order."""
    order_events = orders.select(
        "user_id",
        local_time_to_millis("create_time").alias("ts"),
        "create_date",
        "total_amount",
    )
    user_launches = launches.filter("uid IS NOT NULL").select(
        F.col("uid").alias("user_id"),
        "ts",
        F.struct("ts", "msg_offset", "ch", "os").alias("launch"),
    )
    attributed_orders = asof_join_max(
        order_events, user_launches, ["user_id"], "ts", "launch"
    )
    return aggregate_gmv(
        attributed_orders,
        F.isnotnull("launch").alias("attributed"),
        "launch.ch",
        "launch.os",
    )


def compute_flagged_revenue(orders: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute daily revenue and the portion ordered by accounts (`uid`) at or after their `flagged_ts`."""
    is_flagged = F.col("flagged_ts") <= local_time_to_millis("create_time")
    return (
        skew_safe_join(orders, flags.withColumnRenamed("uid", "user_id"), ["user_id"])
        .groupBy("create_date")
        .agg(
            F.count("*").alias("order_count"),
            sum_amounts("total_amount").alias("gmv"),
            F.count_if(is_flagged).alias("flagged_orders"),
            sum_amounts(F.when(is_flagged, F.col("total_amount")).otherwise(0)).alias(
                "flagged_gmv"
            ),
        )
    )


def estimate_amount_quantiles(
    orders: DataFrame, *group_cols: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate order amount quantiles using mergeable sketches. Each estimate is an observed amount."""
    estimates = F.percentile_approx(
        F.col("total_amount").cast("double"),
        list(QUANTILES.values()),
        int(1 / rank_error),
    )
    return (
        orders.groupBy(*group_cols)
        .agg(F.count("*").alias("order_count"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def resolve_order_families(orders: DataFrame) -> DataFrame:
    """Resolve each order's root order and its hierarchy's size and revenue; null where parent links form a cycle."""
    edges = orders.select(
        "id", F.expr("nullif(parent_order_id, '') AS parent"), "total_amount"
    )
    has_root = F.isnotnull("root_id")
    return with_group_aggregates(
        find_roots(edges),
        ["root_id"],
        F.when(has_root, F.count("*")).alias("family_orders"),
        F.when(has_root, sum_amounts("total_amount")).alias("family_gmv"),
    ).select("id", "root_id", "depth", "family_orders", "family_gmv")


def audit_phone_masking(raw_orders: DataFrame) -> DataFrame:
    """Count orders and distinct phone numbers by day and masking outcome. Expects unmasked orders."""
    return raw_orders.groupBy(
        order_day_hour("create_time")["create_date"].alias("create_date"),
        mask_outcome(F.col("consignee_tel")).alias("outcome"),
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("consignee_tel").alias("phones"),
    )
