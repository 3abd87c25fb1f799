"""Sales: order lines joined to their orders and buyers, and reconciliation of the order and line feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    MICROS_PER_MILLI,
    MINUTE,
    SECOND,
    batch_start,
    order_day_hour,
)
from tillstream.functions.numbers import parse_amount, parse_units, percent
from tillstream.functions.people import age_years
from tillstream.operators.keyed import skew_safe_join, top_n_per_key
from tillstream.operators.temporal import (
    interval_join_exists,
    asof_join_max,
    interval_join_max,
)
from tillstream.schemas import SALE_SCHEMA

WAIT_LIMIT = 5 * MINUTE
WAIT_LIMITS_S = (5, 30, 60, 300, 600, 3600)

ORDER_FIELDS = ("id", "order_status", "create_time", "user_id")
LINE_FIELDS = ("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num")
AGE_BANDS = {
    "age_under_20": "user_age < 20",
    "age_20_to_29": "user_age BETWEEN 20 AND 29",
    "age_30_up": "user_age >= 30",
}


def order_struct(orders: DataFrame) -> DataFrame:
    """Select the order columns of a sale. Offset and position come first, so the max struct is the latest."""
    return orders.selectExpr(
        "msg_offset AS order_offset",
        "row_pos AS order_pos",
        "arrived_at AS order_arrived_at",
        "id AS order_id",
        "order_status",
        "create_time",
        "user_id",
    ).withColumn("dt", order_day_hour("create_time")["create_date"])


def line_struct(lines: DataFrame) -> DataFrame:
    """Select the order line columns of a sale."""
    return lines.select(
        F.expr("msg_offset AS line_offset"),
        F.expr("row_pos AS line_pos"),
        F.expr("arrived_at AS line_arrived_at"),
        F.expr("id AS order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        parse_amount("order_price").alias("sku_price"),
        parse_units("sku_num").alias("units"),
    )


def project_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join current order lines to their current orders, regardless of arrival time."""
    return skew_safe_join(
        line_struct(lines), order_struct(orders), ["order_id"], "inner"
    )


def join_orders_lines(
    orders: DataFrame,
    lines: DataFrame,
    wait_limit: int = WAIT_LIMIT,
    num_splits: int = 1,
) -> DataFrame:
    """Join each line message to the latest message for its order that arrived within `wait_limit` of it.

    A burst of messages for one hot order is spread across `num_splits` tasks.
    """
    order_rows = order_struct(orders)
    order_versions = order_rows.select(
        "order_id",
        F.unix_micros("order_arrived_at").alias("_arrival"),
        F.struct(*[name for name in order_rows.columns if name != "order_id"]).alias(
            "_order"
        ),
    )
    line_rows = line_struct(lines).withColumn(
        "_arrival", F.unix_micros("line_arrived_at")
    )
    return (
        interval_join_max(
            line_rows,
            order_versions,
            ["order_id"],
            "_arrival",
            "_order",
            wait_limit * MICROS_PER_MILLI,
            num_splits,
        )
        .filter("_order IS NOT NULL")
        .select("*", "_order.*")
        .drop("_order", "_arrival")
    )


def _buyer_columns(buyer: Column, as_of: Column | str = "dt") -> dict[str, Column]:
    return {
        "buyer_known": buyer.isNotNull(),
        "user_gender": buyer["gender"],
        "user_level": buyer["user_level"],
        "user_age": age_years(buyer["birthday"], as_of),
    }


def _build_buyer_lookup(users: DataFrame, *extra_cols: Column) -> DataFrame:
    buyer = F.struct("msg_offset", "row_pos", "gender", "user_level", "birthday")
    return users.select(
        F.col("id").alias("user_id"), buyer.alias("_buyer"), *extra_cols
    )


def enrich_sales(
    sales: DataFrame, users: DataFrame, as_of: Column | str = "dt"
) -> DataFrame:
    """Enrich sales with buyer fields from current users, computing age on the `as_of` date.

    Unknown buyers get age 0 and a null gender and level.
    """
    joined = skew_safe_join(sales, _build_buyer_lookup(users), ["user_id"])
    return joined.withColumns(_buyer_columns(F.col("_buyer"), as_of)).drop("_buyer")


def enrich_sales_point_in_time(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Enrich each sale with buyer fields as of the later of its line and order arrival times."""
    timestamped_sales = sales.withColumn(
        "_at", F.unix_micros(F.greatest("line_arrived_at", "order_arrived_at"))
    )
    buyer_versions = _build_buyer_lookup(
        user_versions, F.unix_micros("arrived_at").alias("_at")
    )
    joined = asof_join_max(
        timestamped_sales, buyer_versions, ["user_id"], "_at", "_buyer"
    )
    return joined.withColumns(_buyer_columns(F.col("_buyer"))).drop("_buyer", "_at")


def correct_stale_buyer_fields(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Return sales with stale buyer fields, updated from current users, with the previous values in `old`."""
    old_values = F.struct("buyer_known", "user_gender", "user_level", "user_age")
    return enrich_sales(sales.withColumn("old", old_values), users).filter(
        "NOT (user_gender <=> old.user_gender AND user_level <=> old.user_level AND user_age = old.user_age)"
    )


def sale_fields() -> list[Column]:
    """Return the output columns of a sale, with the price cast to double."""
    return [
        F.expr(f"double({name}) AS {name}" if name == "sku_price" else name)
        for name in SALE_SCHEMA
    ]


def exceeds_wait_limit(wait_limit: int = WAIT_LIMIT) -> Column:
    """Check if a sale's line and order arrived too far apart for the streaming job to join them."""
    arrival_gap = F.unix_micros("line_arrived_at") - F.unix_micros("order_arrived_at")
    return F.abs(arrival_gap) > wait_limit * MICROS_PER_MILLI


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union orders and lines into one feed with each message's join `side`, order ID and arrival time."""
    return orders.selectExpr(
        "'order' AS side",
        "msg_offset",
        "id AS order_id",
        "string(NULL) AS line_id",
        "arrived_at",
    ).unionByName(
        lines.selectExpr(
            "'line' AS side", "msg_offset", "order_id", "id AS line_id", "arrived_at"
        )
    )


def flag_matched_arrivals(
    df: DataFrame, candidates: DataFrame, wait_limit: int = WAIT_LIMIT
) -> DataFrame:
    """Add `partnered` to arrivals: whether `candidates` has the order's other join side within `wait_limit`."""
    limit_us = wait_limit * MICROS_PER_MILLI
    other_side = candidates.selectExpr(
        "if(side = 'order', 'line', 'order') AS side",
        "order_id",
        "unix_micros(arrived_at) AS _at",
    )
    timestamped = df.withColumn("_at", F.unix_micros("arrived_at"))
    return interval_join_exists(
        timestamped,
        other_side,
        ["order_id", "side"],
        "_at",
        limit_us,
        limit_us,
        "partnered",
    ).drop("_at")


def pair_orders_lines(
    orders: DataFrame, lines: DataFrame, batch_interval: int = 5 * SECOND
) -> DataFrame:
    """Join orders and lines within each batch, labeling rows 'matched', 'order_only' or 'line_only'.

    This is a full outer join, written as a left and an anti join because only those can split a hot key.
    """
    join_keys = ["batch_start", "order_id"]
    batch = batch_start("arrived_at", batch_interval).alias("batch_start")
    order_rows = orders.select(
        batch, F.expr("id AS order_id"), F.expr("msg_offset AS order_offset")
    ).distinct()
    line_rows = lines.select(
        batch, "order_id", F.expr("msg_offset AS line_offset"), F.expr("id AS line_id")
    )
    joined_lines = skew_safe_join(line_rows.distinct(), order_rows, join_keys)
    unmatched_orders = skew_safe_join(
        order_rows, line_rows.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    status = (
        F.when(F.isnull("line_offset"), "order_only")
        .when(F.isnull("order_offset"), "line_only")
        .otherwise("matched")
    )
    return joined_lines.unionByName(unmatched_orders, allowMissingColumns=True).select(
        *join_keys, "order_offset", "line_offset", "line_id", status.alias("status")
    )


def profile_wait_limits(
    orders: DataFrame, lines: DataFrame, limits_s: Sequence[int] = WAIT_LIMITS_S
) -> DataFrame:
    """For each wait limit, count the current lines that would match, and the unmatched ones by reason."""

    def count_outcomes(seconds: int) -> Column:
        limit_us = seconds * SECOND * MICROS_PER_MILLI
        return F.struct(
            F.lit(seconds).alias("limit_s"),
            F.expr(f"count_if(abs(wait) <= {limit_us})").alias("paired"),
            F.expr(f"count_if(wait < -{limit_us})").alias("line_too_early"),
            F.expr(f"count_if(wait > {limit_us})").alias("line_too_late"),
            F.expr("count_if(wait IS NULL)").alias("no_order"),
        )

    return (
        skew_safe_join(line_struct(lines), order_struct(orders), ["order_id"])
        .selectExpr(
            "unix_micros(line_arrived_at) - unix_micros(order_arrived_at) AS wait"
        )
        .agg(
            F.array(*map(count_outcomes, limits_s)).alias("outcomes"),
            F.count("*").alias("lines"),
        )
        .select(F.inline("outcomes"), "lines")
        .withColumn("paired_share", F.try_divide("paired", "lines"))
        .drop("lines")
    )


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Report order totals that differ from their line sums, invalid units, and unmatched orders or lines."""
    line_sums = (
        line_struct(lines)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("units").alias("priced_lines"),
            F.expr("sum(sku_price * units)").alias("line_total"),
        )
    )
    status = (
        F.when(F.isnull("total_amount"), "no_order")
        .when(F.isnull("line_count"), "no_lines")
        .when(F.expr("priced_lines < line_count"), "bad_units")
        .when(F.expr("total_amount != line_total"), "mismatch")
    )
    return (
        orders.selectExpr("id AS order_id", "total_amount")
        .join(line_sums, "order_id", "full")
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .selectExpr(
            "order_id",
            "status",
            "double(total_amount) AS total_amount",
            "coalesce(line_count, 0) AS line_count",
            "double(line_total) AS line_total",
            "double(total_amount - line_total) AS difference",
        )
    )


def get_top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` products by sales amount."""
    product_totals = (
        sales.filter("sku_id IS NOT NULL AND units IS NOT NULL")
        .groupBy("dt", "sku_id")
        .agg(
            F.expr("sum(sku_price * units)").alias("amount"),
            F.sum("units").alias("units"),
            F.count("*").alias("sale_count"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    return top_n_per_key(
        product_totals, ["dt"], [F.desc("amount"), "sku_id"], n
    ).selectExpr(
        "dt",
        "rank",
        "sku_id",
        "double(amount) AS amount",
        "units",
        "sale_count",
        "buyers",
    )


def _count_sales_where(condition: str) -> Column:
    return F.expr(f"sum(if({condition}, sale_count, 0))")


def age_shares() -> list[Column]:
    """Return aggregates over `user_age` and `sale_count` for the percentage of sales in each age band."""
    total = _count_sales_where("user_age IS NOT NULL")
    return [
        percent(_count_sales_where(condition), total).alias(name)
        for name, condition in AGE_BANDS.items()
    ]


def gender_shares() -> list[Column]:
    """Return `sale_count` percentage aggregates by `user_gender`: 'M' is male, any other non-null value female."""
    total = _count_sales_where("user_gender IS NOT NULL")
    return [
        percent(_count_sales_where("user_gender = 'M'"), total).alias("male"),
        percent(_count_sales_where("user_gender != 'M'"), total).alias("female"),
    ]


def compute_buyer_demographics(sales: DataFrame) -> DataFrame:
    """Compute each product's sale count and its percentage breakdown by buyer age and gender."""
    return (
        sales.filter("sku_id IS NOT NULL")
        .withColumn("sale_count", F.lit(1))
        .groupBy("sku_id")
        .agg(F.count("*").alias("sale_count"), *age_shares(), *gender_shares())
    )
