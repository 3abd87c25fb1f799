"""Backfill the alert and sales tables from historical data. A rerun overwrites the daily partitions it covers."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, HOUR, local_time_to_millis, local_day
from tillstream.functions.json_text import to_json_line
from tillstream.operators.coupons import (
    DEFAULT_RULE,
    CouponRule,
    find_alerting_windows,
    get_claimer_events,
    build_window_alerts,
    filter_events_in_windows,
    assign_sliding_windows,
    summarize_windows,
    throttle_alerts,
)
from tillstream.operators.records import (
    reject_reason,
    select_rejects,
    redact_personal_data,
)
from tillstream.parallel import Background
from tillstream.schemas import TOPIC_SCHEMAS
from tillstream.sources.history import History
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store
from tillstream.tables import ALERTS, SALES, get_rejects_table

SALE_INPUTS = {"order": "order_info", "order_line": "order_detail", "user": "user_info"}
SALE_REJECTS = get_rejects_table("sale_backfill")


def backfill_alerts(
    store: Store,
    events: DataFrame,
    days: Collection[str] | None = None,
    rule: CouponRule = DEFAULT_RULE,
) -> DataFrame:
    """Recompute alerts for the given days (default: all) and return all alerting windows, including throttled ones."""
    if days is not None:
        first_day_start, last_day_start = (
            local_time_to_millis(F.lit(f"{day} 00:00:00"))
            for day in (min(days), max(days))
        )
        events = events.filter(
            F.col("ts").between(
                first_day_start - rule.windows.length, last_day_start + DAY + HOUR
            )
        )
    windowed_events = assign_sliding_windows(events, rule)
    alert_windows = find_alerting_windows(windowed_events, rule)
    if days is not None:
        alert_windows = alert_windows.filter(local_day("window_end").isin(*days))
    alert_windows = materialize(alert_windows)
    claimer_events = materialize(
        get_claimer_events(windowed_events, alert_windows, materialize)
    )
    store.reload(
        ALERTS,
        build_window_alerts(
            filter_events_in_windows(claimer_events, throttle_alerts(alert_windows)),
            rule,
        ),
        days,
    )
    return summarize_windows(claimer_events, rule)


def _find_invalid_records(history: History) -> DataFrame:
    reject_dfs = [
        select_rejects(
            history.table(table).withColumns(
                {
                    "topic": F.lit(topic),
                    "reason": reject_reason(topic),
                    "payload": to_json_line(*TOPIC_SCHEMAS[topic]),
                }
            )
        )
        for topic, table in SALE_INPUTS.items()
    ]
    return redact_personal_data(reduce(DataFrame.unionByName, reject_dfs))


def backfill_sales(
    store: Store, history: History, days: Collection[str] | None = None
) -> DataFrame:
    """Rebuild sales for the given days (default: all) with no join timeout, and return the stored rows."""
    with Background(store.spark) as background:
        background.start(store.reload, SALE_REJECTS, _find_invalid_records(history))
        sales = store.reload(SALES, history.sales_with_buyers(), days)
    return sales
