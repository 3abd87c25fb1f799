"""Check that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillstream.jobs import audiences
from tillstream.operators.activity import PERIOD_DAYS
from tillstream.operators.revenue import QUANTILES, estimate_amount_quantiles
from tillstream.operators.sketches import find_heavy_hitters


@pytest.fixture(scope="module")
def launches(spark):
    """Generate launches for five unevenly spaced days with shifting device sets.

    A sixth day contains only the empty device ID.
    """
    launches_df = spark.range(300_000).selectExpr(
        "string(date_add('2025-01-01', array(0, 1, 6, 7, 30)[int(id % 5)])) AS log_date",
        "array('web', 'web', 'web', '', NULL)[pmod(hash(id, 1), 5)] AS ch",
        "string(pmod(hash(id), 80000) + id % 5 * 9000) AS mid",
    )
    return launches_df.union(spark.sql("SELECT '2025-01-20', 'store', ''"))


@pytest.fixture(scope="module")
def devices(launches):
    """Return a function giving the exact device set for a (day, channel) predicate, and all group keys."""
    devices_by_group = defaultdict(set)
    for day, channel, mid in launches.collect():
        devices_by_group[day, channel].add(mid)
    return lambda predicate: set().union(
        *(mids for key, mids in devices_by_group.items() if predicate(*key))
    ), set(devices_by_group)


def test_active_devices_per_channel(store, launches, devices):
    get_devices, groups = devices
    audiences.store_channel_sketches(store, launches)
    estimates = audiences.active_devices(store).collect()
    assert Counter((row.log_date, row.ch) for row in estimates) == Counter(groups)
    for row in estimates:
        for period, days in PERIOD_DAYS.items():
            cutoff_date = str(
                datetime.date.fromisoformat(row.log_date) - datetime.timedelta(days)
            )
            exact_count = len(
                get_devices(
                    lambda day, channel: channel == row.ch
                    and cutoff_date < day <= row.log_date
                )
            )
            assert row[period] == pytest.approx(exact_count, rel=0.03)
    assert (
        store.read(audiences.CHANNEL_SKETCHES)
        .filter(F.length("sketch") > 20_000)
        .isEmpty()
    )


def test_audience_overlap_for_each_pair_of_days(store, launches, devices):
    get_devices, groups = devices
    days = sorted({day for day, _ in groups})
    audiences.store_audience_sketches(store, launches)
    overlaps = audiences.audience_overlaps(store).collect()
    assert sorted((row.day_a, row.day_b) for row in overlaps) == [
        (a, b) for a in days for b in days if a < b
    ]
    for row in overlaps:
        devices_a = get_devices(lambda day, _: day == row.day_a)
        devices_b = get_devices(lambda day, _: day == row.day_b)
        tolerance = 0.03 * len(devices_a | devices_b)
        assert (row.on_both, row.on_either) == pytest.approx(
            (len(devices_a & devices_b), len(devices_a | devices_b)), abs=tolerance
        )


def test_new_devices_are_never_overcounted(store, launches, devices):
    get_devices, _ = devices
    counts = audiences.count_new_devices(store, launches).orderBy("log_date").collect()
    assert len(counts) == 6 and counts[0].new_devices == counts[0].devices
    for row in counts:
        active_devices = get_devices(lambda day, _: day == row.log_date)
        exact_new_count = len(
            active_devices - get_devices(lambda day, _: day < row.log_date)
        )
        assert row.devices == len(active_devices)
        assert 0.995 * exact_new_count <= row.new_devices <= exact_new_count


def test_bloom_filter_stays_compact_and_accurate_as_cardinality_grows(spark, store):
    seen_count = 0
    for day, total in enumerate([100, 2000, 20_000, 60_000], 1):
        launches = spark.range(total).selectExpr(
            f"'2025-03-0{day}' AS log_date", "concat('mid_', id) AS mid"
        )
        (row,) = audiences.count_new_devices(
            store, launches, [f"2025-03-0{day}"]
        ).collect()
        assert 0.99 * (total - seen_count) <= row.new_devices <= total - seen_count
        seen_count = total
    assert store.partitions(audiences.SEEN_DEVICES_BLOOM_FILTER) == {
        "2025-03-02",
        "2025-03-03",
        "2025-03-04",
    }
    assert store.size(audiences.SEEN_DEVICES_BLOOM_FILTER) < 2.5 * seen_count


def test_quantiles_are_input_amounts_within_rank_error(spark):
    orders_df = spark.range(60_001).selectExpr(
        "CASE WHEN id = 0 THEN 'alone' WHEN id % 3 = 0 THEN 'card' END AS way",
        "CAST(pmod(hash(id), 900000) / 100 - 50 AS decimal(14, 2)) AS total_amount",
    )
    amounts_by_method = defaultdict(list)
    for payment_method, amount in orders_df.orderBy("total_amount").collect():
        amounts_by_method[payment_method].append(float(amount))
    for row in estimate_amount_quantiles(orders_df, "way").collect():
        amounts = amounts_by_method.pop(row.way)
        assert row.order_count == len(amounts)
        for name, quantile in QUANTILES.items():
            assert (
                row[name]
                in amounts[
                    int((quantile - 0.002) * len(amounts)) : int(
                        (quantile + 0.002) * len(amounts)
                    )
                    + 1
                ]
            )
    assert not amounts_by_method


def test_heavy_hitters_with_high_cardinality(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 < 15 THEN ''"
        " WHEN id % 1000 < 26 THEN 'shy' ELSE id || '' END AS a",
        "CASE WHEN id % 1000 = 0 THEN 'rare but all there is' END AS b",
        "string(NULL) AS c",
    )
    exact_counts = Counter(value for (value,) in df.select("a").collect())
    assert exact_counts[""] >= 2000 and exact_counts["shy"] < 1600
    actual = {
        (row.field, row.value): (row.estimate, row.total)
        for row in find_heavy_hitters(df, "abc").collect()
    }
    assert actual == {
        ("a", "hot"): (pytest.approx(exact_counts["hot"], abs=200), 200_000),
        ("a", ""): (pytest.approx(exact_counts[""], abs=200), 200_000),
        ("b", "rare but all there is"): (200, 200),
    }
