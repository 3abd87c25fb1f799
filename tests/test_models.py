"""Test that models outperform simple baselines on holdout data without data leakage."""

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, to_epoch_millis, collect_sorted_rows
from tillstream.models import abuse, recommendations, revenue_forecast, segments
from tillstream.models.anomalies import compute_device_day_signals, score_device_days
from tillstream.models.device_return import predict_returns
from tillstream.plans import HOLDOUT_START
from tillstream.plans.coupons.queries import VERDICT_HOLDOUT_START
from tillstream.schemas import EVENT_SCHEMA, INPUT_TABLES, LAUNCH_SCHEMA, SALE_SCHEMA
from tillstream.sources.history import History
from tillstream.tables import ORDERS


@pytest.fixture
def shop(spark, sample_data):
    return History(spark, str(sample_data / "sf0.1"))


@pytest.fixture
def small_shop(spark, sample_data):
    return History(spark, str(sample_data / "sf0.01"))


def roc_auc(scores, labels):
    score_diffs = np.subtract.outer(
        *(
            [scores[mid] for mid in labels if labels[mid] is label]
            for label in (True, False)
        )
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_abuse_model_beats_account_count_baseline_on_holdout(store, shop):
    reviews = shop.table("device_reviews")
    scored = abuse.score_devices(
        store, shop.events(), reviews, VERDICT_HOLDOUT_START
    ).collect()
    holdout_reviews = reviews.filter(
        f"reviewed_on >= '{VERDICT_HOLDOUT_START}' AND abusive IS NOT NULL"
    )
    account_counts = dict(
        shop.events().groupBy("mid").agg(F.count_distinct("uid")).collect()
    )
    labels = {
        mid: label
        for mid, label in collect_sorted_rows(holdout_reviews, "mid", "abusive")
        if mid in account_counts
    }
    assert Counter(row.mid for row in scored) == Counter(list(account_counts))
    assert {row.mid for row in scored if row.split == "test"} == set(labels)
    assert all(0 <= row.score <= 1 for row in scored)
    auc = roc_auc({row.mid: row.score for row in scored}, labels)
    assert auc > roc_auc(account_counts, labels)
    assert store.read(abuse.MODEL_QUALITY).first().auc == pytest.approx(auc)


def test_abuse_scores_ignore_holdout_labels(store, small_shop):
    reviews = small_shop.table("device_reviews")
    flipped_reviews = reviews.withColumn(
        "abusive", F.expr(f"abusive != (reviewed_on >= '{VERDICT_HOLDOUT_START}')")
    )
    original_scores, flipped_scores = (
        dict(
            collect_sorted_rows(
                abuse.score_devices(
                    store, small_shop.events(), labels_df, VERDICT_HOLDOUT_START
                ),
                "mid",
                "score",
            )
        )
        for labels_df in (reviews, flipped_reviews)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)


def test_return_model_beats_constant_baseline_without_leakage(store, small_shop):
    launches = small_shop.launches()
    predictions = predict_returns(store, launches, HOLDOUT_START).collect()
    probabilities, outcomes = np.array(
        [(row.probability, row.returned) for row in predictions]
    ).T
    assert ((probabilities - outcomes) ** 2).mean() <= 0.8 * outcomes.var()
    train_launches = launches.filter(F.col("log_date") < HOLDOUT_START)
    last_active_dates = dict(
        train_launches.groupBy("mid").agg(F.max("log_date")).collect()
    )
    assert {row.mid: row.last_date for row in predictions} == last_active_dates
    train_only_probabilities = dict(
        collect_sorted_rows(
            predict_returns(store, train_launches, HOLDOUT_START), "mid", "probability"
        )
    )
    assert {row.mid: row.probability for row in predictions} == pytest.approx(
        train_only_probabilities, abs=1e-9
    )


def test_forecast_beats_mean_baseline_without_leakage(store, shop):
    forecast = revenue_forecast.forecast_week(store, shop.orders(), HOLDOUT_START)
    revenue = Counter()
    for day, hour, amount in collect_sorted_rows(
        shop.orders(), "create_date", "create_hour", "total_amount"
    ):
        revenue[day, int(hour)] += amount
    hourly_rows = forecast.collect()
    assert len(hourly_rows) == 168 and all(
        row.actual == float(revenue[row.create_date, row.hour]) for row in hourly_rows
    )
    train_mean = float(
        sum(amount for (day, _), amount in revenue.items() if day < HOLDOUT_START)
    ) / (21 * 24)
    mae_ratio = sum(abs(row.actual - row.forecast) for row in hourly_rows) / sum(
        abs(row.actual - train_mean) for row in hourly_rows
    )
    assert (
        store.read(revenue_forecast.FORECAST_ERRORS).first().ratio
        == pytest.approx(mae_ratio)
        and mae_ratio < 0.6
    )
    train_orders = shop.orders().filter(F.col("create_date") < HOLDOUT_START)
    train_only_forecast = revenue_forecast.forecast_week(
        store, train_orders, HOLDOUT_START
    )
    assert collect_sorted_rows(
        train_only_forecast.drop("actual")
    ) == collect_sorted_rows(forecast.drop("actual"))


def split_purchases(sales):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user, product, day in collect_sorted_rows(
        sales.dropna(subset=["user_id", "sku_id"]), "user_id", "sku_id", "dt"
    ):
        (train_purchases if day < HOLDOUT_START else holdout_purchases)[user].add(
            product
        )
    return train_purchases, holdout_purchases


def collect_and_check_recommendations(recs_df, train_purchases):
    """Return each buyer's recommendations, asserting that they are complete, ranked and not already purchased."""
    products = set().union(*train_purchases.values())
    recs_by_user = defaultdict(list)
    for row in recs_df.orderBy("rank").collect():
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= set(train_purchases)
    for user, purchased in train_purchases.items():
        rows, expected_count = recs_by_user[user], min(
            10, len(products) - len(purchased)
        )
        assert [row.rank for row in rows] == list(range(1, expected_count + 1))
        assert (
            len(
                {
                    row.sku_id
                    for row in rows
                    if row.sku_id in products and row.sku_id not in purchased
                }
            )
            == expected_count
        )
        assert all(row.score >= next_row.score for row, next_row in zip(rows, rows[1:]))
    return {user: {row.sku_id for row in rows} for user, rows in recs_by_user.items()}


def test_recommendations_beat_popularity_baseline(store, shop):
    train_purchases, holdout_purchases = split_purchases(shop.sales())
    model_recs = collect_and_check_recommendations(
        recommendations.recommend_products(store, shop.sales(), HOLDOUT_START),
        train_purchases,
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    popular_recs = {
        user: set(islice((item for item in best_sellers if item not in purchased), 10))
        for user, purchased in train_purchases.items()
    }
    model_hits, popular_hits = (
        sum(bool(recs[user] & holdout_purchases[user]) for user in train_purchases)
        for recs in (model_recs, popular_recs)
    )
    assert model_hits > 1.1 * popular_hits
    assert dict(
        collect_sorted_rows(
            store.read(recommendations.RECOMMENDATION_HITS), "method", "users"
        )
    ) == {
        "model": model_hits,
        "popular": popular_hits,
    }


def test_small_catalog_recommendations_ignore_holdout_sales(spark, store, odd_data):
    sales = History(spark, odd_data).sales()
    recs_df = recommendations.recommend_products(store, sales, HOLDOUT_START)
    assert any(
        collect_and_check_recommendations(recs_df, split_purchases(sales)[0]).values()
    )
    train_only_recs_df = recommendations.recommend_products(
        store, sales.filter(F.col("dt") < HOLDOUT_START), HOLDOUT_START
    )
    assert collect_sorted_rows(train_only_recs_df) == collect_sorted_rows(recs_df)


def test_segments_converge_with_low_within_cluster_variance(store, shop):
    buyers = segments.segment_buyers(store, shop.orders()).collect()
    assert (
        sum(row.order_count for row in buyers)
        == shop.orders().filter("user_id IS NOT NULL").count()
    )
    features = np.log1p(
        np.maximum([[row[name] for name in segments.RFM_COLUMNS] for row in buyers], 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in buyers])
    assert dict(
        collect_sorted_rows(store.read(segments.BUYER_SEGMENTS), "segment", "buyers")
    ) == Counter(labels.tolist())
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_abuse_model_distinguishes_slow_abuse_from_legitimate_device_sharing(
    spark, store
):
    def make_events(mid, *actions):
        return [
            {"mid": mid, "uid": uid, "evid": evid}
            for uid in ("1", "2", "3", None)
            for evid in actions
        ]

    farm_devices = [f"farm{i}" for i in range(20)]
    family_devices = [f"family{i}" for i in range(20)]
    events = [
        event for mid in farm_devices for event in make_events(mid, "coupon", "coupon")
    ]
    events += [
        event
        for mid in [*family_devices, ""]
        for event in make_events(mid, "clickItem", "coupon")
    ]
    labels = {
        mid: mid in farm_devices for mid in farm_devices[2:] + family_devices[2:]
    } | {"farm1": None, "never seen": True}
    review_date = datetime.date(2025, 4, 2)
    reviews = [
        {"mid": mid, "reviewed_on": review_date, "abusive": label}
        for mid, label in labels.items()
    ]
    inputs = make_dataframe(spark, EVENT_SCHEMA, events), make_dataframe(
        spark, INPUT_TABLES["device_reviews"], reviews
    )
    scored = abuse.score_devices(store, *inputs, VERDICT_HOLDOUT_START).filter(
        "split = 'unlabelled'"
    )
    predicted_labels = {
        mid: score > 0.5 for mid, score in collect_sorted_rows(scored, "mid", "score")
    }
    assert predicted_labels == {
        "farm0": True,
        "farm1": True,
        "family0": False,
        "family1": False,
        "": False,
    }


def test_predicts_return_for_daily_but_not_lapsed_devices(spark, store):
    active_days = {f"daily{i}": range(3, 24) for i in range(20)} | {
        f"lapsed{i}": [3 + i % 5] * 2 for i in range(20)
    }
    active_days |= {"": [4], "only later": [25]}
    launches = [
        (mid, f"2025-03-{day:02}") for mid, days in active_days.items() for day in days
    ] + [("no day", None)]
    predictions = predict_returns(
        store, spark.createDataFrame(launches, ["mid", "log_date"]), HOLDOUT_START
    )
    predicted_labels = {
        mid: probability > 0.5
        for mid, probability in collect_sorted_rows(predictions, "mid", "probability")
    }
    assert predicted_labels == {
        mid: mid.startswith("daily") for mid in active_days if mid != "only later"
    }


def test_forecast_captures_weekly_seasonality_and_ignores_outlier_day(spark, store):
    def make_daily_orders(day):
        count = 50 if day == 18 else 1 + day % 7
        order = {
            "create_date": f"2025-03-{day:02}",
            "total_amount": Decimal(-5 if day == 5 else 10),
        }
        return [order | {"create_hour": hour} for hour in ["0", "20", "20"] * count]

    orders = make_dataframe(
        spark,
        ORDERS.schema,
        [order for day in range(3, 31) for order in make_daily_orders(day)],
    )
    hourly_rows = revenue_forecast.forecast_week(store, orders, HOLDOUT_START).collect()
    assert [row.forecast for row in hourly_rows] == pytest.approx(
        [row.actual for row in hourly_rows]
    )


def test_forecast_is_robust_to_single_hour_spike(spark, store):
    order_times = [(day, hour) for day in range(3, 31) for hour in ("9", "20")] + [
        (18, "0")
    ] * 500
    orders = [
        {
            "create_date": f"2025-03-{day:02}",
            "create_hour": hour,
            "total_amount": Decimal(10),
        }
        for day, hour in order_times
    ]
    hourly_rows = revenue_forecast.forecast_week(
        store, make_dataframe(spark, ORDERS.schema, orders), HOLDOUT_START
    ).collect()
    assert [row.forecast for row in hourly_rows] == pytest.approx(
        [row.actual for row in hourly_rows], abs=1
    )


def test_recommendations_match_preferred_category(spark, store):
    rng = random.Random(6)
    catalog = {category: [f"{category}{i}" for i in range(10)] for category in "ab"}
    purchases = [
        (f"{category}-fan{i}", product)
        for category, products in catalog.items()
        for i in range(500 if category == "a" else 400)
        for product in rng.sample(products, 6)
    ]
    purchases += [
        ("", product) for products in catalog.values() for product in products
    ] + [(None, "a1"), ("a-fan1", None)]
    sales = [
        {"user_id": user, "sku_id": product, "dt": "2025-03-03"}
        for user, product in purchases + purchases[:9]
    ]
    recs = recommendations.recommend_products(
        store, make_dataframe(spark, SALE_SCHEMA, sales), HOLDOUT_START, n=1
    ).collect()
    assert len(recs) == 900 and not {(row.user_id, row.sku_id) for row in recs} & set(
        purchases
    )
    assert np.mean([row.user_id[0] == row.sku_id[0] for row in recs]) > 0.9


def test_injected_anomalies_score_highest_and_report_main_signal(spark):
    noon = to_epoch_millis("2025-03-05 12:00:00")
    night = to_epoch_millis("2025-03-05 03:00:00")
    normal_events = [
        {
            "mid": f"m{device}",
            "uid": str(device),
            "evid": "clickItem",
            "ts": noon + 90_000 * step,
        }
        for device in range(300)
        for step in range(1 + device % 9)
    ]
    farm_events = [
        {
            "mid": "farm",
            "uid": f"f{step}",
            "evid": "addFavor",
            "ts": noon + 90_000 * step,
        }
        for step in range(8)
    ]
    night_events = [
        {"mid": "owl", "uid": None, "evid": "clickItem", "ts": night + 90_000 * step}
        for step in range(4)
    ]
    launches = make_dataframe(
        spark,
        LAUNCH_SCHEMA,
        [{"mid": "only launched", "ts": noon}, {"mid": "m0", "ts": noon}],
    )
    scored = (
        score_device_days(
            launches,
            make_dataframe(
                spark, EVENT_SCHEMA, normal_events + farm_events + night_events
            ),
        )
        .orderBy(F.desc("score"))
        .collect()
    )
    assert len(scored) == 303 and scored[-1].score >= 0
    assert [(row.mid, row.main_signal) for row in scored[:2]] == [
        ("farm", "accounts"),
        ("owl", "night_actions"),
    ]


def test_forecast_trains_on_full_order_history(spark, store):
    orders = [
        {"create_date": "2024-01-01", "create_hour": "9", "total_amount": Decimal(10)}
    ]
    forecast = revenue_forecast.forecast_week(
        store, make_dataframe(spark, ORDERS.schema, orders), HOLDOUT_START
    )
    assert set(
        collect_sorted_rows(forecast.filter("forecast > 0"), "hour", "forecast")
    ) == {(9, 10)}


def test_busiest_minute_counts_device_events_across_accounts(spark):
    burst = spark.range(40).selectExpr(
        "'m' AS mid", "string(id) AS uid", "id AS ts", "'coupon' AS evid"
    )
    (signals,) = compute_device_day_signals(burst.limit(0), burst).collect()
    assert (signals.busiest_minute, signals.accounts, signals.events) == (40, 40, 40)


def test_hyperparameter_evaluation_excludes_holdout_week(spark):
    def make_sale(user, product, day):
        return {"user_id": user, "sku_id": product, "dt": f"2025-03-{day}"}

    sales = [
        make_sale("a", "1", "03"),
        make_sale("b", "2", "03"),
        make_sale("a", "2", "20"),
        make_sale("b", "1", "25"),
    ]
    params = recommendations.Hyperparameters(passes=1)
    assert recommendations.evaluate_hyperparameters(
        make_dataframe(spark, SALE_SCHEMA, sales), HOLDOUT_START, [params]
    ) == {params: 1}
