"""Tests for model quality against baselines on held-out data, and for degenerate training data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from orderwake.analytics.lifecycle import compute_transit_times
from orderwake.models import delivery_time, payment_outcome, recommendations, segments
from orderwake.models.forecast import forecast_relative_to_mean
from orderwake.plans import models
from orderwake.schemas import ORDERS, PAYMENTS, PRODUCT, SHIPPING
from orderwake.sources.shop import ShopData
from tests.builders import (
    START,
    EdgeCaseDataset,
    create_df,
    make_bronze_row,
    write_dataset,
)
from tests.compare import assert_same_rows, parametrize_queries

PLACED_ORDERS = "(FROM current_orders WHERE placed_at IS NOT NULL)"

# Per model: reference SQL for the non-prediction columns, and an upper bound for the prediction.
FACTS = {
    "payment_outcome_model": (
        f"""SELECT order_id, order_id IN (
                SELECT order_id FROM current_payments
                WHERE payment_status = 'PAID' AND order_id IS NOT NULL
            ) FROM {PLACED_ORDERS} WHERE placed_at >= '2026-02-10'""",
        1,
    ),
    "delivery_time_model": (
        """SELECT shipping_id, (epoch_us(arrived) - epoch_us(departed)) / 3.6e9 FROM (
               SELECT shipping_id,
                   min(_ingestion_time) FILTER (shipping_status = 'IN_TRANSIT') AS departed,
                   min(_ingestion_time) FILTER (shipping_status = 'DELIVERED') AS arrived
               FROM bronze_shipping_raw GROUP BY 1
           ) JOIN current_shipments USING (shipping_id)
           WHERE arrived >= departed AND departed >= '2026-02-10'""",
        1e6,
    ),
    "customer_segments": (
        f"""SELECT customer_id, DATE '2026-03-01' - CAST(max(placed_at) AS DATE), count(*),
                $total(net)
            FROM {PLACED_ORDERS} WHERE customer_id IS NOT NULL GROUP BY 1""",
        4,
    ),
    "gmv_forecast": (
        """SELECT category, day, $total(gross) FROM (
               SELECT DISTINCT category, DATE '2026-02-22' + unnest([0, 1, 2, 3, 4, 5, 6]) AS day
               FROM described_orders
               WHERE category IS NOT NULL AND order_day BETWEEN '2026-01-01' AND '2026-02-21'
           ) LEFT JOIN (SELECT *, order_day AS day FROM described_orders) USING (category, day)
           GROUP BY ALL""",
        1e18,
    ),
}


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    signs = np.sign(scores[labels][:, None] - scores[~labels])
    return (signs.mean() + 1) / 2


@parametrize_queries(FACTS, ["tangled", "empty"])
def test_every_row_has_prediction_within_bounds(result):
    expected_sql, upper_bound = FACTS[result.name]
    assert_same_rows([row[:-1] for row in result.rows], result.sql(expected_sql))
    assert all(0 <= row[-1] <= upper_bound for row in result.rows)


def test_models_handle_single_training_example(spark, tmp_path):
    tables = defaultdict(list)
    for row_id, day in (
        ("earlier", datetime(2026, 1, 5)),
        ("later", datetime(2026, 2, 20)),
    ):
        tables[ORDERS.table].append(
            make_bronze_row(ORDERS, row_id, day, customer_id="c")
        )
        for days, status in enumerate(("IN_TRANSIT", "DELIVERED")):
            shipping_row = make_bronze_row(
                SHIPPING, row_id, day + timedelta(days), shipping_status=status
            )
            tables[SHIPPING.table].append(shipping_row)
    data_dir = write_dataset(tmp_path, tables)
    assert models.payment_outcome_model(spark, data_dir).first().paid_probability < 0.5
    assert models.delivery_time_model(
        spark, data_dir
    ).first().predicted_hours == pytest.approx(24)
    assert models.customer_segments(spark, data_dir).first().segment == 0


@parametrize_queries(["payment_outcome_model"], ["large"])
def test_payment_model_meets_auc_threshold_on_holdout(result):
    _, paid, probability = map(np.array, zip(*result.rows))
    assert area_under_roc(paid, probability) >= 0.65


@parametrize_queries(["payment_outcome_model"], ["tangled"])
def test_payment_model_has_no_label_leakage(spark, result, tmp_path):
    original_scores = {row.order_id: row.paid_probability for row in result.rows}
    tables = EdgeCaseDataset(seed=1).tables()
    tables[PAYMENTS.table] += [
        make_bronze_row(
            PAYMENTS,
            f"for {order_id}",
            datetime(2027, 1, 1),
            order_id=order_id,
            payment_status="PAID",
        )
        for order_id in original_scores
    ]
    rescored_df = models.payment_outcome_model(spark, write_dataset(tmp_path, tables))
    assert rescored_df.where("NOT paid").isEmpty()
    assert_same_rows(rescored_df.drop("paid"), list(original_scores.items()))


def test_reported_area_under_roc_counts_ties_as_half(spark):
    rows = [
        (True, 0.9),
        (True, 0.5),
        (False, 0.5),
        (False, 0.7),
        (False, 0.1),
        (True, 0.2),
    ]
    predictions_df = create_df(
        spark, rows, "paid boolean, paid_probability double, total_amount int"
    )
    expected = area_under_roc(*map(np.array, zip(*rows)))
    assert payment_outcome.quality(
        predictions_df
    ).first().area_under_roc == pytest.approx(expected)


def test_transit_model_beats_training_median_baseline(spark, shops, store):
    shipments_df = compute_transit_times(ShopData(spark, shops["large"]).raw(SHIPPING))
    predictions_pdf = delivery_time.predict_transit(
        store, shipments_df, models.TRAIN_BEFORE
    ).toPandas()
    metrics = store.read(delivery_time.QUALITY).first()
    mae = (predictions_pdf.actual_hours - predictions_pdf.predicted_hours).abs().mean()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert mae <= 0.7 * metrics.error_of_training_median


@pytest.mark.parametrize("shop", ["small", "large"])
def test_segments_are_non_empty_with_low_within_cluster_variance(
    spark, shops, store, shop
):
    features_df = segments.compute_rfm_features(
        ShopData(spark, shops[shop]).placed_orders(), START.date()
    )
    segments_pdf = segments.segment_customers(store, features_df, 5).toPandas()
    points = np.log1p(
        segments_pdf[list(segments.RFM_FEATURES)].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )
    assert_same_rows(
        store.read(segments.CENTRES).drop("customers"), list(centroids.itertuples())
    )


def test_forecast_extrapolates_seasonality_and_trend_and_ignores_outlier():
    days = np.arange(49)
    ground_truth = (100 + days) * np.where(days % 7 >= 5, 1.5, 1.0)
    history = ground_truth[:42] * np.where(days[:42] == 30, 4, 1)
    assert forecast_relative_to_mean(history, 7) * history.mean() == pytest.approx(
        ground_truth[42:], rel=0.07
    )
    assert list(forecast_relative_to_mean(np.zeros(30), 2)) == [1, 1]


@parametrize_queries(["gmv_forecast"], ["large"])
def test_forecast_beats_category_daily_mean_baseline(result):
    baseline_sql = """SELECT category, $total(gross) / 52 FROM described_orders
               WHERE order_day BETWEEN '2026-01-01' AND '2026-02-21' GROUP BY ALL"""
    mean_daily_gmv = dict(result.sql(baseline_sql))
    error = sum(abs(float(row.actual_gmv) - row.forecast_gmv) for row in result.rows)
    assert error < sum(
        abs(float(row.actual_gmv) - mean_daily_gmv[row.category]) for row in result.rows
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, tmp_path):
    def run_forecast(num_days: int) -> list:
        orders = []
        for day_offset in range(num_days):
            day = date(2026, 1, 1) + timedelta(day_offset)
            amounts = {
                "quantity": "3" if day.weekday() >= 5 else "2",
                "item_price": "100",
            }
            orders.append(
                make_bronze_row(
                    ORDERS, str(day), date=str(day), product_id="p", **amounts
                )
            )
        tables = {
            ORDERS.table: orders,
            PRODUCT.table: [make_bronze_row(PRODUCT, "p", category="Books")],
        }
        data_dir = write_dataset(tmp_path / str(num_days), tables)
        return sorted(models.gmv_forecast(spark, data_dir).collect())

    with_holdout = run_forecast(59)
    without_holdout = run_forecast(52)
    assert [row.forecast_gmv for row in with_holdout] == [
        row.forecast_gmv for row in without_holdout
    ]
    assert all(
        math.isclose(row.forecast_gmv, row.actual_gmv, rel_tol=0.01)
        for row in with_holdout
    )


def test_recommendations_beat_popularity_baseline(spark, shops, store):
    shop = ShopData(spark, shops["large"])
    purchases_df = recommendations.get_first_purchases(
        shop.placed_orders(), shop.current(PRODUCT)
    )
    recommendation_rows = recommendations.recommend(
        store, purchases_df, models.TRAIN_BEFORE, 10
    ).collect()
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for row in purchases_df.collect():
        (train if row.placed_at < models.TRAIN_BEFORE else holdout)[
            row.customer_id
        ].add(row.product_id)
    for row in recommendation_rows:
        recommended[row.customer_id].add(row.product_id)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def compute_hit_rate(recommend_fn) -> float:
        return np.mean(
            [
                bool(holdout[customer] & set(recommend_fn(customer)))
                for customer in train
                if holdout[customer]
            ]
        )

    assert recommended.keys() == train.keys()
    assert all(len(recommended[customer] - train[customer]) == 10 for customer in train)
    baseline = compute_hit_rate(
        lambda customer: [
            product for product in bestsellers if product not in train[customer]
        ][:10]
    )
    assert compute_hit_rate(recommended.get) > baseline
    metrics = store.read(recommendations.QUALITY).first()
    assert metrics[1:] == pytest.approx((compute_hit_rate(recommended.get), baseline))


def test_top_candidates_match_brute_force_scoring(spark, shops):
    shop = ShopData(spark, shops["tangled"])
    orders_df = shop.raw(ORDERS).withColumnRenamed("_ingestion_time", "placed_at")
    purchases_df = recommendations.get_first_purchases(orders_df, shop.current(PRODUCT))
    rows = purchases_df.collect()
    categories = {row.product_id: row.category for row in rows}
    buyer_counts = Counter(row.product_id for row in rows)
    category_counts = Counter(row.category for row in rows)

    expected = []
    for customer in {row.customer_id for row in rows}:
        purchased = {row.product_id for row in rows if row.customer_id == customer}
        affinity = Counter(map(categories.get, purchased))
        scores = [
            (
                -buyer_counts[product]
                * (
                    affinity[categories[product]] / category_counts[categories[product]]
                    + 1 / len(rows)
                ),
                product,
            )
            for product in buyer_counts.keys() - purchased
        ]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(sorted(scores)[:3], 1)
        ]
    candidates_df = recommendations.generate_candidates(purchases_df, size=3)
    assert_same_rows(
        recommendations.select_top_products(candidates_df, "score", size=3), expected
    )


def test_injected_anomalies_are_flagged_for_review_with_main_signal(spark, tmp_path):
    def make_order(order_id: str, price: int = 100, discount: int = 5) -> dict:
        amounts = dict(item_price=price, subtotal=price, total_amount=price - discount)
        amount_strings = {
            name: str(value)
            for name, value in (amounts | {"discount": discount}).items()
        }
        foreign_keys = {"product_id": "p", "shipping_id": order_id}
        return make_bronze_row(
            ORDERS, order_id, quantity="1", **foreign_keys, **amount_strings
        )

    anomalies = [
        make_order("price", 900),
        make_order("discount", discount=80),
        make_order("unpaid_shipment"),
    ]
    tables = {
        ORDERS.table: [
            *anomalies,
            *(make_order(f"usual {i}", 98 + i % 5, i % 9) for i in range(40)),
        ],
        PRODUCT.table: [make_bronze_row(PRODUCT, "p", base_price="100")],
        SHIPPING.table: [
            make_bronze_row(SHIPPING, "unpaid_shipment", shipping_status="DELIVERED")
        ],
    }
    scores_df = models.order_anomaly_scores(
        spark, write_dataset(tmp_path, tables), threshold=4
    )
    flagged_df = scores_df.where("needs_review").select("order_id", "main_signal")
    assert scores_df.count() == 43
    assert_same_rows(
        flagged_df, [(order["order_id"], order["order_id"]) for order in anomalies]
    )


@parametrize_queries(["order_anomaly_scores"], ["large"])
def test_default_threshold_yields_manageable_review_rate(result):
    assert (
        0.002 < sum(row.needs_review for row in result.rows) / len(result.rows) < 0.03
    )


@parametrize_queries(["order_anomaly_scores"], ["tangled", "empty"])
def test_every_order_has_finite_anomaly_score(result):
    expected_ids = result.sql("SELECT order_id FROM current_orders")
    assert_same_rows([row[:1] for row in result.rows], expected_ids)
    assert all(0 <= row.score < math.inf for row in result.rows)


@parametrize_queries(["product_recommendations"], ["empty"])
def test_recommendations_are_empty_without_orders(result):
    assert result.rows == []
