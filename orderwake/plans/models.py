"""Models and network analyses over the bronze tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderwake.analytics import network
from orderwake.analytics.lifecycle import compute_transit_times
from orderwake.analytics.sales import orders_with_list_price
from orderwake.models import (
    anomalies,
    delivery_time,
    forecast,
    payment_outcome,
    recommendations,
    segments,
)
from orderwake.schemas import CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING
from orderwake.sources.shop import ShopData
from orderwake.sources.store import Store, materialize

TRAIN_BEFORE = datetime(2026, 2, 10)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a mapping of accounts to clusters linked by email, phone or identity token."""
    customers = ShopData(spark, data_dir).current(
        CUSTOMER, *network.IDENTIFYING_COLUMNS
    )
    return materialize(network.find_identity_clusters(customers), "identity_clusters")


def product_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank on the purchase graph, so a single bulk buyer cannot dominate."""
    orders = ShopData(spark, data_dir).current(ORDERS, "customer_id", "product_id")
    return network.compute_product_pagerank(orders)


def payment_outcome_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted payment probability and actual outcome for each holdout order."""
    shop = ShopData(spark, data_dir)
    orders = payment_outcome.with_outcome(
        shop.placed_orders("customer_id", "subtotal", "discount", "total_amount"),
        shop.current(PAYMENTS, "order_id", "payment_status"),
        shop.raw(PAYMENTS),
    )
    store = Store.fresh(spark, "payment_outcome")
    return payment_outcome.predict_payments(store, orders, train_before).drop(
        "total_amount"
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted and actual transit time for each holdout shipment."""
    shipments = compute_transit_times(ShopData(spark, data_dir).raw(SHIPPING))
    return delivery_time.predict_transit(
        Store.fresh(spark, "transit"), shipments, train_before
    )


def gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 2, 21),
    horizon: int = 7,
) -> DataFrame:
    """Materialize a daily GMV forecast per category for the next `horizon` days, with actuals."""
    shop = ShopData(spark, data_dir)
    orders = shop.current(ORDERS)
    products = shop.current(PRODUCT, "category")
    return materialize(
        forecast.forecast_gmv(orders, products, first_day, last_day, horizon),
        "forecast",
    )


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 1), count: int = 5
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    orders = ShopData(spark, data_dir).placed_orders("customer_id", "total_amount")
    features = segments.compute_rfm_features(orders, today)
    return segments.segment_customers(Store.fresh(spark, "segments"), features, count)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    size: int = 10,
) -> DataFrame:
    """Return ranked product recommendations for each customer."""
    shop = ShopData(spark, data_dir)
    purchases = recommendations.get_first_purchases(
        shop.placed_orders("customer_id", "product_id"),
        shop.current(PRODUCT, "category"),
    )
    store = Store.fresh(spark, "recommendations")
    return recommendations.recommend(store, purchases, train_before, size)


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.REVIEW_THRESHOLD
) -> DataFrame:
    """Score each order for anomalies in its price, discount, payments and shipment."""
    shop = ShopData(spark, data_dir)
    orders = orders_with_list_price(
        shop.raw(ORDERS), shop.raw(PRODUCT), *anomalies.ORDER_COLUMNS
    )
    payments = shop.current(PAYMENTS)
    shipments = shop.current(SHIPPING)
    return anomalies.score_anomalies(orders, payments, shipments, threshold)
