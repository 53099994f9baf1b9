"""Sales reports over the bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderwake.analytics import sales
from orderwake.schemas import CUSTOMER, ORDERS, PRODUCT
from orderwake.sources.shop import ShopData
from orderwake.sources.store import materialize


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active orders: count, units, gross merchandise value, discounts and net sales."""
    return sales.aggregate_totals(ShopData(spark, data_dir).current(ORDERS))


def gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV per business day, with a running total and a trailing seven-day window."""
    return sales.aggregate_by_day(ShopData(spark, data_dir).current(ORDERS))


def gmv_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's booked GMV was later revised or cancelled."""
    return sales.compute_gmv_revisions(ShopData(spark, data_dir).raw(ORDERS))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by order placement hour into a gap-filled time series."""
    return sales.aggregate_by_hour(ShopData(spark, data_dir).placed_orders())


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and sales for each product sold."""
    shop = ShopData(spark, data_dir)
    return sales.aggregate_by_product(shop.current(ORDERS), shop.current(PRODUCT))


def top_products(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the top products by GMV, with their share of total GMV."""
    shop = ShopData(spark, data_dir)
    return sales.get_top_products(
        shop.current(ORDERS), shop.current(PRODUCT, "product_name"), size
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by product category, with each category's share of GMV."""
    shop = ShopData(spark, data_dir)
    return sales.aggregate_by_category(
        shop.current(ORDERS), shop.current(PRODUCT, "category")
    )


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and sales by customer city."""
    shop = ShopData(spark, data_dir)
    return sales.aggregate_by_city(shop.current(ORDERS), shop.current(CUSTOMER, "city"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a dashboard cube of sales by day, category and city, with all subtotals."""
    shop = ShopData(spark, data_dir)
    products = shop.current(PRODUCT, "category")
    customers = shop.current(CUSTOMER, "city")
    return materialize(
        sales.build_sales_cube(shop.current(ORDERS), products, customers), "sales_cube"
    )


def top_products_per_city(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Return the best-selling products in each city."""
    shop = ShopData(spark, data_dir)
    products = shop.current(PRODUCT, "product_name")
    customers = shop.current(CUSTOMER, "city")
    return sales.get_top_products_per_city(
        shop.current(ORDERS), products, customers, size
    )


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price with the list price and category as of when it was placed."""
    shop = ShopData(spark, data_dir)
    return sales.orders_with_list_price(
        shop.raw(ORDERS), shop.raw(PRODUCT), "item_price"
    ).select(
        "order_id",
        "product_id",
        "placed_at",
        "category",
        "base_price",
        "item_price",
        (col("item_price") - col("base_price")).alias("price_gap"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value per customer city."""
    shop = ShopData(spark, data_dir)
    return sales.estimate_order_value_quantiles(
        shop.current(ORDERS), shop.current(CUSTOMER, "city")
    )


def buyer_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct buyers per category from materialized sketches."""
    shop = ShopData(spark, data_dir)
    orders = shop.current(ORDERS, "date", "customer_id", "product_id")
    sketches = sales.build_buyer_sketches(orders, shop.current(PRODUCT, "category"))
    return sales.estimate_weekly_buyers(materialize(sketches, "buyer_sketches"))
