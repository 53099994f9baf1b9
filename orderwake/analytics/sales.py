"""Gross merchandise value (GMV) and sales by product, category, city and time.

Inputs are typed current rows, one per id. GMV is quantity times price, before discount; net sales
are the order totals. Where possible, orders are pre-aggregated by product or customer so that
bestsellers and bulk buyers do not skew the joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderwake.functions.columns import sum_or_zero
from orderwake.functions.dates import business_day_at
from orderwake.functions.money import AMOUNT_TYPE, gross_value, sum_money, safe_divide
from orderwake.functions.rows import parse_column
from orderwake.functions.times import HOUR_US, epoch_micros, floor_div, from_epoch_hours
from orderwake.operators.joins import as_of_join, join_dimension
from orderwake.operators.ordered import is_hot_key, get_max_group_size
from orderwake.operators.ranking import (
    quantile_sketch,
    share_of_total,
    quantile_from_sketch,
    top_per_group,
)
from orderwake.operators.series import fill_gaps
from orderwake.operators.versions import (
    is_deleted,
    get_latest_versions,
    placed_orders,
    get_latest_with_aggregates,
    cast_columns,
)
from orderwake.schemas import ORDERS, PRODUCT
from orderwake.session import checkpoint

# HyperLogLog (HLL) sketches use 2^14 registers: about 0.8% standard error in at most 16 kB.
DISTINCT_SKETCH_BITS = 14


def sales_measures() -> list[Column]:
    """Return the `orders`, `gmv` and `net_sales` aggregate expressions for order rows."""
    return [
        count("*").alias("orders"),
        sum_money(gross_value()).alias("gmv"),
        sum_money("total_amount").alias("net_sales"),
    ]


def _summed_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("orders", "gmv", "net_sales")]


def best_seller_ordering() -> list[Column]:
    return [desc("gmv"), asc("product_id")]


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values, including empty strings, into a mergeable HLL sketch."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def with_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    return join_dimension(
        orders, products.select("product_id", "category"), "product_id"
    )


def with_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return join_dimension(
        orders, customers.select("customer_id", "city"), "customer_id"
    )


def aggregate_totals(orders: DataFrame) -> DataFrame:
    return orders.agg(
        count("*").alias("orders"),
        sum_or_zero("quantity").alias("units"),
        sum_money(gross_value()).alias("gmv"),
        sum_money("discount").alias("discount_total"),
        sum_money("total_amount").alias("net_sales"),
        count_if(gross_value().isNull()).alias("unpriced_orders"),
    )


def aggregate_by_day(orders: DataFrame) -> DataFrame:
    """Return totals per business day, with cumulative and rolling seven-day GMV."""
    daily_totals = orders.groupBy(col("date").alias("sales_day")).agg(*sales_measures())
    has_date = col("sales_day").isNotNull()
    # This window holds one row per calendar day, regardless of order volume.
    day_window = Window.partitionBy(has_date).orderBy(unix_date("sales_day"))

    def sum_gmv_since(start: int) -> Column:
        return when(
            has_date,
            F.sum("gmv").over(day_window.rangeBetween(start, Window.currentRow)),
        )

    return daily_totals.withColumns(
        {
            "running_gmv": sum_gmv_since(Window.unboundedPreceding),
            "gmv_7d": sum_gmv_since(-6),
        }
    )


def compute_gmv_revisions(raw_orders: DataFrame) -> DataFrame:
    """Reconcile booked GMV with current GMV, grouped by the business day of booking.

    An order's booked value comes from its earliest timestamped version; ties use the lowest value.
    Orders with no timestamped version use their lowest value and have a null booking day.
    """
    value = (parse_column("quantity") * parse_column("item_price")).alias("value")
    ingestion_micros = epoch_micros(col("_ingestion_time")).alias("micros")
    booking = F.min(struct(ingestion_micros.isNull(), ingestion_micros, value))
    orders = cast_columns(
        get_latest_with_aggregates(
            raw_orders, ORDERS, ["quantity", "item_price"], booking=booking
        )
    )

    booked_gmv = coalesce("booking.value", lit(0))
    current_gmv = when(~is_deleted(), coalesce(gross_value(), lit(0)))
    booking_day = business_day_at(floor_div(col("booking.micros"), 1000))
    return orders.groupBy(booking_day.alias("booking_day")).agg(
        count("*").alias("orders"),
        count_if(current_gmv != booked_gmv).alias("edited_orders"),
        count_if(is_deleted()).alias("cancelled_orders"),
        sum_money(booked_gmv).alias("booked_gmv"),
        sum_money(current_gmv - booked_gmv).alias("edited_gmv"),
        sum_money(when(is_deleted(), booked_gmv)).alias("cancelled_gmv"),
        sum_money(current_gmv).alias("gmv"),
    )


def aggregate_by_hour(orders: DataFrame) -> DataFrame:
    """Return totals for every hour in the `placed_at` range, with rolling 24-hour GMV."""
    hour = floor_div(epoch_micros(col("placed_at")), HOUR_US).alias("hour")
    totals = orders.dropna(subset=["placed_at"]).groupBy(hour).agg(*sales_measures())

    # Replicate each hour's GMV to the next 23 hours to avoid a single-partition window.
    exploded = fill_gaps(checkpoint(totals), "hour").withColumn(
        "age", explode(sequence(lit(0), lit(23)))
    )
    current_hour_measures = [
        F.sum(when(col("age") == 0, col(name))).alias(name)
        for name in ("orders", "gmv", "net_sales")
    ]
    return (
        exploded.groupBy(from_epoch_hours(col("hour") + col("age")).alias("hour_start"))
        .agg(*current_hour_measures, F.sum("gmv").alias("gmv_24h"))
        .filter("orders IS NOT NULL")
    )


def aggregate_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    product_columns = ("product_id", "product_name", "category", "brand")
    totals = orders.groupBy("product_id").agg(
        *sales_measures(), sum_or_zero("quantity").alias("units")
    )
    return totals.join(products.select(*product_columns), "product_id", "left").select(
        *product_columns, "orders", "units", "gmv", "net_sales"
    )


def get_top_products(orders: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by GMV, with their share of the GMV of all orders."""
    totals = checkpoint(orders.groupBy("product_id").agg(*sales_measures()))
    top_products = top_per_group(
        totals.dropna(subset=["product_id"]), [], best_seller_ordering(), top_n
    )
    return top_products.join(products, "product_id", "left").select(
        "rank_no",
        "product_id",
        "product_name",
        "orders",
        "gmv",
        share_of_total(totals, "gmv").alias("gmv_share"),
    )


def aggregate_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    totals = checkpoint(
        orders.groupBy("product_id")
        .agg(*sales_measures())
        .join(products, "product_id", "left")
        .groupBy("category")
        .agg(*_summed_measures(), count("product_id").alias("products"))
    )
    share = share_of_total(totals, "gmv").alias("gmv_share")
    return totals.select("category", "orders", "products", "gmv", "net_sales", share)


def aggregate_by_city(orders: DataFrame, customers: DataFrame) -> DataFrame:
    avg_order_value = safe_divide(F.sum("net_sales"), F.sum("valued_orders")).alias(
        "avg_order_value"
    )
    return (
        orders.groupBy("customer_id")
        .agg(*sales_measures(), count("total_amount").alias("valued_orders"))
        .join(customers, "customer_id", "left")
        .groupBy("city")
        .agg(avg_order_value, *_summed_measures(), count("customer_id").alias("buyers"))
        .select("city", "orders", "buyers", "gmv", "net_sales", "avg_order_value")
    )


def by_day_category_city(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    enriched_orders = with_city(with_category(orders, products), customers)
    return enriched_orders.groupBy(
        col("date").alias("sales_day"), "category", "city"
    ).agg(*sales_measures())


def build_sales_cube(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of totals and exact distinct buyer counts over day, category and city.

    Each buyer has one city, so buyer counts are additive across cities. Orders are expanded only
    into the four grouping sets of day and category; cities are rolled up from that small result.
    """
    group_keys = ["all_days", "all_categories", "sales_day", "category"]
    buyer_keys = ["city", "customer_id"]
    enriched_orders = with_city(with_category(orders, products), customers)
    subsets = [[], ["date"], ["category"], ["date", "category"]]
    city_totals = (
        enriched_orders.groupingSets(
            [buyer_keys + subset for subset in subsets], *buyer_keys, "date", "category"
        )
        .agg(
            (grouping("date") == 1).alias("all_days"),
            (grouping("category") == 1).alias("all_categories"),
            *sales_measures(),
        )
        .withColumnRenamed("date", "sales_day")
        .groupBy(*group_keys, "city")
        .agg(*_summed_measures(), count("customer_id").alias("buyers"))
    )
    grouping_flags = ("all_days", "all_categories", "all_cities")
    return (
        city_totals.groupingSets(
            [group_keys, [*group_keys, "city"]], *group_keys, "city"
        )
        .agg(
            (grouping("city") == 1).alias("all_cities"),
            *_summed_measures(),
            F.sum("buyers").alias("buyers"),
        )
        .select(
            *grouping_flags,
            "sales_day",
            "category",
            "city",
            "orders",
            "buyers",
            "gmv",
            "net_sales",
        )
    )


def get_top_products_per_city(
    orders: DataFrame, products: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    orders_with_city = with_city(orders, customers).dropna(
        subset=["city", "product_id"]
    )
    totals = orders_with_city.groupBy("city", "product_id").agg(*sales_measures())
    top_products = top_per_group(totals, ["city"], best_seller_ordering(), top_n)
    return join_dimension(top_products, products, "product_id").select(
        "city", "rank_no", "product_id", "product_name", "orders", "gmv"
    )


def estimate_order_value_quantiles(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate order total quantiles per city, sketching integer cents to avoid rounding errors."""
    orders_with_amount = with_city(orders.dropna(subset=["total_amount"]), customers)
    cents = (col("total_amount") * 100).cast("bigint")
    city_sketches = orders_with_amount.groupBy("city").agg(
        count("*").alias("orders"), quantile_sketch(cents).alias("sketch")
    )
    quantiles = [
        (quantile_from_sketch("sketch", fraction).cast("decimal(18,0)") / 100)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, fraction in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    return city_sketches.select("city", "orders", *quantiles)


def build_buyer_sketches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of distinct buyers per category and day."""
    valid_orders = with_category(
        orders.dropna(subset=["date", "customer_id"]), products
    )
    return valid_orders.groupBy("category", col("date").alias("sales_day")).agg(
        count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
    )


def estimate_weekly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct buyers from `build_buyer_sketches` output."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    is_current_day = col("age") == 0
    return (
        exploded.groupBy("category", date_add("sales_day", "age").alias("sales_day"))
        .agg(
            F.max(when(is_current_day, col("orders"))).alias("orders"),
            F.max(when(is_current_day, hll_sketch_estimate("buyers"))).alias(
                "buyers_1d"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_7d"),
        )
        .filter("orders IS NOT NULL")
    )


def orders_with_list_price(
    orders: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return current orders with their typed `columns` and `placed_at`, joined to the product's
    `category` and `base_price` as of `placed_at`. Both inputs are raw tables."""
    product_columns = ("category", "base_price")
    timestamped_products = products.withColumn(
        "at", epoch_micros(col("_ingestion_time"))
    )
    versions = get_latest_versions(
        timestamped_products, PRODUCT, product_columns, per=["at"]
    ).select(
        "product_id",
        "at",
        *[
            when(~is_deleted(), parse_column(name)).alias(name)
            for name in product_columns
        ],
    )
    max_group_size = get_max_group_size(
        orders.select("product_id"), products.select("product_id")
    )
    return as_of_join(
        placed_orders(orders, "product_id", *columns),
        versions,
        "product_id",
        epoch_micros(col("placed_at")),
        is_hot_key(max_group_size),
    )
