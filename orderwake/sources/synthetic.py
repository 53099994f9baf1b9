"""Synthetic shop activity for seeding or load-testing an environment.

Each order number generates one customer, product, shipment, order and payment. Values come from a
hash of the number and a seed, so the output is deterministic across partitionings and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    floor,
    format_string,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from orderwake.schemas import ENTITIES, ORDERS, Entity

# Value domains for the shop's tables; ranges are inclusive.
GENDERS = ("M", "F")
CATEGORIES = ("Electronics", "Fashion", "Food", "Books")
SHIPPING_STATUSES = ("CREATED", "IN_TRANSIT", "DELIVERED")
PAYMENT_METHODS = ("TRANSFER", "QR", "COD", "EWALLET")
PAYMENT_STATUSES = ("PAID", "PENDING")
AGE_RANGE = (18, 60)
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (50_000, 5_000_000)
SHIPPING_COST_RANGE = (10_000, 50_000)
CITY_COUNT, BRAND_COUNT, COURIER_COUNT = 150, 5, 4


def _hash_to_uuid(text: Column) -> Column:
    """Return the MD5 hash of `text`, formatted as a UUID."""
    return regexp_replace(
        md5(text), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def generate_shop_activity(
    order_numbers: DataFrame, now: Column, seed: int = 0
) -> dict[Entity, DataFrame]:
    """Generate the five tables' business columns from a batch or stream with an integer `id`."""

    def random_int(salt: str, low: int, high: Column | int) -> Column:
        return pmod(xxhash64(lit(f"{seed}/{salt}"), "id"), lit(high) - low + 1) + low

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return get(
            lit(list(choices)), random_int(salt, 0, len(choices) - 1).cast("int")
        )

    def random_label(pattern: str, salt: str, cardinality: int) -> Column:
        return format_string(pattern, random_int(salt, 1, cardinality))

    def random_uuid(salt: str) -> Column:
        return _hash_to_uuid(concat_ws("/", lit(f"{seed}/{salt}"), "id"))

    today = now.cast("date")
    quantity = random_int("quantity", *QUANTITY_RANGE)
    price = random_int("price", *PRICE_RANGE)
    subtotal = quantity * price
    discount = random_int("discount", 0, floor(subtotal / 5))
    column_exprs = {
        **{
            name: random_uuid(name)
            for name in ORDERS.business_columns
            if name.endswith("_id")
        },
        "date": today,
        "full_name": format_string("Customer %d", "id"),
        "name_id": random_uuid("name_id"),
        "place_of_birth": random_label("City %d", "place_of_birth", CITY_COUNT),
        "date_of_birth": add_months(
            today, -random_int("age", AGE_RANGE[0] * 12, AGE_RANGE[1] * 12).cast("int")
        ),
        "gender": random_choice("gender", GENDERS),
        "email": format_string("customer%d@example.invalid", "id"),
        "phone": format_string("+999-%010d", "id"),
        "address": random_label("Main Street %d", "address", 999),
        "city": random_label("City %d", "city", CITY_COUNT),
        "postal_code": random_label("%05d", "postal_code", 99_999),
        "registration": substring(now.cast("string"), 1, len("YYYY-MM-DD HH:MM:SS")),
        "product_name": format_string("Product %d", "id"),
        "category": random_choice("category", CATEGORIES),
        "brand": random_label("Brand %d", "brand", BRAND_COUNT),
        "base_price": price,
        "courier": random_label("Courier %d", "courier", COURIER_COUNT),
        "pick_up": random_label("City %d", "pick_up", CITY_COUNT),
        "delivery": random_label("City %d", "city", CITY_COUNT),
        "shipping_status": random_choice("shipping_status", SHIPPING_STATUSES),
        "shipping_cost": random_int("shipping_cost", *SHIPPING_COST_RANGE),
        "quantity": quantity,
        "item_price": price,
        "subtotal": subtotal,
        "discount": discount,
        "total_amount": subtotal - discount,
        "payment_method": random_choice("payment_method", PAYMENT_METHODS),
        "payment_status": random_choice("payment_status", PAYMENT_STATUSES),
        "amount": subtotal - discount,
    }
    tables = {
        entity: order_numbers.select(
            [column_exprs[c].cast("string").alias(c) for c in entity.business_columns]
        )
        for entity in ENTITIES
    }
    # As in the source data, a payment references its order, but orders.payment_id has no match.
    return tables | {
        ORDERS: tables[ORDERS].withColumn("payment_id", _hash_to_uuid(col("order_id")))
    }
