"""Score order anomalies for a review queue using robust z-scores.

Each signal is centered on its median and scaled by its normalized interquartile range (IQR).
Using quantiles prevents outliers from masking themselves by inflating the scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from orderwake.analytics.lifecycle import (
    is_payment_received,
    is_shipped_unpaid,
    has_cod_payment,
    with_stage,
)
from orderwake.functions.money import gross_value, safe_divide
from orderwake.session import checkpoint

ORDER_COLUMNS = (
    "shipping_id",
    "quantity",
    "item_price",
    "subtotal",
    "discount",
    "total_amount",
)

# Minimum scale per signal. Several signals have the same value for most orders (zero IQR), so
# this floor defines the deviation that corresponds to a z-score of 1.
MIN_SPREAD = {
    "price": 0.1,
    "quantity": 1.0,
    "discount": 0.05,
    "arithmetic": 0.01,
    "paid_amount": 0.1,
    "payment_count": 0.5,
    "shipping_cost": 0.1,
}

# Component score assigned to a boolean flag when it is true.
FINDING_SCORE = 5.0

# A single flag is common, so the default threshold requires a large deviation.
REVIEW_THRESHOLD = 15.0

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def _safe_log_ratio(value: Column, expected: Column) -> Column:
    """Approximate `ln(value / expected)` with asinh, which handles zero and negative amounts."""
    return asinh(value.cast("double")) - asinh(expected.cast("double"))


def score_anomalies(
    priced_orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Compute `score`, `main_signal` and per-signal scores for `orders_with_list_price` output.

    `needs_review` is true when the score is at least `threshold`.
    """
    total = col("total_amount")
    signals = {
        "price": _safe_log_ratio(col("item_price"), col("base_price")),
        "quantity": col("quantity").cast("double"),
        "discount": safe_divide(col("discount"), col("subtotal")),
        "arithmetic": _safe_log_ratio(total, gross_value() - col("discount")),
        "paid_amount": _safe_log_ratio(col("received"), total),
        "payment_count": col("payments").cast("double"),
        "shipping_cost": asinh(col("shipping_cost").cast("double")),
    }
    flags = {
        "unreadable": (
            gross_value() + col("subtotal") + col("discount") + total
        ).isNull(),
        "unpaid_shipment": is_shipped_unpaid(),
    }
    orders_with_stage = with_stage(
        priced_orders,
        payments,
        shipments.select("shipping_id", "shipping_status", "shipping_cost"),
        received=F.sum(when(is_payment_received(), col("amount"))),
        pays_on_delivery=has_cod_payment(),
    )
    signals_df = checkpoint(
        orders_with_stage.select(
            "order_id", *[expr.alias(name) for name, expr in (signals | flags).items()]
        )
    )
    quartiles = signals_df.agg(
        *[
            percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
            for name in signals
        ]
    ).first()

    def compute_abs_z_score(name: str) -> Column:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, MIN_SPREAD[name])
        return coalesce(F.abs(col(name) - median) / scale, lit(0.0))

    components = {name: compute_abs_z_score(name) for name in signals}
    components |= {
        name: when(col(name), FINDING_SCORE).otherwise(0.0) for name in flags
    }
    score = sqrt(sum(col(name) ** 2 for name in components))
    top_component = greatest(
        *[struct(col(n).alias("part"), lit(n).alias("name")) for n in components]
    )
    return signals_df.withColumns(components).select(
        "order_id",
        score.alias("score"),
        (score >= threshold).alias("needs_review"),
        when(score > 0, top_component["name"]).alias("main_signal"),
        *[col(name).alias(f"{name}_score") for name in components],
    )
