"""Product recommendations based on category affinity and popularity.

The model assumes a customer picks a category in proportion to their past purchases, smoothed with
a shop-wide prior, and then a product in proportion to its buyer count. Within a category the best
products are therefore the most popular, so a customer's best products lie near the top of a few
popularity rankings (the `shelf` column): one per category they bought from, plus a global one.
Reading each ranking to a depth of the list size plus the number of its products the customer
already owns gives exact results without scoring any customer against the whole catalogue.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from orderwake.functions.money import safe_divide
from orderwake.functions.times import timestamp_literal
from orderwake.operators.joins import join_dimension
from orderwake.operators.ordered import Ordering, running_sum
from orderwake.operators.ranking import top_per_group
from orderwake.operators.series import explode_range
from orderwake.session import checkpoint
from orderwake.sources.store import Store, Table

RECOMMENDATIONS = Table("recommendations")
QUALITY = Table("recommendation_quality")

SMOOTHING_PSEUDOCOUNT = 1.0

_ALL_CATEGORIES = "*"


def get_first_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per customer and product bought, with `category` and earliest `placed_at`."""
    purchases = (
        orders.dropna(subset=["customer_id", "product_id", "placed_at"])
        .groupBy("customer_id", "product_id")
        .agg(F.min("placed_at").alias("placed_at"))
    )
    return join_dimension(
        purchases, products.select("product_id", "category"), "product_id"
    )


def generate_candidates(purchases: DataFrame, size: int) -> DataFrame:
    """Return unpurchased products covering each customer's top `size` by `score` and by `buyers`."""
    ranking_keys = array(lit(_ALL_CATEGORIES), to_json(array("category")))
    exploded = purchases.select(
        "customer_id", "product_id", explode(ranking_keys).alias("shelf")
    )
    join_key = concat_ws("#", "shelf", "place").alias("slot")

    # Many products can tie on buyer count, so blocks are also split by product id prefix.
    by_popularity = Ordering(
        ["shelf"],
        [desc("buyers"), "product_id"],
        block=struct(-col("buyers"), substring("product_id", 1, 2)),
    )
    buyer_counts = exploded.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    ranked_products = by_popularity.running(buyer_counts, place=running_sum(lit(1)))

    purchase_counts = exploded.groupBy("shelf").agg(count("*").alias("sold"))
    profiles = exploded.groupBy("customer_id", "shelf").agg(count("*").alias("owned"))
    affinity = when(
        col("shelf") != _ALL_CATEGORIES, col("owned") / col("sold")
    ).otherwise(0.0)
    profiles = join_dimension(profiles, purchase_counts, "shelf").withColumn(
        "taste", affinity
    )
    candidate_ranks = explode_range(profiles, "place", lit(1), col("owned") + size)

    prior = SMOOTHING_PSEUDOCOUNT / purchases.agg(count("*")).scalar()
    return (
        join_dimension(
            candidate_ranks.select("customer_id", "taste", join_key),
            ranked_products.select("product_id", "buyers", join_key),
            "slot",
            "inner",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("buyers").alias("buyers"), F.max("taste").alias("taste"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("score", col("buyers") * (col("taste") + prior))
    )


def select_top_products(candidates: DataFrame, metric: str, size: int) -> DataFrame:
    ranked = top_per_group(
        candidates, ["customer_id"], [desc(metric), "product_id"], size
    )
    return ranked.select("customer_id", "rank_no", "product_id")


def compute_hit_rates(
    predictions: dict[str, DataFrame], train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute hit rates among returning customers who bought a new product in the test period."""
    actuals = test.join(
        train.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    for name, recommendations in predictions.items():
        flagged = recommendations.select(
            "customer_id", "product_id", lit(True).alias(name)
        )
        actuals = actuals.join(flagged, ["customer_id", "product_id"], "left")
    hits = actuals.groupBy("customer_id").agg(
        *[bool_or(name).alias(name) for name in predictions]
    )
    return hits.agg(
        count("*").alias("customers"),
        *[safe_divide(count_if(name), count("*")).alias(name) for name in predictions],
    )


def recommend(
    store: Store, purchases: DataFrame, train_before: datetime, size: int
) -> DataFrame:
    """Train on purchases before `train_before`; store recommendations and their holdout hit rates.

    `purchases` is the output of `get_first_purchases`.
    """
    purchases = checkpoint(purchases)
    is_train = col("placed_at") < timestamp_literal(train_before)
    train = purchases.filter(is_train)
    test = purchases.filter(~is_train)
    candidates = checkpoint(generate_candidates(train, size))
    with store.transaction() as transaction:
        recommendations = transaction.replace(
            RECOMMENDATIONS, select_top_products(candidates, "score", size)
        )
        predictions = {
            "hit_rate": recommendations,
            "bestseller_hit_rate": select_top_products(candidates, "buyers", size),
        }
        transaction.replace(QUALITY, compute_hit_rates(predictions, train, test))
    return recommendations
