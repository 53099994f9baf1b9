"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from orderwake.functions.money import sum_money
from orderwake.session import checkpoint
from orderwake.sources.store import Store, Table

SEGMENTS = Table("customer_segments")
CENTRES = Table("segment_centres")
SCALING = Table("segment_scaling")

RFM_FEATURES = ("recency_days", "orders", "net_sales")


def compute_rfm_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute `RFM_FEATURES` for every customer with an order."""
    return (
        orders.dropna(subset=["customer_id", "placed_at"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("placed_at").cast("date")).alias(
                "recency_days"
            ),
            count("*").alias("orders"),
            sum_money("total_amount").alias("net_sales"),
        )
    )


def _log_scale(feature: str) -> Column:
    """Log-transform a long-tailed feature so outliers like resellers don't get their own segment."""
    return log1p(greatest(col(feature).cast("double"), lit(0.0)))


def segment_customers(
    store: Store, rfm: DataFrame, num_segments: int, seed: int = 0
) -> DataFrame:
    """Assign each customer a `segment`, and store the assignments, centroids and scaling statistics.

    `rfm` is the output of `compute_rfm_features`.
    """
    rfm = checkpoint(rfm)
    scaling = rfm.agg(
        count("*").alias("customers"),
        *[
            struct(
                avg(_log_scale(feature)).alias("mean"),
                when(
                    F.min(_log_scale(feature)) < F.max(_log_scale(feature)),
                    stddev_pop(_log_scale(feature)),
                )
                .otherwise(0.0)
                .alias("deviation"),
            ).alias(feature)
            for feature in RFM_FEATURES
        ],
    )
    with store.transaction() as transaction:
        stats = transaction.replace(SCALING, scaling).first()
        standardized = [
            (
                (_log_scale(feature) - stats[feature].mean) / stats[feature].deviation
                if stats[feature].deviation
                else lit(0.0)
            )
            for feature in RFM_FEATURES
        ]
        points = rfm.withColumn("features", array_to_vector(array(*standardized)))
        # K-means needs at least two distinct points.
        if any(stats[feature].deviation for feature in RFM_FEATURES):
            kmeans = KMeans(
                predictionCol="segment",
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=0.01,
            )
            assignments = kmeans.fit(points).transform(points)
        else:
            assignments = points.withColumn("segment", lit(0))
        centroids = assignments.groupBy("segment").agg(
            count("*").alias("customers"),
            *[
                avg(coordinate).alias(feature)
                for feature, coordinate in zip(RFM_FEATURES, standardized)
            ],
        )
        segments, _ = transaction.replace_all(
            {SEGMENTS: assignments.drop("features"), CENTRES: centroids}
        )
    return segments
