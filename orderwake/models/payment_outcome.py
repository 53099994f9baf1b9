"""Predict whether an order will be paid, using logistic regression on order-time features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from orderwake.analytics.lifecycle import with_payment_summary
from orderwake.functions.money import sum_money, safe_divide
from orderwake.functions.times import timestamp_literal
from orderwake.operators.joins import join_dimension
from orderwake.session import checkpoint
from orderwake.sources.store import Store, Table

CUSTOMER_RECORDS = Table("customer_records")
PREDICTIONS = Table("payment_predictions")
QUALITY = Table("payment_model_quality")

METHOD_BUCKETS = 64

# Pseudo-counts of paid and unpaid orders, used to smooth each customer's payment history.
PRIOR_PAID, PRIOR_UNPAID = 3, 1

# Number of probability bins used to approximate the ROC curve.
ROC_STEPS = 10_000


def with_outcome(
    placed_orders: DataFrame, payments: DataFrame, payment_versions: DataFrame
) -> DataFrame:
    """Add each order's `paid` label and the `method` of its earliest payment row."""
    ingestion_time = col("_ingestion_time")
    earliest_method = F.min(
        struct(ingestion_time.isNull(), ingestion_time, "payment_method")
    )["payment_method"]
    methods = payment_versions.groupBy("order_id").agg(earliest_method.alias("method"))
    return with_payment_summary(placed_orders, payments).join(
        methods, "order_id", "left"
    )


def with_features(
    orders: DataFrame, customer_history: DataFrame, is_in_history: Column
) -> DataFrame:
    """Add the `features` vector.

    Where `is_in_history` is true, the order is subtracted from its customer's counts to avoid
    target leakage.
    """

    def count_other_orders(count_col: str, matches_outcome: Column) -> Column:
        return coalesce(
            col(count_col) - (is_in_history & matches_outcome).cast("int"), lit(0)
        )

    def clip(value: Column, upper_bound: float) -> Column:
        return least(greatest(value.cast("double"), lit(0.0)), lit(upper_bound))

    paid, total = col("paid"), col("total_amount")
    numeric_features = {
        "customer_odds": log(
            (count_other_orders("paid_orders", paid) + PRIOR_PAID)
            / (count_other_orders("unpaid_orders", ~paid) + PRIOR_UNPAID)
        ),
        "log_total": log1p(clip(total, 1e9)),
        "no_total": when(total > 0, 0.0).otherwise(1.0),
        "discount_rate": clip(safe_divide(col("discount"), col("subtotal")), 1.0),
    }
    enriched = (
        join_dimension(orders, customer_history, "customer_id")
        .withColumns(numeric_features)
        .fillna({"method": ""})
    )
    hasher = FeatureHasher(
        inputCols=["method"], outputCol="methods", numFeatures=METHOD_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=["methods", *numeric_features], outputCol="features"
    )
    return assembler.transform(hasher.transform(enriched))


def predict_payments(
    store: Store, orders: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on orders placed before `train_before` and score later ones with the saved model.

    `orders` is the output of `with_outcome`. With no training data, predicts a probability of 0.5.
    """
    orders = checkpoint(orders)
    is_train = col("placed_at") < timestamp_literal(train_before)
    train_df = orders.filter(is_train)
    test_df = orders.filter(~is_train)
    with store.transaction() as transaction:
        if train_df.isEmpty():
            scored = test_df.withColumn("paid_probability", lit(0.5))
        else:
            customer_history = train_df.groupBy("customer_id").agg(
                count_if("paid").alias("paid_orders"),
                count_if(~col("paid")).alias("unpaid_orders"),
            )
            customer_history = transaction.replace(CUSTOMER_RECORDS, customer_history)
            train_features = with_features(
                train_df, customer_history, lit(True)
            ).select("features", col("paid").cast("double").alias("label"))
            estimator = LogisticRegression(
                family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
            )
            path = transaction.new_path("model")
            estimator.fit(checkpoint(train_features)).save(path)
            scored = (
                LogisticRegressionModel.load(path)
                .transform(with_features(test_df, customer_history, lit(False)))
                .withColumn("paid_probability", vector_to_array(col("probability"))[1])
            )
        predictions = transaction.replace(
            PREDICTIONS,
            scored.select("order_id", "total_amount", "paid", "paid_probability"),
        )
        transaction.replace(QUALITY, quality(predictions))
    return predictions


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, the Brier score, and the expected and actual paid value."""
    paid = col("paid")
    probability = col("paid_probability")
    total = col("total_amount")
    bins = predictions.groupBy(floor(probability * ROC_STEPS).alias("step")).agg(
        count_if(paid).alias("paid"),
        count_if(~paid).alias("unpaid"),
        F.sum((probability - paid.cast("int")) ** 2).alias("squared_error"),
        F.sum(probability * total).alias("expected_value"),
        sum_money(when(paid, total)).alias("paid_value"),
    )
    unpaid_below = F.sum("unpaid").over(Window.orderBy("step")) - col("unpaid") / 2
    order_count = coalesce(F.sum(paid + col("unpaid")), lit(0))
    pair_count = F.sum("paid").cast("double") * F.sum("unpaid")
    return bins.withColumn("unpaid_below", unpaid_below).agg(
        order_count.alias("orders"),
        safe_divide(F.sum(paid * col("unpaid_below")), pair_count).alias(
            "area_under_roc"
        ),
        safe_divide(F.sum("squared_error"), order_count).alias("brier_score"),
        F.sum("expected_value").alias("expected_value"),
        F.sum("paid_value").alias("paid_value"),
    )
