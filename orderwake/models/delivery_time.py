"""Predict shipment transit time with ridge regression on a log-transformed target.

Courier and distance have multiplicative effects, which become additive on the log scale.
Back-transforming the prediction estimates the median, which minimizes absolute error.
"""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
)

from orderwake.functions.times import HOUR_US, timestamp_literal
from orderwake.session import checkpoint
from orderwake.sources.store import Store, Table

PREDICTIONS = Table("transit_predictions")
QUALITY = Table("transit_model_quality")

FEATURE_BUCKETS = 512

# Shipping cost is a proxy for distance. Bins about 10% wide keep outliers from skewing the fit.
COST_BANDS_PER_LOG_UNIT = 10


def with_features(shipments: DataFrame) -> DataFrame:
    """Add hashed categorical `features`, so unseen and missing values need no special handling."""
    categories = {
        "courier_name": col("courier"),
        "cost_band": floor(log("shipping_cost") * COST_BANDS_PER_LOG_UNIT),
        "within_city": col("pick_up") == col("delivery"),
        "weekday": dayofweek(col("departed_at").cast("date")),
    }
    feature_cols = {
        name: coalesce(expr.cast("string"), lit(""))
        for name, expr in categories.items()
    }
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=FEATURE_BUCKETS
    )
    return hasher.transform(shipments.withColumns(feature_cols))


def predict_transit(
    store: Store, shipments: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on departures before `train_before` and score later ones with the saved model.

    `shipments` is the output of `compute_transit_times`. With no training data, predicts zero.
    """
    labelled_df = shipments.filter("transit_micros IS NOT NULL")
    labelled_df = checkpoint(
        labelled_df.withColumn("actual_hours", col("transit_micros") / HOUR_US)
    )
    is_train = col("departed_at") < timestamp_literal(train_before)
    train_df = labelled_df.filter(is_train)
    test_df = labelled_df.filter(~is_train)
    median = train_df.agg(percentile_approx("actual_hours", 0.5)).first()[0]

    with store.transaction() as transaction:
        if median is None:
            scored = test_df.withColumn("prediction", lit(0.0))
        else:
            estimator = LinearRegression(
                solver="normal", regParam=1e-4, standardization=False
            )
            train_features = with_features(train_df).withColumn(
                "label", log1p("actual_hours")
            )
            path = transaction.new_path("model")
            estimator.fit(train_features).save(path)
            scored = LinearRegressionModel.load(path).transform(with_features(test_df))
        predicted = greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours")
        predictions = transaction.replace(
            PREDICTIONS, scored.select("shipping_id", "actual_hours", predicted)
        )
        actual = col("actual_hours")
        metrics = predictions.agg(
            count("*").alias("shipments"),
            avg(F.abs(actual - col("predicted_hours"))).alias("mean_absolute_error"),
            avg(F.abs(actual - lit(median))).alias("error_of_training_median"),
        )
        transaction.replace(QUALITY, metrics)
    return predictions
