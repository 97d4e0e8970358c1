"""Predict an order's delivery time from features available at purchase time."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from stallbook.functions.geo import great_circle_km
from stallbook.functions.orders import (
    DELIVERED,
    ESTIMATED,
    PURCHASED,
    days_between,
    is_delivered,
)
from stallbook.operators.facts import order_facts
from stallbook.operators.geography import with_position, zip_positions
from stallbook.sources.tables import Source, Tables, open_tables
from stallbook.sources.workspace import materialize

# Default split date: train on orders delivered before it and score orders placed on or after it.
CUTOFF = date(2018, 6, 1)

_NUMERIC_FEATURES = ("log_promised_days", "root_distance", "log_freight", "log_items")
_STATE_HASH_BUCKETS = 256


def _build_order_features(tables: Tables, cutoff: date) -> DataFrame:
    """Build features for the training and scoring orders.

    Null numeric features are imputed with 0 and flagged in a missing-value indicator column.
    """
    positions = zip_positions(tables)
    origin = struct(
        *(avg(f"seller_position.{axis}").alias(axis) for axis in ("lat", "lng"))
    )
    shipments = (
        tables.with_sellers(tables.order_items, "left")
        .transform(with_position, positions, "seller")
        .groupBy("order_id")
        .agg(
            origin.alias("origin"),
            log1p(avg(col("freight_value").cast("double"))).alias("log_freight"),
            log(count("*")).alias("log_items"),
        )
    )
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    is_new = col(PURCHASED) >= cutoff_ts
    is_training = ~is_new & is_delivered() & (col(DELIVERED) < cutoff_ts)
    distance = great_circle_km(col("origin"), col("customer_position"))
    orders = (
        order_facts(tables, is_new | is_training, customer="left")
        .join(shipments, "order_id", "left")
        .transform(with_position, positions, "customer")
        .withColumn("log_promised_days", log1p(days_between(PURCHASED, ESTIMATED)))
        .withColumn("root_distance", sqrt(distance))
    )
    return orders.select(
        "order_id",
        is_new.alias("is_new"),
        when(is_delivered(), days_between(PURCHASED, DELIVERED)).alias("actual_days"),
        "customer_state",
        *(zeroifnull(name).alias(name) for name in _NUMERIC_FEATURES),
        *(isnull(name).alias(f"no_{name}") for name in _NUMERIC_FEATURES),
    )


def _build_regression_pipeline() -> Pipeline:
    """Build a lightly regularised linear regression, fitted in one pass by the normal equations."""
    input_cols = [
        *_NUMERIC_FEATURES,
        *(f"no_{name}" for name in _NUMERIC_FEATURES),
        "state",
    ]
    hasher = FeatureHasher(
        inputCols=["customer_state"], outputCol="state", numFeatures=_STATE_HASH_BUCKETS
    )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(
        stages=[hasher, assembler, LinearRegression(solver="normal", regParam=0.005)]
    )


def delivery_days_model(
    spark: SparkSession, source: Source, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for every order placed on or after ``cutoff``.

    The model is trained on orders delivered before that date. Its features are the promised
    delivery time, shipping distance, freight, order size and customer state. The label is
    log-transformed so that predictions reflect a typical delivery and are robust to slow outliers.
    Predictions are clipped to the training label range, and are null if the training set is empty.
    """
    orders = materialize(
        _build_order_features(open_tables(spark, source), cutoff), "delivery-features"
    )
    training_orders = orders.where("NOT is_new").withColumn(
        "label", log1p(greatest("actual_days", lit(0.0)))
    )
    new_orders = orders.where("is_new")
    min_label, max_label = training_orders.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        log_days = lit(min_label).cast("double")
    else:
        new_orders = (
            _build_regression_pipeline().fit(training_orders).transform(new_orders)
        )
        log_days = least(greatest("prediction", lit(min_label)), lit(max_label))
    predicted_days = F.round(expm1(log_days), 4).alias("predicted_days")
    return new_orders.select("order_id", "actual_days", predicted_days)
