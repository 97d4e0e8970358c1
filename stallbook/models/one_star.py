"""Logistic regression model of the drivers of one-star reviews."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, zeroifnull

from stallbook.functions.frames import create_literal_df
from stallbook.functions.orders import (
    DELIVERED,
    PURCHASED,
    VERY_LATE_DAYS,
    days_between,
    all_not_null,
    is_late,
    has_delivery_outcome,
)
from stallbook.operators.facts import order_facts
from stallbook.sources.tables import Source, Tables, open_tables
from stallbook.sources.workspace import temporary_table

_RESULT_DDL = "term string, coefficient double, training_rows bigint"


def _feature_columns() -> dict[str, Column]:
    return {
        "late": is_late(),
        "very_late": is_late(VERY_LATE_DAYS),
        "delivery_days": days_between(PURCHASED, DELIVERED),
        "item_count": zeroifnull("item_rows"),
    }


def _build_binomial_trials(tables: Tables) -> DataFrame:
    """Aggregate reviews into one binomial observation per combination of feature values.

    The number of combinations plateaus as order volume grows, keeping the training set small.
    """
    reviews = tables.order_reviews.where(col("review_score").between(1, 5))
    tables = tables.replace(order_reviews=reviews)
    return (
        order_facts(
            tables,
            has_delivery_outcome() & all_not_null(PURCHASED),
            reviews="inner",
            items="left",
        )
        .groupBy(
            *(
                column.cast("double").alias(name)
                for name, column in _feature_columns().items()
            )
        )
        .agg(
            F.sum("review_rows").alias("review_rows"),
            (F.sum("one_star_rows") / F.sum("review_rows")).alias("label"),
        )
    )


def _fit_coefficients(training_df: DataFrame, features: list[str]) -> dict[str, float]:
    regression = GeneralizedLinearRegression(family="binomial", weightCol="review_rows")
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(array(*features)))
    )
    coefficients = zip(["intercept", *features], [model.intercept, *model.coefficients])
    return {term: float(value) for term, value in coefficients if math.isfinite(value)}


def one_star_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the odds ratios of a one-star review for lateness, delivery time and order size.

    Fits an unregularised logistic regression on all reviews of delivered orders. Odds ratios are
    in each feature's original units. A constant feature cannot be estimated and gets null. All
    terms are null if the label or every feature is constant.
    """
    features = list(_feature_columns())
    variation_checks = [
        (F.min(name) < F.max(name)).alias(name) for name in (*features, "label")
    ]
    with temporary_table(
        _build_binomial_trials(open_tables(spark, source)), "trials"
    ) as training_df:
        stats = training_df.agg(
            zeroifnull(F.sum("review_rows")).alias("rows"), *variation_checks
        ).first()
        varying_features = [name for name in features if stats[name]]
        coefficients = (
            _fit_coefficients(training_df, varying_features)
            if varying_features and stats.label
            else {}
        )
    rows = [
        (term, coefficients.get(term), stats.rows) for term in ("intercept", *features)
    ]
    return create_literal_df(spark, rows, _RESULT_DDL).select(
        "term", exp("coefficient").alias("odds_ratio"), "training_rows"
    )
