"""Predict order cancellation risk. The summaries count every order as a sale until it is cancelled."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, least, lit, log, log2, rint, when

from orderlake.functions.orders import CANCELLED, SHIPPED, is_finite
from orderlake.operators.skew import lookup
from orderlake.sources.scratch import materialize

CATEGORICAL_COLUMNS = ("product_category", "region")
# Numeric features are log2-scaled and capped at these limits, so that a mistyped value cannot dominate the fit.
LOG2_CAPS = {"quantity": 4, "unit_price": 12}
FEATURES = tuple(f"{name}_feature" for name in (*CATEGORICAL_COLUMNS, *LOG2_CAPS))

# Each group's cancellation rate is smoothed toward the overall rate with a prior weight of this many orders.
PRIOR_ORDERS = 20
_BINS_PER_DOUBLING = 2
_REGULARIZATION = 1e-4


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on the log odds of category and region and on the order's quantity and price."""

    # Target encoding per categorical column: each known value's log odds relative to the overall log odds.
    group_odds: dict[str, DataFrame]
    intercept: float
    weights: dict[str, float]

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-null ``cancel_risk``. Unseen groups use the overall rate; invalid quantities and prices use 1."""
        logit = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        features_df = _with_group_odds(
            orders.withColumns(_build_numeric_features()), self.group_odds
        )
        return features_df.select(
            *orders.columns, (1 / (1 + exp(-logit))).alias("cancel_risk")
        )


def fit_cancellation_model(silver: DataFrame) -> CancellationModel:
    """Fit the model on the closed (shipped or cancelled) orders in ``silver``.

    Orders with identical features are aggregated in one pass, and the regression iterates over these
    weighted rows. Its cost therefore does not grow with the number of orders.
    """
    status = col("order_status")
    weight = col("orders")
    order_counts = materialize(
        silver.filter(status.isin(SHIPPED, CANCELLED))
        .withColumns(
            {"label": (status == CANCELLED).cast("int"), **_build_numeric_features()}
        )
        .groupBy("label", *CATEGORICAL_COLUMNS, *_build_numeric_features())
        .agg(F.count("*").alias("orders"))
    )
    cancellations = F.sum(weight * col("label"))
    num_cancelled, num_closed = (
        count or 0 for count in order_counts.agg(cancellations, F.sum(weight)).first()
    )
    overall_rate = (num_cancelled + 0.5) / (num_closed + 1)
    overall_log_odds = math.log(overall_rate / (1 - overall_rate))
    if num_cancelled in (0, num_closed):
        return CancellationModel({}, overall_log_odds, {})

    smoothed_rate = (cancellations + PRIOR_ORDERS * overall_rate) / (
        F.sum(weight) + PRIOR_ORDERS
    )
    log_odds_ratio = log(smoothed_rate / (1 - smoothed_rate)) - overall_log_odds
    group_odds = {
        name: order_counts.groupBy(name).agg(log_odds_ratio.alias(f"{name}_feature"))
        for name in CATEGORICAL_COLUMNS
    }
    training_df = _with_group_odds(order_counts, group_odds).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    model = LogisticRegression(
        weightCol="orders", regParam=_REGULARIZATION, tol=1e-5
    ).fit(training_df)
    return CancellationModel(
        group_odds,
        model.intercept,
        dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    )


def cancellation_risks(silver: DataFrame, first_day: date) -> DataFrame:
    """Score orders dated on or after ``first_day`` with a model trained on earlier orders."""
    is_recent = col("order_date") >= first_day
    recent = silver.filter(is_recent).select(
        "order_id", "order_date", *CATEGORICAL_COLUMNS, *LOG2_CAPS, "order_status"
    )
    return fit_cancellation_model(silver.filter(~is_recent)).score(recent)


def _build_numeric_features() -> dict[str, Column]:
    features = {}
    for name, cap in LOG2_CAPS.items():
        value = col(name).cast("double")
        log2_value = when(
            is_finite(value) & (value > 1), least(log2(value), lit(cap))
        ).otherwise(0.0)
        features[f"{name}_feature"] = (
            rint(log2_value * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
        )
    return features


def _with_group_odds(df: DataFrame, group_odds: dict[str, DataFrame]) -> DataFrame:
    for name, odds in group_odds.items():
        df = lookup(df, odds, name, how="left").fillna(0.0, f"{name}_feature")
    return df
