"""Fraud scoring model trained on investigator labels.

The strongest fraud signals come from adjacent transactions on the same card: their attributes,
and the time gaps to them relative to the card's usual behaviour. A logistic regression combines
these features. Its weights are stored in a table so that analysts can inspect them, and
scoring is a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.fraud.rules import TXN_ORDER_COLUMNS, AmountProbe, RapidWithdrawals
from tellerlake.models.features import (
    card_profiles,
    log_gap_ratio,
    transaction_features,
)
from tellerlake.operators.lookup import lookup_join
from tellerlake.operators.ordered import next_row, previous_row, scan_groups
from tellerlake.operators.rows import named_struct, unpivot_records
from tellerlake.operators.skew import materialize_if_large
from tellerlake.warehouse import Warehouse, tables

ID_COLUMNS = ("txn_id", "card_id", "txn_ts")
"""The non-feature columns returned by :func:`fraud_features`."""

_INTERCEPT = "intercept"
_LOG_SMALL_AMOUNT = math.log1p(AmountProbe.small_up_to)
_LOG_LARGE_AMOUNT = math.log1p(AmountProbe.large_from)


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression intercept and feature weights for the log odds of fraud."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def train(cls, training_df: DataFrame, reg_param: float = 0.01) -> FraudModel:
        """Fit the model to :func:`fraud_features` rows labelled with ``is_fraud``.

        If either class is missing, return an intercept-only model that gives a constant score.
        """
        feature_cols = training_df.drop(*ID_COLUMNS, "is_fraud").columns
        fraud_count, non_fraud_count = training_df.agg(
            F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud") != 1)
        ).first()
        if not (fraud_count and non_fraud_count):
            return cls(math.log((fraud_count + 1) / (non_fraud_count + 1)), {})

        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(
            training_df.select(
                (F.col("is_fraud") == 1).cast("double").alias("label"),
                array_to_vector(F.array(*feature_cols)).alias("features"),
            )
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> FraudModel:
        """Load the most recently saved model."""
        weights = dict(warehouse[tables.FRAUD_MODEL].read().collect())
        if not weights:
            raise LookupError(
                f"No fraud model has been trained in {warehouse.location}"
            )
        return cls(weights.pop(_INTERCEPT), weights)

    def store(self, warehouse: Warehouse) -> None:
        """Save this model, overwriting the previous one."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        rows = [
            named_struct(feature=name, weight=weight) for name, weight in terms.items()
        ]
        one_row = warehouse.spark.range(0, 1, numPartitions=1)
        warehouse[tables.FRAUD_MODEL].replace(unpivot_records(one_row, rows))

    def score(self, features: DataFrame) -> DataFrame:
        """Return each transaction's ``score`` between 0 and 1."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        log_odds = sum(terms, start=F.lit(self.intercept))
        return features.select(
            "txn_id", "card_id", (1 / (1 + F.exp(-log_odds))).alias("score")
        )


def fraud_features(transactions: DataFrame) -> DataFrame:
    """Return the :data:`ID_COLUMNS` and features of each transaction. Features are never null."""
    txn_features = transaction_features(transactions)
    neighbour_cols = ("second", "terminal_id", "log_amount", "declined")
    with_neighbours = scan_groups(
        txn_features,
        ["card_id"],
        TXN_ORDER_COLUMNS,
        before=previous_row(*neighbour_cols),
        after=next_row(*neighbour_cols),
    )
    profiles = materialize_if_large(card_profiles(txn_features))
    features = {
        **{
            name: F.col(name) for name in ("log_amount", "deposit", "declined", "night")
        },
        "tiny": F.col("log_amount") <= _LOG_SMALL_AMOUNT,
        "large": F.col("log_amount") >= _LOG_LARGE_AMOUNT,
        "unusual_amount": F.abs(F.col("log_amount") - F.col("mean_log_amount")),
        **_neighbour_features("before"),
        **_neighbour_features("after"),
    }
    return lookup_join(
        with_neighbours,
        profiles,
        "card_id",
        spread_by="txn_id",
        sampled_from=txn_features,
    ).select(
        *ID_COLUMNS,
        *[
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in features.items()
        ],
    )


def _neighbour_features(side: str) -> dict[str, Column]:
    neighbour = F.col(side)
    gap = F.abs(neighbour["second"] - F.col("second"))
    proximity = F.when(gap <= RapidWithdrawals.window_seconds, log_gap_ratio(gap))
    return {
        f"{side}_haste": log_gap_ratio(gap),
        f"{side}_close": proximity,
        f"{side}_elsewhere": F.when(
            neighbour["terminal_id"] != F.col("terminal_id"), proximity
        ),
        f"{side}_declined": F.when(neighbour["declined"] == 1, proximity),
        f"{side}_tiny": F.when(neighbour["log_amount"] <= _LOG_SMALL_AMOUNT, proximity),
    }
