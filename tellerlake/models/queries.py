"""Model queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.fraud.review import get_latest_labels
from tellerlake.models.anomalies import rank_anomalies
from tellerlake.models.forecast import Horizon, forecast_withdrawals
from tellerlake.models.fraud_score import FraudModel, fraud_features
from tellerlake.models.segments import segment_cards
from tellerlake.schemas import FRAUD_LABEL, TERMINAL, TRANSACTION
from tellerlake.session import materialize
from tellerlake.sources.parquet import read_table, read_tables
from tellerlake.warehouse import Warehouse

DEFAULT_SCORING_START = datetime(2026, 1, 10, tzinfo=UTC)
DEFAULT_HORIZON = Horizon(learn_from=date(2025, 11, 1), start=date(2026, 1, 18))


def fraud_score_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    start: datetime = DEFAULT_SCORING_START,
    train: bool = True,
) -> DataFrame:
    """Train on labelled transactions before ``start`` and score all transactions from then on.

    The model is saved to the warehouse. If ``train`` is false, the saved model is reused.
    """
    store = Warehouse.at(spark, warehouse)
    features = fraud_features(read_table(spark, source, TRANSACTION))
    in_scoring_period = F.col("txn_ts") >= start
    if train:
        with_labels = features.join(
            get_latest_labels(read_table(spark, source, FRAUD_LABEL)), "txn_id", "left"
        )
        features = materialize(
            with_labels.filter(in_scoring_period | F.isnotnull("is_fraud"))
        )
        FraudModel.train(features.filter(~in_scoring_period)).store(store)
    return FraudModel.load(store).score(features.filter(in_scoring_period))


def transaction_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Rank all transactions by how unusual they are for their card."""
    return rank_anomalies(*read_tables(spark, source, TRANSACTION, TERMINAL))


def card_segments(
    spark: SparkSession, source: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster cards by usage pattern."""
    return segment_cards(read_table(spark, source, TRANSACTION), segments, seed)


def withdrawal_forecast(
    spark: SparkSession,
    source: str,
    learn_from: date = DEFAULT_HORIZON.learn_from,
    start: date = DEFAULT_HORIZON.start,
    days: int = DEFAULT_HORIZON.days,
) -> DataFrame:
    """Forecast daily successful withdrawals per terminal for ``days`` days from ``start``."""
    transactions, terminals = read_tables(spark, source, TRANSACTION, TERMINAL)
    return forecast_withdrawals(
        transactions, terminals, Horizon(learn_from, start, days)
    )
