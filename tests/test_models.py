"""Test the models on held-out data and on inputs with insufficient training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tellerlake import plain_sql
from tellerlake.models import queries
from tellerlake.models.fraud_score import FraudModel
from tellerlake.models.segments import FEATURES
from tellerlake.schemas import FRAUD_LABEL, TERMINAL, TRANSACTION
from tests.support import bank
from tests.support.bank import DAY, Bank
from tests.support.compare import (
    assert_same_rows,
    sorted_rows,
    run_sql,
    run_reference_sql,
    sorted_values,
)

SCALE_FACTORS = ["sf0.01", "sf0.1"]


def compute_roc_auc(data_dir, scores: pd.DataFrame) -> float:
    """Return the ROC AUC of the scores against the latest fraud labels."""
    labelled = scores.merge(run_reference_sql(data_dir, "latest_verdicts").to_pandas())
    is_fraud = labelled["is_fraud"] == 1
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (labelled["score"].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_fraud_scores_meet_auc_threshold_on_holdout(spark, data, scale):
    scores = queries.fraud_score_model(spark, str(data / scale)).toArrow()
    holdout_sql = (
        "SELECT txn_id, card_id FROM bank_transaction WHERE txn_ts >= '2026-01-10'"
    )
    assert_same_rows(scores.drop_columns("score"), run_sql(data / scale, holdout_sql))
    assert scores.to_pandas()["score"].between(0, 1).all()
    assert compute_roc_auc(data / scale, scores.to_pandas()) >= 0.85


def test_training_ignores_holdout_labels_and_scoring_needs_no_labels(
    spark, data, tmp_path, warehouse
):
    transactions, labels = (
        pq.read_table(data / "sf0.001" / f"{table.name}.parquet").to_pylist()
        for table in (TRANSACTION, FRAUD_LABEL)
    )
    scoring_start = queries.DEFAULT_SCORING_START
    train_ids = {txn["txn_id"] for txn in transactions if txn["txn_ts"] < scoring_start}
    train_labels = [label for label in labels if label["txn_id"] in train_ids]
    train_labelled = Bank(
        tmp_path / "blind", {TRANSACTION: transactions, FRAUD_LABEL: train_labels}
    )
    unlabelled = Bank(tmp_path / "unlabelled", {TRANSACTION: transactions})

    scores = queries.fraud_score_model(spark, str(data / "sf0.001"), warehouse.location)
    assert_same_rows(queries.fraud_score_model(spark, train_labelled.folder), scores)
    rescored = queries.fraud_score_model(
        spark, unlabelled.folder, warehouse.location, train=False
    )
    assert_same_rows(rescored, scores)


def test_scores_default_to_one_half_without_labels(spark, tmp_path, warehouse):
    source = Bank(
        tmp_path, {TRANSACTION: [bank.transaction(1, terminal_id=None, amount=-5)]}
    )
    assert sorted_rows(queries.fraud_score_model(spark, source.folder)) == [(1, 1, 0.5)]
    with pytest.raises(LookupError, match="No fraud model"):
        FraudModel.load(warehouse)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_segments_meet_explained_variance_threshold(spark, data, scale):
    segments = queries.card_segments(spark, str(data / scale)).toArrow()
    features_sql = """
        SELECT
            card_id,
            ln(1 + count(*)) AS log_txn_cnt,
            avg(ln(1 + abs(amount))) AS log_amount,
            avg((upper(txn_type) = 'ATM_DEPOSIT')::INT) AS deposit_share,
            avg((hour(txn_ts) < 6)::INT) AS night_share
        FROM bank_transaction GROUP BY card_id
    """
    assert_same_rows(
        segments.drop_columns("segment_no"), run_sql(data / scale, features_sql)
    )

    cards = segments.to_pandas()
    z_scores = cards[list(FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    residuals = z_scores - z_scores.groupby(cards["segment_no"]).transform("mean")
    assert set(cards["segment_no"]) == {0, 1, 2, 3}
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.6 * np.square(z_scores.to_numpy()).sum()
    )


@pytest.mark.parametrize(("amounts", "segments"), [([5, 5, 5], 1), ([5, 5, 900], 2)])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, amounts, segments
):
    rows = [
        bank.transaction(id_, id_, amount=amount) for id_, amount in enumerate(amounts)
    ]
    cards = queries.card_segments(spark, Bank(tmp_path, {TRANSACTION: rows}).folder)
    assert len(set(sorted_values(cards, "segment_no"))) == segments


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_forecast_outperforms_mean_baseline(spark, data, scale):
    forecast = queries.withdrawal_forecast(spark, str(data / scale)).toArrow()
    daily_counts_sql = f"""
        SELECT terminal_id, txn_dt, count(*) FROM ({plain_sql.build_statement("timed_transactions")})
        WHERE is_withdrawal AND is_successful GROUP BY ALL
    """
    daily_counts = {
        row[:2]: row[2] for row in sorted_rows(run_sql(data / scale, daily_counts_sql))
    }
    train_days, forecast_days = np.split(queries.DEFAULT_HORIZON.calendar, [78])
    terminals = sorted_values(
        run_reference_sql(data / scale, "dim_terminal_load"), "terminal_id"
    )
    means = {
        id_: np.mean([daily_counts.get((id_, day), 0) for day in train_days])
        for id_ in terminals
    }

    ids, days, forecasts, baselines = zip(*sorted_rows(forecast))
    actuals = np.array([daily_counts.get(key, 0) for key in zip(ids, days)])
    assert list(zip(ids, days)) == [
        (id_, day) for id_ in terminals for day in forecast_days
    ]
    assert baselines == pytest.approx([means[id_] for id_ in ids])
    assert min(forecasts) >= 0
    assert (
        np.square(actuals - forecasts).sum()
        <= 0.85 * np.square(actuals - baselines).sum()
    )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    rows_by_table = {
        TERMINAL: map(bank.terminal, [1, 2]),
        TRANSACTION: [bank.transaction(1)],
    }
    source = Bank(tmp_path, rows_by_table)
    initial_forecast = queries.withdrawal_forecast(spark, source.folder).toArrow()
    source.deliver(TRANSACTION, [bank.transaction(2, seconds=2.5 * DAY)])
    assert_same_rows(
        queries.withdrawal_forecast(spark, source.folder), initial_forecast
    )


def test_per_card_outliers_rank_highest(spark, tmp_path, either_size):
    baseline_txns = [
        bank.transaction(day, 1, day * DAY, amount=100 + day) for day in range(40)
    ]
    high_value_txns = [
        bank.transaction(50 + day, 2, day * DAY, 2, 90_000) for day in range(10)
    ]
    outliers = [
        bank.transaction(100, 1, 50 * DAY, amount=90_000),
        bank.transaction(101, 1, 53 * DAY, terminal_id=2),
        bank.transaction(102, 1, 56.6 * DAY),
        bank.transaction(103, 1, 39 * DAY + 5),
    ]
    rows_by_table = {
        TERMINAL: [bank.terminal(1), bank.terminal(2, city="Birch")],
        TRANSACTION: [
            *baseline_txns,
            *high_value_txns,
            *outliers,
            bank.transaction(200, 3, terminal_id=None),
        ],
    }
    anomalies = queries.transaction_anomalies(
        spark, Bank(tmp_path, rows_by_table).folder
    )
    ranked = sorted_rows(anomalies, "rank_no", "txn_id", "main_reason")
    assert [row[0] for row in ranked] == list(range(1, 56))
    assert sorted(row[1:] for row in ranked[:4]) == [
        (100, "amount"),
        (101, "city"),
        (102, "time_of_day"),
        (103, "pace"),
    ]


def test_anomaly_scores_meet_fraud_auc_threshold(spark, data):
    anomalies = queries.transaction_anomalies(spark, str(data / "sf0.01")).toArrow()
    assert compute_roc_auc(data / "sf0.01", anomalies.to_pandas()) >= 0.8
