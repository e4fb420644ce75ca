"""Daily withdrawal forecasts per terminal, for planning cash deliveries.

A single terminal has too few withdrawals to estimate seasonality, so all share a day-of-week factor
and a day-of-month factor, which captures paydays. A terminal's forecast is its own level times both
factors. The level is exponentially weighted towards recent days, so it tracks changes in demand.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.predicates import is_successful, is_withdrawal
from tellerlake.functions.times import utc_date
from tellerlake.session import materialize

_FITTING_PASSES = 10

# Pseudo-counts, in withdrawals, that shrink each factor towards 1.
_WEEKDAY_PRIOR = 10
_DAY_OF_MONTH_PRIOR = 200


@dataclass(frozen=True)
class Horizon:
    """The training period ``[learn_from, start)`` and the forecast period that follows it."""

    learn_from: date
    start: date
    days: int = 14

    def __post_init__(self) -> None:
        if self.known_days < 1 or self.days < 1:
            raise ValueError(
                "A forecast needs at least one day to learn from and one to forecast"
            )

    @property
    def known_days(self) -> int:
        """The number of days in the training period."""
        return (self.start - self.learn_from).days

    @property
    def calendar(self) -> list[date]:
        """All dates in the training and forecast periods."""
        return [
            self.learn_from + timedelta(day)
            for day in range(self.known_days + self.days)
        ]


def forecast_withdrawals(
    transactions: DataFrame,
    terminals: DataFrame,
    horizon: Horizon,
    half_life_days: float = 60.0,
) -> DataFrame:
    """Return ``forecast_cnt`` per terminal and day, and the unweighted mean as ``baseline_cnt``."""
    day_no = F.datediff(utc_date("txn_ts"), F.lit(horizon.learn_from))
    in_training_period = day_no.between(0, horizon.known_days - 1)
    withdrawals = transactions.filter(
        is_withdrawal() & is_successful() & in_training_period
    )
    daily_counts = materialize(
        withdrawals.groupBy("terminal_id", day_no.alias("day_no")).count()
    )

    train_factors, forecast_factors = np.split(
        _fit_calendar_factors(daily_counts, horizon), [horizon.known_days]
    )
    weights = 0.5 ** (np.arange(horizon.known_days, 0, -1) / half_life_days)
    level_weight = _array_literal(weights / (weights @ train_factors))[F.col("day_no")]
    levels = daily_counts.groupBy("terminal_id").agg(
        F.sum(F.col("count") * level_weight).alias("level"),
        (F.sum("count") / horizon.known_days).alias("baseline_cnt"),
    )
    return (
        terminals.select("terminal_id")
        .join(levels, "terminal_id", "left")
        .select(
            "*",
            F.posexplode(_array_literal(forecast_factors)).alias(
                "days_ahead", "factor"
            ),
        )
        .select(
            "terminal_id",
            F.date_add(F.lit(horizon.start), "days_ahead").alias("forecast_dt"),
            (F.zeroifnull("level") * F.col("factor")).alias("forecast_cnt"),
            F.zeroifnull("baseline_cnt").alias("baseline_cnt"),
        )
    )


def _fit_calendar_factors(daily_counts: DataFrame, horizon: Horizon) -> np.ndarray:
    """Alternately fit both seasonal factors to the network-wide total of each training day."""
    totals = np.zeros(horizon.known_days)
    for day_no, total in daily_counts.groupBy("day_no").sum("count").collect():
        totals[day_no] = total

    def fit_factors(
        groups: np.ndarray, other_factors: np.ndarray, prior: int
    ) -> np.ndarray:
        train_groups = groups[: len(totals)]
        n_groups = groups.max() + 1
        expected = np.bincount(
            train_groups, totals.mean() * other_factors[: len(totals)], n_groups
        )
        return (
            (np.bincount(train_groups, totals, n_groups) + prior) / (expected + prior)
        )[groups]

    weekdays = np.array([day.weekday() for day in horizon.calendar])
    days_of_month = np.array([day.day for day in horizon.calendar])
    monthly_factors = np.ones(len(weekdays))
    for _ in range(_FITTING_PASSES):
        weekly_factors = fit_factors(weekdays, monthly_factors, _WEEKDAY_PRIOR)
        monthly_factors = fit_factors(
            days_of_month, weekly_factors, _DAY_OF_MONTH_PRIOR
        )
    return weekly_factors * monthly_factors


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist())
