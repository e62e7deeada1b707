"""Hidden market regimes: a Markov chain of three states per sector, each with normally
distributed returns of its own mean and variance, fitted by expectation maximisation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATES, ROUNDS, LEAST_VARIANCE = 3, 100, 1e-8
REGIMES = "sector string, regime int, days double, mean_ret double, volatility double, stay double, latest double, strategy_ret double"


def state_probabilities(r: np.ndarray, start: np.ndarray, move: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of each state on each day, expected number of moves between states),
    given the whole series ``r``. Each day's densities are scaled by their largest."""
    log_density = -0.5 * (np.log(2 * np.pi * variance) + (r[:, None] - mean) ** 2 / variance)
    density = np.maximum(np.exp(log_density - log_density.max(axis=1, keepdims=True)), 1e-300)
    ahead, back, total = np.empty_like(density), np.ones_like(density), np.empty(len(r))
    reached = start
    for t, d in enumerate(density):
        ahead[t] = reached * d
        total[t] = ahead[t].sum()
        ahead[t] /= total[t]
        reached = ahead[t] @ move
    for t in range(len(r) - 1, 0, -1):
        back[t - 1] = move @ (density[t] * back[t]) / total[t]
    moves = move * (ahead[:-1].T @ (density[1:] * back[1:] / total[1:, None]))
    return ahead * back, moves


def fit_regimes(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(mean, variance, moves between states, probability of each state on each day)
    after ``ROUNDS`` rounds, with the states by rising variance."""
    mean, variance = np.full(STATES, r.mean()), np.maximum(r.var() * np.array([0.25, 1, 4]), LEAST_VARIANCE)
    start, move = np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05) + 0.85 * np.eye(STATES)
    for _ in range(ROUNDS):
        on_day, moves = state_probabilities(r, start, move, mean, variance)
        weight = np.maximum(on_day.sum(axis=0), np.finfo(float).tiny)
        start = on_day[0]
        move = moves / np.maximum(moves.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        mean = on_day.T @ r / weight
        variance = np.maximum((on_day * (r[:, None] - mean) ** 2).sum(axis=0) / weight, LEAST_VARIANCE)
    on_day, _ = state_probabilities(r, start, move, mean, variance)
    order = np.argsort(variance, kind="stable")
    return mean[order], variance[order], move[np.ix_(order, order)], on_day[:, order]


def regime_performance(daily: DataFrame, min_days: int = 252) -> DataFrame:
    """One row per sector and regime of ``daily`` (sector, date, ret, strategy_ret), the
    calmest first. Sectors with fewer dates than ``min_days`` are left out. A sector's
    series has one row per trading day, so a task can hold it."""
    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        if len(days) < min_days:
            return pd.DataFrame(columns=[c.split()[0] for c in REGIMES.split(", ")])
        mean, variance, move, on_day = fit_regimes(days["ret"].to_numpy())
        total = on_day.sum(axis=0)
        earned = np.divide(on_day.T @ days["strategy_ret"].to_numpy(), total, out=np.full(STATES, np.nan), where=total > 0)
        return pd.DataFrame({"sector": days["sector"].iloc[0], "regime": range(STATES), "days": total, "mean_ret": mean, "volatility": np.sqrt(variance),
                             "stay": move.diagonal().round(6), "latest": on_day[-1].round(6), "strategy_ret": earned})

    return daily.select("sector", "date", F.col("ret").cast("double"), F.col("strategy_ret").cast("double")).groupBy("sector").applyInPandas(fit, REGIMES)
