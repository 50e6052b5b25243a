"""Tuning of tariff parameters along the test steps of many runs at once.

A price depends on parameters that depend on earlier gains, so tuning is a
recurrence over steps. Runs don't depend on each other: their rows are laid out
as grids (position in the run x run), and every operation covers all runs of a
grid row. Only what the recurrence needs happens here. Regimes, queues and
advice are Spark columns made before, prices and revenues Spark columns made
after, from the parameters found here.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from chargeflow import config

THETA = ["epsilon", "alpha", "beta"]
NEXT = [f"next_{name}" for name in THETA]
# What a tuned row keeps for the rows after it.
CARRIED = [*NEXT, "cut", "steady", "converged"]
REGIME_SIGN = {"surge": 1.0, "neutral": 0.0, "discount": -1.0}
LOWEST, HIGHEST = np.array([config.EPSILON_RANGE, config.ALPHA_RANGE, config.BETA_RANGE]).T[:, :, None]
ADVICE_LIMITS = np.array([config.ADVICE_EPSILON_LIMIT, config.ADVICE_SLOPE_LIMIT, config.ADVICE_SLOPE_LIMIT])[:, None]


def gain_and_shift(sign: np.ndarray, x: dict[str, np.ndarray], theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Revenue gain in percent and demand shift under parameters ``theta``; NaN where nothing can be priced."""
    epsilon, alpha, beta = theta
    u, p0, low, high = x["u_pred"], x["base_price"], x["low_threshold"], x["high_threshold"]
    kinds = [sign == 1, sign == 0, sign == -1]
    price = np.clip(np.select(kinds, [
        p0 * (1 + alpha * (u - high)),
        p0 * (1 + config.NEUTRAL_RAMP * (u - low) / (high - low)),
        p0 - beta * (low - u),
    ], np.nan), x["price_floor"], x["price_cap"])
    least = np.select(kinds[:2], [config.SURGE_SHIFT_FLOOR, -config.NEUTRAL_SHIFT_BAND], -np.inf)
    most = np.select(kinds[1:], [config.NEUTRAL_SHIFT_BAND, config.DISCOUNT_SHIFT_CAP], np.inf)
    shift = np.clip(-epsilon * (price - p0) / p0, least, most)
    return 100 * (price * np.maximum(0.01, 1 + shift) / p0 - 1), shift


def proposals(gains: np.ndarray, signs: np.ndarray, busy: np.ndarray, advice: np.ndarray,
              may_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parameter changes from the recent steps (axis 0), and where a rule cut the elasticity.

    A usable adviser's proposal is bounded and loses its wrong-way moves; elsewhere the rules propose.
    """
    losing = (gains < 0).all(axis=0)
    cut = (signs[-1] == 0) & losing & may_cut & np.isnan(advice[0])
    raised = (signs[-1] == 0) & (gains > config.EPSILON_RAISE_GAIN).all(axis=0)
    steeper = (signs == 1).any(axis=0) & (gains < config.ALPHA_GAIN_CEILING).all(axis=0)
    deeper = (signs == -1).any(axis=0) & losing
    rules = np.stack([np.select([cut, raised], [config.EPSILON_CUT, config.EPSILON_RAISE], 0.0),
                      config.ALPHA_STEP * steeper, config.BETA_STEP * deeper])
    crowded = (signs[-1] == 1) & (busy > config.SURGE_VETO_UTILIZATION).all(axis=0)
    vetoed = np.stack([(advice[0] > 0) & losing, (advice[1] < 0) & crowded, np.zeros_like(losing)])
    advised = np.where(vetoed, 0.0, np.clip(advice, -ADVICE_LIMITS, ADVICE_LIMITS))
    return np.where(np.isnan(advice[0]), rules, advised), cut


def steady_steps(gain: np.ndarray, theta: np.ndarray, u_new: np.ndarray, queue: np.ndarray, baseline: np.ndarray,
                 window: int) -> np.ndarray:
    """Where the last ``window`` steps of a run meet all convergence tests; a missing value fails them."""
    steady = np.zeros(gain.shape, dtype=bool)
    if len(gain) >= window:
        move = np.abs(np.diff(theta, axis=0)).max(axis=1)
        last_gain, last_u, last_queue = (sliding_window_view(g, window, axis=0) for g in (gain, u_new, queue))
        steady[window - 1:] = (
            (last_gain.var(axis=-1) < config.CONVERGENCE_GAIN_VARIANCE)
            & (sliding_window_view(move, window - 1, axis=0).max(axis=-1) < config.CONVERGENCE_THETA_STEP)
            & (last_u.std(axis=-1) < config.CONVERGENCE_U_STD)
            & (last_u.max(axis=-1) < config.CONVERGENCE_U_MAX)
            & (last_queue.mean(axis=-1) < config.CONVERGENCE_QUEUE_RATIO * baseline[window - 1:])
        )
    return steady


def tune(rows: pd.DataFrame, window: int = config.CONVERGENCE_WINDOW) -> pd.DataFrame:
    """Set ``epsilon``, ``alpha`` and ``beta`` of each row to the values in force at its step.

    ``rows`` are the columns of ``backtest.backtest_inputs`` for any number of runs; a run's first row holds its
    initial parameters. Rows tuned before, with their ``CARRIED`` columns, may come along as memory: they stay as
    they are. A run ends with the step at which the convergence tests have held ``window`` times in a row; its
    later rows are dropped.
    """
    rows = rows.reindex(columns=list(dict.fromkeys([*rows.columns, *CARRIED])))
    rows = rows.sort_values(["run_id", "step"], ignore_index=True)
    run, place = rows["run_id"].factorize()[0], rows.groupby("run_id").cumcount().to_numpy()
    shape = (place.max() + 1, run.max() + 1)

    def grid(values: pd.Series) -> np.ndarray:
        out = np.full(shape, np.nan)
        out[place, run] = values.astype("float64")
        return out

    x = {name: grid(rows[name]) for name in (
        "step", "u_pred", "u_actual", "q_actual", "q_baseline", "base_price", "price_floor", "price_cap",
        "low_threshold", "high_threshold", "learning_rate", "lr_decay", "cut", "steady", "converged")}
    sign = grid(rows["decided_regime"].map(REGIME_SIGN))
    theta, following, advice = (np.stack([grid(rows[name]) for name in names], axis=1)
                                for names in (THETA, NEXT, [f"tuning_{name}" for name in THETA]))
    known = ~np.isnan(following[:, 0])
    gain, u_new, cut = np.full(shape, np.nan), np.full(shape, np.nan), x["cut"] == 1
    rate = x["learning_rate"] / (1 + x["lr_decay"] * x["step"])
    current = theta[0]
    for k in range(shape[0]):
        theta[k] = np.where(known[k], theta[k], current)
        gain[k], shift = gain_and_shift(sign[k], {name: values[k] for name, values in x.items()}, theta[k])
        u_new[k] = np.clip(x["u_actual"][k] + config.SHIFT_TO_UTILIZATION * shift, 0.0, 1.0)
        changed = theta[k]
        if k >= config.HISTORY_LENGTH - 1:
            recent = slice(k - config.HISTORY_LENGTH + 1, k + 1)
            cooling = cut[:k] & (x["step"][k] - x["step"][:k] < config.EPSILON_CUT_COOLDOWN)
            deltas, now_cut = proposals(gain[recent], sign[recent], x["u_actual"][recent], advice[k],
                                        ~cooling.any(axis=0))
            changed = np.clip(theta[k] + rate[k] * deltas, LOWEST, HIGHEST)
            cut[k] = np.where(known[k], cut[k], now_cut)
        current = following[k] = np.where(known[k], following[k], changed)

    steady = np.where(known, x["steady"] == 1, steady_steps(gain, theta, u_new, x["q_actual"], x["q_baseline"], window))
    converged = x["converged"] == 1
    if shape[0] >= window:
        converged[window - 1:] |= sliding_window_view(steady, window, axis=0).all(axis=-1)
    ended = np.zeros(shape, dtype=bool)
    ended[1:] = np.logical_or.accumulate(converged, axis=0)[:-1]

    found = {**{name: theta[:, i] for i, name in enumerate(THETA)}, **{name: following[:, i] for i, name in enumerate(NEXT)},
             "cut": cut, "steady": steady, "converged": converged}
    return rows.assign(**{name: values[place, run] for name, values in found.items()})[~ended[place, run]]
