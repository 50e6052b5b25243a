"""Parameter feedback over run outcomes: recent history, rule proposals,
learning-rate-scaled updates and the convergence tests.

These operate on outcomes priced with fixed parameters, where no step depends
on an earlier update, so they are window expressions per run (each run has at
most one row per test slot). The adaptive loop, where they feed back into
prices, is ``backtest.tariff_backtest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions import tariff as T
from chargeflow.functions.numeric import clip


def _by_step() -> Window:
    return Window.partitionBy("run_id").orderBy("step")


def recent_history(outcomes: DataFrame, n: int = config.HISTORY_LENGTH) -> DataFrame:
    """Gains, utilizations and regimes of the last ``n`` steps, current included and
    oldest first; NULL before step n - 1. NULL values stay as elements."""
    w = _by_step()

    def last_n(c: str) -> F.Column:
        items = [F.lag(c, k).over(w) for k in range(n - 1, 0, -1)] + [F.col(c)]
        return F.when(F.col("step") >= n - 1, F.array(*items))

    return outcomes.select(
        "run_id", "step",
        last_n("revenue_gain_pct").alias("gains"),
        last_n("u_actual").alias("utilizations"),
        last_n("regime").alias("regimes"),
    )


def _all(arr: str, pred) -> F.Column:
    return F.coalesce(F.forall(arr, pred), F.lit(False))


def _any(arr: str, pred) -> F.Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def rule_deltas(outcomes: DataFrame) -> DataFrame:
    """Rule proposals from the last three steps (steps >= 2).

    Elasticity is cut by 0.02 in a neutral step after three losses, at most once
    per five steps; otherwise raised by 0.01 after three gains above 2%. The
    surge slope rises by 0.05 when a recent step surged and all gains are below
    5%; the discount slope by 0.05 when one was a discount and all lost.

    The cool-down makes each cut depend on earlier cuts, so every step folds its run's candidates up to then in step order.
    They come from the window that holds the recent steps, and a run has at most 168 steps.
    """
    hist = recent_history(outcomes).withColumn("regime", F.element_at("regimes", -1))
    neutral = F.col("regime") == T.NEUTRAL
    losing = _all("gains", lambda g: g < 0)
    winning = _all("gains", lambda g: g > config.EPSILON_RAISE_GAIN)
    candidates = F.collect_list(F.when(neutral & losing, F.col("step"))).over(
        _by_step().rowsBetween(Window.unboundedPreceding, 0))
    last_cut = F.aggregate(candidates, F.lit(-(10 ** 9)), lambda last, s: F.when(
        s - last >= config.EPSILON_CUT_COOLDOWN, s).otherwise(last))
    df = hist.withColumn("_last_cut", last_cut).filter(F.col("step") >= config.HISTORY_LENGTH - 1)
    cut = F.col("_last_cut") == F.col("step")
    d_eps = (
        F.when(cut, F.lit(config.EPSILON_CUT))
        .when(neutral & winning, F.lit(config.EPSILON_RAISE))
        .otherwise(F.lit(0.0))
    )
    d_alpha = F.when(_any("regimes", lambda r: r == T.SURGE) & _all("gains", lambda g: g < config.ALPHA_GAIN_CEILING),
                     F.lit(config.ALPHA_STEP)).otherwise(F.lit(0.0))
    d_beta = F.when(_any("regimes", lambda r: r == T.DISCOUNT) & losing,
                    F.lit(config.BETA_STEP)).otherwise(F.lit(0.0))
    return df.select("run_id", "step", d_eps.alias("delta_epsilon"), d_alpha.alias("delta_alpha"),
                     d_beta.alias("delta_beta"))


def learning_rate(step: F.Column, lr: F.Column, decay: F.Column) -> F.Column:
    return lr / (1.0 + decay * step)


def update_parameters(deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """One update of the run's initial parameters per step: theta + eta x delta,
    eta = learning_rate / (1 + lr_decay x step), clipped to the allowed ranges."""
    df = deltas.join(runs.select("run_id", "epsilon", "alpha", "beta", "learning_rate", "lr_decay"), "run_id")
    eta = learning_rate(F.col("step"), F.col("learning_rate"), F.col("lr_decay"))
    return df.select(
        "run_id", "step", eta.alias("eta"),
        clip(F.col("epsilon") + eta * F.col("delta_epsilon"), *config.EPSILON_RANGE).alias("new_epsilon"),
        clip(F.col("alpha") + eta * F.col("delta_alpha"), *config.ALPHA_RANGE).alias("new_alpha"),
        clip(F.col("beta") + eta * F.col("delta_beta"), *config.BETA_RANGE).alias("new_beta"),
    )


def convergence_checks(outcomes: DataFrame, n: int = config.CONVERGENCE_WINDOW) -> DataFrame:
    """The four convergence tests over the trailing ``n`` steps.

    A metric is NULL before the window is full or when a value in it is
    missing, and a NULL metric fails. The parameter move is the largest change
    of any parameter between consecutive steps inside the window.
    """
    w = _by_step()
    win = w.rowsBetween(-(n - 1), 0)
    moves = w.rowsBetween(-(n - 2), 0)
    theta_step = F.greatest(*[F.abs(F.col(c) - F.lag(c, 1).over(w)) for c in ("epsilon", "alpha", "beta")])
    df = outcomes.withColumns({
        "_move": theta_step,
        "_qb": F.avg("q_actual").over(Window.partitionBy("run_id")),
    })
    full = F.col("step") >= n - 1

    def metric(agg: F.Column, col: str) -> F.Column:
        complete = F.count(col).over(win) == n
        return F.when(full & complete, agg)

    df = df.select(
        "run_id", "step", "_qb",
        metric(F.var_pop("revenue_gain_pct").over(win), "revenue_gain_pct").alias("gain_var"),
        F.when(full & (F.count("_move").over(moves) == n - 1), F.max("_move").over(moves)).alias("theta_move"),
        metric(F.stddev_pop("utilization_new").over(win), "utilization_new").alias("u_std"),
        metric(F.max("utilization_new").over(win), "utilization_new").alias("u_max"),
        metric(F.avg("q_actual").over(win), "q_actual").alias("queue_mean"),
    )
    passed = (
        (F.col("gain_var") < config.CONVERGENCE_GAIN_VARIANCE)
        & (F.col("theta_move") < config.CONVERGENCE_THETA_STEP)
        & (F.col("u_std") < config.CONVERGENCE_U_STD)
        & (F.col("u_max") < config.CONVERGENCE_U_MAX)
        & (F.col("queue_mean") < config.CONVERGENCE_QUEUE_RATIO * F.col("_qb"))
    )
    return df.select("run_id", "step", "gain_var", "theta_move", "u_std", "u_max", "queue_mean",
                     F.coalesce(passed, F.lit(False)).alias("passed"))


def convergence_point(checks: DataFrame, n: int = config.CONVERGENCE_WINDOW) -> DataFrame:
    """First step at which the tests have passed ``n`` steps in a row.

    The streak at a step is its distance from the last failing step, taken with
    a running max over the run's steps.
    """
    upto = _by_step().rowsBetween(Window.unboundedPreceding, 0)
    last_fail = F.max(F.when(~F.col("passed"), F.col("step"))).over(upto)
    streak = F.col("step") - F.coalesce(last_fail, F.lit(-1))
    per_step = checks.withColumn("streak", streak)
    agg = per_step.groupBy("run_id").agg(
        F.min(F.when(F.col("streak") >= n, F.col("step"))).alias("converged_step"),
        F.count(F.lit(1)).alias("_steps"),
    )
    return agg.select(
        "run_id",
        F.col("converged_step").isNotNull().alias("converged"),
        F.col("converged_step").cast("int").alias("converged_step"),
        F.coalesce(F.col("converged_step") + 1, F.col("_steps")).cast("long").alias("steps_kept"),
    )
