"""Advice arbitration, rule proposals, guards, updates and convergence on small runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.operators import advice, feedback
from chargeflow.sources import schemas

RUN_COLS = ("run_id long, site_id string, base_price double, price_floor double, price_cap double, "
            "low_threshold double, high_threshold double, epsilon double, alpha double, beta double, "
            "learning_rate double, lr_decay double, train_ratio double, split_seed long, advice_enabled boolean")


def _runs(spark, advice_enabled=True):
    d = config.DEFAULTS
    return spark.createDataFrame([(1, "s", d.base_price, d.price_floor, d.price_cap, d.low_threshold,
                                   d.high_threshold, d.epsilon, d.alpha, d.beta, d.learning_rate, d.lr_decay,
                                   d.train_ratio, 42, advice_enabled)], RUN_COLS)


def _replies(spark, rows):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i + 1, 1, step, kind, text, t0 + dt.timedelta(seconds=i)) for i, (step, kind, text) in enumerate(rows)]
    return advice.parse_advice(spark.createDataFrame(data, schemas.ADVICE_REPLIES), keep_regime_key=True)


def test_advice_wins_only_when_the_rule_is_unsure(spark):
    # Made-up adviser replies: a discount label at two utilizations, and an unknown label.
    outcomes = spark.createDataFrame([(1, 0, 0.55), (1, 1, 0.60), (1, 2, 0.55), (1, 3, 0.60), (1, 4, 0.60)],
                                     "run_id long, step int, u_pred double")
    parsed = _replies(spark, [(0, "pricing", '{"regime": "discount"}'), (1, "pricing", '{"regime": "discount"}'),
                              (2, "pricing", '{"regime": "hold"}'), (3, "pricing", '{"regime": "hold"}')])
    out = {r.step: r for r in advice.arbitrate_advice(outcomes, _runs(spark), parsed).collect()}
    assert (out[0].regime, out[0].p_new, out[0].fallback_used) == ("surge", pytest.approx(19.2), False)
    assert (out[1].regime, out[1].p_new, out[1].fallback_used) == ("discount", pytest.approx(15.96), False)
    assert (out[2].regime, out[2].fallback_used) == ("surge", False)
    assert (out[3].regime, out[3].fallback_used) == ("surge", True)
    assert (out[4].regime, out[4].fallback_used) == ("surge", True)  # no reply


def test_latest_retry_is_used(spark):
    outcomes = spark.createDataFrame([(1, 0, 0.60)], "run_id long, step int, u_pred double")
    parsed = _replies(spark, [(0, "pricing", '{"regime": "surge"}'), (0, "pricing", '{"regime": "discount"}')])
    out = advice.arbitrate_advice(outcomes, _runs(spark), parsed).first()
    assert out.advised_regime == "discount" and out.regime == "discount"


def _outcomes(spark, gains, regimes=None, u=None):
    n = len(gains)
    regimes = regimes or ["neutral"] * n
    u = u or [0.4] * n
    rows = [(1, i, gains[i], regimes[i], u[i], 0.25, 4.0, 4.0, 0.4, 0.0) for i in range(n)]
    return spark.createDataFrame(rows, "run_id long, step int, revenue_gain_pct double, regime string, "
                                 "u_actual double, epsilon double, alpha double, beta double, "
                                 "utilization_new double, q_actual double")


def test_epsilon_cut_cooldown(spark):
    out = feedback.rule_deltas(_outcomes(spark, [-1.0] * 9)).orderBy("step").collect()
    cuts = [r.step for r in out if r.delta_epsilon == pytest.approx(-0.02)]
    assert cuts == [2, 7]
    assert all(r.delta_beta == 0 and r.delta_alpha == 0 for r in out)


def test_slope_rules(spark):
    gains = [-1.0, -1.0, -1.0, 3.0, 3.0, 3.0]
    regimes = ["surge", "discount", "neutral", "neutral", "neutral", "neutral"]
    out = {r.step: r for r in feedback.rule_deltas(_outcomes(spark, gains, regimes)).collect()}
    assert out[2].delta_alpha == pytest.approx(0.05) and out[2].delta_beta == pytest.approx(0.05)
    assert out[5].delta_epsilon == pytest.approx(0.01)
    assert out[4].delta_alpha == 0.0 and out[4].delta_beta == 0.0


def test_null_gain_fails_every_all_test(spark):
    out = {r.step: r for r in feedback.rule_deltas(_outcomes(spark, [-1.0, None, -1.0, -1.0])).collect()}
    assert out[2].delta_epsilon == 0.0 and out[3].delta_epsilon == 0.0


def test_guard_bounds_and_vetoes(spark):
    outcomes = _outcomes(spark, [-1.0] * 6, ["surge"] * 6, [0.9] * 6)
    # Made-up tuning replies: text, list, NULL and non-numeric deltas.
    parsed = _replies(spark, [
        (2, "tuning", '{"delta_epsilon": "0.2", "delta_alpha": -0.5, "delta_beta": 0.5}'),
        (3, "tuning", '{"delta_epsilon": [0.01], "delta_alpha": null, "delta_beta": -0.02}'),
        (4, "tuning", '{"delta_epsilon": "abc"}'),
    ])
    rule = feedback.rule_deltas(outcomes)
    out = {r.step: r for r in advice.guard_deltas(rule, feedback.recent_history(outcomes), _runs(spark), parsed)
           .collect()}
    # Losses veto a raise of elasticity; crowded surges veto a lower surge slope.
    assert (out[2].source, out[2].delta_epsilon, out[2].delta_alpha, out[2].delta_beta) == \
        ("advice", 0.0, 0.0, pytest.approx(0.10))
    assert (out[3].source, out[3].delta_epsilon, out[3].delta_beta) == ("advice", 0.0, pytest.approx(-0.02))
    assert out[4].source == "rule" and out[4].delta_alpha == pytest.approx(0.05)
    assert out[5].source == "rule"


def test_update_example(spark):
    deltas = spark.createDataFrame([(1, 3, 0.01, 0.0, 0.0)],
                                   "run_id long, step int, delta_epsilon double, delta_alpha double, delta_beta double")
    out = feedback.update_parameters(deltas, _runs(spark)).first()
    assert out.new_epsilon == pytest.approx(0.250997009)


def test_convergence_with_short_window(spark):
    df = _outcomes(spark, [1.0] * 8)
    df = df.withColumn("q_actual", F.lit(0.0)).withColumn("utilization_new", F.lit(0.4))
    checks = feedback.convergence_checks(df, n=3)
    # A zero baseline queue can never pass the queue test.
    assert not any(r.passed for r in checks.collect())
    df2 = df.withColumn("q_actual", F.when(F.col("step") == 0, F.lit(10.0)).otherwise(F.lit(0.1)))
    point = feedback.convergence_point(feedback.convergence_checks(df2, n=3), n=3).first()
    # Step 2 still sees the queue of 10 in its window; steps 3, 4 and 5 pass.
    assert point.converged and point.converged_step == 5 and point.steps_kept == 6


def test_convergence_point_streak(spark):
    checks = spark.createDataFrame([(1, s, s >= 2) for s in range(8)], "run_id long, step int, passed boolean")
    out = feedback.convergence_point(checks, n=3).first()
    assert (out.converged, out.converged_step, out.steps_kept) == (True, 4, 5)
