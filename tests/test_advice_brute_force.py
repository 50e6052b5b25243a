"""Advice arbitration and tuning guards against a plain-Python recomputation over
the real replies of a data set."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chargeflow.functions.replies import decode_replies
from chargeflow.plans import jobs


def _latest(replies: pd.DataFrame, kind: str) -> dict:
    rows = replies[replies.kind == kind].sort_values(["received_at", "reply_id"])
    return {(r.run_id, r.step): r for r in rows.itertuples()}


def _regime(u, lo, hi):
    if u is None or pd.isna(u):
        return None
    return "surge" if u > hi else "discount" if u < lo else "neutral"


def _price(reg, u, run):
    p0, lo, hi = run.base_price, run.low_threshold, run.high_threshold
    raw = {"surge": p0 * (1 + run.alpha * (u - hi)), "discount": p0 - run.beta * (lo - u),
           "neutral": p0 * (1 + 0.1 * (u - lo) / (hi - lo))}[reg]
    return min(max(raw, run.price_floor), run.price_cap)


@pytest.fixture(scope="module")
def material(spark, sf001):
    runs = jobs.validate_run_params(spark, sf001).toPandas()
    runs = runs[runs.is_valid].set_index("run_id")
    outcomes = jobs.fixed_tariff_outcomes(spark, sf001).toPandas()
    replies = pd.read_parquet(os.path.join(sf001, "advice_replies.parquet"))
    table = spark.read.parquet(os.path.join(sf001, "advice_replies.parquet"))
    decoded = table.select("reply_id", decode_replies(F.col("reply"), F.col("kind")).alias("d")).collect()
    return runs, outcomes, replies, {r.reply_id: r.d.asDict() for r in decoded} | {None: {"ok": False, "deltas_ok": False}}


def test_arbitration(spark, sf001, material):
    runs, outcomes, replies, objects = material
    latest = _latest(replies, "pricing")
    got = {(r.run_id, r.step): r for r in jobs.arbitrate_advice(spark, sf001).collect()}
    expected_keys = {(r.run_id, r.step) for r in outcomes.itertuples() if runs.loc[r.run_id].advice_enabled}
    assert set(got) == expected_keys
    for (run_id, step), row in got.items():
        run = runs.loc[run_id]
        u = row.u_pred
        rule = _regime(u, run.low_threshold, run.high_threshold)
        reply = latest.get((run_id, step))
        decoded = objects[getattr(reply, "reply_id", None)]
        target = {"surge": run.high_threshold, "discount": run.low_threshold}.get(
            rule, (run.low_threshold + run.high_threshold) / 2)
        conf = abs(u - target) / max(target, 1 - target)
        if not decoded["ok"]:
            want = (rule, True)
        elif conf <= 0.15:
            want = (rule, False)
        else:
            label = decoded["regime"] if decoded["has_regime"] else "neutral"
            want = (label, False) if label in ("surge", "neutral", "discount") else (rule, True)
        assert (row.regime, row.fallback_used) == want, (run_id, step)
        assert row.p_new == pytest.approx(_price(want[0], u, run))


def test_tuning_guards(spark, sf001, material):
    runs, outcomes, replies, objects = material
    latest = _latest(replies, "tuning")
    rule = {(r.run_id, r.step): r for r in jobs.rule_deltas(spark, sf001).collect()}
    got = {(r.run_id, r.step): r for r in jobs.guard_deltas(spark, sf001).collect()}
    assert set(got) == set(rule)
    by_key = outcomes.set_index(["run_id", "step"])
    for (run_id, step), row in got.items():
        reply = latest.get((run_id, step)) if runs.loc[run_id].advice_enabled else None
        decoded = objects[getattr(reply, "reply_id", None)]
        if not decoded["deltas_ok"]:
            r = rule[(run_id, step)]
            assert (row.source, row.delta_epsilon, row.delta_alpha, row.delta_beta) == \
                ("rule", r.delta_epsilon, r.delta_alpha, r.delta_beta)
            continue
        window = [by_key.loc[(run_id, s)] for s in (step - 2, step - 1, step)]
        eps = min(max(decoded["delta_epsilon"], -0.05), 0.05)
        alpha = min(max(decoded["delta_alpha"], -0.10), 0.10)
        beta = min(max(decoded["delta_beta"], -0.10), 0.10)
        if eps > 0 and all(pd.notna(w.revenue_gain_pct) and w.revenue_gain_pct < 0 for w in window):
            eps = 0.0
        if alpha < 0 and window[-1].regime == "surge" and all(
                pd.notna(w.u_actual) and w.u_actual > 0.8 for w in window):
            alpha = 0.0
        assert row.source == "advice"
        assert (row.delta_epsilon, row.delta_alpha, row.delta_beta) == (
            pytest.approx(eps), pytest.approx(alpha), pytest.approx(beta))
