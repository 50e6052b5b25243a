"""The adaptive backtest against fixed-parameter outcomes, splits, KPI alignment
and forecast accuracy."""

from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from chargeflow.operators import advice, backtest, feedback, forecast, kpis, splits, tariffs
from chargeflow.plans import inputs, streams, workspace

COMPARED = ["regime", "p_new", "u_pred", "u_actual", "q_pred", "q_actual", "demand_shift", "revenue_baseline",
            "revenue_new", "revenue_gain_pct", "pricing_efficiency", "utilization_new", "reward",
            "reward_revenue_component", "reward_utilization_component", "reward_congestion_component",
            "epsilon", "alpha", "beta", "time_step", "hour_of_day", "is_peak_hour"]


@pytest.fixture(scope="module")
def base(spark, sf001):
    return workspace.materialize(inputs.slot_base(spark, sf001), "slot_base")


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return inputs.valid_runs(spark, sf001)


@pytest.fixture(scope="module")
def parsed(spark, sf001):
    return workspace.materialize(streams.backtest_advice(spark, sf001), "advice")


def _by_key(rows):
    return {(r.run_id, r.step): r for r in rows}


def test_zero_learning_rate_equals_fixed_outcomes(spark, base, runs, parsed):
    frozen = runs.withColumn("learning_rate", F.lit(0.0))
    adaptive = _by_key(backtest.tariff_backtest(base, frozen.withColumn("advice_enabled", F.lit(False)), parsed, window=10_000).collect())
    fixed = _by_key(tariffs.fixed_tariff_outcomes(base, runs).collect())
    assert adaptive.keys() == fixed.keys() and fixed
    for key, row in fixed.items():
        for c in COMPARED:
            a, b = adaptive[key][c], row[c]
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12), (key, c)
            else:
                assert a == b, (key, c)


def test_prices_and_parameters_stay_in_bounds(spark, base, runs, sf001):
    parsed = streams.backtest_advice(spark, sf001)
    out = backtest.tariff_backtest(base, runs, parsed).join(
        runs.select("run_id", "price_floor", "price_cap"), "run_id").collect()
    assert out
    for r in out:
        assert r.p_new is None or r.price_floor - 1e-9 <= r.p_new <= r.price_cap + 1e-9
        assert 0.1 <= r.epsilon <= 5 and 1 <= r.alpha <= 10 and 1 <= r.beta <= 10


def test_stream_equals_batch_backtest(spark, base, runs, sf001):
    parsed = streams.backtest_advice(spark, sf001)
    batch = _by_key(backtest.tariff_backtest(base, runs, parsed).collect())
    streamed = _by_key(streams.stream_adaptive_tariff(spark, sf001).collect())
    assert batch.keys() == streamed.keys()
    for key, row in batch.items():
        for c in COMPARED + ["fallback_used", "tuning_fallback_used"]:
            a, b = streamed[key][c], row[c]
            assert (a == pytest.approx(b)) if isinstance(b, float) else (a == b), (key, c)


def test_tuning_follows_the_step_operators(spark, base, runs, parsed):
    """Each step's parameters and each run's end are what the window operators make of the outcomes themselves."""
    eager = runs.withColumn("learning_rate", F.lit(1.0))
    out = workspace.materialize(backtest.tariff_backtest(base, eager, parsed, window=8), "outcomes")
    guarded = advice.guard_deltas(feedback.rule_deltas(out), feedback.recent_history(out), eager, parsed)
    deltas = _by_key(guarded.collect())
    settings = {r.run_id: r for r in eager.collect()}
    rows = _by_key(out.collect())
    assert {r.source for r in deltas.values()} == {"advice", "rule"}
    moved = 0
    for (run, step), row in rows.items():
        following = rows.get((run, step + 1))
        if following is None:
            continue
        delta, s = deltas.get((run, step)), settings[run]
        for name, (lo, hi) in {"epsilon": (0.1, 5), "alpha": (1, 10), "beta": (1, 10)}.items():
            change = delta[f"delta_{name}"] / (1 + s.lr_decay * step) if delta else 0.0
            assert following[name] == pytest.approx(min(max(row[name] + change, lo), hi)), (run, step, name)
            moved += change != 0
    assert moved
    ends = {r.run_id: r.converged_step for r in feedback.convergence_point(feedback.convergence_checks(out, 8), 8).collect()}
    got = {run: None for run, _ in rows} | {run: step for (run, step), r in rows.items() if r.converged}
    assert got == ends


def test_ordered_split_sizes(spark):
    rows = [("a", i, 0.5) for i in range(168)] + [("b", i, 0.5) for i in range(20)]
    df = spark.createDataFrame(rows, "site_id string, time_step int, zone_utilization double")
    out = splits.ordered_split(df).collect()
    a = [r for r in out if r.site_id == "a"]
    assert sum(r.split == "train" for r in a) == 100 and sum(r.split == "test" for r in a) == 68
    assert sorted(r.step for r in a if r.split == "test") == list(range(68))
    assert not [r for r in out if r.site_id == "b"]
    assert [r.site_id for r in splits.undersized_sites(df).collect()] == ["b"]


def test_stratified_split_quotas_and_determinism(spark):
    us = [0.1] * 30 + [0.5] * 100 + [0.9] * 38 + [None] * 2
    df = spark.createDataFrame([("a", i, u) for i, u in enumerate(us)],
                               "site_id string, time_step int, zone_utilization double")
    first = {(r.time_step): (r.stratum, r.split) for r in splits.stratified_split(df).collect()}
    again = {(r.time_step): (r.stratum, r.split) for r in splits.stratified_split(df.repartition(5)).collect()}
    assert first == again and len(first) == 170
    train = [s for s, sp in first.values() if sp == "train"]
    assert len(train) == 102
    # Exact quotas 18.0, 61.2 and 22.8 floor to 101; the last place goes to the
    # largest fraction (high). NULL utilization counts as mid.
    assert train.count("low") == 18 and train.count("mid") == 61 and train.count("high") == 23


def test_outcome_alignment(spark):
    base = spark.createDataFrame([("s", t, 0.5, 10.0, 3, 9.0, 0) for t in range(4)],
                                 "site_id string, time_step int, zone_utilization double, total_volume double, "
                                 "session_count long, session_kwh double, is_peak_hour int")
    runs = spark.createDataFrame([(1, "s", 15.0)], "run_id long, site_id string, base_price double")
    outcomes = spark.createDataFrame([(1, 0, 1, 16.0), (1, 1, 3, 17.0)],
                                     "run_id long, step int, time_step int, p_new double")
    by_slot = sorted(r.time_step for r in kpis.outcomes_with_slots(outcomes, base, runs).collect())
    by_position = sorted(r.time_step for r in kpis.outcomes_with_slots(outcomes, base, runs, "ordinal").collect())
    assert by_slot == [1, 3] and by_position == [0, 1]


def test_accuracy_with_constant_actuals(spark):
    df = spark.createDataFrame([("s", 0.4, 0.5), ("s", 0.6, 0.5)], "site_id string, u_pred double, u_actual double")
    out = forecast.forecast_accuracy(df).first()
    assert out.r2 == 0.0 and out.rmse == pytest.approx(0.1) and out.mae == pytest.approx(0.1)


def test_model_beats_mean_on_held_out_slots(spark, sf001):
    from chargeflow.plans import jobs

    out = jobs.model_beats_mean(spark, sf001).collect()
    assert out and sum(r.beats for r in out) > len(out) / 2


def test_stratified_split_quotas_on_real_slots(spark, base):
    import math

    rows = splits.stratified_split(base).collect()
    again = {(r.site_id, r.time_step): r.split for r in splits.stratified_split(base.repartition(3)).collect()}
    assert {(r.site_id, r.time_step): r.split for r in rows} == again
    us = {(r.site_id, r.time_step): r.zone_utilization for r in base.collect()}
    by_site = {}
    for r in rows:
        by_site.setdefault(r.site_id, []).append(r)
    for site, site_rows in by_site.items():
        n = len(site_rows)
        sizes = Counter(r.stratum for r in site_rows)
        train = Counter(r.stratum for r in site_rows if r.split == "train")
        assert sum(train.values()) == math.floor(n * 0.6)
        floors = {s: math.floor(k * 0.6) for s, k in sizes.items()}
        left = math.floor(n * 0.6) - sum(floors.values())
        order = sorted(sizes, key=lambda s: (-(sizes[s] * 6 % 10), -sizes[s], s))
        want = {s: floors[s] + (1 if s in order[:left] else 0) for s in sizes}
        assert {s: train.get(s, 0) for s in sizes} == want, site
        for r in site_rows:
            u = us[(site, r.time_step)]
            assert r.stratum == ("low" if u is not None and u < 0.3 else "high" if u is not None and u > 0.8
                                 else "mid")


def test_equal_remainders_go_to_the_larger_stratum(spark):
    sizes = {0.1: 11, 0.5: 151, 0.9: 6}  # all remainders are 0.6; one place is left
    us = [u for u, n in sizes.items() for _ in range(n)]
    base = spark.createDataFrame([("s", k, u) for k, u in enumerate(us)],
                                 "site_id string, time_step int, zone_utilization double")
    train = Counter(r.stratum for r in splits.stratified_split(base).collect() if r.split == "train")
    assert train == {"low": 6, "mid": 91, "high": 3}


@pytest.mark.parametrize("split", [splits.ordered_split, splits.stratified_split])
def test_splits_count_the_sites_they_reject(spark, split):
    rows = [("a", k, 0.5) for k in range(30)] + [(s, k, 0.1 * k) for s in "bc" for k in range(9)]
    seen = Observation()
    out = split(spark.createDataFrame(rows, "site_id string, time_step int, zone_utilization double"), observation=seen)
    assert out.count() == 30 and seen.get == {"rejected_sites": 2}
