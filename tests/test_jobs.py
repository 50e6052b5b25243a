"""Jobs over a small folder whose results follow from other jobs or from hand-made rows."""

import numpy as np
import pandas as pd
import pytest

from chargeflow.operators import backtest, forecast, tariffs
from chargeflow.plans import jobs


def test_slot_decisions(spark):
    rows = [("s", 0, 0.60), ("s", 1, 0.20), ("s", 2, 0.42), ("s", 3, None)]
    base = spark.createDataFrame(rows, "site_id string, time_step int, zone_utilization double")
    got = {r.time_step: r for r in tariffs.slot_tariffs(base).collect()}
    assert (got[0].regime, got[0].price) == ("surge", 22.0)  # 22.2, above the cap
    assert (got[1].regime, got[1].price) == ("discount", pytest.approx(15 - 4 * 0.16))
    assert (got[2].regime, got[2].price) == ("neutral", pytest.approx(15 * 1.05))
    assert (got[2].surge_intensity, got[2].discount_intensity) == (0, 0)
    assert got[0].surge_intensity > 0 == got[0].discount_intensity and got[1].discount_intensity > 0 == got[1].surge_intensity
    assert got[0].rationale == "rule: utilization 60.0% is surge; price 22.00 per kWh"
    assert got[3].regime is None and got[3].price is None


def test_final_parameters(spark):
    steps = spark.createDataFrame([(1, 0, 0.25, 4.0, 4.0), (1, 2, 0.27, 4.1, 4.2), (1, 1, 0.26, 4.0, 4.1), (2, 0, None, None, None)],
                                  "run_id long, step int, epsilon double, alpha double, beta double")
    got = {r.run_id: tuple(r)[1:] for r in backtest.final_parameters(steps).collect()}
    assert got[1] == (2, 0.27, 4.1, 4.2) and got[2][0] == 0 and None not in got[2]
    bare = backtest.final_parameters(steps.select("run_id", "step")).collect()
    assert {tuple(r)[2:] for r in bare} == {got[2][1:]}


def test_features(spark):
    base = spark.createDataFrame([("s", 1, 7, None, 0.5)], "site_id string, time_step int, hour_of_day int, total_volume double, "
                                                           "zone_utilization double")
    row = forecast.demand_features(base).first()
    assert (row.features, row.target) == ([7.0, 0.0], 0.5)
    assert forecast.demand_features(base, include_target=True).first().features == [7.0, 0.0, 0.5]


def test_coverage_counts_arbitrations(spark, sf001):
    decided = jobs.arbitrate_advice(spark, sf001).toPandas()
    got = jobs.advice_coverage(spark, sf001).toPandas().set_index("run_id")
    assert len(got) == decided.run_id.nunique() > 0
    for run_id, own in decided.groupby("run_id"):
        advised, fallback = int((~own.fallback_used).sum()), int(own.fallback_used.sum())
        row = got.loc[run_id]
        assert (row.pricing_advised, row.pricing_fallback) == (advised, fallback)
        assert row.pricing_rate == pytest.approx(100 * advised / len(own))


def test_models_learn_and_mostly_beat_the_mean(spark, sf001):
    fitted = jobs.fit_demand_model(spark, sf001).toPandas()
    base = jobs.build_slot_base(spark, sf001).toPandas()
    spread = base.groupby("site_id").zone_utilization.std()
    assert (fitted.features == 12).all() and (fitted.train_rmse < fitted.site_id.map(spread)).all()
    assert jobs.model_beats_mean(spark, sf001).toPandas().beats.mean() > 0.5


def test_runs_priced_on_the_model(spark, sf001):
    steps = jobs.tariff_backtest_model_forecast(spark, sf001).toPandas()
    fixed = jobs.fixed_tariff_outcomes(spark, sf001).toPandas()
    assert steps.u_pred.between(0, 1).all() and set(steps.run_id) == set(fixed.run_id)
    both = steps.merge(fixed, on=["run_id", "step"], suffixes=("", "_fixed"))
    assert len(both) == len(steps) and (both.time_step == both.time_step_fixed).all()
    assert np.allclose(both.u_actual, both.u_actual_fixed, equal_nan=True)


def test_runs_of_a_site_are_ranked_by_gain(spark, sf001):
    ranked = jobs.site_run_comparison(spark, sf001).toPandas().sort_values(["site_id", "rank"])
    for _, own in ranked.groupby("site_id"):
        assert own["rank"].min() == 1 and own.revenue_gain_pct.is_monotonic_decreasing and (own.runs == len(own)).all()


def test_scorecards_compare_tariffs(spark, sf001):
    cards = jobs.tuned_kpi_scorecard(spark, sf001).toPandas()
    plain = jobs.kpi_scorecard(spark, sf001).toPandas().set_index("run_id")
    assert {"fixed", "tuned"} <= set(cards.tariff)
    fixed = cards[cards.tariff == "fixed"].set_index("run_id")
    assert np.allclose(fixed.revenue_gain_pct.sort_index(), plain.revenue_gain_pct.sort_index())


def test_sketched_quantiles(spark, sf001):
    used = jobs.zone_tick_utilization(spark, sf001).toPandas().dropna(subset=["utilization"])
    for r in jobs.approx_calibrate_thresholds(spark, sf001).collect():
        own = np.sort(used[used.site_id == r.site_id].utilization)
        for q, value in ((0.25, r.q25), (0.75, r.q75)):
            low, high = np.searchsorted(own, value) / len(own), np.searchsorted(own, value, "right") / len(own)
            assert low - max(0.005, 1 / len(own)) <= q <= high + max(0.005, 1 / len(own))
    ticks = jobs.approx_tick_utilization(spark, sf001).toPandas()
    exact = jobs.blended_tick_utilization(spark, sf001).toPandas().merge(ticks, on=["site_id", "tick"], suffixes=("", "_approx"))
    assert len(exact) == len(ticks) and (exact.zones == exact.zones_approx).all()


def test_profile_report_names_what_it_wrote(spark, sf001):
    report = jobs.slot_profile_report(spark, sf001).collect()
    assert len(report) == 15 and all(spark.read.parquet(r.path).count() == r.rows for r in report[:3])
    table = jobs.summary_table(spark, sf001).toPandas()
    assert (table.groupby("site_id").size() == 13).all() and table.value.notna().all()


def test_measured_queues_and_local_slots(spark, sf001):
    queues = jobs.measured_queue_backtest(spark, sf001).toPandas()
    assert len(queues) and (queues[queues.q_measured > 0].q_actual == queues[queues.q_measured > 0].q_measured).all()
    local, plain = jobs.local_slot_base(spark, sf001).toPandas(), jobs.build_slot_base(spark, sf001).toPandas()
    assert not local.duplicated(["site_id", "time_step"]).any() and set(local.columns) == set(plain.columns)
    assert isinstance(local, pd.DataFrame) and (local.groupby("site_id").size() <= 168).all()
