"""Boosted trees, and that no run's forecast comes from a slot that it tests. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.operators import boosting, forecast, tariffs

FAST = boosting.BoostingParams(trees=20, learning_rate=0.3)


def test_forest_learns_and_ignores_row_order():
    random = np.random.default_rng(1)
    x = np.stack([random.integers(0, 24, 2000), random.random(2000), np.zeros(2000)], axis=1)
    y = np.sin(x[:, 0] / 4) * x[:, 1]
    forest = boosting.fit_forest(x[:1000], y[:1000], boosting.BoostingParams())
    error = boosting.predict_forest(forest, x[1000:]) - y[1000:]
    assert np.sqrt(np.mean(error**2)) < 0.15 * y.std()
    other = boosting.fit_forest(x[:1000][::-1], y[:1000][::-1], boosting.BoostingParams())
    assert np.allclose(boosting.predict_forest(other, x), boosting.predict_forest(forest, x))


def test_splits_equal_a_search_of_all_cuts():
    random = np.random.default_rng(2)
    bins = random.integers(0, 9, (3, 60)).astype(np.uint8)
    node, residual, drawn = random.integers(0, 2, 60), random.standard_normal(60), (random.random(60) < 0.8).astype(float)
    feature, cut = boosting.best_splits(bins, np.array([0, 2]), node, 2, residual, drawn, 3)
    spread = lambda own: ((residual[own] - residual[own].mean()) ** 2).sum()
    for k in range(2):
        inside = (node == k) & (drawn > 0)
        errors = {(f, c): spread(inside & (bins[f] <= c)) + spread(inside & (bins[f] > c)) for f in (0, 2) for c in range(9)
                  if min((inside & (bins[f] <= c)).sum(), (inside & (bins[f] > c)).sum()) >= 3}
        assert errors[feature[k], cut[k]] == pytest.approx(min(errors.values()))


def test_few_or_equal_rows():
    one = boosting.fit_forest(np.zeros((1, 2)), np.array([0.4]), FAST)
    assert boosting.predict_forest(one, np.ones((3, 2))) == pytest.approx([0.4] * 3)
    assert len(boosting.predict_forest(one, np.ones((0, 2)))) == 0


def test_every_run_has_the_model_of_the_slots_before_its_test_part(spark):
    # Utilization tells the slot, so that a forecast tells what was learned.
    base = spark.range(168).select(
        F.lit("a").alias("site_id"), F.col("id").cast("int").alias("time_step"), (F.col("id") / 1000).alias("zone_utilization"),
        F.col("id").cast("double").alias("total_volume"), F.lit(0.0).alias("queue_length_proxy"))
    base = base.unionByName(base.filter("time_step < 100").withColumns({
        "site_id": F.lit("b"), "zone_utilization": F.col("zone_utilization") + 0.5, "total_volume": F.col("total_volume") + 500}))
    rows = [(1, "a", 0.0), (2, "a", 0.1), (3, "a", 0.75), (4, "b", 0.755)]
    runs = spark.createDataFrame(rows, "run_id long, site_id string, train_ratio double")
    starts = sorted({int(168 * r) for *_, r in rows})
    by_start = forecast.features_by_start(base, starts)
    models = boosting.fit_models(by_start.filter("NOT tested"), boosting.BoostingParams(trees=200, learning_rate=0.3, least_rows=1))
    assert {r.model for r in models.collect()} == {16, 126}
    steps = tariffs.run_test_rows(base, runs, forecast.forecasts_by_start(models, by_start)).collect()
    assert len(steps) == 168 + 152 + 42 + 25 and config.MIN_TEST_ROWS <= 25
    for r in steps:
        if r.run_id == 1:
            assert r.u_pred is None
        else:  # trees answer later slots with the last ones they learned
            low, high = {2: (0.010, 0.016), 3: (0.115, 0.126), 4: (0.565, 0.575)}[r.run_id]
            assert low < r.u_pred < high
