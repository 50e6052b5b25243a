"""Tariff formulas on hand-made rows: regimes, prices, shifts, revenue, reward."""

import pytest
from pyspark.sql import functions as F

from chargeflow.functions import tariff as T
from chargeflow.functions.tariff import Terms
from chargeflow.operators import tariffs


def test_regime_and_price_boundaries(spark):
    rows = [(0.0,), (0.36,), (0.42,), (0.48,), (0.49,), (1.0,), (None,)]
    df = spark.createDataFrame(rows, "u double")
    t = Terms.literal()
    out = df.select("u", T.regime(F.col("u"), t).alias("r"), T.dynamic_price(F.col("u"), t).alias("p")).collect()
    got = {r.u: (r.r, r.p) for r in out}
    assert got[0.0][0] == "discount" and got[0.0][1] == pytest.approx(13.56)
    assert got[0.36] == ("neutral", pytest.approx(15.0))
    assert got[0.42] == ("neutral", pytest.approx(15.75))
    assert got[0.48] == ("neutral", pytest.approx(16.5))
    assert got[0.49] == ("surge", pytest.approx(15.6))
    assert got[1.0] == ("surge", pytest.approx(22.0))
    # A missing utilization has no price, not the lower bound.
    assert got[None] == (None, None)


def test_shift_limits_at_high_elasticity(spark):
    rows = [("surge", 22.0), ("discount", 10.0), ("neutral", 16.5)]
    df = spark.createDataFrame(rows, "r string, p double")
    t = Terms.literal()
    out = df.select("r", T.demand_shift(F.col("r"), F.col("p"), t, F.lit(5.0)).alias("s")).collect()
    got = {r.r: r.s for r in out}
    assert got == {"surge": pytest.approx(-0.30), "discount": pytest.approx(0.40), "neutral": pytest.approx(-0.25)}


def test_volume_units_fall_back_to_session_energy(spark):
    df = spark.createDataFrame([(0.0, 4.5), (0.0, 90.0), (None, 27.0), (12.0, 1.0)], "v double, kwh double")
    got = [r[0] for r in df.select(T.volume_units(F.col("v"), F.col("kwh"))).collect()]
    assert got == [1.0, 10.0, 3.0, 12.0]


def _slot(u_pred_prev, u_actual, volume=100.0):
    return u_pred_prev, u_actual, volume


def test_step_outcome_worked_example(spark):
    # A surge step priced on the forecast 0.507445, scored against 0.50945832,
    # with a baseline queue of 0.010808105.
    df = spark.createDataFrame([(0.507445, 0.50945832, 100.0, 0.0)],
                               "u_pred double, u_actual double, total_volume double, session_kwh double")
    out = tariffs.step_outcomes(df, Terms.literal(), F.lit(0.010808105)).first()
    assert out.regime == "surge"
    assert out.p_new == pytest.approx(16.6467, abs=1e-4)
    assert out.demand_shift == pytest.approx(-0.027445, abs=1e-5)
    assert out.revenue_gain_pct == pytest.approx(7.9322, abs=1e-4)
    assert out.reward == pytest.approx(-25.9565, abs=1e-4)


@pytest.mark.parametrize("u_pred,u_actual,price,gain,reward", [
    (0.5137348, 0.51665925, 17.0241, 9.6652, -30.9218),
    (0.47889638, 0.48020731, 16.4862, 7.1856, 5.9643),
])
def test_more_worked_steps(spark, u_pred, u_actual, price, gain, reward):
    df = spark.createDataFrame([(u_pred, u_actual, 50.0, 0.0)],
                               "u_pred double, u_actual double, total_volume double, session_kwh double")
    out = tariffs.step_outcomes(df, Terms.literal(), F.lit(0.010808105)).first()
    assert out.p_new == pytest.approx(price, abs=1e-4)
    assert out.revenue_gain_pct == pytest.approx(gain, abs=1e-4)
    assert out.reward == pytest.approx(reward, abs=1e-4)


def test_discount_step_with_tuned_elasticity(spark):
    from chargeflow.config import TariffParams

    df = spark.createDataFrame([(0.35876772, 0.35910063, 50.0, 0.0)],
                               "u_pred double, u_actual double, total_volume double, session_kwh double")
    t = Terms.literal(TariffParams(epsilon=0.26086405))
    out = tariffs.step_outcomes(df, t, F.lit(0.010808105)).first()
    assert out.regime == "discount"
    assert out.p_new == pytest.approx(14.9951, abs=1e-4)
    assert out.demand_shift == pytest.approx(0.000086, abs=1e-6)
    assert out.revenue_gain_pct == pytest.approx(-0.0243, abs=1e-4)
    assert out.reward == pytest.approx(3.6670, abs=1e-4)


def test_tuning_gains_match_column_formulas(spark):
    """Gains and demand shifts that tuning learns from are those of the Column
    formulas, on random and edge inputs (seeded)."""
    import random

    import numpy as np

    from chargeflow.operators import tuning

    rng = random.Random(7)
    edges = [0.0, 0.36, 0.48, 0.5, 1.0, 1.3, None]
    rows = []
    for i in range(300):
        lo = round(rng.uniform(0.1, 0.5), 3)
        hi = round(rng.uniform(lo + 0.01, 0.95), 3)
        floor_ = round(rng.uniform(5, 14), 2)
        cap = round(rng.uniform(16, 30), 2)
        p0 = round(rng.uniform(floor_, cap), 2)
        u_pred = rng.choice(edges) if i % 5 == 0 else rng.uniform(0, 1.2)
        u_actual = rng.choice(edges) if i % 7 == 0 else rng.uniform(0, 1.2)
        volume = rng.choice([0.0, None, rng.uniform(0, 500)])
        kwh = rng.choice([None, 0.0, rng.uniform(0, 900)])
        rows.append((i, u_pred, u_actual, volume, kwh, p0, floor_, cap, lo, hi, rng.uniform(0.1, 5),
                     rng.uniform(1, 10), rng.uniform(1, 10), rng.uniform(0, 0.5)))
    schema = ("id int, u_pred double, u_actual double, total_volume double, session_kwh double, "
              "base_price double, price_floor double, price_cap double, low_threshold double, "
              "high_threshold double, epsilon double, alpha double, beta double, qb double")
    df = spark.createDataFrame(rows, schema)
    got = {r.id: r for r in tariffs.step_outcomes(df, Terms.from_columns(), F.col("qb")).collect()}
    x = {name: np.array([row[k] for row in rows], dtype=float) for k, name in enumerate(df.columns)}
    sign = np.array([tuning.REGIME_SIGN.get(got[row[0]].regime, np.nan) for row in rows])
    gains, shifts = tuning.gain_and_shift(sign, x, np.stack([x["epsilon"], x["alpha"], x["beta"]]))
    for row, gain, shift in zip(rows, gains, shifts):
        want = got[row[0]]
        assert (want.revenue_gain_pct is None) == (want.demand_shift is None) == np.isnan(gain) == np.isnan(shift)
        if not np.isnan(gain):
            assert gain == pytest.approx(want.revenue_gain_pct, rel=1e-9, abs=1e-9), row
            assert shift == pytest.approx(want.demand_shift, rel=1e-9, abs=1e-9), row


def test_offset_forms(spark):
    from chargeflow.functions.timeparts import parse_instant

    texts = ["2024-05-03T14:22:05+02:00", "2024-05-03T14:22:05+0200", "2024-05-03T14:22:05+02", "2024-05-03T12:22:05Z",
             "2024-05-03T12:22:05"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = rows.select("k", F.unix_timestamp(parse_instant(F.col("t"))).alias("s")).orderBy("k").collect()
    assert [r.s for r in got] == [1714738925] * 4 + [None]
