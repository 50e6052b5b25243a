"""Congestion, volatility, hindsight, next week's prices and station groups against plain recomputation over small tables."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from chargeflow import config
from chargeflow.operators import congestion, outlook, usage
from chargeflow.plans import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, tzinfo=UTC)  # a Monday


def test_episodes_of_a_zone(spark):
    values = [0.9, None, 0.85, 0.8, 0.95]  # made up
    rows = [(1, t, T0 + dt.timedelta(minutes=5 * t), u, None if u is None else 10 * u + 2, 10) for t, u in enumerate(values)]
    rows += [(2, 0, None, 0.99, 9.9, 10), (2, 1, T0, 0.81, 8.1, 10), (2, 2, T0, 0.1, 1.0, 10)]
    used = spark.createDataFrame(rows, "zone_id long, tick int, ts timestamp, utilization double, occupancy double, charger_count int")
    zones = spark.createDataFrame([(1, "a"), (2, "b")], "zone_id long, site_id string")
    got = {(r.zone_id, r.first_tick): r for r in congestion.congestion_episodes(used, zones).collect()}
    assert {k: (r.site_id, r.ticks, r.is_open) for k, r in got.items()} == {
        (1, 0): ("a", 2, False), (1, 4): ("a", 1, True), (2, 1): ("b", 1, False)}
    assert got[1, 0].last_at - got[1, 0].started_at == dt.timedelta(minutes=10)
    assert (got[1, 0].peak_utilization, got[1, 0].peak_queue, got[2, 1].peak_queue) == (0.9, 1.0, 0.0)


def test_episodes_over_a_folder(spark, sf0001):
    used = jobs.zone_tick_utilization(spark, sf0001).toPandas().dropna(subset=["ts", "utilization"]).sort_values("tick")
    want = {}
    for zone, own in used.groupby("zone_id"):
        first, over = None, (own.utilization > 0.8).to_numpy()
        for k, tick in enumerate(own.tick):
            first = (tick if first is None else first) if over[k] else None
            if first is not None:
                want[zone, first] = want.get((zone, first), 0) + 1
    got = {(r.zone_id, r.first_tick): r.ticks for r in jobs.congestion_episodes(spark, sf0001).collect()}
    assert got == want and want


def test_volatility(spark, sf0001):
    zones = pd.read_parquet(f"{sf0001}/zone_info.parquet").set_index("zone_id")
    used = jobs.zone_tick_utilization(spark, sf0001).toPandas().dropna(subset=["ts", "utilization"])
    used["hour_start"] = used.ts.dt.floor("h")
    u = used.groupby(["zone_id", "hour_start"]).utilization.mean().rename("u").reset_index()
    u["site_id"], u["hour"], u["day"] = u.zone_id.map(zones.site_id).astype(str), u.hour_start.dt.hour, u.hour_start.dt.dayofweek
    u["area"] = u.zone_id.map(zones.is_cbd).map({1: "cbd", 0: "other"}).fillna("unknown")
    means = u.groupby(["site_id", "hour"]).u.mean().round(9)
    periods = {}
    for site, own in means.groupby("site_id"):
        low, high = own.quantile(0.25).round(9), own.quantile(0.75).round(9)
        periods |= {k: "peak" if m >= high else "off-peak" if m <= low else "shoulder" for k, m in own.items()}
    u["period"] = [periods[k] for k in zip(u.site_id, u.hour)]
    u["off"] = (u.u - u.groupby(["zone_id", "hour", "day"]).u.transform("mean")) ** 2
    want = u.groupby(["site_id", "area", "period"]).agg(zones=("zone_id", "nunique"), n=("u", "size"), mean=("u", "mean"), off=("off", "mean"))
    got = {(r.site_id, r.area, r.period): r for r in jobs.volatility_by_period(spark, sf0001).collect()}
    assert set(got) == set(want.index)
    for key, w in want.iterrows():
        assert (got[key].zones, got[key].zone_hours) == (w.zones, w.n)
        assert (got[key].mean_utilization, got[key].volatility) == pytest.approx((w["mean"], np.sqrt(w.off)))


def regime_and_price(u, p=config.DEFAULTS):
    if u > p.high_threshold:
        regime, price = "surge", p.base_price * (1 + p.alpha * (u - p.high_threshold))
    elif u < p.low_threshold:
        regime, price = "discount", p.base_price - p.beta * (p.low_threshold - u)
    else:
        regime, price = "neutral", p.base_price * (1 + 0.1 * (u - p.low_threshold) / (p.high_threshold - p.low_threshold))
    return regime, min(max(price, p.price_floor), p.price_cap)


def hours(spark, rows):
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(hours=h), u, h % 24, h // 24 % 7, int(h // 24 % 7 > 4)) for s, h, u in rows],
        "site_id string, hour_start timestamp, u_hour double, hour_of_day int, day_of_week int, is_weekend int")


def test_hindsight_weeks(spark):
    weekly = [0.50, 0.40, 0.30, 0.60]  # one hour of the week, made up: known are 0.50, 0.45 and 0.40
    table = hours(spark, [("a", 168 * k + 30, u) for k, u in enumerate(weekly)] + [("a", 7, None), ("b", 9, 0.5)])
    got = {r.week_start: r for r in outlook.tariff_hindsight(table).collect()}
    assert sorted(got) == [dt.date(2025, 3, 10), dt.date(2025, 3, 17), dt.date(2025, 3, 24)]
    flags = lambda r: (r.right_hours, r.missed_surge_hours, r.needless_surge_hours, r.missed_discount_hours, r.needless_discount_hours)
    assert [flags(got[d]) for d in sorted(got)] == [(0, 0, 1, 0, 0), (0, 0, 0, 1, 0), (0, 1, 0, 0, 0)]
    gap = abs(regime_and_price(0.5)[1] - regime_and_price(0.4)[1])
    assert got[dt.date(2025, 3, 10)].mean_abs_price_gap == pytest.approx(gap)
    assert got[dt.date(2025, 3, 24)].u_rmse == pytest.approx(0.2)


def test_next_week(spark, sf0001):
    rows = jobs.next_week_tariff(spark, sf0001).toPandas()
    hourly = jobs.hourly_utilization(spark, sf0001).toPandas()
    last = hourly.hour_start.max()
    assert len(rows) == 336 * hourly.site_id.nunique() and rows.u_pred.between(0, 1).all()
    assert rows.hour_start.min() == last - pd.Timedelta(hours=167) and rows.hour_start.max() == last + pd.Timedelta(hours=168)
    zones = pd.read_parquet(f"{sf0001}/charge_sites.parquet").set_index("site_id").time_zone
    for r in rows.itertuples():
        instant = r.hour_start.to_pydatetime().replace(tzinfo=ZoneInfo(zones[r.site_id] or "UTC"))
        assert r.valid_from == pd.Timestamp(instant.astimezone(UTC)).tz_localize(None)
        if pd.isna(r.run_id):
            assert (r.regime, r.price) == (regime_and_price(r.u_pred)[0], pytest.approx(regime_and_price(r.u_pred)[1]))
    known = rows.dropna(subset=["u_actual"])
    past = hourly[hourly.hour_start <= last - pd.Timedelta(hours=168)].groupby("site_id").u_hour.mean()
    error = lambda u: np.sqrt(np.mean((u - known.u_actual) ** 2))
    assert error(known.u_pred) < 0.6 * error(known.site_id.map(past))


def test_first_week_is_forecast_from_earlier_hours(spark):
    rows = [("a", h, 0.2 + 0.001 * (h % 24)) for h in range(504)]
    changed = [(s, h, u + 0.5 * (h >= 336)) for s, h, u in rows]  # the last week differs
    last = T0 + dt.timedelta(hours=503)
    first, second = ({r.hour_start: r.u_pred for r in outlook.utilization_outlook(hours(spark, x), last).collect()}
                     for x in (rows, changed))
    week = sorted(first)[:168]
    assert all(first[h] == pytest.approx(second[h]) for h in week) and first[sorted(first)[-1]] < second[sorted(first)[-1]]


def test_stations_fall_into_two_stable_groups(spark):
    random = np.random.default_rng(7)
    rows = []
    for k in range(40):  # made up: even stations are used on weekdays at 8, odd ones mostly on weekends
        for _ in range(int(random.integers(1, 60))):
            weekend = int(random.random() < (0.05 if k % 2 == 0 else 0.7))
            rows.append(("s", f" st-{k} " if random.random() < 0.5 else f"ST-{k}", int(random.normal(8 if k % 2 == 0 else 15, 2)) % 24, weekend, T0))
    table = spark.createDataFrame(rows, "site_id string, station_id string, hour_of_day int, is_weekend int, connect_ts timestamp")
    got = {r.station_id: r for r in usage.station_usage_groups(usage.station_profiles(table)).collect()}
    counts = defaultdict(lambda: np.zeros(48))
    for _, station, hour, weekend, _ in rows:
        counts[station.strip().upper()][24 * weekend + hour] += 1
    assert got.keys() == counts.keys() and {r.usage_group for r in got.values()} == {1, 2}
    total = {g: sum(counts[s] for s, r in got.items() if r.usage_group == g) for g in (1, 2)}
    centre = {g: t / t.sum() for g, t in total.items()}
    assert centre[1][24:].sum() < centre[2][24:].sum()
    for station, r in got.items():
        profile = counts[station] / counts[station].sum()
        near, far = (np.linalg.norm(profile - centre[g]) for g in (r.usage_group, 3 - r.usage_group))
        assert near <= far + 1e-9 and r.distance == pytest.approx(near)
        assert (r.sessions, r.weekend_share) == (counts[station].sum(), pytest.approx(profile[24:].sum()))
    same = spark.createDataFrame([("s", s, 8, 0, T0) for s in "ab"], table.schema)
    assert {r.usage_group for r in usage.station_usage_groups(usage.station_profiles(same)).collect()} == {1}
    assert usage.station_usage_groups(usage.station_profiles(same.limit(0))).count() == 0
