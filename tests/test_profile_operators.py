"""Slot and telemetry operators on small rows that include NULLs and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import ingest, profiles, slots, telemetry
from chargeflow.sources import schemas

UTC = dt.timezone.utc


def test_clean_sessions_drops_only_missing_ids(spark):
    raw = spark.createDataFrame([
        (None, "s", "A-1", "2024-05-01T10:00:00Z", None, 3.0),
        ("1", "s", None, "junk", "2024-05-01T12:00:00+02:00", None),
        ("2", "s", " A-1", "Fri, 03 May 2024 14:22:05 GMT", "2024-02-30T10:00:00Z", 5.0),
        ("2", "s", " A-1", "Fri, 03 May 2024 14:22:05 GMT", "2024-02-30T10:00:00Z", 5.0),
        ("3", "s", "A-2", "2024-05-04T23:30:00-02:00", "  ", 1.0),
    ], schemas.CHARGE_SESSIONS)
    out = {(r.session_id, r.connect_ts): r for r in ingest.clean_sessions(raw).collect()}
    assert len(ingest.clean_sessions(raw).collect()) == 4  # repeats kept
    r1 = [r for k, r in out.items() if k[0] == "1"][0]
    assert r1.station_id == "unknown" and r1.kwh == 0.0 and r1.connect_ts is None and r1.hour_of_day is None
    assert r1.disconnect_ts == dt.datetime(2024, 5, 1, 10, 0)
    r2 = [r for k, r in out.items() if k[0] == "2"][0]
    assert r2.station_id == " A-1" and r2.connect_ts == dt.datetime(2024, 5, 3, 14, 22, 5)
    assert r2.disconnect_ts is None  # 30 February does not exist
    assert (r2.hour_of_day, r2.day_of_week, r2.is_weekend) == (14, 4, 0)
    r3 = [r for k, r in out.items() if k[0] == "3"][0]
    # 23:30 at -02:00 is Sunday 01:30 UTC.
    assert (r3.hour_of_day, r3.day_of_week, r3.is_weekend) == (1, 6, 1)


def _current(spark, rows):
    return spark.createDataFrame(rows, schemas.CURRENT_READINGS)


def test_zone_pressure_overload_and_zero_capacity(spark):
    ts = dt.datetime(2025, 3, 3, 0, 0, tzinfo=UTC)
    rows = [("s", 1, 1, ts, 12.0, 1.0, ts, 10, 1, 2.0, 0, 0, 0, 0, 0),
            ("s", 2, 1, ts, 0.0, 1.0, ts, 0, 0, 0.0, 0, 0, 0, 0, 0),
            ("s", 3, 1, ts, None, 1.0, ts, 10, 1, None, 0, 0, 0, 0, 0)]
    out = {r.zone_id: r for r in telemetry.zone_pressure(_current(spark, rows)).collect()}
    assert out[1].queue_length_proxy == pytest.approx(0.2) and out[1].occupancy_density == 6.0
    assert out[2].queue_length_proxy == 0.0 and out[2].occupancy_density == 0.0
    assert out[3].queue_length_proxy == 0.0 and out[3].occupancy_density == 0.0
    util = {r.zone_id: r.utilization for r in telemetry.zone_utilization(_current(spark, rows)).collect()}
    assert util == {1: pytest.approx(1.2), 2: None, 3: None}


def test_blend_of_mean_and_p90_skips_nulls(spark):
    df = spark.createDataFrame([("s", 1, None, 0.2), ("s", 1, None, 0.4), ("s", 1, None, 0.6), ("s", 1, None, None)],
                               "site_id string, tick int, ts timestamp, utilization double")
    out = telemetry.blended_tick_utilization(df).first()
    assert out.zones == 3 and out.u == pytest.approx(0.4 * 0.4 + 0.6 * 0.56)


def test_slot_mean_is_a_mean_of_hourly_means(spark):
    # One week has ticks 0.2 and 0.4 in the hour, the next week 0.9.
    t0 = dt.datetime(2025, 3, 3, 8, 0, tzinfo=UTC)
    rows = [("s", 1, t0, 1, 0.2), ("s", 2, t0 + dt.timedelta(minutes=5), 1, 0.4),
            ("s", 3, t0 + dt.timedelta(days=7), 1, 0.9)]
    blended = spark.createDataFrame(rows, "site_id string, tick int, ts timestamp, zones long, u double")
    out = telemetry.slot_utilization(telemetry.hourly_utilization(blended)).first()
    assert out.zone_utilization == pytest.approx(0.6) and out.hours == 2


def test_rolling_volume_window(spark):
    ts = dt.datetime(2025, 3, 3, tzinfo=UTC)
    base = [("s", 7, t, ts, 1.0, float(t), ts, 1, 0, 1.0, 0, 0, 0, 0, 0) for t in range(1, 120)]
    base[1] = base[1][:5] + (None,) + base[1][6:]
    out = telemetry.rolling_zone_volume(_current(spark, base)).collect()
    got = {r.tick: r.rolling_3h_volume for r in out}
    assert len(out) == 119
    vols = {t: (None if t == 2 else float(t)) for t in range(1, 120)}
    for t in range(1, 120):
        window = [vols[k] for k in range(t - 35, t + 1) if k in vols and vols[k] is not None]
        assert got[t] == pytest.approx(sum(window) / len(window))


def test_rolling_volume_three_row_example(spark):
    ts = dt.datetime(2025, 3, 3, tzinfo=UTC)
    vols = [1.0, None, 3.0, 5.0]
    rows = [("s", 1, i + 1, ts, 0.0, v, ts, 1, 0, 1.0, 0, 0, 0, 0, 0) for i, v in enumerate(vols)]
    out = telemetry.rolling_zone_volume(_current(spark, rows), ticks=3).orderBy("tick").collect()
    assert [r.rolling_3h_volume for r in out] == [1.0, 1.0, 2.0, 4.0]


def _base(spark, us, peak=None, sessions=None):
    rows = []
    for i, u in enumerate(us):
        rows.append(("s", i, i % 24, i % 7, int(i % 7 >= 5), (peak or [0] * len(us))[i],
                     (sessions or [1] * len(us))[i], 10.0, 10.0, 150.0, u, 1.0, 1.0, 0.0, 0.0, 1.0, 0.0, 0, 0))
    return spark.createDataFrame(rows, "site_id string, time_step int, hour_of_day int, day_of_week int, "
                                 "is_weekend int, is_peak_hour int, session_count long, session_kwh double, "
                                 "session_avg_kwh double, session_revenue double, zone_utilization double, "
                                 "total_volume double, rolling_3h_volume double, queue_length_proxy double, "
                                 "occupancy_density double, mean_capacity double, mean_fast_count double, "
                                 "is_cbd int, dynamic_pricing int")


def test_utilization_bands_edges(spark):
    out = {r.band: (r["count"], r.share) for r in profiles.utilization_bands(_base(spark, [0.0, 0.30, 0.80, 1.0, None]))
           .collect()}
    assert out == {"discount": (1, 0.2), "neutral": (1, 0.2), "surge": (1, 0.2)}


def test_regime_distribution_counts_null_as_neutral(spark):
    out = {r.regime: r["count"] for r in profiles.regime_distribution(_base(spark, [0.1, 0.36, 0.48, 0.5, None]))
           .collect()}
    assert out == {"discount": 1, "neutral": 3, "surge": 1}


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([("s", 1.0, 1.0, 5.0), ("s", 2.0, 2.0, 5.0), ("s", 9.0, None, 5.0)],
                               "site_id string, a double, b double, c double")
    out = {(r.x, r.y): r for r in profiles.slot_correlations(df, ("a", "b", "c")).collect()}
    assert out[("a", "b")].r == pytest.approx(1.0) and out[("a", "b")].n == 2
    assert out[("a", "c")].r is None  # constant column
    assert len(out) == 9


def test_peak_threshold_interpolates(spark):
    rows = []
    for hour, n in ((1, 1), (2, 2), (3, 3), (4, 10)):
        rows += [("s", hour, dt.datetime(2024, 5, 1, hour, tzinfo=UTC))] * n
    df = spark.createDataFrame(rows, "site_id string, hour_of_day int, connect_ts timestamp")
    out = slots.session_peak_hours(df).collect()
    assert [(r.hour_of_day, r.threshold) for r in out] == [(4, 4.75)]


def test_forward_fill_keeps_leading_nulls(spark):
    base = _base(spark, [None, 0.4, None])
    out = slots.prepare_slots(base).orderBy("time_step").collect()
    assert [r.zone_utilization_filled for r in out] == [None, 0.4, 0.4]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    base = _base(spark, [0.0, 0.5, 1.0, 1.0])
    ratios = slots.slot_session_ratios(base)
    out = profiles.slot_histograms(base, ratios).filter(F.col("measure") == "zone_utilization").orderBy("bin").collect()
    assert len(out) == 30
    counts = [r["count"] for r in out]
    assert counts[0] == 1 and counts[15] == 1 and counts[29] == 2 and sum(counts) == 4
    assert out[29].upper == 1.0


def test_calendar_parts_in_a_site_time_zone(spark):
    from chargeflow.functions.timeparts import calendar_columns

    df = spark.createDataFrame([(dt.datetime(2024, 5, 4, 23, 30, tzinfo=UTC), "Asia/Shanghai"),
                                (dt.datetime(2024, 5, 4, 23, 30, tzinfo=UTC), None)],
                               "ts timestamp, zone string")
    for session_zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        rows = df.select(*[c.alias(k) for k, c in calendar_columns(F.col("ts"), F.col("zone")).items()]).collect()
        # 23:30 UTC on Saturday is 07:30 on Sunday in Shanghai.
        assert (rows[0].hour_of_day, rows[0].day_of_week, rows[0].is_weekend) == (7, 6, 1)
        assert (rows[1].hour_of_day, rows[1].day_of_week) == (23, 5)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_session_slots_match_a_brute_force_count(spark, sf001):
    import pandas as pd

    from chargeflow.plans import jobs

    got = {(r.site_id, r.hour_of_day, r.day_of_week): r.session_count
           for r in jobs.local_session_slots(spark, sf001).collect()}
    sessions = jobs.ingest_sessions(spark, sf001).toPandas()
    sites = pd.read_parquet(f"{sf001}/charge_sites.parquet")
    zone = dict(zip(sites.site_id, sites.time_zone))
    want = {}
    for row in sessions[sessions.connect_ts.notna()].itertuples():
        when = pd.Timestamp(row.connect_ts).tz_localize("UTC").tz_convert(zone.get(row.site_id) or "UTC")
        key = (row.site_id, when.hour, when.weekday())
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_queue_estimate_prefers_a_positive_measured_queue(spark):
    observed = F.array(F.lit(3.0), F.lit(0.0), F.lit(None).cast("double"))
    base = _base(spark, [0.7, 0.4, 0.9]).withColumn("peak_queue",
                                                    F.element_at(observed, F.col("time_step") + 1))
    plain = {r.time_step: r for r in slots.slot_queue_estimate(base).collect()}
    assert plain[0].queue_estimate == pytest.approx(2.0) and plain[1].queue_estimate == 0.0
    assert plain[0].baseline_queue == pytest.approx(2.0)
    measured = {r.time_step: r for r in slots.slot_queue_estimate(base, "peak_queue").collect()}
    assert [measured[t].queue_estimate for t in range(3)] == [3.0, 0.0, pytest.approx(4.0)]
    assert measured[0].baseline_queue == pytest.approx(1.5)
