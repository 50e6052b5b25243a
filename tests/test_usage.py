"""Station use, repriced sessions, queues and published tables on small made-up rows."""

import datetime as dt

import pytest

from chargeflow.operators import ingest, slots, telemetry, usage
from chargeflow.plans import workspace
from chargeflow.sources import latest_version, read_table, schemas, write_table

SITES = [("a", "A", "Asia/Kolkata", "INR"), ("b", "B", "no such zone", "INR"), ("c", "C", None, "INR")]


def _sessions(spark, rows):
    return ingest.clean_sessions(spark.createDataFrame(rows, schemas.CHARGE_SESSIONS))


def test_station_use_counts_overlaps_once_in_local_hours(spark):
    sessions = _sessions(spark, [
        ("1", "a", "x‐1 ", "2024-05-01T00:00:00Z", "2024-05-01T01:00:00Z", 1.0),  # 05:30 to 06:30 local
        ("1", "a", "X-1", "2024-05-01T00:00:00Z", "2024-05-01T01:00:00Z", 1.0),
        ("2", "a", "X-1", "2024-05-01T00:45:00Z", "2024-05-01T01:10:00Z", 1.0),
        ("3", "a", "Y", "2024-05-01T02:29:00Z", "2024-05-01T02:30:00Z", 1.0),
    ])
    out = usage.station_utilization(sessions, spark.createDataFrame(SITES, schemas.CHARGE_SITES)).collect()
    assert len(out) == 48 and {r.station_id for r in out} == {"X-1", "Y"}
    used = {r.hour_of_day: r for r in out if r.station_id == "X-1"}
    assert used[5].charging_hours == pytest.approx(0.5) and used[5].available_hours == pytest.approx(0.5)
    assert used[6].charging_hours == pytest.approx(40 / 60) and used[6].status == "normal"
    assert used[7].utilization == 0.0 and used[7].status == "underutilized"
    assert used[12].utilization is None and used[12].status is None


def test_repricing_counts_a_session_once(spark):
    sessions = _sessions(spark, [
        ("1", "b", None, "2024-05-31T23:30:00Z", None, 5.0),
        ("1", "b", None, "2024-05-31T23:30:00Z", "2024-06-01T01:00:00Z", 2.0),
        ("2", "b", None, "2024-05-31T22:30:00Z", None, 4.0),
    ])
    local = ingest.in_local_time(sessions, spark.createDataFrame(SITES, schemas.CHARGE_SITES))
    quote = spark.createDataFrame([("b", 23, 4, 20.0)], "site_id string, hour_of_day int, day_of_week int, price double")
    (row,) = usage.session_repricing(local, quote).collect()
    assert (row.month, row.sessions, row.unpriced_sessions, row.kwh) == (dt.date(2024, 5, 1), 2, 1, 6.0)
    assert (row.revenue_flat, row.revenue_dynamic) == (90.0, 100.0) and row.gain_pct == pytest.approx(100 / 9)


def test_month_does_not_follow_the_session_time_zone(spark):
    sessions = _sessions(spark, [("1", "c", None, "2024-03-01T00:30:00Z", None, 1.0)])
    quote = spark.createDataFrame([], "site_id string, hour_of_day int, day_of_week int, price double")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = ingest.in_local_time(sessions, spark.createDataFrame(SITES, schemas.CHARGE_SITES))
        assert usage.session_repricing(local, quote).first().month == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_station_use_over_clock_changes_and_centuries(spark):
    sites = spark.createDataFrame([("n", "N", "America/New_York", "USD"), ("f", "F", "Mars/Base", "USD")], schemas.CHARGE_SITES)
    sessions = _sessions(spark, [
        ("1", "n", "A", "2024-03-09T05:00:00Z", "2024-03-12T04:00:00Z", 1.0),  # three local days; 02:00 is skipped on the 10th
        ("2", "f", "B", "2024-01-01T00:00:00Z", "9999-01-01T00:00:00Z", 1.0),
    ])
    out = {(r.site_id, r.hour_of_day): r.charging_hours for r in usage.station_utilization(sessions, sites).collect()}
    assert [out["n", h] for h in range(24)] == [3.0, 3.0, 2.0, *[3.0] * 21]
    days = (dt.date(9999, 1, 1) - dt.date(2024, 1, 1)).days
    assert {out["f", h] for h in range(24)} == {float(days)}


def test_local_slots_of_unknown_zones_are_in_utc(spark):
    sites = spark.createDataFrame(SITES, schemas.CHARGE_SITES)
    sessions = _sessions(spark, [(str(k), s, None, "2024-05-01T20:00:00Z", None, 1.0) for k, s in enumerate("abcd")])
    got = {r.site_id: (r.time_zone, r.hour_of_day, r.day_of_week) for r in slots.local_session_slots(sessions, sites).collect()}
    assert got == {"a": ("Asia/Kolkata", 1, 3), "b": ("no such zone", 20, 2), "c": (None, 20, 2), "d": (None, 20, 2)}


def test_jobs_of_a_session_share_one_folder(spark):
    assert len({workspace.shared_root(spark) for _ in range(3)}) == 1


def test_measured_queue_is_the_largest_of_any_tick(spark):
    ts = dt.datetime(2025, 3, 3)
    rows = [("s", 0, 0, 1, ts, 5.0, 4), ("s", 0, 0, 1, ts, 7.0, 4), ("s", 0, 0, 2, ts, 6.0, 4), ("s", 0, 0, 2, ts, 9.0, 0),
            ("s", 0, 0, 2, ts, None, 4)]
    current = spark.createDataFrame(rows, "site_id string, hour_of_day int, day_of_week int, tick int, ts timestamp, "
                                          "occupancy double, charger_count int")
    assert telemetry.measured_queues(current).first().q_measured == 4.0


def test_published_tables_have_versions(spark, scratch):
    table = workspace.table_folder(spark, scratch, "numbers")
    assert latest_version(spark, table) is None
    first = write_table(spark.createDataFrame([(1, 0.1)], "k int, x double"), table, fmt="csv")
    assert write_table(spark.range(5), table, keep_existing=True) == first == latest_version(spark, table)
    assert [tuple(r) for r in read_table(spark, first, spark.createDataFrame([], "k int, x double").schema, "csv")
            .collect()] == [(1, 0.1)]
    second = write_table(spark.range(5), table)
    assert latest_version(spark, table) == second != first
