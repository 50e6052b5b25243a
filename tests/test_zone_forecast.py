"""Zone forecasts: on small made-up rows, and against each zone's own mean on the telemetry."""

import datetime as dt
import os

import pytest

from chargeflow.operators import zone_forecast
from chargeflow.plans import jobs

HOURLY = "zone_id long, hour_start timestamp, u_actual double, load_actual double, site_id string, charger_count int"
MONDAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _hours(zone, first, last, chargers=10):
    """A made-up zone that is busy from noon on."""
    return [(zone, MONDAY + dt.timedelta(hours=h), 0.8 if h % 24 >= 12 else 0.2, 5.0 if h % 24 >= 12 else None, "a", chargers)
            for h in range(first, last)]


def test_last_week_follows_the_weeks_before(spark):
    rows = _hours(1, 0, 504) + _hours(2, 400, 504, chargers=20)  # zone 2 is new in the last week
    hourly = spark.createDataFrame(rows, HOURLY)
    out = zone_forecast.zone_demand_forecast(hourly, rows[503][1]).collect()
    assert len(out) == 168 + 104
    for r in out:
        busy = r.u_actual > 0.5
        assert (r.u_pred > 0.6) == busy and (r.u_pred < 0.4) == (not busy)
        if r.zone_id == 1:
            assert r.load_pred == pytest.approx(5.0)
        else:
            assert r.load_pred == pytest.approx(10.0 if busy else 0.0)


def test_empty_table_gives_no_rows(spark):
    assert zone_forecast.zone_demand_forecast(spark.createDataFrame([], HOURLY), None).collect() == []


def test_forecast_beats_each_zones_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = jobs.zone_demand_forecast(spark, folder).toPandas()
    hourly = jobs.hourly_zone_demand(spark, folder).toPandas()
    assert not out.duplicated(["zone_id", "hour_start"]).any()
    assert out.u_pred.between(0, 1).all() and (out.load_pred >= 0).all()
    start = hourly.hour_start.max() - dt.timedelta(hours=168)
    assert len(out) == (hourly.hour_start > start).sum()
    means = hourly[hourly.hour_start <= start].groupby("zone_id")[["u_actual", "load_actual"]].mean()
    known = out.join(means, on="zone_id", rsuffix="_mean", how="inner")
    for name in ("u", "load"):
        error = ((known[f"{name}_pred"] - known[f"{name}_actual"]) ** 2).mean()
        assert error < ((known[f"{name}_actual_mean"] - known[f"{name}_actual"]) ** 2).mean()
