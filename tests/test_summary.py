"""Report tables over hand-made slots with the values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import profiles, slots

#          step hour day weekend peak count  kwh    revenue   u
SLOTS = [("a", 0, 0, 5, 1, 0, 2, 10.0, 150.0, 0.20),
         ("a", 1, 8, 0, 0, 1, 8, 100.0, 1500.0, 0.90),
         ("a", 2, 8, 1, 0, 1, 6, 61.0, 915.0, 0.55),
         ("a", 3, 9, 0, 0, 0, 0, 0.0, 0.0, None)]


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame(
        SLOTS, "site_id string, time_step int, hour_of_day int, day_of_week int, is_weekend int, is_peak_hour int, "
               "session_count long, session_kwh double, session_revenue double, zone_utilization double").withColumn(
        "session_avg_kwh", F.try_divide("session_kwh", "session_count"))


def test_full_summary(base):
    got = {r.metric: (r.number, r.value) for r in profiles.full_summary(base, slots.slot_session_ratios(base)).collect()}
    assert got == {
        "Total Records": (4, "4"), "Total Sessions": (16, "16"), "Total Energy (kWh)": (171, "171.00"),
        "Total Baseline Revenue (₹)": (2565, "2565.00"), "Mean Utilization": (pytest.approx(0.55), "55.0%"),
        "Mean Sessions per Hour": (4, "4.00"), "Mean Revenue per Hour (₹)": (641.25, "641.25"),
        "Mean Energy per Session (kWh)": (pytest.approx((5 + 12.5 + 61 / 6) / 3), "9.22"),
        "Surge Timesteps": (1, "1"), "Neutral Timesteps": (1, "1"), "Discount Timesteps": (1, "1"),
        "Peak Hour Count": (1, "1"), "Peak Hours": (None, "[8]")}


def test_peaks_of_sessions_and_utilization(base):
    got = {r.hour_of_day: (r.sessions, r.mean_utilization, r.peaks) for r in profiles.peak_hours_compared(base).collect()}
    assert got == {0: (2, 0.2, "none"), 8: (14, pytest.approx(0.725), "both"), 9: (0, None, "none")}


def test_calendar_correlations(base):
    got = {(r.x, r.y): (r.n, r.r) for r in profiles.calendar_correlations(base).collect()}
    assert len(got) == 36 and got["is_peak_hour", "is_peak_hour"] == (4, 1.0)
    assert got["is_weekend", "hour_of_day"] == got["hour_of_day", "is_weekend"]
    assert got["is_peak_hour", "session_count"] == (4, pytest.approx(6 / 40**0.5, abs=1e-9))
    assert got["is_weekend", "zone_utilization"][0] == 3
