"""Thresholds from stored sketches against exact ranks."""

import pandas as pd

from chargeflow.operators import slots
from chargeflow.plans import inputs, jobs


def assert_quartiles(row, values):
    assert row.readings == len(values)
    for q, v in ((0.25, row.low_threshold), (0.75, row.high_threshold)):
        assert (values == v).any()
        assert (values < v).mean() <= q + 0.005 and (values <= v).mean() >= q - 0.005


def test_weekly_thresholds(spark, sf0001, monkeypatch):
    used = jobs.zone_tick_utilization(spark, sf0001).toPandas().dropna(subset=["ts", "utilization"])
    day = pd.to_datetime(used.ts).dt.normalize()
    used["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    groups = dict(list(used.groupby(["site_id", "week"]).utilization))
    got = jobs.weekly_thresholds(spark, sf0001).collect()
    assert {(r.site_id, r.week) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        assert_quartiles(r, groups[r.site_id, r.week])

    monkeypatch.setattr(inputs, "zone_utilization", None)  # another period needs no readings
    for r in slots.thresholds_of_sketches(inputs.utilization_sketches(spark, sf0001), "site_id").collect():
        assert_quartiles(r, used.utilization[used.site_id == r.site_id])


def test_days_without_utilization_have_no_sketch(spark):
    rows = spark.createDataFrame([("a", None, 0.5), ("a", None, None)], "site_id string, ts timestamp, utilization double")
    assert slots.thresholds_of_sketches(slots.daily_sketches(rows), "site_id").count() == 0
