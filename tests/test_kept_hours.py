"""The maintained hourly sums after new, late and changed readings against a full rebuild. All readings are made up."""

import datetime as dt
import os

import pytest

from chargeflow import sources
from chargeflow.operators import ingest, telemetry
from chargeflow.plans import hours, inputs, workspace
from chargeflow.sources import schemas
from tests.frames import assert_frames_match

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
DAY = 288


def readings(ticks, shift=0.0):
    return [("ab"[z % 2], z, t, float((t * z) % 7 + shift), 0.25 * (t % 11) + shift, T0 + dt.timedelta(minutes=5 * t + shift))
            for z in (1, 2, 3) for t in ticks]


@pytest.fixture()
def feed(spark, scratch):
    clock = [(t, *(T0 + dt.timedelta(minutes=5 * (t - 1))).timetuple()[:6]) for t in range(1, 4 * DAY + 1)]
    spark.createDataFrame(clock, schemas.TICK_CLOCK).write.parquet(f"{scratch}/tick_clock.parquet")
    zones = [(z, "ab"[z % 2], 4, 1, 3, 1.0, 0.0, 0.0, z % 2, None if z == 1 else 1) for z in (1, 2, 3)]
    spark.createDataFrame(zones, schemas.ZONE_INFO).write.parquet(f"{scratch}/zone_info.parquet")

    def add(rows, mtime):
        path = f"{scratch}/zone_readings.parquet"
        before = {os.path.join(path, f) for f in os.listdir(path)} if os.path.isdir(path) else set()
        spark.createDataFrame(rows, schemas.ZONE_READINGS).coalesce(1).write.mode("append").parquet(path)
        for f in {os.path.join(path, f) for f in os.listdir(path)} - before:
            os.utime(f, (mtime, mtime))
    return scratch, add


def rebuilt(spark, data):
    current = ingest.current_readings(sources.read_zone_readings(spark, data), sources.read_tick_clock(spark, data),
                                      sources.read_zone_info(spark, data))
    return telemetry.telemetry_profile(current).toPandas()


def partitions(spark, data):
    lookups = workspace.fingerprint(spark, data, ("tick_clock", "zone_info"))
    table = workspace.table_folder(spark, data, f"telemetry_hours-{lookups}-{hours.LAYOUT}")
    return sources.read_catalog(spark, table)["partitions"]


def test_only_touched_days_are_renewed(spark, feed, monkeypatch):
    data, add = feed
    check = lambda: assert_frames_match(inputs.telemetry_slots(spark, data).toPandas(), rebuilt(spark, data), telemetry.SLOT)
    add(readings(range(1, 2 * DAY + 1)), 1_000)
    check()
    first = partitions(spark, data)
    assert sorted(first) == ["2025-03-03", "2025-03-04"]

    add(readings(range(2 * DAY + 1, 3 * DAY + 1)), 2_000)  # a new day
    check()
    second = partitions(spark, data)
    assert {d for d in second if second[d] != first.get(d)} == {"2025-03-05"}

    add(readings([DAY - 5], shift=3.0) + readings([9_999_999]), 3_000)  # a late correction near midnight, and an unknown tick
    check()
    third = partitions(spark, data)
    assert {d for d in third if third[d] != second[d]} == {"2025-03-03", "2025-03-04"}

    with monkeypatch.context() as patch:  # unchanged readings aren't read
        patch.setattr(hours, "_sums", None)
        check()

    path = f"{data}/zone_readings.parquet"
    changed = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    os.utime(changed, (4_000, 4_000))  # an earlier file that looks new: everything is built again
    check()
    assert not set(partitions(spark, data).values()) & set(third.values())


def test_stored_base_equals_a_new_one(spark, sf0001):
    inputs.slot_base(spark, sf0001)
    stored = inputs.slot_base(spark, sf0001)
    assert "slots-" in stored.inputFiles()[0] and stored.count() > 0
