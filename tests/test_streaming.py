"""Streams stopped and restarted from their checkpoints end where one batch run
over all the input ends: nothing lost, nothing counted twice."""

import datetime as dt
import os
import time

import pytest

from chargeflow.operators import ingest, slots
from chargeflow.sources import schemas
from chargeflow.streaming import ingest as stream_ingest
from chargeflow.streaming import slots as stream_slots
from chargeflow.streaming import tariffs as stream_tariffs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 0, 0, tzinfo=UTC)


def _write_parts(spark, rows, schema, folder, parts):
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:02d}")
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _readings():
    # Made-up reports: resends, a later correction, a NULL occupancy and a zone
    # that is missing from the zone table.
    rows = []
    for z in (1, 2, 3):
        for tick in range(1, 13):
            got = T0 + dt.timedelta(minutes=5 * tick + 2)
            rows.append(("s", z, tick, float(tick % 5), 1.5 * tick, got))
    rows.append(("s", 1, 4, 9.0, 2.0, T0 + dt.timedelta(hours=5)))   # correction
    rows.append(("s", 2, 5, 3.0, 7.5, T0 + dt.timedelta(minutes=27)))  # resend of (2, 5)
    rows.append(("s", 3, 6, None, 1.0, T0 + dt.timedelta(hours=6)))   # later row, NULL occupancy
    rows.sort(key=lambda r: r[5])
    return rows


def _clock(spark):
    rows = [(t, 2025, 3, 3, (5 * (t - 1)) // 60, (5 * (t - 1)) % 60, 0) for t in range(1, 13)]
    return spark.createDataFrame(rows, schemas.TICK_CLOCK)


def _zones(spark):
    return spark.createDataFrame([(1, "s", 4, 1, 3, 1.0, 0.0, 0.0, 1, 0), (2, "s", 0, 0, 0, 1.0, 0.0, 0.0, 0, 1)],
                                 schemas.ZONE_INFO)


def _as_set(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def _run_in_installments(spark, paths, live, start):
    """Copy feed files into ``live`` in two installments, (re)starting the stream each time."""
    half = len(paths) // 2
    for installment in (paths[:half], paths[half:]):
        for p in installment:
            spark.read.parquet(p).write.parquet(os.path.join(live, os.path.basename(p)))
        start().awaitTermination()


def test_reading_upsert_survives_restart(spark, scratch):
    rows = _readings()
    paths = _write_parts(spark, rows, schemas.ZONE_READINGS, os.path.join(scratch, "feed"), 4)
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))

    def start():
        stream = spark.readStream.schema(schemas.ZONE_READINGS).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(live)
        return stream_ingest.upsert_readings(stream, _clock(spark), _zones(spark), table, checkpoint)

    _run_in_installments(spark, paths, live, start)
    start().awaitTermination()  # a restart with nothing new changes nothing
    got = stream_ingest.current_readings_view(spark, table).collect()
    want = ingest.current_readings(spark.createDataFrame(rows, schemas.ZONE_READINGS), _clock(spark),
                                   _zones(spark)).collect()
    cols = ingest.CURRENT_READING_COLUMNS
    assert _as_set(got, cols) == _as_set(want, cols)
    assert len(got) == 36
    fixed = [r for r in got if (r.zone_id, r.tick) == (1, 4)][0]
    assert fixed.occupancy == 9.0


def _sessions():
    # Made-up exports with a NULL id, repeats and unparseable times.
    rows = []
    for i in range(40):
        when = f"2024-05-{1 + i % 20:02d}T{i % 24:02d}:15:00Z"
        rows.append((f"id{i % 30}", "s" if i % 3 else "t", f"ST-{i % 4}", when, None, float(i)))
    rows += [(None, "s", "x", "2024-05-01T01:00:00Z", None, 1.0), ("id1", "s", None, "junk", "", None)]
    return rows


def test_session_append_survives_restart(spark, scratch):
    rows = _sessions()
    paths = _write_parts(spark, rows, schemas.CHARGE_SESSIONS, os.path.join(scratch, "feed"), 4)
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))

    def start():
        stream = spark.readStream.schema(schemas.CHARGE_SESSIONS).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(live)
        return stream_ingest.append_sessions(stream, table, checkpoint)

    _run_in_installments(spark, paths, live, start)
    start().awaitTermination()
    got = spark.read.schema(schemas.SESSIONS).parquet(table).collect()
    want = ingest.clean_sessions(spark.createDataFrame(rows, schemas.CHARGE_SESSIONS)).collect()
    assert _as_set(got, ingest.SESSION_COLUMNS) == _as_set(want, ingest.SESSION_COLUMNS)
    assert len(got) == 41


def test_session_slot_counts_survive_restart(spark, scratch):
    rows = _sessions()
    paths = _write_parts(spark, rows, schemas.CHARGE_SESSIONS, os.path.join(scratch, "feed"), 3)
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))

    def start():
        stream = spark.readStream.schema(schemas.CHARGE_SESSIONS).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(live)
        return stream_slots.session_slot_counts(stream, table, checkpoint)

    _run_in_installments(spark, paths, live, start)
    got = stream_slots.session_slot_view(spark, table).collect()
    want = slots.session_slots(ingest.clean_sessions(spark.createDataFrame(rows, schemas.CHARGE_SESSIONS))).collect()
    cols = ["site_id", "hour_of_day", "day_of_week", "is_weekend", "session_count"]
    assert _as_set(got, cols) == _as_set(want, cols)
    kwh = {(r.site_id, r.hour_of_day, r.day_of_week): r.session_kwh for r in want}
    for r in got:
        assert r.session_kwh == pytest.approx(kwh[(r.site_id, r.hour_of_day, r.day_of_week)])


def test_adaptive_tariff_stream_survives_restart(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from chargeflow.operators import backtest
    from chargeflow.plans import inputs, streams, workspace
    from chargeflow.streaming import tariffs as stream_tariffs

    base = workspace.materialize(inputs.slot_base(spark, sf001), "slot_base")
    runs = inputs.valid_runs(spark, sf001)
    parsed = streams.backtest_advice(spark, sf001)
    rows = workspace.materialize(backtest.backtest_inputs(base, runs, parsed), "forecast-rows")
    feed = os.path.join(scratch, "feed")
    paths = []
    for block in range(0, 8):
        path = os.path.join(feed, f"steps-{block:02d}")
        rows.filter((F.col("step") >= 10 * block) & (F.col("step") < 10 * (block + 1))).coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))

    def start():
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(live)
        return stream_tariffs.adaptive_tariff_stream(stream, table, checkpoint)

    _run_in_installments(spark, paths, live, start)
    got = {(r.run_id, r.step): r for r in spark.read.parquet(table).collect()}
    want = {(r.run_id, r.step): r for r in backtest.tariff_backtest(base, runs, parsed).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        for c in ("regime", "p_new", "epsilon", "alpha", "beta", "revenue_gain_pct", "fallback_used",
                  "tuning_fallback_used"):
            a, b = got[key][c], row[c]
            assert (a == pytest.approx(b)) if isinstance(b, float) else (a == b), (key, c)


def test_state_of_runs_without_new_steps_goes(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from chargeflow.operators import backtest
    from chargeflow.plans import inputs, streams, workspace
    from chargeflow.streaming import tariffs as stream_tariffs

    rows = workspace.materialize(backtest.backtest_inputs(
        inputs.slot_base(spark, sf001), inputs.valid_runs(spark, sf001).filter("run_id = 12"), streams.backtest_advice(spark, sf001)), "rows")
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))
    for run_id in (1, 2):  # made-up runs, one after the other
        rows.withColumn("run_id", F.lit(run_id).cast("long")).write.parquet(os.path.join(live, f"run-{run_id}"))
        stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", True).parquet(live)
        stream_tariffs.adaptive_tariff_stream(stream, table, checkpoint, kept=dt.timedelta(seconds=2)).awaitTermination()
        time.sleep(2)
    assert {r.run_id for r in spark.read.parquet(table).collect()} == {1, 2}
    left = spark.read.format("statestore").load(checkpoint).select("key.run_id").distinct().collect()
    assert [r.run_id for r in left] == [2]


def test_hourly_tariff_keeps_only_open_hours_between_batches(spark, scratch):
    # Made-up feed: one tick an hour, three zones with 10 chargers, two of them occupied.
    def reading(zone, hour, occupied=2.0, after=2):
        return ("s", zone, hour, occupied, 1.0, T0 + dt.timedelta(hours=hour, minutes=after))

    halves = [[reading(z, h) for h in hours for z in (1, 2, 3)] for hours in (range(12), range(12, 24))]
    halves[1] += [reading(z, 10, 8.0, after=90) for z in (1, 2, 3)]  # corrections of an open hour
    halves[1] += [reading(1, 3, 9.0, after=90)]  # comes when its hour has been released
    clock = spark.createDataFrame([(h, 2025, 3, 3, h, 0, 0) for h in range(24)], schemas.TICK_CLOCK)
    zones = spark.createDataFrame([(z, "s", 10, 0, 10, 1.0, 0.0, 0.0, 0, 0) for z in (1, 2, 3)], schemas.ZONE_INFO)
    live, table, checkpoint = (os.path.join(scratch, n) for n in ("live", "table", "checkpoint"))
    for half in halves:
        spark.createDataFrame(half, schemas.ZONE_READINGS).write.mode("append").parquet(live)
        query = stream_tariffs.hourly_tariff_stream(spark.readStream.schema(schemas.ZONE_READINGS).parquet(live),
                                                    clock, zones, table, checkpoint)
        query.awaitTermination()
        # Hours that a batch itself closes don't pass through what is kept for the next one.
        assert all(kept.numRowsTotal <= 9 for p in query.recentProgress for kept in p.stateOperators)
    for batch in (0, 1):
        rows = stream_tariffs.read_batch(spark, f"{checkpoint}/open-readings", batch, stream_tariffs.OPEN_READINGS)
        assert rows.count() == 9
    got = sorted((r.hour, r.ticks, round(r.u_hour, 9)) for r in
                 stream_tariffs.hourly_tariff_view(spark, table).selectExpr("hour(hour_start) AS hour", "*").collect())
    assert got == [(h, 1, 0.8 if h == 10 else 0.2) for h in range(21)]
