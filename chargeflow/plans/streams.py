"""Streaming jobs over a folder of raw tables.

Each job streams a raw table through its streaming operator with an
``availableNow`` trigger, waits for the input to be consumed, and returns the
maintained table. Table and checkpoint have fixed places in the shared work
folder for each data folder, so a job that runs again takes up only the files
that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow import sources
from chargeflow.operators import advice, backtest
from chargeflow.plans import inputs, workspace
from chargeflow.sources import schemas
from chargeflow.streaming import ingest as stream_ingest
from chargeflow.streaming import slots as stream_slots
from chargeflow.streaming import tariffs as stream_tariffs
from chargeflow.streaming.tables import read_stream_table


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    folder = workspace.table_folder(spark, data_dir, f"streams/{name}")
    return f"{folder}/table", f"{folder}/checkpoint"


def stream_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone report feed into the current-readings table."""
    table, checkpoint = _paths(spark, data_dir, "readings-by-date")
    feed = read_stream_table(spark, data_dir, "zone_readings", schemas.ZONE_READINGS)
    stream_ingest.upsert_readings(feed, sources.read_tick_clock(spark, data_dir),
                                  sources.read_zone_info(spark, data_dir), table, checkpoint).awaitTermination()
    return stream_ingest.current_readings_view(spark, table)


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned session exports to the session table."""
    table, checkpoint = _paths(spark, data_dir, "sessions")
    feed = read_stream_table(spark, data_dir, "charge_sessions", schemas.CHARGE_SESSIONS)
    stream_ingest.append_sessions(feed, table, checkpoint).awaitTermination()
    return spark.read.schema(schemas.SESSIONS).parquet(table)


def stream_session_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep hour-of-week session counts current from the session export stream."""
    table, checkpoint = _paths(spark, data_dir, "session-slots")
    feed = read_stream_table(spark, data_dir, "charge_sessions", schemas.CHARGE_SESSIONS)
    stream_slots.session_slot_counts(feed, table, checkpoint).awaitTermination()
    return stream_slots.session_slot_view(spark, table)


def stream_hourly_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each site's hours as later reports close them."""
    table, checkpoint = _paths(spark, data_dir, "hourly-prices")
    feed = read_stream_table(spark, data_dir, "zone_readings", schemas.ZONE_READINGS)
    stream_tariffs.hourly_tariff_stream(feed, sources.read_tick_clock(spark, data_dir),
                                        sources.read_zone_info(spark, data_dir), table, checkpoint).awaitTermination()
    return stream_tariffs.hourly_tariff_view(spark, table)


def stream_adaptive_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adaptive tariff of every valid run over a feed of forecast rows.

    Each call adds the forecast rows of the current tables (lagged stand-in forecast, settings and advice per test
    step) to the feed, and the stream prices the steps that are new to a run.
    """
    table, checkpoint = _paths(spark, data_dir, "tuned-tariff")
    feed = f"{checkpoint.rsplit('/', 1)[0]}/feed"
    rows = backtest.backtest_inputs(inputs.slot_base(spark, data_dir), inputs.valid_runs(spark, data_dir),
                                    backtest_advice(spark, data_dir))
    rows.write.mode("append").parquet(feed)
    stream = spark.readStream.schema(rows.schema).parquet(feed)
    stream_tariffs.adaptive_tariff_stream(stream, table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def backtest_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace.ship_package(spark)
    return advice.parse_advice(sources.read_advice_replies(spark, data_dir), keep_regime_key=True)
