"""The derived inputs most jobs share, built lazily from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow import sources
from chargeflow.functions.timeparts import calendar_columns
from chargeflow.operators import ingest, slots, telemetry
from chargeflow.plans import hours, workspace


def cleaned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_sessions(sources.read_charge_sessions(spark, data_dir))


def current_readings(spark: SparkSession, data_dir: str, by_zone: bool = False) -> DataFrame:
    """Current readings. ``by_zone`` shuffles them by zone, once for the de-duplication and all zone windows."""
    readings = sources.read_zone_readings(spark, data_dir)
    return ingest.current_readings(
        readings.repartition("zone_id") if by_zone else readings,
        sources.read_tick_clock(spark, data_dir),
        sources.read_zone_info(spark, data_dir),
    )


def zone_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.zone_utilization(current_readings(spark, data_dir))


#: The raw tables that the slot base depends on, and what to change when its meaning does.
BASE_INPUTS, BASE_LAYOUT = ("charge_sessions", "zone_readings", "tick_clock", "zone_info"), "1"


def telemetry_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-slot telemetry rows, from the hourly sums that new readings keep up to date."""
    return telemetry.profile_of_hours(hours.hourly_sums(spark, data_dir))


def hourly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site_id, hour_start, u_hour) with calendar parts, from the hourly sums."""
    return hours.hourly_sums(spark, data_dir).filter("u IS NOT NULL").select(
        "site_id", "hour_start", F.col("u").alias("u_hour")).withColumns(calendar_columns(F.col("hour_start")))


def stored(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` built from the raw ``tables`` as they are now; what an earlier job stored is read, not rebuilt."""
    version = workspace.fingerprint(spark, data_dir, tables)
    table = workspace.table_folder(spark, data_dir, f"{name}-{version}-{BASE_LAYOUT}")
    return spark.read.parquet(sources.latest_version(spark, table) or sources.write_table(build(), table))


def slot_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-site hour-of-week base from raw sessions and telemetry, at most 168 rows per site."""
    return stored(spark, data_dir, "slots", BASE_INPUTS, lambda: slots.build_slot_base(
        slots.session_slots(cleaned_sessions(spark, data_dir)), telemetry_slots(spark, data_dir)))


def utilization_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``slots.daily_sketches`` of all current readings; stored, and built again when the telemetry changed."""
    return stored(spark, data_dir, "utilization_sketches", ("zone_readings", "tick_clock", "zone_info"),
                  lambda: slots.daily_sketches(zone_utilization(spark, data_dir)))


def local_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.in_local_time(cleaned_sessions(spark, data_dir), sources.read_charge_sites(spark, data_dir))


def local_slot_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot base by local hour of week. The telemetry clock shows local time already."""
    return stored(spark, data_dir, "local_slots", (*BASE_INPUTS, "charge_sites"), lambda: slots.build_slot_base(
        slots.session_slots(local_sessions(spark, data_dir)), telemetry_slots(spark, data_dir)))


def valid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_runs(sources.read_tariff_runs(spark, data_dir))
