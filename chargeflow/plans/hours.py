"""Hourly telemetry sums per site, kept in the shared folder and renewed only for hours that new readings touch.

The table notes up to which files of readings it goes. Files that came since name the ticks to renew; the readings of those
ticks, and of the three hours before that the rolling volume needs, are read again from all files with a filter on the tick,
which skips the files and row groups of other days. So a day of new readings costs about a day of reading, and a query
over unchanged readings reads none. If earlier files changed or left, or the clock or the zones did, the table starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow import config, sources
from chargeflow.functions.timeparts import hour_floor, utc_date
from chargeflow.operators import ingest, telemetry
from chargeflow.plans import workspace
from chargeflow.sources import schemas
from chargeflow.sources.storage import list_files

#: Part of the table's name; a change of what its columns mean needs a new one.
LAYOUT = "1"

_FLAG = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("v", T.IntegerType())])
HOURLY_SUMS = T.StructType([
    T.StructField("site_id", T.StringType()), T.StructField("hour_start", T.TimestampType()), T.StructField("u", T.DoubleType()),
    *(T.StructField(name, T.LongType() if name.endswith("_count") else T.DoubleType()) for name in telemetry.PROFILE_SUMS
      if name not in ("mean_capacity_sum", "mean_fast_count_sum")),
    *(T.StructField(name, T.LongType()) for name in ("mean_capacity_sum", "mean_fast_count_sum")),
    *(T.StructField(flag, _FLAG) for flag in telemetry.ZONE_FLAGS),
])


def _sums(spark: SparkSession, data_dir: str, readings: DataFrame) -> DataFrame:
    current = ingest.current_readings(readings.repartition("zone_id"), sources.read_tick_clock(spark, data_dir),
                                      sources.read_zone_info(spark, data_dir))
    return telemetry.hourly_sums(current).select(*HOURLY_SUMS.names)


def touched_ticks(new: DataFrame, clock: DataFrame) -> DataFrame:
    """(tick, hour_start, renew): all ticks of the hours whose sums ``new`` readings change, and with ``renew`` false those
    before them that the rolling volume looks back to. At most the ticks of the clock."""
    ahead, back = F.sequence("tick", F.col("tick") + config.ROLLING_TICKS - 1), F.sequence(
        F.col("tick") - config.ROLLING_TICKS + 1, "tick")
    times = ingest.clock_times(clock).filter("ts IS NOT NULL").select("tick", hour_floor(F.col("ts")).alias("hour_start"))
    reached = new.select("tick").distinct().select(F.explode(ahead).alias("tick")).distinct()
    hours = times.join(reached, "tick", "left_semi").select("hour_start").distinct()
    due = times.join(hours, "hour_start")
    before = due.select(F.explode(back).alias("tick")).distinct().join(due, "tick", "left_anti")
    return due.select("tick", "hour_start", F.lit(True).alias("renew")).unionByName(
        before.select("tick", F.lit(None).cast("timestamp").alias("hour_start"), F.lit(False).alias("renew")))


def hourly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``telemetry.hourly_sums`` of all current readings in ``data_dir``, from the maintained table."""
    lookups = workspace.fingerprint(spark, data_dir, ("tick_clock", "zone_info"))
    table = workspace.table_folder(spark, data_dir, f"telemetry_hours-{lookups}-{LAYOUT}")
    files = list_files(spark, sources.table_path(data_dir, "zone_readings"))
    known = sources.read_catalog(spark, table)["note"] or {"until": -1, "files": 0, "bytes": 0}
    earlier = [f for f in files if f[2] <= known["until"]]
    new = [f[0] for f in files if f[2] > known["until"]]
    note = {"until": max((f[2] for f in files), default=-1), "files": len(files), "bytes": sum(f[1] for f in files)}
    date = F.date_format(utc_date(F.col("hour_start")), "yyyy-MM-dd")
    readings = sources.read_zone_readings(spark, data_dir)
    if not earlier or (len(earlier), sum(f[1] for f in earlier)) != (known["files"], known["bytes"]):
        sources.replace_partitions(_sums(spark, data_dir, readings).withColumn("date", date), table, "date", True, note)
    elif new:
        added = spark.read.schema(schemas.ZONE_READINGS).parquet(*new)
        ticks = workspace.materialize(touched_ticks(added, sources.read_tick_clock(spark, data_dir)), "touched-ticks")
        first, last = ticks.agg(F.min("tick"), F.max("tick")).first()
        hours = ticks.filter("renew").select("hour_start").distinct()
        again = readings.filter(F.col("tick").between(first, last)).join(ticks.select("tick"), "tick", "left_semi")
        renewed = _sums(spark, data_dir, again).join(hours, "hour_start", "left_semi")
        dates = [r[0] for r in hours.select(date).distinct().collect()]  # as many as the new files have days
        others = sources.read_partitions(spark, table, HOURLY_SUMS, dates).join(hours, "hour_start", "left_anti")
        sources.replace_partitions(renewed.unionByName(others).withColumn("date", date), table, "date", note=note)
    return sources.read_partitions(spark, table, HOURLY_SUMS)
