"""Hourly utilization and charging load of each zone, forecast for the last week from the weeks before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions.numeric import clip, floor_at
from chargeflow.functions.timeparts import calendar_columns, hour_floor

HORIZON = dt.timedelta(hours=168)
#: A finer mean counts against the coarser one above it as if that stood for so many hours.
PRIOR_HOURS = 2.0


def hourly_zone_demand(zone_util: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean utilization and summed volume per zone and clock hour, with the zone's site and chargers.

    Hours without a known utilization have no row; the load of an hour without a known volume is NULL.
    """
    hours = zone_util.filter(F.col("ts").isNotNull()).groupBy("zone_id", hour_floor(F.col("ts")).alias("hour_start")).agg(
        F.avg("utilization").alias("u_actual"), F.sum("volume").alias("load_actual"))
    return hours.filter(F.col("u_actual").isNotNull()).join(zones.select("zone_id", "site_id", "charger_count"), "zone_id")


def _expected(measure: str) -> Column:
    """Mean of the zone's earlier values at this hour of the week.

    It is drawn towards the mean at this hour on working days or weekends, and that one towards the zone's overall
    mean, the more so the fewer hours it has. NULL for zones without earlier values.
    """
    known = F.when(F.col("past"), F.col(measure))
    mean = F.avg(known).over(Window.partitionBy("zone_id"))
    for calendar in ("is_weekend", "day_of_week"):
        same = Window.partitionBy("zone_id", calendar, "hour_of_day")
        mean = (F.coalesce(F.sum(known).over(same), F.lit(0.0)) + PRIOR_HOURS * mean) / (
            F.count(known).over(same) + PRIOR_HOURS)
    return mean


def zone_demand_forecast(hourly: DataFrame, last_hour: dt.datetime | None, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Forecasts for the hours after ``last_hour`` - ``horizon``, learned from the hours up to then.

    Zones without earlier hours get what all zones had at that hour of day, the load by number of chargers. A zone has
    8,760 hours a year, so its history is a small window partition, and one shuffle by zone serves all windows.
    ``last_hour`` is NULL only for an empty table.
    """
    start = F.lit(last_hour).cast("timestamp") - F.lit(horizon)
    rows = hourly.withColumns(calendar_columns(F.col("hour_start"))).withColumn("past", F.col("hour_start") <= start)
    chargers = F.when(F.col("load_actual").isNotNull(), F.col("charger_count"))
    typical = rows.filter("past").groupBy("is_weekend", "hour_of_day").agg(
        F.avg("u_actual").alias("u_typical"), F.try_divide(F.sum("load_actual"), F.sum(chargers)).alias("load_typical"))
    expected = rows.repartition("zone_id").withColumns(
        {"u_own": _expected("u_actual"), "load_own": _expected("load_actual")}).filter("NOT past")
    utilization = F.coalesce("u_own", "u_typical", F.lit(0.0))
    load = F.coalesce(F.col("load_own"), F.col("load_typical") * F.col("charger_count"), F.lit(0.0))
    return expected.join(typical, ["is_weekend", "hour_of_day"], "left").select(
        "site_id", "zone_id", "hour_start", "u_actual", clip(utilization, 0.0, 1.0).alias("u_pred"),
        "load_actual", floor_at(load, 0.0).alias("load_pred"))
