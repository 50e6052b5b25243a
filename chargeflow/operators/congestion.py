"""When and where zones are overloaded, and how far utilization strays from its weekly pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow import config
from chargeflow.functions.timeparts import calendar_columns

OVERLOADED = 0.80


def congestion_episodes(zone_util: DataFrame, zones: DataFrame, limit: float = OVERLOADED) -> DataFrame:
    """Every unbroken stretch of a zone's readings above ``limit``, with its length, peak and waiting cars.

    Ticks without a time or a utilization are passed over. An episode is open if the zone has no later reading. A zone has
    one reading a tick, about 105,000 a year, so its history is a small window partition; readings that come partitioned by
    zone aren't shuffled again.
    """
    zone = Window.partitionBy("zone_id").orderBy("tick")
    known = zone_util.filter(F.col("ts").isNotNull() & F.col("utilization").isNotNull())
    above = F.col("utilization") > limit
    rows = known.withColumns({
        "_starts": above & ~F.coalesce(F.lag(above).over(zone), F.lit(False)),
        "_last": F.lead("tick").over(zone).isNull(),
    }).withColumn("_episode", F.count_if("_starts").over(zone)).filter(above)
    episodes = rows.groupBy("zone_id", "_episode").agg(
        F.min("tick").alias("first_tick"), F.min_by("ts", "tick").alias("started_at"), F.max_by("ts", "tick").alias("last_at"),
        F.count(F.lit(1)).alias("ticks"), F.max("utilization").alias("peak_utilization"),
        F.greatest(F.max(F.col("occupancy") - F.col("charger_count")), F.lit(0.0)).alias("peak_queue"),
        F.bool_or("_last").alias("is_open"))
    return episodes.join(zones.select("zone_id", "site_id"), "zone_id", "left").select(
        "site_id", "zone_id", "first_tick", "started_at", "last_at", "ticks", "peak_utilization", "peak_queue", "is_open")


def volatility_by_period(hourly: DataFrame, zones: DataFrame, q: float = config.PEAK_QUANTILE) -> DataFrame:
    """Spread of hourly zone utilization around its mean at that hour of the week, in peak, shoulder and off-peak hours.

    ``hourly`` has u_actual per zone and hour. Hours of day are sorted into periods by the quartiles of their means over the
    site. Each zone's hours first fold into its 168 hours of the week, which carry all that the result needs.
    """
    area = F.when(F.col("is_cbd") == 1, "cbd").when(F.col("is_cbd").isNull(), "unknown").otherwise("other")
    n, u = F.count("u_actual"), F.col("u_actual")
    weekly = hourly.withColumns(calendar_columns(F.col("hour_start"))).groupBy(
        "zone_id", "site_id", "hour_of_day", "day_of_week").agg(
        n.alias("n"), F.sum(u).alias("total"), (F.var_pop(u) * n).alias("squares")
    ).join(zones.select("zone_id", area.alias("area")), "zone_id")
    site = Window.partitionBy("site_id")
    hours = weekly.groupBy("site_id", "hour_of_day").agg(F.round(F.sum("total") / F.sum("n"), 9).alias("mean"))
    quartile = lambda p: F.round(F.percentile("mean", p).over(site), 9)
    period = F.when(F.col("mean") >= quartile(q), "peak").when(F.col("mean") <= quartile(1 - q), "off-peak").otherwise("shoulder")
    periods = hours.select("site_id", "hour_of_day", period.alias("period"))
    return weekly.join(periods, ["site_id", "hour_of_day"]).groupBy("site_id", "area", "period").agg(
        F.count_distinct("zone_id").alias("zones"), F.sum("n").alias("zone_hours"),
        (F.sum("total") / F.sum("n")).alias("mean_utilization"), F.sqrt(F.sum("squares") / F.sum("n")).alias("volatility"))
